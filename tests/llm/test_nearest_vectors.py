"""Nearest vectors against a full comparison; vectors are made up for the test."""

import numpy as np

from tidemark.llm import nearest_vectors as N

ROW = "vec_id long, embedding array<float>, label int"


def brute(vectors, queries, nearest=N.NEAREST):
    out = {}
    for q in queries:
        scores = {i: float((v.astype(float) * vectors[q].astype(float)).sum()) for i, v in vectors.items() if i != q}
        out[q] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:nearest]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_lookup_by_bytes_finds_every_code_in_the_radius():
    draw = np.random.default_rng(3)
    codes, queries = (draw.integers(0, 256, (n, 8), dtype=np.uint8) for n in (700, 40))
    bits = np.bitwise_count(N.whole(queries)[:, None] ^ N.whole(codes))
    for radius in (0, 5, 8, 23, 30, 64):
        assert (N.within_radius(codes, queries, 8, radius) == (bits <= radius)).all()


def test_recall_on_scattered_and_grouped_vectors(spark):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(30, 24))
    vectors = {i: (draw.normal(size=24) + (3 * middles[i % 30] if i % 2 else 0)).astype(np.float32) for i in range(6000)}
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], ROW)
    out, want = found(N.nearest_vectors(frame, frame.filter("vec_id % 100 < 2"))), brute(vectors, [i for i in vectors if i % 100 < 2])
    assert set(out) == set(want) and all(len(x) == 20 for x in out.values())
    assert np.mean([len(set(dict(out[q])) & set(dict(want[q]))) / 20 for q in want]) >= 0.93
    assert all(abs(score - dict(want[q]).get(i, score)) < 1e-9 for q in want for i, score in out[q])


def test_ties_copies_and_rows_that_take_no_part(spark):
    rows = [(i, [1.0, 0.0, 0.5], 0) for i in range(30)] + [(40, [0.0, 2.0, 0.0], 0), (41, None, 0), (42, [0.0, 0.0, 0.0], 0), (None, [1.0, 1.0, 1.0], 0),
            (43, [1.0, None, 1.0], 0), (44, [float("nan"), 1.0, 1.0], 0), (45, [float("inf"), 1.0, 1.0], 0), (46, [1.0], 0), (47, [], 0)]
    frame = spark.createDataFrame(rows, ROW)
    out = found(N.nearest_vectors(frame, frame))
    assert set(out) == {*range(30), 40}
    assert [i for i, _ in out[3]] == [i for i in range(22) if i != 3][:20] and [i for i, _ in out[40]] == list(range(20))
    few = frame.filter("vec_id < 3 or vec_id = 40")
    assert {q: len(x) for q, x in found(N.nearest_vectors(few, few)).items()} == {0: 3, 1: 3, 2: 3, 40: 3}
    assert N.nearest_vectors(frame.limit(0), frame.limit(0)).collect() == []
