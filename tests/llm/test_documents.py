"""Operators on documents, on small rows made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (arrow_files, compression, decontamination, near_duplicates, packing, quality_rules, surrogates,
                          toxicity)
from tidemark.session import scratch_path

SCHEMA = "doc_id long, text string, kept string, mark int"  # the last two clash with names that operators use
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("r", "st", "ndo", "l")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty text, white space only, repeated rows and a very long text."""
    return docs(spark, [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 60)), (4, prose(1, 60)), (None, prose(1, 60)), (5, prose(2, 30_000))])


def jaccard_components(rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for g in range(6):
        base = prose(g, 120 + 40 * g).split()
        for k in range(6):
            words = list(base)
            for e in range(k):
                words[(17 * e + 29 * k + g) % len(words)] = f"edit{g}{k}{e}"
            rows.append((100 * g + k, " ".join(words)))
    rows += [(900, "Two words"), (901, "two  WORDS"), (902, "two"), (903, None), (904, "")]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()}
    assert got == jaccard_components(rows)
    assert got[901] == 900 and got[902] == 902 and got[904] == 904


def test_near_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 3)
    base = prose(5, 200)
    rows = [(i, f"{base} tail{i}") for i in range(20)]
    out = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert {r.component_id for r in out} == {0} and sum(r.kept for r in out) == 1


def test_near_duplicates_odd_rows(odd):
    out = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).collect()}
    assert out[1, 0] == (1, True) and out[2, 0] == (2, True) and out[3, 0] == (3, True)
    assert out[4, 56] == (4, True) and out[None, 56] == (None, True)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_votes(spark, odd):
    texts = [prose(i, 80) for i in range(60)]
    texts += [" ".join(w + "***" for w in prose(i, 80).split()) for i in range(6)]
    texts += ["same five words come again " * 8, "a line\na line\n\n \n other\ta\xa0b"]
    frame = docs(spark, enumerate(texts))
    for given in (frame, odd):
        got = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.judge(given).collect())
        assert got == sorted(plain_measures(r.text) for r in given.collect())
    kept = {r.doc_id for r in quality_rules.judge(frame).filter("kept").collect()}
    assert kept == set(range(60))


def test_quality_accuracy_grows_with_agreement():
    both, alone = quality_rules.fit([((-1, -1, 0), 50), ((0, 0, -1), 5), ((0, 0, 0), 900)], 0.9)[::2]
    assert both > 0.85 > alone


def test_contaminated_finds_exact_and_edited_copies(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(8)] + [(90, None), (91, "")]
    edited = items[3][1].split()
    edited[7], edited[20], edited[31] = "other", "changed", "words"
    rows = [(i, prose(i, 300)) for i in range(20)]
    rows += [(100, f"{prose(50, 90)} {items[2][1].upper()} {prose(51, 90)}"), (101, f"{prose(52, 90)} {' '.join(edited)}"), (102, None), (103, "")]
    found = decontamination.contaminated(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"), block_chars=700)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 2), (101, 3)}


@pytest.mark.parametrize("times", [1, 1000])
def test_quality_verdicts_do_not_depend_on_corpus_size(times):
    # The first rule mostly votes alone; the other two mostly agree.
    mix = {(-1, 0, 0): 5, (0, -1, -1): 20, (-1, -1, 0): 1, (0, 0, 0): 900}
    accuracy = quality_rules.fit([(pattern, n * times) for pattern, n in mix.items()], 0.9)
    assert min(accuracy) > 0.5
    assert [quality_rules.posterior(0.9, accuracy, pattern) >= 0.5 for pattern in mix] == [True, False, False, True]


@pytest.mark.parametrize("copies", [5, 1000])
def test_contaminated_finds_edited_copies_however_many(spark, copies):
    item = prose(2000, 40)
    edited = item.split()
    edited[4], edited[13], edited[22], edited[31] = "four", "spaced", "new", "words"
    short = edited[10:32]
    rows = [(i, f"{prose(i, 30)} {' '.join(short if i % 2 else edited)} {prose(5000 + i, 30)}") for i in range(copies)]
    rows += [(10_000 + i, f"{prose(9000 + i, 60)} {' '.join(item.split()[:5])} {prose(9500 + i, 20)}") for i in range(20)]  # a shared phrase only
    found = decontamination.contaminated(docs(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(copies))


def test_items_of_one_or_two_words_are_found(spark):
    items = spark.createDataFrame([(1, "hello world"), (2, "Zyx"), (3, "..."), (4, prose(7, 30))], "item_id long, text string")
    rows = [(1, "please say hello world now to all"), (2, "Hello, world!"), (3, "hello there world"), (4, "zyx"), (5, prose(7, 30))]
    found = decontamination.contaminated(docs(spark, rows), items, min_score=0.9).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (4, 2), (5, 4)}


def test_alignment_score():
    item = np.arange(10, dtype=np.uint64)
    assert decontamination.align(item, np.arange(3, 20, dtype=np.uint64))[0] == pytest.approx(0.7)
    assert decontamination.align(item, np.delete(np.arange(10, dtype=np.uint64), 5)) == (pytest.approx((18 - 1) / 20), 9)


def test_surrogates_are_distinct_stable_and_of_the_same_shape(spark, odd):
    mails = [f"user{i}@mail{i % 3}.example.com" for i in range(40)]  # invented addresses
    rows = [(i, f"write to {m} or {m}, from 10.1.2.{i} or +1 (555) 555-01{i:02d}, order 1234567890123456, card 4111111111111111")
            for i, m in enumerate(mails)] + [(99, "Mrs. Miller met Mr. Miller; nothing else here, 3.14 and 2024-01-02")]
    out = {r.doc_id: r.text for r in surrogates.pseudonymise(docs(spark, rows), b"key").collect()}
    new = [re.findall(r"\S+@[\w.-]+", out[i]) for i in range(40)]
    assert all(a.rstrip(",") == b.rstrip(",") for a, b in new) and len({a for a, _ in new}) == 40
    assert not any(m in out[i] for i, m in enumerate(mails))
    assert all("order 1234567890123456" in out[i] and "4111111111111111" not in out[i] for i in range(40))
    assert surrogates.check_digit_holds(re.search(r"card (\d+)", out[0])[1])
    woman, man = re.search(r"Mrs\. (\w+) met Mr\. (\w+)", out[99]).groups()
    assert woman.startswith(surrogates.GIVEN["woman", "latin"]) and man.startswith(surrogates.GIVEN["man", "latin"])
    assert out[99].endswith("3.14 and 2024-01-02")
    unchanged = surrogates.pseudonymise(odd, b"key")
    assert set(unchanged.columns) == {"doc_id", "text", "kept", "mark", "replaced_entities"}
    assert sorted(map(repr, unchanged.select("doc_id", "text").collect())) == sorted(map(repr, odd.select("doc_id", "text").collect()))


def test_surrogates_that_hit_a_real_entity_move_on(spark):
    # With three octets of one digit, some surrogate is bound to be another row's address.
    found = spark.createDataFrame([(i, "address", f"1.2.{i // 10}.{i % 10}") for i in range(100)], "doc_id long, kind string, entity string")
    turns = {r.entity: r.turn for r in surrogates.colliding(found, b"key").collect()}
    real = {r.entity for r in found.collect()}
    final = [surrogates.surrogate("address", e, b"key", turns.get(e, 0)) for e in real]
    assert len(set(final)) == 100 and not real & set(final)


def test_a_shape_full_of_real_entities_ends(spark):
    """All addresses of four digits occur, so every surrogate is somebody's; they still are distinct."""
    found = spark.range(10_000).select(F.lit("address").alias("kind"), F.concat_ws(".", *[
        (F.floor(F.col("id") / 10 ** k) % 10).cast("string") for k in range(4)]).alias("entity"))
    assert surrogates.colliding(found, b"key", last_turn=2).count() == 0


def test_people_and_addresses_keep_their_surrogate_in_every_mention(spark):
    text = ("Mrs. Anna Miller wrote. Later Miller left, and MRS. Smith, Mr. O'Brien-Jones and Mr. Lee met Mrs. Miller. O'Brien-Jones too. "
            "User@Mail.com, user@mail.com, USER@MAIL.COM")  # invented people and addresses
    (row,) = surrogates.pseudonymise(spark.createDataFrame([(text, "x", 1)], "text string, later string, turns int"), b"key").collect()
    out = row.text
    assert not re.search(r"Anna Miller|\bMiller|Brien|Jones|Lee\b|mail\.com", out, re.I) and (row.later, row.turns) == ("x", 1)
    woman = re.search(r"^Mrs\. (\w+) wrote\. Later (\w+) left.* met Mrs\. (\w+)\.", out)
    assert len(set(woman.groups())) == 1 and woman[1].startswith(surrogates.GIVEN["woman", "latin"])
    mails = re.findall(r"\S+@[\w.]+", out)
    assert mails[0] == mails[1] and mails[2] == mails[1].upper()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


TRICKY = ["It's DON'T  we'll,, (a) x_1 3.14", "Größe naïve é İstanbul", "a <|endoftext|> b <|ENDOFTEXT|>", "\x00 nul", "日本語 text", "ΟΔΟΣ",
          "only <|ENDOFTEXT|> T0", "été ño, Ça­ va", " lead trail "]


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")


def test_packing_covers_every_token_once(spark, odd, tokenizer):
    frame = odd.filter("doc_id is null or doc_id <> 4").union(docs(spark, [(10 + i, t) for i, t in enumerate(TRICKY)]))
    pieces = packing.pack(frame, window=256).collect()
    place = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in place] == [0, *np.cumsum([n for _, n in place])[:-1]]
    assert all(p.offset + p.length <= 256 for p in pieces)
    for row in frame.collect():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == row.doc_id)
        assert b"".join(x for _, x in own) == ids_of(tokenizer, row.text).tobytes()
    assert packing.pack(frame.limit(0)).count() == 0


def test_sequence_files_round_trip(spark, odd, tokenizer):
    frame = odd.union(docs(spark, [(10 + i, t) for i, t in enumerate(TRICKY)]))
    manifest = arrow_files.write_sequences(frame, scratch_path(spark, "sequences"), length=64)
    got = sorted(((r.start, r.n_tokens, bytes(r.ids)) for r in arrow_files.read_documents(manifest).collect()))
    want = sorted((r.doc_id if r.doc_id is not None else -1, ids_of(tokenizer, r.text).tobytes()) for r in frame.collect())
    assert [x for *_, x in got] == [x for _, x in want]
    assert [s for s, *_ in got] == [0, *np.cumsum([n for _, n, _ in got])[:-1]]
    assert arrow_files.read_documents(arrow_files.write_sequences(frame.limit(0), scratch_path(spark, "none"))).count() == 0


def test_toxicity_and_compression_on_held_out_rows(spark, odd):
    toxic = [(i, prose(i, 60) + (" zargle frumpish" if i % 3 == 0 else "") + " end") for i in range(400)]  # invented insults
    junk = [(i, t.replace(" ", " ### ") if i % 4 == 0 else t) for i, t in toxic]
    for module, label, texts, low in ((toxicity, "toxic", toxic, 0.5), (compression, "quality", junk, 0.3)):
        truth = {i: int(i % 3 == 0) if label == "toxic" else int(i % 4 != 0) for i, _ in texts}
        labels = spark.createDataFrame(list(truth.items()), f"doc_id long, {label} int")
        frame = docs(spark, texts)
        if module is toxicity:
            scored = toxicity.score(frame, toxicity.fit(frame, labels)).collect()
            assert all(r.evidence for r in scored if truth[r.doc_id])
            none = toxicity.fit(frame, labels.limit(0))
            assert {r.score for r in toxicity.score(odd, none).collect()} == {0.0}
        else:
            scored = compression.score(frame, compression.fit(compression.training_sample(frame, labels, label, 100))).collect()
        held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
        assert len(held) > 50 and sum((r.score >= low) == bool(truth[r.doc_id]) for r in held) >= 0.95 * len(held)


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    rows = [(i, prose(i, 6000) + " zargle" if i % 3 == 0 else prose(i, 60)) for i in range(150)]  # an invented insult
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, rows), labels)
    assert toxicity.score(docs(spark, [(999, "You zargle")]), model).first().score > 0.9


def test_scores_keep_their_mean_when_the_sample_is_balanced():
    """Nine in ten texts are good; a sample with as many of each gives the same mean score as all of them."""
    draw = np.random.default_rng(2)
    good = np.arange(4000) % 10 > 0
    rows = [(int(g), [float(x), 1.0]) for g, x in zip(good, draw.normal(size=4000) + good)]
    few = [r for r in rows if not r[0]] + [r for r in rows if r[0]][:400]
    for sample, shares in ((rows, None), (few, {0: 400, 1: 3600})):
        weights = compression.curve(sample, shares)
        mean = np.mean([1 / (1 + np.exp(-np.dot(x, weights))) for _, x in rows])
        assert abs(mean - 0.9) < 0.01


def test_an_insult_of_three_examples_is_found(spark):
    """Most toxic texts share two invented insults, three have another one; so do texts without a label, among much prose."""
    rare = [i for i in range(0, 60, 3) if zlib.crc32(str(i).encode()) % 5][:3]
    rows = [(i, prose(i, 80) + (" drubwit" if i in rare else " zargle frumpish" if i % 3 == 0 else "")) for i in range(1800)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    new = [(5000 + i, prose(5000 + i, 80) + (" drubwit" if i % 2 else "")) for i in range(40)]
    model = toxicity.fit(docs(spark, rows), labels)
    assert [c for _, c in sorted((r.doc_id, r.score >= 0.5) for r in toxicity.score(docs(spark, new), model).collect())] == [bool(i % 2) for i in range(40)]


def test_block_index_equals_plain_cosine():
    rng = np.random.default_rng(3)
    share = np.concatenate([np.full(40, 0.3), np.full(400, 0.01)])  # frequent and rare terms
    examples = []
    for i in range(900):
        at = np.flatnonzero(rng.random(440) < share)
        examples.append((at, rng.integers(1, 5, len(at)), i % 2))
    model = toxicity.index(examples, rng.random(440) + 0.5)
    vectors = np.zeros((900, 440))
    vectors[np.repeat(np.arange(900), np.diff(model["begin"])), model["terms"]] = model["values"]
    assert np.allclose(np.linalg.norm(vectors, axis=1)[[len(examples[i][0]) > 0 for i in model["order"]]], 1)
    for query in rng.random((60, 440)) * (rng.random((60, 440)) < share):
        query /= np.linalg.norm(query)
        at = np.flatnonzero(query)
        got = toxicity.nearest(model, at, query[at], 10)
        assert np.allclose([c for _, c in got], np.sort(vectors @ query)[::-1][:10])
        assert np.allclose([vectors[i] @ query for i, _ in got], [c for _, c in got])
