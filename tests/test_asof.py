"""As-of joins against a brute-force scan over small, deliberately awkward rows."""

import datetime as dt
import random

import pytest

from tidemark.operators.asof import asof_join


def _ts(day, minute):
    return dt.datetime(2018, 12, 10 + day, 9, 30) + dt.timedelta(minutes=minute)


def _brute(left, right, direction):
    out = []
    for key, lt, lid in left:
        if lt is None:
            out.append((key, lid, None))
            continue
        cands = [(rt, tb, rid) for k, rt, tb, rid in right if k == key and rt is not None
                 and (rt <= lt if direction == "backward" else rt >= lt)]
        if not cands:
            out.append((key, lid, None))
        elif direction == "backward":
            out.append((key, lid, max(cands, key=lambda c: (c[0], c[1]))[2]))
        else:
            out.append((key, lid, min(cands, key=lambda c: (c[0], c[1]))[2]))
    return sorted(out, key=repr)


def _case(seed):
    rnd = random.Random(seed)
    keys = ["A", "B", "C"]
    left = [(rnd.choice(keys), _ts(rnd.randint(0, 6), rnd.randint(0, 5)), i) for i in range(60)]
    left.append(("A", None, 1000))
    right = [(rnd.choice(keys[:2]), _ts(rnd.choice([0, 2, 5]), rnd.randint(0, 5)), rnd.randint(0, 3), 100 + j)
             for j in range(25)]
    right.append(("A", None, 0, 999))
    # Exact ties in time and tiebreak would make the brute force ambiguous; keep tiebreaks unique per time.
    seen, uniq = set(), []
    for r in right:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            uniq.append(r)
    return left, uniq


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_matches_brute_force(spark, direction, seed):
    left, right = _case(seed)
    ldf = spark.createDataFrame(left, "k string, t timestamp_ntz, lid int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, tb int, rid int")
    got = asof_join(ldf, rdf, "t", "rt", direction=direction, keys=["k"], right_tiebreak=["tb"],
                    payload=["rid"]).select("k", "lid", "rid").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute(left, right, direction)


def test_asof_keeps_unmatched_and_null_payload(spark):
    left = spark.createDataFrame([("A", _ts(0, 0), 1), ("Z", _ts(0, 0), 2)], "k string, t timestamp_ntz, lid int")
    right = spark.createDataFrame([("A", _ts(0, 0), None)], "k string, rt timestamp_ntz, v string")
    got = {r.lid: r.v for r in asof_join(left, right, "t", "rt", keys=["k"], payload=["v"]).collect()}
    assert got == {1: None, 2: None}
