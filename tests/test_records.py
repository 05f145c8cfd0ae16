"""Message cleanup on small messages made up for these tests."""

import base64
import json
import random

from pyspark.sql import functions as F

from tidemark.functions import records
from tidemark.streaming import envelopes

MESSAGES = [
    {"id": 1, "a": {"b": 0}, "empty": {}, "no": False, "list": [0, False, {"b": 0}, 2, [], "x"], "media_url": "m", "zero": 0.0,
     "created_at": "Wed Dec 12 14:30:59 +0000 2018", "coordinates": {"coordinates": [[0, 1.5], [[-2]]], "type": "Point"}},
    {"id": 2, "a": None, "retweeted_status": {"place": {"coordinates": [[3]]}, "scopes": 1, "it's": "kept"}, "created_at": ""},
    {"id": 3, "text": "{\"no\": [] }, 0"},
]


def frame(spark, texts):
    rows = [(str(i), base64.urlsafe_b64encode(t.encode()).decode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "message_id string, data string").withColumn("publish_time", F.lit("2018-12-12").cast("timestamp"))


def test_cleaned_messages(spark):
    out = {r.id: json.loads(r.record) for r in envelopes.clean_records(frame(spark, map(json.dumps, MESSAGES))).collect()}
    assert out == {
        1: {"id": 1, "a": {}, "no": False, "list": [2, "x"], "created_at": "2018-12-12 14:30:59+00:00",
            "coordinates": {"coordinates": [0, 1.5, -2], "type": "Point"}},
        2: {"id": 2, "retweeted_status": {"place": {"coordinates": [3]}, "it's": "kept"}},
        3: {"id": 3, "text": "{\"no\": [] }, 0"}}


def plain(value, in_list=False, rules=True):
    """The cleanup as one recursive function over parsed JSON; returns None where a list item goes."""
    if isinstance(value, dict):
        out = {}
        for key, x in value.items():
            if rules and key == "coordinates" and isinstance(x, list):
                out[key] = numbers(x)
            elif rules and records.is_denied(key) or x is not False and x in (None, 0, "", [], {}):
                continue
            else:
                out[key] = plain(x, rules=rules)
        return out
    if isinstance(value, list):
        return [x for x in (plain(x, rules=rules) for x in value) if x not in (None, 0, "", [], {})]
    return value


def numbers(value):
    return [n for x in value for n in (numbers(x) if isinstance(x, list) else [x])]


def some_json(draw, depth):
    kind = draw.choice("nfzisoolla" if depth else "nfzis")
    if kind == "o":
        return {k: some_json(draw, depth - 1) for k in draw.sample(["x", "y", "coordinates", "media", "k"], draw.randint(0, 3))}
    if kind in "la":
        return [some_json(draw, depth - 1) for _ in range(draw.randint(0, 3))]
    return {"n": None, "f": False, "z": 0, "i": draw.randint(1, 9), "s": draw.choice(["", "text", "{"])}[kind]


def in_coordinates(value):
    """Whether a coordinates list holds anything but numbers, for which flattening isn't defined."""
    if isinstance(value, dict):
        return any(k == "coordinates" and isinstance(x, list) and not all(type(n) is int for n in numbers(x)) or in_coordinates(x) for k, x in value.items())
    return isinstance(value, list) and any(map(in_coordinates, value))


def test_keys_that_hold_several_kinds(spark):
    """One key holds lists, objects and plain values in turn; random messages agree with the recursive version."""
    given = [{"x": [0, 1, None]}, {"x": {"b": 0, "c": 1}}, {"x": "s"}, {"x": [0, {"media": 1, "k": 2}, [0, 3]]}]
    draw = random.Random(5)
    given += [m for m in ({k: some_json(draw, 3) for k in "xy"} for _ in range(150)) if not in_coordinates(m)]
    given = [{"id": i + 1, **m} for i, m in enumerate(given)]
    rows = frame(spark, map(json.dumps, given))
    for step, rules in ((envelopes.clean_records, True), (envelopes.prune_empty_values, False)):
        out = {r.id: json.loads(r.record) for r in step(rows).collect()}
        assert out == {m["id"]: plain(m, rules=rules) for m in given}


def test_paths_and_coordinates(spark):
    given = frame(spark, map(json.dumps, MESSAGES))
    paths = {r.id: r.paths for r in envelopes.drop_denied_fields(given).collect()}
    assert paths[2] == ["a", "created_at", "id", "retweeted_status", "retweeted_status.it's", "retweeted_status.place", "retweeted_status.place.coordinates"]
    found = {r.id: (r.point, r.box) for r in envelopes.flatten_coordinates(given).collect()}
    assert found == {1: ([0.0, 1.5, -2.0], None), 2: (None, None)}


def test_only_one_complete_object_is_a_message(spark):
    texts = ['{"id":1} x', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '\n\t {"id":3} \r\n', "[1]", '{"id":4', "7"]
    reasons = {int(r.message_id): r.reason for r in envelopes.rejects(frame(spark, texts)).collect()}
    assert reasons == {i: "bad_json" for i in (0, 1, 2, 4, 5, 6)}
    assert records.is_denied("extended_tweet") and not records.is_denied("text")
