"""The live table per bar equals one full run, whatever the batches; messages are made up for the test."""

import base64
import datetime as dt
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidemark.plans.posts import posts_by_bar
from tidemark.session import scratch_path
from tidemark.streaming import live_bars as LB

BARS = [dt.datetime(2018, 12, day, hour, minute) for day in (11, 12) for hour in (10, 11) for minute in range(0, 60, 7)]


def message(i, draw):
    created = dt.datetime(2018, 12, 10, 20) + dt.timedelta(seconds=draw.randrange(50 * 3600))
    body = {"id": i // 2, "lang": draw.choice(["en", "en", "en", "de"]), "text": draw.choice([f"post {i}", " two  spaces ", None]),
            "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y") if i % 29 else "soon"}
    text = json.dumps(body) if i % 31 else "{cut"
    return str(i), dt.datetime(2018, 12, 12), base64.urlsafe_b64encode(text.encode()).decode(), body, created


def rows(frame):
    return sorted((r.date_col, r.text, r.tweet_count, r.stock_price_col) for r in frame.collect())


def land(frame, folder, name):
    """Put ``frame`` into ``folder`` as one file, as a delivery would arrive."""
    staging = tempfile.mkdtemp(prefix="stage-")
    frame.coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.replace(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_any_batches_and_a_restart_give_the_table_of_one_run(spark):
    draw = random.Random(6)
    messages = [message(i, draw) for i in range(1, 241)]
    spine = spark.createDataFrame([("KQZN", t, float(i)) for i, t in enumerate(BARS)], "symbol string, date_col timestamp, stock_price_col double").withColumn(
        "date_col", F.col("date_col").cast("timestamp_ntz"))
    good = [m for m in messages if int(m[0]) % 31 and int(m[0]) % 29 and m[3]["lang"] == "en"]
    # In the batch version posts are told apart and ordered by their number, so it gets the order as a number.
    order = {m[0]: k for k, m in enumerate(sorted(good, key=lambda m: (m[4], m[3]["id"], m[0])))}
    exports = spark.createDataFrame([(m[4].strftime("%Y-%m-%d %H:%M:%S+00:00"), str(order[m[0]]), m[3]["text"]) for m in good], "created_at string, id_str string, text string")
    want = rows(posts_by_bar(exports, spine))
    source, out = tempfile.mkdtemp(prefix="live-"), scratch_path(spark, "live")
    LB.prepare_live_bars(spine.select("date_col", "stock_price_col"), out)
    draw.shuffle(messages)
    for k in range(4):
        part = messages[60 * k:60 * k + 60] + messages[:10]  # each delivery repeats some messages of the first
        land(spark.createDataFrame([m[:3] for m in part], "message_id string, publish_time timestamp, data string"), source, f"part-{k}")
        if k != 1:  # the second and third file are taken in by one call, in batches of their own
            got = LB.follow_posts(spark, source, out, max_files_per_trigger=1)
    assert rows(got) == want
    writes = spark.read.schema(LB.BARS).parquet(f"{out}/bars").groupBy("batch").count().collect()
    assert len(writes) == 4 and spark.read.parquet(f"{out}/rejects").count() == 7
