"""A stopped and resumed ingest stream stores each message once, the same as one uninterrupted run."""

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.streaming import ingest as IN


def _write(df, folder, name):
    """Land ``df`` as one Parquet file named ``name`` directly in ``folder``, as a delivery would arrive."""
    staging = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.replace(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def test_restart_neither_loses_nor_repeats(spark, odd_dir):
    envelopes = spark.read.parquet(os.path.join(odd_dir, "stream_envelopes.parquet"))
    half = F.pmod(F.xxhash64("message_id"), F.lit(2)) == 0
    first, second = envelopes.where(half), envelopes.where(~half)
    run = tempfile.mkdtemp(prefix="restart-")

    resumed_src, resumed_out = os.path.join(run, "src"), os.path.join(run, "resumed")
    os.makedirs(resumed_src)
    _write(first, resumed_src, "part-a")
    IN.run_ingest(spark, resumed_src, resumed_out, glob="part-*")
    # The second file also redelivers every message of the first.
    _write(second.unionByName(first), resumed_src, "part-b")
    IN.run_ingest(spark, resumed_src, resumed_out, glob="part-*")

    once_src, once_out = os.path.join(run, "once-src"), os.path.join(run, "once")
    os.makedirs(once_src)
    _write(envelopes, once_src, "part-all")
    IN.run_ingest(spark, once_src, once_out, glob="part-*")

    resumed = IN.stored_posts(spark, resumed_out)
    once = IN.stored_posts(spark, once_out)
    assert resumed.count() == resumed.select("message_id").distinct().count()
    key = ["message_id", "id", "created_at", "text"]
    assert sorted(map(tuple, resumed.select(*key).collect()), key=repr) == \
        sorted(map(tuple, once.select(*key).collect()), key=repr)
    assert once.count() > 0
