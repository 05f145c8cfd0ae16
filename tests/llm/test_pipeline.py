"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_pipeline_runs_over_real_and_odd_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        kept = corpus_pipeline.keep_good(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    out = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "sequence_id", "offset"} <= set(out.columns) and out.count() > 0
