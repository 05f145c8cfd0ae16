"""Price forecasts as minute bars arrive, with the saved bar models.

A missing value takes the symbol's last known one, so each day's last known values are
stored and the next day starts from them. A batch usually adds bars to the newest day; if
it brings bars of an earlier day, that symbol's days from there on are filled anew. New
forecasts are marked with their batch and the newest one of a bar counts, so the result
doesn't depend on how bars are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ordered import carry_last
from tidemark.plans.bars import DAY, TIME, calendar_columns, complete_bars, distinct_bars, numeric_columns
from tidemark.plans.models import bar_model_rows, score_saved
from tidemark.plans.scores import bar_feature_names, scale_bars
from tidemark.sources.tables import write_table

FORECASTS = "symbol string, date_col timestamp_ntz, price double, batch long"


def update_forecasts(batch: DataFrame, batch_id: int, schema: StructType, models: str, out: str) -> None:
    """Store one batch of raw bars and forecast from every bar that it adds or changes; safe to run again."""
    spark = batch.sparkSession
    write_table(batch, f"{out}/bars/batch={batch_id}", partition_by=[DAY])
    bars = spark.read.schema(schema.add("batch", "long") if "batch" not in schema.names else schema).parquet(f"{out}/bars")
    first = bars.where(F.col("batch") == batch_id).groupBy("symbol").agg(F.min(DAY).alias("first_day")).checkpoint()
    oldest = first.agg(F.min("first_day")).first()[0]
    if oldest is None:
        return
    open_days = bars.where((F.col("batch") <= batch_id) & (F.col(DAY) >= oldest)).join(first, "symbol").where(F.col(DAY) >= F.col("first_day"))
    fresh = distinct_bars(open_days.drop("first_day", "batch"))
    values = numeric_columns(fresh)
    known = fresh.select("symbol", DAY, TIME, *values, F.lit(False).alias("stored"))
    if batch_id:
        closed = spark.read.schema(known.drop("stored").schema.add("batch", "long")).parquet(f"{out}/closing_values").where(F.col("batch") < batch_id)
        before = closed.join(first, "symbol").where(F.col(DAY) < F.col("first_day")).groupBy("symbol").agg(
            F.max_by(F.struct(DAY, TIME, *values), F.struct(DAY, "batch")).alias("last"))
        known = known.unionByName(before.select("symbol", "last.*", F.lit(True).alias("stored")))
    filled = carry_last(known, values, ["symbol"], [TIME], DAY).checkpoint()
    last = filled.where("not stored").groupBy("symbol", DAY).agg(F.max_by(F.struct(TIME, *values), TIME).alias("last"))
    write_table(last.select("symbol", DAY, "last.*"), f"{out}/closing_values/batch={batch_id}")
    rows = calendar_columns(complete_bars(filled.where("not stored")))
    inputs = bar_feature_names(rows)
    scaled = scale_bars(rows, spark.read.parquet(f"{models}/bar_features/scalers"), inputs)
    starts = spark.read.parquet(f"{models}/bars_test_predictions").groupBy("symbol").agg(F.min(TIME).alias("start"))
    tests = scaled.join(starts, "symbol").where(F.col(TIME) >= F.col("start")).withColumn("price_raw", F.lit(None).cast("double"))
    scored = score_saved(bar_model_rows(tests, inputs), ["symbol"], models, "bars")
    write_table(scored.select("symbol", TIME, F.col("pred").alias("price")), f"{out}/forecasts/batch={batch_id}")


def follow_bars(spark: SparkSession, source: str, schema: StructType, models: str, out: str, max_files_per_trigger: int | None = None,
                glob: str = "*.parquet") -> DataFrame:
    """Forecast from every bar file now under ``source`` and return all forecasts so far; call it again to resume.

    ``models`` is the folder of a fitted bar model. Forecasts begin with the first bar after its train bars.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source).writeStream.queryName("live_forecast")
             .foreachBatch(lambda df, batch: update_forecasts(df, batch, schema, models, out))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.schema(FORECASTS).parquet(f"{out}/forecasts")
    return rows.groupBy("symbol", "date_col").agg(F.max_by("price", "batch").alias("price"))
