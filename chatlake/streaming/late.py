"""Daily active senders from a message stream that drops late rows.

Rows arrive in load order; rows with equal `loaded_at` form one load. Before
each load the watermark is the largest non-null ts of all earlier loads minus
`late_days`; a row is dropped when its ts is null or before the watermark in
force for its load. The largest ts is stored per load, so the result is the
same however a load is split over files, batches and restarts. Both tables
are written per batch id: a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions import text as X
from chatlake.streaming.sources import message_stream, run_available


def _watermarks(loads: DataFrame, late_days: int) -> DataFrame:
    """`(loaded_at, watermark)` from the largest ts of each load or part of one.

    The running maximum is taken over whole days first (one row per day of
    loading, so the calendar bounds that window), then over the loads of a day.
    """
    day = F.floor(F.unix_seconds("loaded_at") / 86400)
    loads = loads.groupBy("loaded_at").agg(F.max("max_ts").alias("max_ts")).withColumn("day", day)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = loads.groupBy("day").agg(F.max("max_ts").alias("day_max"))
    days = days.select("day", F.max("day_max").over(before).alias("earlier_days"))
    same_day = Window.partitionBy("day").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("earlier_days", F.max("max_ts").over(same_day))
    return loads.join(days, "day").select("loaded_at", (seen - F.make_interval(days=F.lit(late_days))).alias("watermark"))


def daily_active_senders(spark: SparkSession, landing: str, state: str, checkpoint: str, late_days: int = 30) -> None:
    """Run the stream over everything that has landed, keeping state under `state`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        largest = batch.groupBy("loaded_at").agg(F.max("ts").alias("max_ts"))
        largest.write.mode("overwrite").parquet(f"{state}/loads/batch_id={batch_id}")
        loads = batch.sparkSession.read.parquet(f"{state}/loads").where(F.col("batch_id") <= batch_id)
        in_time = F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark"))
        kept = batch.where(F.col("ts").isNotNull()).join(_watermarks(loads, late_days), "loaded_at").where(in_time)
        kept = kept.select("chat_id", F.to_date("ts").alias("only_date"), "export_id", "seq", "sender")
        kept.write.mode("overwrite").parquet(f"{state}/kept/batch_id={batch_id}")

    stream = message_stream(spark, landing).select("chat_id", "export_id", "seq", "ts", "sender", "loaded_at")
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))


def daily_active_senders_result(spark: SparkSession, state: str) -> DataFrame:
    """Per chat and day of the kept rows: distinct messages and distinct senders."""
    kept = spark.read.parquet(f"{state}/kept").drop("batch_id").distinct()
    per_sender = kept.groupBy("chat_id", "only_date", "sender").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.groupBy("chat_id", "only_date").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count_if(~X.is_notification("sender")).alias("senders"),
    )
