"""Repairing stored exports whose dates were written month first but read day first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.headers import header_ts
from chatlake.plans import storage as ST
from chatlake.plans.queries import messages_table
from chatlake.session import new_run_dir


def month_first_exports(messages: DataFrame) -> DataFrame:
    """(export_id, wrong) of the exports whose `ts_raw` are dates with the month first.

    All headers of an export count together: at least one only makes sense
    month first, such as 3/25/21, and none only day first. `wrong` tells
    whether the `ts` of any of its messages is not the month-first reading.
    """
    # Each header is read both ways once, before anything is counted.
    read = messages.select("export_id", "ts", header_ts("ts_raw").alias("day_first"), header_ts("ts_raw", month_first=True).alias("month_first"))
    found = read.groupBy("export_id").agg(
        F.bool_or(F.expr("month_first IS NOT NULL AND day_first IS NULL")).alias("month_only"),
        F.bool_or(F.expr("day_first IS NOT NULL AND month_first IS NULL")).alias("day_only"),
        F.bool_or(F.expr("NOT ts <=> month_first")).alias("wrong"),
    )
    return found.where("month_only AND NOT day_only").select("export_id", "wrong")


def repair_dates(spark: SparkSession, path: str) -> DataFrame:
    """Correct `ts` of month-first exports in the message table `path`, and return them (export_id).

    The table is partitioned by month of ts. Messages move to the month they
    belong to. Exports already repaired are not written again.
    """
    stage = ST.table_stager(spark, "repair")
    stored = spark.read.parquet(path)
    swapped = stage(month_first_exports(stored))
    wrong = swapped.where("wrong AND export_id IS NOT NULL").select("export_id")
    if wrong.head(1):
        repaired = stored.join(wrong, "export_id", "left_semi").withColumn("ts", header_ts("ts_raw", month_first=True))
        ST.replace_exports(spark, stage(ST.with_month(repaired)), path)
    return swapped.select("export_id")


def repair_month_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Store the messages by month, repair them, and return them with `month_first` per message."""
    path = f"{new_run_dir(spark, 'repair_month_first_dates')}/messages"
    messages = messages_table(spark, folder)
    columns = ["export_id", "seq", "chat_id", "ts_raw", "ts", "sender", "message", "loaded_at"]
    ST.replace_exports(spark, ST.with_month(messages.select(columns).dropDuplicates(["export_id", "seq"])), path)
    swapped = repair_dates(spark, path).withColumn("month_first", F.lit(True))
    return spark.read.parquet(path).join(swapped, "export_id", "left").select(*columns, F.coalesce("month_first", F.lit(False)).alias("month_first"))
