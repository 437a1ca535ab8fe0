"""Streaming ingestion and merging of uploaded export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.functions import calendar as C
from chatlake.operators import parse as PA
from chatlake.plans import storage as ST
from chatlake.plans.merge import create_history_table, merge_uploads, upload_keys
from chatlake.streaming.sources import export_stream, run_available


def ingest(spark: SparkSession, landing: str, table: str, audit: str, checkpoint: str) -> None:
    """Parse files as they land and append their messages exactly once.

    Messages go through Spark's file sink (partitioned by month of ts), whose
    commit log makes each batch appear exactly once even across restarts; the
    per-file parse audit is written per batch id, so a replayed batch
    overwrites its own audit rows.
    """
    exports = export_stream(spark, landing)
    rows = ST.with_month(PA.parse_exports(exports).select(*PA.MESSAGE_COLUMNS, *C.calendar_columns("ts")))
    run_available(
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/messages")
        .option("path", table)
        .partitionBy(ST.MONTH)
    )

    def write_audit(batch: DataFrame, batch_id: int) -> None:
        PA.parse_audit(batch).write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}")

    run_available(
        export_stream(spark, landing).writeStream.option("checkpointLocation", f"{checkpoint}/audit").foreachBatch(
            write_audit
        )
    )


def merge_history(spark: SparkSession, landing: str, history: str, checkpoint: str, stored: DataFrame | None = None) -> None:
    """Merge each batch of landed files into the history table at `history`.

    `stored` (the stored message rows) seeds the table unless an
    earlier run did so completely. Each batch adds only keys the table lacks, so a replayed batch and a
    re-uploaded file add nothing.
    """
    if stored is not None and not ST.path_exists(spark, f"{history}/_SUCCESS"):
        create_history_table(stored, history)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_uploads(spark, upload_keys(batch), history)

    run_available(export_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history).select(
        "chat_id", "ts_raw", "sender", "message", "occurrence", "ts", "in_history"
    )
