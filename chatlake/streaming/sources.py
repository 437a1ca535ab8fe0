"""Streaming readers over landing folders of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.sources.tables import CHAT_EXPORTS_SCHEMA, CHAT_MESSAGES_SCHEMA


def message_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """Stored message rows as they land, oldest file first."""
    return (
        spark.readStream.schema(CHAT_MESSAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def export_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """Uploaded export rows `(export_id, chat_id, file_name, exported_at, content)` as they land."""
    return (
        spark.readStream.schema(CHAT_EXPORTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_available(writer) -> None:
    """Process everything that has landed, then stop (resumable from the checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
