"""Per-export results kept current while stored messages stream in.

Each batch stores what its messages add (a few numbers or the emoji, not the
text) and then recomputes the exports it touched from all their stored
messages. They are stored in `PARTS` parts by export, so a batch reads only the
parts that hold its exports, however many batches came before. Copies of a message (same export_id and seq) therefore count once
however far apart they arrive, and exports may land in any order. Both tables
are written per batch id and nothing is changed in place, so a batch replayed
after a crash replaces just its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import text as X
from chatlake.operators import stats as S
from chatlake.operators.entities import emoji_counts as count_emoji
from chatlake.streaming.sources import message_stream, run_available


#: Parts of the stored messages; an export lies in one of them.
PARTS = 256


def _run(messages: DataFrame, path: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Keep `summarise` of the distinct `messages` (export_id, seq, ...) current under `path`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, added = batch.sparkSession, f"{path}/messages/batch_id={batch_id}"
        parted = batch.withColumn("part", F.pmod(F.xxhash64("export_id"), F.lit(PARTS)).cast("int"))
        parted.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(added)
        parts = [row["part"] for row in spark.read.schema("part int").parquet(added).distinct().collect()]
        stored = spark.read.parquet(f"{path}/messages").where((F.col("batch_id") <= batch_id) & F.col("part").isin(parts))
        touched = stored.where(F.col("batch_id") == batch_id).select(F.col("export_id").alias("touched")).distinct()
        rows = stored.join(touched, F.col("export_id").eqNullSafe(F.col("touched")), "left_semi")
        rows = rows.drop("batch_id", "part").dropDuplicates(["export_id", "seq"])
        summarise(rows).write.mode("overwrite").parquet(f"{path}/results/batch_id={batch_id}")

    run_available(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The current result of a streaming aggregate: each export as its latest batch left it."""
    results = spark.read.parquet(f"{path}/results")
    latest = results.groupBy(F.col("export_id").alias("export")).agg(F.max("batch_id").alias("latest"))
    current = F.col("export_id").eqNullSafe(F.col("export")) & (F.col("batch_id") == F.col("latest"))
    return results.join(latest, current, "left_semi").drop("batch_id")


def chat_stats(spark: SparkSession, landing: str, path: str, checkpoint: str) -> None:
    messages = message_stream(spark, landing).select(
        "export_id",
        "seq",
        X.token_count("message").alias("words"),
        X.is_media("message").alias("is_media"),
        X.link_count("message").alias("links"),
    )
    _run(messages, path, checkpoint, lambda rows: S.chat_stats(rows, ["export_id"]))


def monthly_timeline(spark: SparkSession, landing: str, path: str, checkpoint: str) -> None:
    def summarise(rows: DataFrame) -> DataFrame:
        months = rows.where(F.col("ts").isNotNull()).groupBy("export_id", F.trunc("ts", "month").alias("first_day"))
        return months.agg(F.count(F.lit(1)).alias("messages")).select(
            "export_id",
            F.year("first_day").alias("year"),
            F.month("first_day").alias("month_num"),
            F.date_format("first_day", "MMMM").alias("month"),
            "messages",
            F.date_format("first_day", "MMMM-yyyy").alias("label"),
        )

    _run(message_stream(spark, landing).select("export_id", "seq", "ts"), path, checkpoint, summarise)


def emoji_counts(spark: SparkSession, landing: str, path: str, checkpoint: str) -> None:
    messages = message_stream(spark, landing).select("export_id", "seq", X.distinct_emoji("message").alias("found"))
    _run(messages, path, checkpoint, lambda rows: count_emoji(rows.select("export_id", F.explode("found").alias("emoji")), ["export_id"]))


def top_senders(spark: SparkSession, landing: str, path: str, checkpoint: str) -> None:
    """Keeps per-sender message counts current; `top_senders_result` ranks them."""
    _run(message_stream(spark, landing).select("export_id", "seq", "sender"), path, checkpoint, S.sender_counts)


def top_senders_result(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """The k busiest senders of each export from the maintained counts."""
    return S.top_senders(read_result(spark, path), k=k)


__all__ = ["chat_stats", "monthly_timeline", "emoji_counts", "top_senders", "read_result", "top_senders_result"]
