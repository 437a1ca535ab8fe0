"""Whole-chat and per-sender reports: every analysis of every export at once.

The de-duplicated messages are stored once as a parquet table in shared
storage, and all result tables are computed from that copy, so the stored table is read and
de-duplicated once instead of once per analysis. One count per export, sender and
minute feeds all tables over time and the sender rankings. Each result is written as
its own parquet table; the returned rows list each table and its row count as
read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions import text as X
from chatlake.operators import activity as A
from chatlake.operators import cloud as CL
from chatlake.operators import entities as E
from chatlake.operators import stats as S
from chatlake.operators import words as W
from chatlake.operators.common import stored_messages, without_media, without_notifications
from chatlake.plans import storage as ST
from chatlake.plans.queries import EXPORT, EXPORT_SENDER, messages_table, stop_table
from chatlake.session import new_run_dir

# Result tables written concurrently by one report.
REPORT_PARALLEL_JOBS = 4

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def _metrics(base: DataFrame, *keep) -> DataFrame:
    return base.select(
        "export_id", "seq", *keep,
        X.token_count("message").alias("words"),
        X.is_media("message").alias("is_media"),
        X.link_count("message").alias("links"),
    )


def whole_chat_tables(base: DataFrame, chat_stop: DataFrame, cloud_stop: DataFrame, stage) -> dict[str, DataFrame]:
    """The whole-chat report of every export, from de-duplicated messages."""
    minutes = stage(A.minute_counts(base, EXPORT_SENDER))
    days = stage(A.day_counts(minutes, EXPORT))
    counts = stage(S.sender_counts(minutes, n="n"))
    words = W.message_words(without_media(without_notifications(base)), chat_stop, ["export_id", "seq"])
    # Few messages have emoji, and both emoji tables need only these.
    with_emoji = stage(base.where(X.has_emoji("message")).select("export_id", "seq", "message"))
    emoji = E.emoji_counts(E.extract_emoji(with_emoji), EXPORT)
    return {
        "chat_stats": S.chat_stats(_metrics(base), EXPORT),
        "monthly_timeline": A.monthly_timeline(days, EXPORT, "n"),
        "daily_timeline": A.daily_timeline(days, EXPORT, "n"),
        "weekday_activity": A.weekday_activity(days, EXPORT, "n"),
        "month_activity": A.month_activity(days, EXPORT, "n"),
        "activity_heatmap": A.activity_heatmap(minutes, EXPORT, "n"),
        "top_senders": S.top_senders(counts),
        "sender_share": S.sender_share(counts),
        "top_words": W.top_words(words, EXPORT),
        "emoji_counts": E.emoji_counts(E.extract_emoji(with_emoji, qualified=False), EXPORT),
        "top_emoji_share": E.top_emoji_share(emoji, EXPORT),
        "cloud_weights": CL.drawn_terms(without_media(without_notifications(base)), chat_stop, cloud_stop, EXPORT, stage),
    }


def sender_tables(base: DataFrame, chat_stop: DataFrame, cloud_stop: DataFrame, stage) -> dict[str, DataFrame]:
    """The per-sender report of every sender of every export (no sender rankings)."""
    people = without_notifications(base)
    minutes = stage(A.minute_counts(people, EXPORT_SENDER))
    keep = ["export_id", "sender", "seq"]
    words = W.message_words(without_media(people), chat_stop, keep)
    emoji = E.emoji_counts(E.extract_emoji(people, keep), EXPORT_SENDER)
    return {
        "chat_stats_by_sender": S.chat_stats(_metrics(people, "sender"), EXPORT_SENDER),
        "monthly_timeline_by_sender": A.monthly_timeline(minutes, EXPORT_SENDER, "n"),
        "daily_timeline_by_sender": A.daily_timeline(minutes, EXPORT_SENDER, "n"),
        "weekday_activity_by_sender": A.weekday_activity(minutes, EXPORT_SENDER, "n"),
        "month_activity_by_sender": A.month_activity(minutes, EXPORT_SENDER, "n"),
        "activity_heatmap_by_sender": A.activity_heatmap(minutes, EXPORT_SENDER, "n"),
        "top_words_by_sender": W.top_words(words, EXPORT_SENDER),
        "emoji_counts_by_sender": emoji,
        "top_emoji_share_by_sender": E.top_emoji_share(emoji, EXPORT_SENDER),
        "cloud_weights_by_sender": CL.drawn_terms(without_media(people), chat_stop, cloud_stop, EXPORT_SENDER, stage),
    }


def _run(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    out = new_run_dir(spark, name)
    stage = ST.table_stager(spark, f"{name}-work")
    # Stored export by export, so that each task counts most of an export before anything is shuffled.
    block = F.floor(F.col("seq") / CL.BLOCK_MESSAGES).alias("block")
    messages = messages_table(spark, folder).select("export_id", "seq", "sender", "ts", "message", block)
    base = stage(stored_messages(messages.repartition("export_id", "block"), "sender", "ts", "message", "block").drop("block"))
    stop = stop_table(spark, folder)
    tables = build(base, W.stop_list(stop, "chat"), W.stop_list(stop, "cloud"), stage)
    # The tables are independent jobs over the same checkpointed base; a few
    # are submitted at once so small jobs keep all executors busy.
    with ThreadPoolExecutor(max_workers=REPORT_PARALLEL_JOBS) as pool:
        rows = list(pool.map(lambda item: (item[0], ST.write_table(item[1], f"{out}/{item[0]}")), tables.items()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "chat_report", whole_chat_tables)


def sender_report(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "sender_report", sender_tables)
