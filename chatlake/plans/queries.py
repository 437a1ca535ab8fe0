"""Named analyses over a folder of stored tables.

Every function takes `(spark, folder)` where `folder` holds
`chat_messages.parquet`, `chat_exports.parquet`, `export_lines.parquet` and
`stop_words.parquet`, and returns a lazy DataFrame. "Messages of an export"
are its distinct `(export_id, seq)` rows: retried loads repeat whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import calendar as C
from chatlake.functions import text as X
from chatlake.operators import approx as AP
from chatlake.operators import conversations as CV
from chatlake.operators import history as H
from chatlake.operators import parse as PA
from chatlake.operators import words as W
from chatlake.operators.common import stored_messages, without_media, without_notifications
from chatlake.plans.storage import table_stager
from chatlake.sources import (
    read_chat_exports,
    read_chat_messages,
    read_export_lines,
    read_stop_words_table,
    table_path,
)

EXPORT = ["export_id"]
EXPORT_SENDER = ["export_id", "sender"]


def messages_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_chat_messages(spark, table_path(folder, "chat_messages"))


def exports_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_chat_exports(spark, table_path(folder, "chat_exports"))


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_lines(spark, table_path(folder, "export_lines"))


def stop_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_stop_words_table(spark, table_path(folder, "stop_words"))


def _sender_messages(spark, folder, *cols) -> DataFrame:
    return without_notifications(stored_messages(messages_table(spark, folder), "sender", *cols))


# ---- message table -------------------------------------------------------


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    msgs = stored_messages(messages_table(spark, folder), "ts")
    return msgs.select("export_id", "seq", *C.calendar_columns("ts"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    msgs = stored_messages(messages_table(spark, folder), "message")
    return W.tokenize(msgs).withColumn("pos", F.col("pos").cast("int"))


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.read_stop_words(stop_table(spark, folder))


# ---- headline numbers ----------------------------------------------------


# ---- time ----------------------------------------------------------------


def _timed(spark, folder) -> DataFrame:
    return stored_messages(messages_table(spark, folder), "ts")


# ---- words ---------------------------------------------------------------


def _word_messages(spark, folder, *cols) -> DataFrame:
    """Messages that feed word analyses: no notifications, no media marker."""
    msgs = stored_messages(messages_table(spark, folder), "sender", "message", *cols)
    return without_media(without_notifications(msgs))


def _chat_stop(spark, folder) -> DataFrame:
    return W.stop_list(stop_table(spark, folder), "chat")


def strip_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.strip_stop_words(_word_messages(spark, folder), _chat_stop(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    words = W.message_words(_word_messages(spark, folder), _chat_stop(spark, folder), ["export_id", "seq"])
    return W.top_words(words, EXPORT)


def top_words_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    words = W.message_words(_word_messages(spark, folder), _chat_stop(spark, folder), ["export_id", "sender", "seq"])
    return W.top_words(words, EXPORT_SENDER)


def top_words_compat(spark: SparkSession, folder: str) -> DataFrame:
    stop = W.stop_substrings(stop_table(spark, folder), "chat")
    words = W.message_words(_word_messages(spark, folder), stop, ["export_id", "seq"])
    return W.top_words(words, EXPORT)


def monthly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    msgs = _word_messages(spark, folder, "ts").where(F.col("ts").isNotNull())
    msgs = msgs.withColumn("year", F.year("ts")).withColumn("month_num", F.month("ts"))
    words = W.message_words(msgs, _chat_stop(spark, folder), ["export_id", "year", "month_num", "seq"])
    by = ["export_id", "year", "month_num"]
    return W.top_words(words, by, k=10).select(*by, "rank", "word", "count")


# ---- links and emoji -----------------------------------------------------


# ---- word cloud ----------------------------------------------------------


def _cloud_stop(spark, folder) -> DataFrame:
    return W.stop_list(stop_table(spark, folder), "cloud")


def _cloud(spark, folder, by, build):
    """`build`, a word-cloud operator, over the messages of all exports."""
    msgs = without_media(without_notifications(messages_table(spark, folder)))
    return build(msgs, _chat_stop(spark, folder), _cloud_stop(spark, folder), by, table_stager(spark, "cloud"))


def conversation_starters(spark: SparkSession, folder: str) -> DataFrame:
    return CV.conversation_starters(without_notifications(stored_messages(messages_table(spark, folder), "sender", "ts")))


def reply_influence(spark: SparkSession, folder: str) -> DataFrame:
    return CV.reply_influence(without_notifications(stored_messages(messages_table(spark, folder), "sender", "ts")))


# ---- de-duplicated history -----------------------------------------------


def _history(spark, folder) -> DataFrame:
    return H.history_messages(messages_table(spark, folder))


def chat_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    cm = messages_table(spark, folder)
    return H.chat_history_stats(H.history_messages(cm), cm)


def chat_history_monthly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return H.chat_history_monthly_timeline(_history(spark, folder))


def chat_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return H.chat_leaderboard(_history(spark, folder))


def global_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return H.global_top_words(_history(spark, folder), _chat_stop(spark, folder))


def global_emoji_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.global_emoji_counts(_history(spark, folder))


def global_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return H.global_monthly_volume(_history(spark, folder))


def daily_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_active_senders(_history(spark, folder))


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    return H.group_members(_history(spark, folder))


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    return H.member_retention(_history(spark, folder))


def sender_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return H.sender_first_last_seen(_history(spark, folder))


# ---- uploaded exports ----------------------------------------------------


def parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return PA.parse_audit(exports_table(spark, folder))


def parse_chat_compat(spark: SparkSession, folder: str) -> DataFrame:
    return PA.parse_exports_compat(exports_table(spark, folder))


def upload_delta(spark: SparkSession, folder: str) -> DataFrame:
    from chatlake.plans.merge import upload_delta as delta

    return delta(messages_table(spark, folder), exports_table(spark, folder))


# ---- approximate ---------------------------------------------------------


def approx_distinct_senders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_senders_by_month(messages_table(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_vocabulary_size(messages_table(spark, folder))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_message_length_quantiles(messages_table(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    words = W.message_words(_word_messages(spark, folder), _chat_stop(spark, folder), ["export_id", "seq"])
    return AP.approx_top_words(words)
