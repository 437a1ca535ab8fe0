"""De-duplicated chat history across overlapping exports and retried loads.

A chat is often exported again later, and each export repeats an overlapping
run of the same messages. Within one export, messages equal in
(ts_raw, sender, message) are numbered 1, 2, ... in seq order; a chat's
history is the set of distinct (chat_id, ts_raw, sender, message, occurrence),
so a message appears as often as the largest number of times it occurs in any
single export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions import calendar as C
from chatlake.functions import text as X
from chatlake.operators.common import top_k, without_media, without_notifications

MESSAGE_KEY = ["chat_id", "ts_raw", "sender", "message"]
HISTORY_KEY = MESSAGE_KEY + ["occurrence"]

#: A notice that someone was added or removed, and the name after it.
NOTICE = r"(?s)^.*? (added|removed) (.*)\z"


def number_occurrences(
    rows: DataFrame, export: str = "export_id", order: str = "seq", spread: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Add `occurrence`: rank of each message among equal ones of its export.

    `dense_rank` gives retried-load copies (same export and seq) the same
    number, so copies need no separate de-duplication. Rows are partitioned by
    the message key, which spreads even the largest chat evenly, and the same
    partitioning serves the grouping that follows. `spread` may name a part of
    the key that further steps share.
    """
    w = Window.partitionBy(*MESSAGE_KEY, export).orderBy(order)
    return rows.repartition(*spread).withColumn("occurrence", F.dense_rank().over(w).cast("long"))


def chat_history(chat_messages: DataFrame) -> DataFrame:
    """One row per history message of each chat.

    Columns: chat_id, ts_raw, sender, message, occurrence, ts,
    first_loaded_at (earliest load giving the message) and export_count
    (distinct exports containing it).
    """
    rows = chat_messages.select(*MESSAGE_KEY, "export_id", "seq", "ts", "loaded_at")
    return (
        number_occurrences(rows)
        .groupBy(*HISTORY_KEY)
        .agg(
            F.max("ts").alias("ts"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.countDistinct("export_id").alias("export_count"),
        )
    )


def history_messages(chat_messages: DataFrame) -> DataFrame:
    """History message keys with their ts, without the load bookkeeping.

    One row per key even when exports disagree on ts for the same header
    text (a null in one export): the latest non-null value wins.
    """
    rows = chat_messages.select(*MESSAGE_KEY, "export_id", "seq", "ts")
    return number_occurrences(rows).groupBy(*HISTORY_KEY).agg(F.max("ts").alias("ts"))


def chat_history_stats(history: DataFrame, chat_messages: DataFrame) -> DataFrame:
    """Headline numbers of each chat's whole history."""
    per_chat = history.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(X.token_count("message")).cast("long").alias("words"),
        F.count_if(X.is_media("message")).alias("media"),
        F.countDistinct(F.when(~X.is_notification("sender"), F.col("sender"))).alias("senders"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    exports = chat_messages.select("chat_id", "export_id").distinct().groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("exports")
    )
    return per_chat.join(exports, "chat_id", "left").select(
        "chat_id", "messages", "words", "media", "senders", "first_ts", "last_ts",
        F.coalesce(F.col("exports"), F.lit(0)).cast("long").alias("exports"),
    )


def _sender_rollup(history: DataFrame, keys: list) -> DataFrame:
    """messages and distinct non-notification senders per `keys`, in two cheap stages."""
    per_sender = history.groupBy(*keys, "sender").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("messages"),
        F.count_if(~X.is_notification("sender")).alias("senders"),
    )


def chat_history_monthly_timeline(history: DataFrame) -> DataFrame:
    dated = history.where(F.col("ts").isNotNull()).select(
        "chat_id", "sender", F.year("ts").alias("year"), F.month("ts").alias("month_num")
    )
    out = _sender_rollup(dated, ["chat_id", "year", "month_num"])
    return out.select(
        "chat_id", "year", "month_num",
        C.month_name(F.make_date("year", "month_num", F.lit(1))).alias("month"),
        "messages", "senders",
    )


def daily_active_senders(history: DataFrame) -> DataFrame:
    dated = history.where(F.col("ts").isNotNull()).select("chat_id", "sender", F.to_date("ts").alias("only_date"))
    return _sender_rollup(dated, ["chat_id", "only_date"]).select("chat_id", "only_date", "messages", "senders")


def global_monthly_volume(history: DataFrame) -> DataFrame:
    dated = history.where(F.col("ts").isNotNull()).select(
        "chat_id", "sender", F.year("ts").alias("year"), F.month("ts").alias("month_num")
    )
    per_chat = _sender_rollup(dated, ["year", "month_num", "chat_id"])
    return per_chat.groupBy("year", "month_num").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("chats"),
        F.sum("senders").cast("long").alias("senders"),
    )


def chat_leaderboard(history: DataFrame, k: int = 100) -> DataFrame:
    counts = history.groupBy("chat_id").agg(F.count(F.lit(1)).alias("messages"))
    ranked = top_k(counts, [], [F.desc("messages"), F.asc("chat_id")], k)
    return ranked.select(F.col("rank").cast("int"), "chat_id", "messages")


def sender_first_last_seen(history: DataFrame) -> DataFrame:
    return without_notifications(history).groupBy("chat_id", "sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(F.to_date("ts")).alias("active_days"),
    )


def global_top_words(history: DataFrame, chat_stop: DataFrame, k: int = 100) -> DataFrame:
    """Most frequent non-stop words over all chats' history, ties by word."""
    msgs = without_media(without_notifications(history))
    words = msgs.select(F.explode(X.lower_tokens("message")).alias("word"))
    words = words.join(chat_stop.select("word"), "word", "left_anti")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, [], [F.desc("count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def global_emoji_counts(history: DataFrame) -> DataFrame:
    per_chat = (
        history.select("chat_id", F.explode(X.distinct_emoji("message")).alias("emoji"))
        .groupBy("emoji", "chat_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_chat.groupBy("emoji").agg(
        F.sum("n").cast("long").alias("messages"), F.count(F.lit(1)).alias("chats")
    )


def group_members(history: DataFrame) -> DataFrame:
    """Who belongs to each chat, from `history` (chat_id, sender, message, ts).

    Notices name people: all after the first ' added ' or ' removed ', or all before a
    final ' left'. Writing and being added mean to be in the chat, the other two to be
    out of it; the later one counts, and `in_chat` is null if no time is known.
    """
    notice, text = X.is_notification("sender"), F.col("message")
    act = F.regexp_extract(text, NOTICE, 1)
    left = (act == "") & text.endswith(" left")
    named = F.when(act != "", F.regexp_extract(text, NOTICE, 2)).when(left, F.substr(text, F.lit(1), F.length(text) - 5))
    rows = history.select(
        "chat_id", F.when(notice, F.nullif(named, F.lit(""))).otherwise(F.col("sender")).alias("member"), (~notice).alias("wrote"),
        F.when(~notice | (act == "added"), F.col("ts")).alias("in_ts"), F.when(notice & (left | (act == "removed")), F.col("ts")).alias("out_ts"),
    )
    members = rows.where("member IS NOT NULL").groupBy("chat_id", "member").agg(
        F.count_if("wrote").alias("messages"), F.max("in_ts").alias("last_in_ts"), F.max("out_ts").alias("last_out_ts")
    )
    known = F.coalesce("last_in_ts", "last_out_ts").isNotNull()
    return members.withColumn("in_chat", F.when(known, F.col("last_out_ts").isNull() | F.coalesce(F.col("last_in_ts") >= F.col("last_out_ts"), F.lit(False))))


def member_retention(history: DataFrame) -> DataFrame:
    """Per month in which members first wrote, how many still write some months later.

    A member is a sender of one chat. Only a member's distinct months are gathered, which are few.
    """
    month = (F.year("ts") * 12 + F.month("ts") - 1).alias("month")
    written = without_notifications(history.where("ts IS NOT NULL")).groupBy("chat_id", "sender").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = written.select(first.alias("first"), F.explode("months").alias("month")).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
    active = active.agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.select(
        F.floor(F.col("first") / 12).cast("int").alias("year"), (F.col("first") % 12 + 1).alias("month_num"), "months_since",
        size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention"),
    )
