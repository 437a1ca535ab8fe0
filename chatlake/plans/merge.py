"""Merging uploaded exports into the stored chat history.

An upload usually repeats the latest stretch of a chat that the history
already holds. Messages are compared by the history key (chat_id, ts_raw,
sender, message, occurrence), where occurrence numbers equal messages within
one export; only keys the history lacks are added, so re-uploads and reruns
add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import text as X
from chatlake.functions.headers import header_ts
from chatlake.operators import history as H
from chatlake.operators import parse as PA
from chatlake.plans import storage as ST
from chatlake.plans.queries import exports_table, messages_table
from chatlake.session import new_run_dir

MERGED_COLUMNS = ["chat_id", "ts_raw", "sender", "message", "occurrence", "ts", "in_history"]


def upload_keys(exports: DataFrame) -> DataFrame:
    """History keys of every upload, with export_id and ts."""
    parsed = PA.parse_exports(exports).select(*H.MESSAGE_KEY, "export_id", "seq", "ts")
    return H.number_occurrences(parsed)


def upload_delta(
    chat_messages: DataFrame, exports: DataFrame, uploads: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Per upload: parsed messages, those the stored history has, and the new ones.

    `uploads` may pass already computed `upload_keys(exports)` and `history`
    an already stored history of `chat_messages` (with the history key).
    """
    if history is None:
        history = H.history_messages(chat_messages)
    stored = history.select(*H.HISTORY_KEY).withColumn("known", F.lit(True))
    up = (uploads if uploads is not None else upload_keys(exports)).join(stored, H.HISTORY_KEY, "left")
    per = up.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("parsed"), F.count_if(F.col("known").isNotNull()).alias("known")
    )
    out = exports.select("export_id", "chat_id").join(per, "export_id", "left")
    parsed = F.coalesce(F.col("parsed"), F.lit(0)).cast("long")
    known = F.coalesce(F.col("known"), F.lit(0)).cast("long")
    return out.select("export_id", "chat_id", parsed.alias("parsed"), known.alias("known"), (parsed - known).alias("new_messages"))


def create_history_table(chat_messages: DataFrame, path: str) -> None:
    """Store the history of `chat_messages` at `path`, partitioned by month.

    ts is read again from ts_raw, so equal keys always carry equal ts and
    land in the same month partition whichever source they came from.
    """
    history = H.history_messages(chat_messages).select(
        *H.HISTORY_KEY, header_ts(F.col("ts_raw")).alias("ts"), F.lit(True).alias("in_history")
    )
    ST.by_month(ST.with_month(history)).write.mode("overwrite").partitionBy(ST.MONTH).parquet(path)


def new_messages(spark: SparkSession, uploads: DataFrame, path: str) -> DataFrame:
    """The history keys of `uploads` (parsed exports) that the history at `path` lacks, stored.

    Only the month partitions the uploads touch are read: ts is the day-first
    reading of ts_raw on both sides, so a key always lives in one month. Of
    these, only messages of the uploaded chats are compared.
    """
    stage = ST.table_stager(spark, "merge")
    keys = stage(ST.with_month(uploads.select(*H.HISTORY_KEY, "ts").distinct()))
    chats = F.broadcast(keys.select("chat_id").distinct())
    stored = ST.read_months(spark, path, ST.months_of(keys)).select(ST.MONTH, *H.HISTORY_KEY).join(chats, "chat_id", "left_semi")
    new = keys.join(stored, [ST.MONTH, *H.HISTORY_KEY], "left_anti").withColumn("in_history", F.lit(False))
    return stage(new.select(*H.HISTORY_KEY, "ts", "in_history", ST.MONTH))


def merge_uploads(spark: SparkSession, uploads: DataFrame, path: str) -> int:
    """Append the messages of `uploads` (parsed exports) that `path` lacks; returns their number."""
    new = new_messages(spark, uploads, path)
    added = new.count()
    if added:
        ST.by_month(new).write.mode("append").partitionBy(ST.MONTH).parquet(path)
    return added


def merge_exports_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored history, record each upload's delta, merge every upload in.

    Rerunning `merge_uploads` with the same uploads adds nothing (the keys are
    then all present); the tests check that property.
    """
    out = new_run_dir(spark, "merge_exports_into_history")
    cm, exports = messages_table(spark, folder), exports_table(spark, folder)
    create_history_table(cm, f"{out}/history")
    uploads = upload_keys(exports).persist()
    stored = spark.read.parquet(f"{out}/history")
    ST.write_table(upload_delta(cm, exports, uploads, stored), f"{out}/upload_delta")
    merge_uploads(spark, uploads, f"{out}/history")
    uploads.unpersist()
    return spark.read.parquet(f"{out}/history").select(*MERGED_COLUMNS)


MONTH_FIGURES = ["chat_id", "year", "month_num", "messages", "new_messages", "senders", "words", "media", "links"]


def month_figures(history: DataFrame) -> DataFrame:
    """Monthly figures of every chat in `history` (history key, ts, in_history), with `ts_month`."""
    month = [F.year("ts").alias("year"), F.month("ts").alias("month_num")]
    per_sender = history.where("ts IS NOT NULL").groupBy("chat_id", *month, ST.MONTH, "sender").agg(
        F.count("*").alias("messages"), F.count_if(~F.col("in_history")).alias("new_messages"),
        F.sum(X.token_count("message")).alias("words"), F.count_if(X.is_media("message")).alias("media"), F.sum(X.link_count("message")).alias("links"),
    )
    sums = {c: F.sum(c) for c in ("messages", "new_messages", "words", "media", "links")} | {"senders": F.count_if(~X.is_notification("sender"))}
    return per_sender.groupBy("chat_id", "year", "month_num", ST.MONTH).agg(*(sums[c].alias(c) for c in MONTH_FIGURES[3:]))


def refresh_months(spark: SparkSession, uploads: DataFrame, history: str, figures: str) -> int:
    """Merge `uploads` (parsed exports) into `history` and update the stored monthly `figures`.

    Only chats and months with new messages are counted again, and only months
    that have such a chat are written. The figures are stored before the
    messages, so a run that breaks off in between is completed by the next.
    Returns the number of new messages.
    """
    new = new_messages(spark, uploads, history)
    added = new.count()
    if not added:
        return 0
    changed = new.where("ts IS NOT NULL").select("chat_id", ST.MONTH).distinct()
    months = ST.months_of(changed)
    touched = ST.read_months(spark, history, months).join(changed, ["chat_id", ST.MONTH], "left_semi")
    counted = month_figures(touched.unionByName(new.where("ts IS NOT NULL")))
    others = ST.read_months(spark, figures, months).join(changed, ["chat_id", ST.MONTH], "left_anti")
    ST.overwrite_months(ST.table_stager(spark, "figures")(counted.unionByName(others)), figures)
    ST.by_month(new).write.mode("append").partitionBy(ST.MONTH).parquet(history)
    return added


def refresh_chat_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures of every chat after all uploads are merged into its stored history."""
    out = new_run_dir(spark, "refresh_chat_months")
    create_history_table(messages_table(spark, folder), f"{out}/history")
    ST.by_month(month_figures(spark.read.parquet(f"{out}/history"))).write.partitionBy(ST.MONTH).parquet(f"{out}/figures")
    refresh_months(spark, upload_keys(exports_table(spark, folder)), f"{out}/history", f"{out}/figures")
    return spark.read.parquet(f"{out}/figures").select(*MONTH_FIGURES)
