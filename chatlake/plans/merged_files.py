"""Writing each chat's merged history back as one clean export file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.headers import header_ts
from chatlake.functions.text import is_notification
from chatlake.operators import history as H
from chatlake.operators import parse as PA
from chatlake.operators.blocks import with_running
from chatlake.plans import storage as ST
from chatlake.plans.queries import exports_table, messages_table
from chatlake.session import new_run_dir


def merged_lines(messages: DataFrame, stage: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """(chat_id, line_no, line): the text of one export per chat, from `messages` of all its exports.

    `messages` has the message key, export_id and seq. Each message of the
    chat's history is written once, in order of time. Messages of one minute
    keep the order they have in the exports. A chat is sorted month by month.
    The history is read twice; `stage` may store it.
    """
    # Dealt out by minute, messages are numbered, placed and merged without another shuffle of their text.
    place = F.dense_rank().over(Window.partitionBy("export_id", "ts_raw").orderBy("seq"))
    numbered = H.number_occurrences(messages, spread=["ts_raw"]).withColumn("place", place)
    rows = numbered.groupBy(*H.HISTORY_KEY).agg(F.max("place").alias("place")).withColumn("ts", header_ts("ts_raw"))
    start = F.when(is_notification("sender"), F.lit("")).otherwise(F.concat("sender", F.lit(": ")))
    lines = F.split(F.concat("ts_raw", F.lit(" - "), start, "message"), "\n", -1)
    # Stored with each message, months and numbers of lines place a chat's months without reading any text again.
    rows = stage(ST.with_month(rows.withColumn("lines", F.size(lines))))
    # 'unknown' follows all months, as messages without a time follow all others.
    order = ["ts", "ts_raw", "place", "sender", "message", "occurrence"]
    rows = with_running(rows, ["chat_id"], ST.MONTH, order, last=(F.sum, F.col("lines")))
    first = F.col("last") - F.col("lines") + 1
    return rows.select("chat_id", first.alias("first"), F.posexplode(lines).alias("at", "line")).select("chat_id", (F.col("first") + F.col("at")).alias("line_no"), "line")


def write_export_files(lines: DataFrame, path: str) -> None:
    """One text file per chat in `path/chat_id=...`; its lines are streamed in order, not held."""
    ordered = lines.repartition("chat_id").sortWithinPartitions("chat_id", "line_no")
    ordered.select("chat_id", "line").write.partitionBy("chat_id").text(path)


def merged_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged history of all stored and uploaded exports as files, and return their lines."""
    out = new_run_dir(spark, "merged_export_files")
    columns = [*H.MESSAGE_KEY, "export_id", "seq"]
    uploads = PA.parse_exports(exports_table(spark, folder)).select(*columns)
    messages = messages_table(spark, folder).select(*columns).union(uploads)
    lines = merged_lines(messages, ST.table_stager(spark, "merged_export_files-work"))
    lines.write.parquet(f"{out}/lines")
    write_export_files(spark.read.parquet(f"{out}/lines"), f"{out}/files")
    return spark.read.parquet(f"{out}/lines")
