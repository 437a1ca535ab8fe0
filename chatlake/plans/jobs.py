"""Jobs that parse, merge and store tables, each as `(spark, folder)` runs.

Outputs go to a fresh run folder under the session's shared checkpoint root
(`spark.checkpoint.dir`); each function returns the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import calendar as C
from chatlake.functions.text import NOTIFICATION
from chatlake.operators import history as H
from chatlake.operators import parse as PA
from chatlake.plans import storage as ST
from chatlake.plans.queries import exports_table, lines_table, messages_table
from chatlake.session import new_run_dir
from chatlake.sources.files import named_exports, read_export_files

HISTORY_COLUMNS = ["chat_id", "ts_raw", "sender", "message", "occurrence", "ts", "first_loaded_at", "export_count"]


def store_parsed_exports(spark: SparkSession, exports: DataFrame, out: str) -> DataFrame:
    """Parse exports, store messages (with calendar columns), audit and quarantine.

    Writes `out/messages` partitioned by month of ts (rerunning the same
    exports replaces their rows), `out/audit` (records and unparsed records
    per export) and `out/quarantine` (exports that give no message).
    """
    messages = PA.parse_exports(exports)
    rows = ST.with_month(messages.select(*PA.MESSAGE_COLUMNS, *C.calendar_columns("ts")))
    ST.replace_exports(spark, rows, f"{out}/messages", exports)
    ST.replace_rows(spark, PA.parse_audit(exports), f"{out}/audit", exports)
    quarantine = (
        spark.read.parquet(f"{out}/audit")
        .where(F.col("total") == 0)
        .select("export_id", "chat_id", F.lit("no_message").alias("reason"))
    )
    # Built from the whole audit, so exports ingested earlier keep their rows.
    ST.write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/messages")


def ingest_export_files(spark: SparkSession, uploads: str, out: str) -> DataFrame:
    """Parse the export files under `uploads`, store their messages and report on every file.

    Files are named as in `sources.files.FILE_NAME`. Writes `out/messages`
    partitioned by month of ts, `out/audit` and `out/quarantine`. A rerun
    replaces the rows of the same exports and leaves all others. Only files
    with status 'ok' give messages; 'empty', 'invalid' (not UTF-8) and 'no_header' ones
    go to quarantine. Returns the audit rows of these files.
    """
    stage = ST.table_stager(spark, "export_files")
    files = named_exports(read_export_files(spark, uploads))
    parsed = PA.parse_exports(files.where("valid_utf8"))
    messages = stage(ST.with_month(parsed.select(*PA.MESSAGE_COLUMNS, *C.calendar_columns("ts"))))
    ST.replace_exports(spark, messages, f"{out}/messages", files)
    people = F.when(F.col("sender") != NOTIFICATION, F.col("sender"))
    counts = messages.groupBy("export_id").agg(
        F.count("*").alias("messages"), F.count_if(F.col("ts").isNull()).alias("unparsed"),
        F.count_distinct(people).alias("participants"), F.sum(F.length("message")).alias("chars"),
    )
    status = F.when(F.col("bytes") == 0, "empty").when(~F.col("valid_utf8"), "invalid").when(F.col("messages").isNull(), "no_header").otherwise("ok")
    numbers = ["messages", "unparsed", "participants", "chars"]
    audit = files.join(counts, "export_id", "left").select(
        "export_id", "chat_id", status.alias("status"), *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers)
    )
    audit = stage(audit)
    ST.replace_rows(spark, audit, f"{out}/audit", audit)
    ST.replace_rows(spark, audit.where("status != 'ok'").select("export_id", "chat_id", "status"), f"{out}/quarantine", audit)
    return audit


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "ingest_exports")
    stored = store_parsed_exports(spark, exports_table(spark, folder), out)
    return stored.select(*PA.MESSAGE_COLUMNS)


def ingest_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "ingest_export_lines")
    messages, audit = PA.parse_export_lines(lines_table(spark, folder))
    ST.replace_exports(spark, ST.with_month(messages.select(*PA.MESSAGE_COLUMNS)), f"{out}/messages")
    ST.write_table(audit, f"{out}/audit")
    return spark.read.parquet(f"{out}/messages").select(*PA.MESSAGE_COLUMNS)


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every upload; files that are not 'ok' go to a quarantine table."""
    out = new_run_dir(spark, "validate_exports")
    checks = PA.validate_exports(exports_table(spark, folder))
    ST.write_table(checks, f"{out}/checks")
    stored = spark.read.parquet(f"{out}/checks")
    ST.write_table(stored.where(F.col("status") != "ok"), f"{out}/quarantine")
    return stored


def chat_history(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated history of every chat, stored partitioned by month of ts."""
    out = new_run_dir(spark, "chat_history")
    history = ST.with_month(H.chat_history(messages_table(spark, folder)))
    ST.by_month(history).write.mode("overwrite").partitionBy(ST.MONTH).parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*HISTORY_COLUMNS)
