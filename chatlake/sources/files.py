"""Raw export files: one row per file, read as bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How an upload service names export files: chat 7's export 12 is `chat-7-export-12.txt`.
FILE_NAME = r"chat-([0-9]+)-export-([0-9]+)\.txt$"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Load every export file under `path` (a folder or glob) as one row.

    Returns `(file_path, bytes, content, valid_utf8)`, also for empty files.
    `bytes` is the file's size. `valid_utf8` flags files that are strict UTF-8;
    in the `content` of others, invalid bytes are replaced by U+FFFD.
    """
    def same(path: str):
        """One spelling of a path, which may have one or three slashes after the scheme."""
        return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")

    text = F.col("content").cast("string")
    files = spark.read.format("binaryFile").load(path)
    read = files.select(
        same("_metadata.file_path").alias("file_path"),
        F.col("length").alias("bytes"),
        F.make_valid_utf8(text).alias("content"),
        F.is_valid_utf8(text).alias("valid_utf8"),
    )
    # Spark skips empty files when it reads, but it lists them.
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "path string").select(same("path").alias("file_path"))
    empty = listed.join(read.select("file_path"), "file_path", "left_anti")
    return read.union(empty.select("file_path", F.lit(0).cast("long"), F.lit(""), F.lit(True)))


def named_exports(files: DataFrame, name: str = FILE_NAME) -> DataFrame:
    """`files` with the `chat_id` and `export_id` that their names give; files named otherwise are left out."""
    ids = [F.regexp_extract("file_path", name, i).cast("long").alias(c) for i, c in ((1, "chat_id"), (2, "export_id"))]
    return files.where(F.col("file_path").rlike(name)).select(*ids, "*")
