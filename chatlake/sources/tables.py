"""Fixed-schema readers for the four stored tables.

Reading with an explicit schema avoids a schema-inference pass over the files
and fails fast when a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts_raw", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sender", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CHAT_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Per-row text work (regexes over message bodies, export parsing) runs in
    the scan stage. A large store arrives in many splits and is left as it
    is; a table stored as one row group would otherwise be parsed by a
    single task, so it is hash-partitioned on its row key first. Hashing on
    the key (not round-robin) needs no sort, and the de-duplication by that
    key that most analyses start with then needs no second exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_chat_messages(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(CHAT_MESSAGES_SCHEMA).parquet(path), "export_id", "seq")


def read_chat_exports(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(CHAT_EXPORTS_SCHEMA).parquet(path), "export_id")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path), "export_id", "line_no")


def read_stop_words_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(path)
