"""Writing result tables to shared storage.

Message tables are partitioned by the month of `ts` ('yyyy-MM', or 'unknown'
when ts is null), so time-bounded reads prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.calendar import month_key
from chatlake.session import new_run_dir

MONTH = "ts_month"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def with_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn(MONTH, month_key(ts))


def by_month(df: DataFrame) -> DataFrame:
    """Rows grouped for a month-partitioned write.

    The REBALANCE hint lets adaptive execution cluster rows by month while
    splitting a large month over several tasks and merging small ones, so
    each partition gets a few reasonably sized files instead of one file per
    task and month (or one huge task for a busy month).
    """
    return df.hint("rebalance", MONTH)


def replace_exports(spark: SparkSession, rows: DataFrame, path: str, exports: DataFrame | None = None) -> None:
    """Write `rows` (with `export_id` and `ts_month`) so a rerun replaces, never duplicates.

    `exports` has the export_id of everything ingested, also of exports that
    give no row any more; by default, those of `rows`.

    The first write creates the table. Later writes rewrite only the month
    partitions that hold these exports now or held them before: rows of other
    exports in those months are kept, rows of these exports are replaced.
    The combined rows are staged as a separate table first, because a job
    must not read the partitions it overwrites. Months left without a row are
    emptied last, so a run that breaks off loses nothing and the next one
    completes it.
    """
    if not path_exists(spark, path):
        by_month(rows).write.mode("overwrite").partitionBy(MONTH).parquet(path)
        return
    stage = table_stager(spark, "replace")
    existing = spark.read.parquet(path)
    # Stored, so that Spark knows how short the list is and does not shuffle all messages to join it.
    incoming = stage((rows if exports is None else exports).select("export_id").distinct().withColumn("replaced", F.lit(True)))
    replaced = F.coalesce("replaced", F.lit(False))
    held = existing.select("export_id", MONTH).join(incoming, "export_id", "left").groupBy(MONTH)
    held = held.agg(F.bool_or(replaced).alias("changed"), F.bool_and(replaced).alias("emptied")).where("changed").collect()
    filled = set(months_of(rows))
    kept = read_months(spark, path, sorted(filled | {r[MONTH] for r in held})).join(incoming, "export_id", "left_anti")
    combined = stage(kept.unionByName(rows.select(*existing.columns)))
    overwrite_months(combined, path)
    for month in {r[MONTH] for r in held if r.emptied} - filled:
        combined.where("false").drop(MONTH).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


def overwrite_months(rows: DataFrame, path: str) -> None:
    """Replace the months of table `path` that occur in `rows` (with `ts_month`) by these rows; others stay."""
    writer = by_month(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(path)


def write_table(df: DataFrame, path: str) -> int:
    """Write `df` as parquet at `path` and return the row count read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def replace_rows(spark: SparkSession, rows: DataFrame, path: str, exports: DataFrame) -> None:
    """Write a small table per export; rows of exports other than `exports` stay."""
    if path_exists(spark, path):
        kept = spark.read.parquet(path).join(exports.select("export_id").distinct(), "export_id", "left_anti")
        rows = table_stager(spark, "replace")(rows.unionByName(kept.select(*rows.columns)))
    rows.write.mode("overwrite").parquet(path)


def months_of(df: DataFrame) -> list[str]:
    """Distinct month partition values of `df` (at most a few hundred)."""
    return [r[0] for r in df.select(MONTH).distinct().collect()]


def read_months(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    """Read only the given month partitions of a table (static partition pruning)."""
    return spark.read.parquet(path).where(F.col(MONTH).isin(months))


def table_stager(spark: SparkSession, name: str):
    """A function that stores a DataFrame as parquet under one run folder and reads it back.

    Cuts lineage for intermediates read by several later steps; unlike
    `DataFrame.checkpoint()`, the stored copy is columnar, so later reads
    prune columns and push filters down.
    """
    root = new_run_dir(spark, name)
    count = iter(range(1_000_000))

    def stage(df: DataFrame) -> DataFrame:
        path = f"{root}/{next(count)}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    return stage
