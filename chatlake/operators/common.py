"""Helpers shared by the operators: de-duplication, top-k, grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.text import NOTIFICATION, MEDIA_MARKER


def stored_messages(chat_messages: DataFrame, *cols) -> DataFrame:
    """One row per stored message `(export_id, seq)` with the given columns.

    Retried loads repeat whole rows, so copies agree in every column and in
    anything derived from them. Projecting the key plus the needed (often
    already reduced, e.g. a token count) columns before `distinct()` keeps the
    de-duplicating shuffle narrow, and the hash aggregate removes copies
    map-side before the exchange.
    """
    return chat_messages.select("export_id", "seq", *cols).distinct()


def filter_sender(df: DataFrame, sender: str | None) -> DataFrame:
    """Messages of one sender (exact, case-sensitive match); None keeps everyone.

    Analyses of every sender at once group by `sender` instead, which needs
    one pass for all senders rather than one per sender.
    """
    return df if sender is None else df.where(F.col("sender") == F.lit(sender))


def without_notifications(df: DataFrame, sender: str = "sender") -> DataFrame:
    return df.where(F.col(sender) != F.lit(NOTIFICATION))


def without_media(df: DataFrame, message: str = "message", marker: str = MEDIA_MARKER) -> DataFrame:
    return df.where(F.col(message) != F.lit(marker))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first `k` rows of each `by` group in `order`, numbered 1..k.

    With a partition key Spark plans a WindowGroupLimit that keeps only k rows
    per group before the exchange; without one it is a distributed
    take-ordered (each task keeps k rows) followed by numbering k rows.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def complete_grid(counts: DataFrame, by: Sequence[str], cell: str, value: str, n: int) -> DataFrame:
    """Expand sparse `(by..., cell, value)` counts to all cells 0..n-1 per group.

    Each group's at most `n` non-null cells are gathered into one map (a
    bounded collect: n is 7 or 168 here), then read back for every cell with 0
    for the missing ones. Rows whose cell is null only make their group exist.
    """
    per_group = counts.groupBy(*by).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col(cell).isNotNull(), F.struct(F.col(cell), F.col(value))))
        ).alias("_cells")
    )
    filled = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("_cells")[i], F.lit(0)).cast("long")
    )
    return per_group.select(*by, F.posexplode(filled).alias(cell, value)).withColumn(cell, F.col(cell).cast("int"))
