"""Running values and neighbours in long ordered groups, without one task per group.

A group, such as all messages of an export, is cut into blocks along its order.
Each block is sorted on its own, and a second, short step over one row per
block hands on what lies before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ADDED = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def with_running(rows: DataFrame, by: Sequence[str], block: str, order: Sequence, **values) -> DataFrame:
    """`rows` with a running value up to each row, and for the whole group, per name in `values`.

    A value is a pair of `F.sum` or `F.bit_xor` and the column it runs over;
    name `n` gives columns `n` and `n_total`. Column `block` must not decrease
    along `order`. Rows with a null in `by` or `block` are left out.
    """
    inside = Window.partitionBy(*by, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*by)
    earlier = group.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*by, block).agg(*(run(column).alias(name) for name, (run, column) in values.items()))
    blocks = blocks.select(
        *by, block,
        *(F.coalesce(run(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name, (run, _) in values.items()),
        *(run(name).over(group).alias(f"{name}_total") for name, (run, _) in values.items()),
    )
    ran = rows.select("*", *(run(column).over(inside).alias(name) for name, (run, column) in values.items()))
    sums = {name: _ADDED[run](F.col(name), F.col(f"{name}_before")) for name, (run, _) in values.items()}
    return ran.join(blocks, [*by, block]).withColumns(sums).drop(*(f"{name}_before" for name in values))


def with_previous(rows: DataFrame, by: Sequence[str], block: str, order: Sequence[str], previous: Column) -> DataFrame:
    """`rows` with `previous` of the row before it in its group, null for the first row.

    Columns and conditions are those of `with_running`; `order` must tell all rows apart.
    """
    inside = Window.partitionBy(*by, block).orderBy(*order)
    ends = rows.groupBy(*by, block).agg(F.max_by(previous, F.struct(*order)).alias("end"))
    ends = ends.select(*by, block, F.lag("end").over(Window.partitionBy(*by).orderBy(block)).alias("end"))
    ran = rows.select("*", F.lag(previous).over(inside).alias("previous"), F.row_number().over(inside).alias("_place"))
    found = F.when(F.col("_place") == 1, F.col("end")).otherwise(F.col("previous"))
    return ran.join(ends, [*by, block]).withColumn("previous", found).drop("end", "_place")
