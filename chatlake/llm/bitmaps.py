"""Bit arrays of fixed size, gathered in Spark and looked up in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_bits(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """An array of `bits` bits, a power of two, with those set that `column` names modulo `bits`.

    At most one number per 64 bits comes to the driver.
    """
    bit = F.col(column).bitwiseAND(bits - 1)
    words = rows.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, CAST(`{column}` & 63 AS INT))").alias("bit"))
    words = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def has_bits(found: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bits of `numbers` (unsigned) are set."""
    at = numbers & np.uint64(len(found) * 64 - 1)
    return (found[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) == 1
