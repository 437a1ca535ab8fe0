"""Calendar columns derived from a wall-clock TIMESTAMP_NTZ (no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_num(ts) -> Column:
    """0 for Monday to 6 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7).cast("int")


def day_name(ts) -> Column:
    return F.date_format(_col(ts), "EEEE")


def month_name(ts) -> Column:
    return F.date_format(_col(ts), "MMMM")


def month_label(ts) -> Column:
    """'January-2023' style label."""
    return F.date_format(_col(ts), "MMMM-yyyy")


def period_of_hour(hour) -> Column:
    """Hour-range label: '0-1' ... '22-23', and '23-00' for hour 23."""
    h = _col(hour)
    return F.when(h.isNull(), F.lit(None).cast("string")).when(h == 23, F.lit("23-00")).otherwise(
        F.concat(h.cast("string"), F.lit("-"), (h + 1).cast("string"))
    )


def month_key(ts) -> Column:
    """Partition value 'yyyy-MM' of a timestamp, 'unknown' when it is null."""
    return F.coalesce(F.date_format(_col(ts), "yyyy-MM"), F.lit("unknown"))


def calendar_columns(ts="ts") -> list[Column]:
    """year, month_num, month, day, only_date, day_name, day_num, hour, minute, period."""
    t = _col(ts)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month_num"),
        month_name(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.to_date(t).alias("only_date"),
        day_name(t).alias("day_name"),
        day_num(t).alias("day_num"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        period_of_hour(F.hour(t)).alias("period"),
    ]
