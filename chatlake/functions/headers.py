"""Reading the time of an export message header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_header(header) -> Column:
    """Header text as stored: U+202F (narrow no-break space) becomes a space."""
    return F.translate(_col(header), "\u202f", " ")


def header_ts(header, month_first: bool = False) -> Column:
    """Wall-clock time of a header, or null; the day comes before the month unless `month_first`.

    d/M/yy on a 12-hour clock with year 2000 + yy. A header without a year, an
    hour outside 1-12, a minute above 59 or an impossible date gives null.
    """
    h = _col(header)

    def part(i):
        return F.try_to_number(F.regexp_extract(h, P.HEADER_PARTS, i), F.lit("99")).cast("int")

    day, month = (part(2), part(1)) if month_first else (part(1), part(2))
    yy, hour12, minute = part(3), part(4), part(5)
    pm = F.lower(F.regexp_extract(h, P.HEADER_PARTS, 6)) == "p"
    has_year = F.regexp_extract(h, P.HEADER_PARTS, 3) != ""
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid = has_year & hour12.between(1, 12) & minute.between(0, 59)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(
            years=yy + 2000, months=month, days=day, hours=hour, mins=minute, secs=F.lit(0)
        ),
    )
