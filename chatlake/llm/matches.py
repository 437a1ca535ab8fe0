"""Places of pattern matches in texts, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches handled together where each depends on those before it, see `placed`.
BLOCK = 64


def let(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def placed(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches of `pattern`: start, stop (exclusive, in code points) and value.

    With `context`, a match also has `before`: up to so many characters between
    it and the match before. A running sum of lengths places the matches. It
    works in blocks, so the time for many matches in one text does not grow
    with their square.
    """
    long = F.lit(0).cast("long")
    kept = ("before", "value") if context else ("value",)
    span = f"array<struct<start:long,stop:long,{','.join(f'{k}:string' for k in kept)}>>"

    def step(gap: Column, value: Column) -> Column:
        before = [F.substring(gap, -context, context).alias("before")] if context else []
        return F.struct(F.length(gap).cast("long").alias("gap"), *before, value.alias("value"))

    def spans(at: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        stop = start + F.length(step["value"])
        here = F.struct(start.alias("start"), stop.alias("stop"), *(step[k].alias(k) for k in kept))
        return spans(stop, F.concat(done["found"], F.array(here)))

    def block(steps: Column, first: Column) -> Column:
        return F.aggregate(F.slice(steps, first + 1, F.lit(BLOCK)), spans(long, F.array().cast(span)), place)

    def moved(done: Column, block: Column) -> Column:
        def move(s: Column) -> Column:
            return F.struct((s["start"] + done["at"]).alias("start"), (s["stop"] + done["at"]).alias("stop"), *(s[k].alias(k) for k in kept))

        return spans(done["at"] + block["at"], F.concat(done["blocks"], F.array(F.transform(block["found"], move)))).cast(f"struct<at:long,blocks:array<{span}>>")

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(F.split(text, pattern, -1), matches, step), lambda s: s["value"].isNotNull())
    blocks = let(steps, lambda s: F.transform(F.sequence(F.lit(0), F.greatest(F.size(s) - 1, F.lit(0)), F.lit(BLOCK)), lambda first: block(s, first)))
    empty = F.struct(long.alias("at"), F.array().cast(f"array<{span}>").alias("blocks"))
    return F.flatten(F.aggregate(blocks, empty, moved, lambda done: done["blocks"]))
