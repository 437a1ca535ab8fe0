"""Mixing sources to target weights, with DataFrame functions only.

Every source gets a target in words; its documents are then repeated at the
rate target / size: floor(rate) whole copies each, and one more with a
probability equal to the fraction, decided by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.words import WORD
from chatlake.plans.storage import table_stager

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SEEDS = 32


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def _extra(seed, fraction):
    """True with probability `fraction`, the same for a row in every run."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", seed), 11) / F.lit(float(1 << 53))
    return draw < fraction


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_REPEATS) -> DataFrame:
    """Targets of `sizes` (source, source_size): `share` of all words, dealt by weight.

    Sources in code point order, null last, take the weights in turn. No
    target exceeds `most` times its source; what is cut off is dealt again by
    weight. Sorted by the level at which a source is full, that is one pass of
    running sums. The input has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(full), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(most * F.col("source_size").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target"))
    )


def mix_plan(docs: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_REPEATS, seeds=SEEDS) -> DataFrame:
    """One row per source: source, source_size, target, rate and seed.

    Of `seeds` hash seeds, each source gets the one whose draws bring its
    words nearest to the target, so a small source or one long document does
    not throw the mix off. The sums for all seeds come from one aggregation.
    """
    stage = table_stager(docs.sparkSession, "mix")
    sized = _sized(docs.select("doc_id", "text", "source"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rates = stage(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)))
    fraction = F.col("rate") - F.floor("rate")
    sums = [F.sum(F.when(_extra(F.lit(k), fraction), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(seeds)]
    drawn = _by_source(sized, rates).groupBy("source").agg(*sums)
    off = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"s{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)]
    chosen = rates.join(drawn.withColumnRenamed("source", "drawn"), F.col("source").eqNullSafe(F.col("drawn")))
    return stage(chosen.select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")))


def _by_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join on source, nulls included. The plan is a stored table, so Spark
    knows its size and broadcasts it only when it is small."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """`docs` (doc_id, text, source) with size, source_size, target and copies.

    size counts the words of the text (null: 0) and copies says how often the
    mix takes the document. Rows that repeat an id and text share one draw;
    a source without words has target 0. Other columns are left out.
    """
    plan = mix_plan(docs, **options)
    extra = _extra(F.col("seed"), F.col("rate") - F.floor("rate"))
    return _by_source(_sized(docs.select("doc_id", "text", "source")), plan).select(
        "doc_id", "source", "text", "size", "source_size", "target", (F.floor("rate") + extra.cast("long")).alias("copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every row of `docs`, all columns kept, as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    mixed = _by_source(rows, mix_plan(docs, **options).drop("source_size", "target"))
    copies = F.floor("rate") + _extra(F.col("seed"), F.col("rate") - F.floor("rate")).cast("long")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*")
