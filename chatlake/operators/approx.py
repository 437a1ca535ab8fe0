"""Approximate aggregates for store-wide questions that tolerate small errors.

Each one aggregates map-side into a small sketch or a partial count, so the
shuffle carries sketches instead of rows and no key concentrates work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions import text as X
from chatlake.operators.common import stored_messages, without_notifications

# HyperLogLog++ relative standard deviation (the allowed error is 2%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_senders_by_month(chat_messages: DataFrame) -> DataFrame:
    rows = without_notifications(chat_messages.where(F.col("ts").isNotNull()))
    return rows.groupBy("chat_id", F.year("ts").alias("year"), F.month("ts").alias("month_num")).agg(
        F.approx_count_distinct("sender", DISTINCT_RSD).cast("double").alias("senders_est")
    )


def approx_vocabulary_size(chat_messages: DataFrame) -> DataFrame:
    """Estimated distinct lower-cased tokens per chat; 0 when a chat has none.

    Copies do not change a distinct count, so no de-duplication is needed.
    """
    words = chat_messages.select("chat_id", F.explode_outer(X.lower_tokens("message")).alias("word"))
    return words.groupBy("chat_id").agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("vocab_est"))


def approx_message_length_quantiles(chat_messages: DataFrame) -> DataFrame:
    """Exact message count and approximate p50/p90/p99 of tokens per message."""
    lengths = stored_messages(chat_messages, X.token_count("message").alias("words"))
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("export_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "export_id", "messages",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# Words a frequent-words sketch tracks; estimates are off by at most 3.5 / TRACKED_WORDS of all words.
TRACKED_WORDS = 100_000
# Sketches of the scan's tasks are first merged in so many groups.
MERGE_GROUPS = 32


def approx_top_words(words: DataFrame, report: float = 0.00095, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Store-wide frequent words from sketches of bounded size.

    Each task keeps one sketch of its words, and only sketches are shuffled. An
    estimate is within 3.5 / `tracked` x N of the true count, where N is the
    number of words; words whose estimate reaches `report` x N are returned.
    With the defaults every word above 0.1% of N is returned, none below 0.05%,
    and estimates are within 0.0035% of N.
    """
    error = 3.5 / tracked
    most = min(tracked, math.ceil(1 / max(report - error, 1 / tracked)))
    sketch = F.expr(f"approx_top_k_accumulate(word, {tracked})")
    parts = words.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(sketch.alias("sketch"), F.count("word").alias("n"))
    # Grouping by a constant gives no row for no words, where a sketch of nothing would fail.
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    top = merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("top"))
    return top.where(F.col("top.count") >= F.col("n") * F.lit(report)).select(
        F.col("top.item").alias("word"), F.col("top.count").cast("double").alias("est_count")
    )
