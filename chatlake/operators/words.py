"""Stop lists, tokens and word frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions import patterns as P
from chatlake.functions import text as X
from chatlake.operators.common import top_k

_TRIM = rf"^[{P.WHITE_SPACE}]+|[{P.WHITE_SPACE}]+$"


def read_stop_words(stop_words: DataFrame) -> DataFrame:
    """Clean stop entries: Unicode white space trimmed, blanks dropped, one row per list and word."""
    word = F.regexp_replace(F.col("word"), _TRIM, "")
    return stop_words.select("list_name", word.alias("word")).where(F.col("word") != "").distinct()


def stop_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    """The trimmed entries of one list as a single `word` column."""
    return read_stop_words(stop_words).where(F.col("list_name") == list_name).select("word")


def stop_substrings(stop_words: DataFrame, list_name: str = "chat") -> DataFrame:
    """Every substring of every entry of a list, as written (compatibility matching).

    A token holds no white space, so "token occurs inside some entry" is the
    same as "token equals some substring of some entry": the substring test
    becomes an equi anti-join on a table whose size is fixed by the list.
    """
    w = stop_words.where((F.col("list_name") == list_name) & (F.length("word") > 0)).select("word")
    n = F.length("word")
    subs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(F.sequence(i, n), lambda j: F.substr(F.col("word"), i, j - i + 1)),
        )
    )
    return w.select(F.explode(subs).alias("word")).distinct()


def tokenize(msgs: DataFrame, keep: Sequence[str] = ("export_id", "seq")) -> DataFrame:
    """One row per lower-cased token with its 0-based position in the message."""
    return msgs.select(*keep, F.posexplode(X.lower_tokens("message")).alias("pos", "token"))


def stop_values(stop: DataFrame) -> list[str]:
    """The entries of a stop list, a hand-kept reference table that does not grow with the messages.

    Spark looks them up in a hash set inside each row, which needs no join.
    """
    return [r[0] for r in stop.select("word").distinct().collect()]


def drop_stop_words(words: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Rows whose `column` is not in a stop table (`word` column)."""
    return words.join(stop.select(F.col("word").alias(column)), column, "left_anti")


def kept_tokens(stop: DataFrame) -> Column:
    """The lower-case tokens of `message` that are not in a stop list, in order."""
    values = stop_values(stop)
    return F.filter(X.lower_tokens("message"), lambda t: ~t.isin(values))


def strip_stop_words(msgs: DataFrame, chat_stop: DataFrame, keep: Sequence[str] = ("export_id", "seq")) -> DataFrame:
    """Rewrite each message as its remaining lower-case tokens joined by spaces."""
    return msgs.select(*keep, F.array_join(kept_tokens(chat_stop), " ").alias("cleaned"))


def word_counts(words: DataFrame, by: Sequence[str]) -> DataFrame:
    """Occurrences per word and the word's first position (seq, then pos)."""
    return words.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.shiftleft(F.col("seq"), 32) + F.col("pos")).alias("first_seen"),
    )


def top_words(words: DataFrame, by: Sequence[str], k: int = 20) -> DataFrame:
    """The k most frequent words per group, ties by first occurrence."""
    ranked = top_k(word_counts(words, by), by, [F.desc("count"), F.asc("first_seen")], k)
    return ranked.select(*by, F.col("rank").cast("int"), "word", "count")


def message_words(msgs: DataFrame, stop: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Lower-cased tokens of messages minus the stop table, with seq and pos."""
    toks = msgs.select(*keep, F.posexplode(X.lower_tokens("message")).alias("pos", "word"))
    return drop_stop_words(toks, stop)
