"""Phrases of two to five words that occur together more often than by chance.

All suffixes of all pieces of text, cut off after five words, form one large
suffix tree. It is partitioned vertically: the pairs of words that begin its
branches are counted and hashed into cells, and cells are packed into groups
until a group holds as many suffixes as fit in a task's memory. Each group then
sorts its suffixes, which builds its subtrees, and reads the count of every
phrase from the leaves below it. A cell too large for one group is dealt over
several, and their counts are added up.

Words are compared by 64-bit hashes that include the language, and joined back
to their spelling at the end. Among n words about n * n / 2**65 pairs agree by
chance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.bitmaps import has_bits, set_bits
from chatlake.llm.words import hashed_words, mix, slices
from chatlake.plans.storage import table_stager

WORDS, LEAST, TOP = 5, 100, 2000
#: What ends a piece of text; phrases don't go past it.
PIECE_END = r"[.,;:!?\x0A-\x0D]"
#: Suffixes that a group holds at most, on average.
GROUP_SUFFIXES = 1 << 21
#: Cells of first pairs of words, the units that are packed into groups.
CELLS = 1 << 16
#: Bits of the filter of frequent pairs at most. A full filter lets more suffixes through, never fewer.
FILTER_BITS = 1 << 26
#: Words that a task looks at together.
BATCH_WORDS = 1 << 20
_PLACES = [f"w{i}" for i in range(WORDS)]
_SUFFIX = "grp int, " + ", ".join(f"{p} long" for p in _PLACES) + ", n long"


def _low(docs: DataFrame) -> DataFrame:
    low = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), low.alias("low"))


def pieces(docs: DataFrame) -> DataFrame:
    """(seed, piece): all pieces of the texts, A-Z in lower case, with a number for the language."""
    return _low(docs).select(F.xxhash64("lang").alias("seed"), F.explode(F.split("low", PIECE_END, -1)).alias("piece"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in each language; a null language is `und`."""
    words = F.explode(F.split("low", r"[.,;:!?\x09-\x0D\x20]+", -1))
    return _low(docs).select("lang", words.alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def _hashed(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of `column`, different for every `seed`; True marks the last word of a row."""
    words, offsets = hashed_words(batch[column])
    last = np.zeros(len(words), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return mix(words ^ np.repeat(batch["seed"].to_numpy().view(np.uint64), np.diff(offsets))), last


def _in_bulk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of many pieces at once."""
    held, size = [], 0
    for batch in slices(batches, "piece"):
        held.append(_hashed(batch, "piece"))
        size += len(held[-1][0])
        if size >= BATCH_WORDS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of every word and the one after it; the last word has no pair and gets 0."""
    return np.append(mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]), np.uint64(0))


def frequent_pairs(parts: DataFrame, least: int = LEAST) -> DataFrame:
    """(pair, n): hashes of adjacent words in `parts` (seed, piece) that occur `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, last in _in_bulk(batches):
            pair, n = np.unique(_pairs(words)[~last], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], names=["pair", "n"])

    counted = parts.mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap of `pairs`, of a size that fits their number up to a fixed limit."""
    return set_bits(pairs, "pair", min(FILTER_BITS, max(1 << 16, 1 << (32 * pairs.count()).bit_length())))


def packed_groups(pairs: DataFrame, size: int = GROUP_SUFFIXES) -> tuple[np.ndarray, np.ndarray, int]:
    """For every cell its first group and how many it is dealt over, and the number of the first shared-out group.

    Cells are packed one after the other into groups of about `size` suffixes.
    Only one sum per cell comes to the driver.
    """
    sums = pairs.groupBy(F.col("pair").bitwiseAND(CELLS - 1).alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    weight = np.zeros(CELLS, np.int64)
    weight[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    parts = np.maximum(1, -(-weight // size))
    small = parts == 1
    first = np.cumsum(np.where(small, weight, 0)) // size
    shared = int(first[-1]) + 1
    first[~small] = shared + np.cumsum(parts[~small]) - parts[~small]
    return first, parts, shared


def _suffixes(parts: DataFrame, bitmap, groups) -> DataFrame:
    """Every suffix up to its first rare pair, with its group and how often a task saw it.

    A frequent phrase has only frequent pairs, so nothing after a rare one counts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, (first, dealt, _) = bitmap.value, groups.value
        for words, last in _in_bulk(batches):
            pairs = _pairs(words)
            more = ~last & has_bits(bits, pairs)
            starts, going = np.flatnonzero(more), np.ones(int(more.sum()), bool)
            suffix = np.zeros((WORDS, len(starts)), np.uint64)
            suffix[0] = words[starts]
            for i in range(1, WORDS):
                going = going & more[np.minimum(starts + i - 1, len(words) - 1)]
                suffix[i, going] = words[starts[going] + i]
            rest = mix(suffix[2] + mix(suffix[3] + mix(suffix[4])))
            _, one, n = np.unique(mix(pairs[starts] ^ rest), return_index=True, return_counts=True)
            cell = (pairs[starts[one]] & np.uint64(CELLS - 1)).astype(np.int64)
            group = first[cell] + (rest[one] % dealt[cell].astype(np.uint64)).astype(np.int64)
            columns = [pa.array(group.astype(np.int32)), *(pa.array(s[one].view(np.int64)) for s in suffix), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["grp", *_PLACES, "n"])

    return parts.mapInArrow(cut, _SUFFIX)


def phrase_counts(parts: DataFrame, least: int = LEAST, size: int = GROUP_SUFFIXES) -> DataFrame:
    """(words, n): phrases of two to five words in `parts` (seed, piece) that occur `least` times or more.

    `words` holds the hashes of the words.
    """
    context = parts.sparkSession.sparkContext
    pairs = table_stager(parts.sparkSession, "pairs")(frequent_pairs(parts, least))
    groups = packed_groups(pairs, size)
    shared = groups[2]

    def subtrees(table: pa.Table) -> pa.Table:
        suffix = [table[p].to_numpy() for p in _PLACES]
        order = np.lexsort(suffix[::-1])
        suffix, n = [s[order] for s in suffix], table["n"].to_numpy()[order]
        # Counts of a shared-out cell are only complete once all its groups are added up.
        enough = least if table["grp"][0].as_py() < shared else 1
        new, phrases, counts = np.zeros(len(n), bool), [], []
        new[0] = True
        for depth, words in enumerate(suffix, 1):
            new[1:] |= words[1:] != words[:-1]
            nodes = np.flatnonzero(new)
            total = np.add.reduceat(n, nodes)
            keep = (total >= enough) & (words[nodes] != 0)
            if depth > 1:
                found = np.stack([s[nodes[keep]] for s in suffix[:depth]], axis=1)
                phrases.append(pa.ListArray.from_arrays(np.arange(0, found.size + 1, depth, np.int32), found.ravel()))
                counts.append(total[keep])
        return pa.table({"words": pa.concat_arrays(phrases), "n": np.concatenate(counts)})

    suffixes = _suffixes(parts, context.broadcast(_pair_filter(pairs)), context.broadcast(groups))
    counted = suffixes.groupBy("grp").applyInArrow(lambda t: subtrees(t), "words array<long>, n long")
    return counted.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _spellings(words: DataFrame) -> DataFrame:
    """`words` (lang, word, n) with the hash of each word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array(_hashed(batch, "word")[0].view(np.int64))
            yield pa.RecordBatch.from_arrays([hashes, batch["lang"], batch["word"], batch["n"]], names=["hash", "lang", "word", "n"])

    return words.withColumn("seed", F.xxhash64("lang")).mapInArrow(hashed, "hash long, lang string, word string, n long")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with l, r and score of their weakest cut, by exact whole numbers."""
    cuts = phrases.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = F.expr("(1000BD * CAST(a AS DECIMAL(17, 0)) * CAST(total AS DECIMAL(17, 0))) div (CAST(l AS DECIMAL(17, 0)) * CAST(r AS DECIMAL(17, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "lang", "phrase", "a", "total").agg(weakest).select("words", "lang", "phrase", "a", F.col("total").alias("n"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, size: int = GROUP_SUFFIXES) -> DataFrame:
    """The `top` phrases of each language in `docs` (text, lang): lang, rank, phrase, a, l, r, n and score.

    A phrase has two to five words of one piece of text and occurs at least
    `least` times (a). Cut in two after some word, its parts occur l and r times
    and it scores a * n / (l * r) in thousandths, where n counts the words of
    the language; the lowest-scoring cut counts. A phrase that only occurs
    within one longer phrase is left out. Ties go to the more frequent phrase, then to the
    first in byte order. Null texts have no words, and a null language is `und`.
    """
    stage = table_stager(docs.sparkSession, "collocations")
    words = stage(word_counts(docs))
    spellings = stage(_spellings(words.where(F.col("n") >= least)))
    phrases = stage(phrase_counts(pieces(docs), least, size))
    counts = phrases.union(spellings.select(F.array("hash"), "n"))

    # One longer by a word is enough: what lies in a phrase as often as it occurs also lies in all between.
    longer = phrases.where(F.size("words") > 2)
    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    inside = longer.select(inner.alias("words"), "n").groupBy("words").agg(F.max("n").alias("inside"))
    free = phrases.join(inside, "words", "left").where("inside IS NULL OR inside < n").select("words", F.col("n").alias("a"))

    spelled = free.select("words", "a", F.posexplode("words").alias("at", "hash")).join(spellings.drop("n"), "hash")
    spelled = spelled.groupBy("words", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    spelled = spelled.select("words", "lang", "a", F.array_join(F.col("spelled.word"), " ").alias("phrase"))

    scored = _scored(spelled, counts, words.groupBy("lang").agg(F.sum("n").alias("total")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
