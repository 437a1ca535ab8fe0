"""Documents with nearly the same word shingles, by a grouped prefix join.

Two sets can only reach the wanted similarity if they share one of the first
few shingles in a common order, rare ones first. Documents with equal sets
collapse first, then those with the same prefix and size form a group. Groups
that share a prefix shingle and fit in size are expanded, their members
filtered by an exact bound from parity bitmaps, and what is left is verified
on the texts.

Within a list of candidates only a tree of the most similar pairs is verified.
Should one fail, a second pass gathers the documents that may still have a link
to another component, each with all it may link with, and compares their sets
where they lie. It returns just the links that connect components, so large
groups of texts near the limit never become a table of all their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.components import components
from chatlake.llm.words import hashed_words, mix, slices, windows
from chatlake.plans.storage import table_stager

WIDTH, PERCENT = 3, 90
#: Cells of the sketch that orders shingles by how often they occur. Its size is fixed.
CELLS, CHUNK = 1 << 20, 1 << 14
LIST_ROWS = 4096
#: Bytes of text that may be linked with each other and are compared together; more are split.
LIST_TEXT = 1 << 22
#: Bytes of candidate lists that are searched together at most, on average.
BUNDLE_BYTES = 1 << 24
#: Bytes of text hashed at once. Hashing takes some sixty times as much memory.
SLICE_TEXT = 1 << 18


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for batch in slices(batches, "text", SLICE_TEXT):
        words, offsets = hashed_words(batch["text"], lower=True)
        found, bounds = windows(words, offsets, width)
        sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(bounds) == 0)):
            whole = words[offsets[i] : offsets[i + 1]]
            sets[i] = windows(whole, np.array([0, len(whole)]), len(whole))[0]
        yield batch, sets


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each of `CELLS` cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for _, sets in _sets(batches, width):
            cells += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        parts = cells.astype(np.uint32).reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())], names=["chunk", "cells"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in table["cells"])
        return pa.table({"chunk": table["chunk"][:1], "cells": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(count, "chunk long, cells binary").groupBy("chunk").applyInArrow(add, "chunk long, cells binary").collect()
    counts = np.zeros((CELLS // CHUNK, CHUNK), np.uint32)
    for row in rows:
        counts[row["chunk"]] = np.frombuffer(row["cells"], np.uint32)
    return counts.ravel()


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per bit. Two bitmaps differ in at most as many bits as their sets in shingles."""
    bits = max(256, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def signatures(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Size, identity, prefix, group and bitmap of every document's set."""
    order = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            prefixes = []
            for s in sets:
                rare = np.argsort(order.value[(s % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                prefixes.append(s[rare[: len(s) + percent * -len(s) // 100 + 1 if len(s) else 0]].view(np.int64))
            group = [hashlib.blake2b(p.tobytes() + len(s).to_bytes(8), digest_size=8).digest() for p, s in zip(prefixes, sets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(np.frombuffer(b"".join(group), np.int64)),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array([_bitmap(s) if len(s) else b"" for s in sets], pa.binary()),
                ],
                names=["doc_id", "n", "same", "grp", "prefix", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n long, same binary, grp long, prefix array<long>, bits binary")


def _differing(n: np.ndarray, bits: Sequence[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function of a set `i` and an array of others, all given by their sizes `n` and bitmaps.

    It tells the share of shingles that `i` and each other set do not have in
    common, at least; infinite if that is too many.
    """
    size = np.array([len(b) for b in bits])
    folded: dict[int, np.ndarray] = {}
    for width in np.unique(size).tolist():
        table = np.zeros((len(bits), width // 8), np.uint64)
        for i in np.flatnonzero((size == width) | (size == 2 * width)):
            table[i] = np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8), axis=0)
        folded[width] = table

    def differing(i: int, others: np.ndarray) -> np.ndarray:
        differ = np.full(len(others), np.inf)
        for width in {int(size[i]), int(size[i]) // 2} & folded.keys():
            at = size[others] >= width if width == size[i] else size[others] == width
            differ[at] = np.bitwise_count(folded[width][others[at]] ^ folded[width][i]).sum(axis=1, dtype=np.int64)
        both = n[others] + n[i]
        return np.where(differ * (100 + percent) <= both * (100 - percent), differ / both, np.inf)

    return differing


def _fitting(n: np.ndarray, i: int, left: np.ndarray, percent: int) -> np.ndarray:
    """Those of the rows `left`, ascending like their sizes `n`, whose size allows them to be similar to `i`."""
    return left[np.searchsorted(n[left], -(-n[i] * percent // 100)) : np.searchsorted(n[left], n[i] * 100 // percent, "right")]


def _closest(rows: dict[str, np.ndarray], bits: Sequence[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """A tree of the most similar pairs of one list, without those that cannot be similar enough.

    The tree grows by the pair whose bitmaps differ least (Prim's algorithm).
    If bitmaps told similarity exactly, its pairs would decide all components.
    """
    n, differing = rows["n"], _differing(rows["n"], bits, percent)
    left, least, nearest, i = np.arange(1, len(n)), np.full(len(n), np.inf), np.zeros(len(n), int), 0
    while len(left):
        fits = _fitting(n, i, left, percent)
        share = differing(i, fits)
        closer = fits[share < least[fits]]
        least[closer], nearest[closer] = share[share < least[fits]], i
        at = int(np.argmin(least[left]))
        i, left = int(left[at]), np.delete(left, at)
        if np.isfinite(least[i]):
            yield nearest[i], i


def _between_parts(rows: dict[str, np.ndarray], percent: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of one list that connect all rows which `near` pairs of separate parts connect, fewer than there are rows.

    `near` tells which of an array of rows are near a row.
    """
    n, part = rows["n"], rows["part"]
    left, reached = np.arange(len(n)), []
    while len(left) and (reached or (part[left] != part[left[0]]).any()):
        if not reached:
            reached, left = [left[0]], left[1:]
        i = reached.pop()
        fits = _fitting(n, i, left, percent)
        fits = fits[part[fits] != part[i]]
        found = fits[near(i, fits)] if len(fits) else fits
        if len(found):
            yield from ((i, j) for j in found)
            reached.extend(found)
            left = np.setdiff1d(left, found, assume_unique=True)


def _maybe_linked(rows: dict[str, np.ndarray], bits: Sequence[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """`_between_parts` for rows that may be similar enough by their bitmaps."""
    differing = _differing(rows["n"], bits, percent)
    return _between_parts(rows, percent, lambda i, others: np.isfinite(differing(i, others)))


def _linked(rows: dict[str, np.ndarray], sets: Sequence[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """`_between_parts` for rows that are similar enough by their sets."""
    n, differing = rows["n"], _differing(rows["n"], [_bitmap(s) for s in sets], percent)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        similar = np.isfinite(differing(i, others))
        others = others[similar]
        if len(others):
            shingles = np.concatenate([sets[j] for j in others])
            common = sets[i][np.minimum(np.searchsorted(sets[i], shingles), n[i] - 1)] == shingles
            both = np.add.reduceat(common, np.cumsum(n[others]) - n[others], dtype=np.int64)
            similar[similar] = 100 * both >= percent * (n[i] + n[others] - both)
        return similar

    return _between_parts(rows, percent, near)


def bundled(lists: DataFrame, size: Column | None = None) -> DataFrame:
    """`lists` (list, n) with the bundle of each list: more for more rows, so that no bundle outgrows a task.

    `size` tells the bytes of a row, by default those of a row with a bitmap.
    """
    # A bitmap takes 32 bytes or up to a quarter of the set's size, the other columns 32.
    size = F.greatest(F.lit(32), F.col("n") / 4) + 32 if size is None else size
    total = lists.agg(F.sum(size)).first()[0] or 0
    bundles = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / BUNDLE_BYTES))
    return lists.withColumn("bundle", F.pmod("list", F.lit(bundles)))


def _lists_of(slots: Column) -> Column:
    """The lists that a member `doc` of `list` goes to. With several `slots` it gets one, and slots meet in pairs."""
    slot = F.pmod(F.xxhash64("doc"), slots)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), slots - 1), lambda other: F.xxhash64("list", F.least(slot, other), F.greatest(slot, other)))
    return F.when(slots > 1, meets).otherwise(F.array("list"))


def _pairs(columns: dict[str, np.ndarray], values: Sequence, search: Callable[[dict[str, np.ndarray], Sequence], Iterator[tuple[int, int]]]) -> pa.Table:
    """Distinct pairs (a, b), a < b, that `search` finds among the rows of each list, sorted by size, and their `values`."""
    order = np.lexsort((columns["doc"], columns["n"], columns["list"]))
    columns = {c: v[order] for c, v in columns.items()}
    found = set()
    for start, stop in pairwise([0, *np.flatnonzero(np.diff(columns["list"])) + 1, len(order)]):
        if stop - start > 1:
            rows = {c: v[start:stop] for c, v in columns.items()}
            ends = ((int(rows["doc"][i]), int(rows["doc"][j])) for i, j in search(rows, [values[k] for k in order[start:stop]]))
            found.update((min(p), max(p)) for p in ends)
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _candidates(lists: DataFrame, percent: int, search: Callable) -> DataFrame:
    """Distinct pairs (a, b), a < b, that `search` finds in rows (bundle, list, doc, n, part, bits) of all lists."""

    def pairs(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ("list", "doc", "n", "part")}
        return _pairs(columns, table["bits"].to_pylist(), lambda rows, bits: search(rows, bits, percent))

    return lists.groupBy("bundle").applyInArrow(lambda t: pairs(t), "a long, b long").where("a != b").distinct()


def _missed(near: DataFrame, roots: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the components `roots` (node, root) wherever documents of `docs` are similar enough.

    `near` has pairs (a, b) that connect each document with all it may have a
    link to. Documents connected by them are compared in one place.
    """
    stage = table_stager(docs.sparkSession, "missed")

    def links(table: pa.Table) -> pa.Table:
        sets = [s for _, found in _sets(table.select(["text"]).combine_chunks().to_batches(), width) for s in found]
        columns = {c: table[c].to_numpy() for c in ("list", "doc", "part")} | {"n": np.array([len(s) for s in sets])}
        return _pairs(columns, sets, lambda rows, sets: _linked(rows, sets, percent))

    members = components(near)
    members = members.union(members.select("root", "root").distinct()).toDF("doc", "list")
    members = members.join(roots, F.col("doc") == F.col("node"), "left").select("doc", "list", F.coalesce("root", "doc").alias("part"))
    texts = docs.where("text is not null").select(F.col("doc_id").alias("doc"), "text")
    rows = stage(texts.join(members, "doc").distinct())
    slots = rows.groupBy("list").agg(F.ceil(F.sum(F.octet_length("text")) / LIST_TEXT).alias("slots"))
    lists = rows.join(slots, "list").select(F.explode(_lists_of(F.col("slots"))).alias("list"), "doc", "part", "text")
    # Hashes take some more bytes than the text they are made of.
    return bundled(lists, 2 * F.octet_length("text") + 32).groupBy("bundle").applyInArrow(lambda t: links(t), "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough, counted exactly."""

    def shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = shingles(x.as_py()), shingles(y.as_py())
                both = len(x & y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = table_stager(docs.sparkSession, "texts")(docs.where("text is not null").select("doc_id", "text").join(ends, "doc_id"))
    x, y = texts.toDF("a", "x"), texts.toDF("b", "y")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long").distinct()


def _shared_prefixes(groups: DataFrame, percent: int) -> DataFrame:
    """`(grp, list, rows)`: the prefix shingles (`list`) each group may share with one of fitting size.

    Sizes fall into bands, and sets similar enough lie at most three bands
    apart. One bit per band, modulo 64, tells which sizes a list holds. A
    group alone in its band with no band near it has no partner there.
    """
    band = F.floor(F.log("n") * (2 / math.log(100 / min(percent, 99)))).cast("int")
    shared = groups.select("grp", "members", band.alias("band"), F.explode("prefix").alias("list"))
    lists = shared.groupBy("list").agg(F.count("*").alias("groups"), F.sum("members").alias("rows"), F.expr("bit_or(shiftleft(1L, band))").alias("bands"))
    near = " | ".join(f"shiftleft(1L, band + {step})" for step in (-3, -2, -1, 1, 2, 3))
    fits = F.expr(f"groups > bit_count(bands) OR (bands & ({near})) != 0")
    return shared.join(lists.where("groups > 1"), "list").where(fits).select("grp", "list", "rows")


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Documents link when their sets of `width`-word shingles, A-Z in lower case,
    have at least `percent` per cent of their union in common. component_id is
    the smallest doc_id reachable. Texts without words, or null, link with
    nothing. Rows that share a doc_id count as one document; rows without one
    link with nothing and have no component.
    """
    stage = table_stager(docs.sparkSession, "near_copies")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stage(signatures(docs, width, percent))
    first = signed.where("n > 0 and doc_id is not null").groupBy("same").agg(F.min(F.struct("doc_id", "n", "grp", "prefix", "bits")).alias("s"))
    first = stage(first.select("same", F.col("s.doc_id").alias("doc"), "s.n", "s.grp", "s.prefix", "s.bits"))

    groups = first.groupBy("grp").agg(F.first("prefix").alias("prefix"), F.first("n").alias("n"), F.count("*").alias("members"))
    own = groups.where("members > 1").select("grp", F.col("grp").alias("list"), F.col("members").alias("rows"))
    lists = _shared_prefixes(groups, percent).union(own)
    # Long lists are split.
    members = lists.join(first.select("grp", "doc", "n", "bits"), "grp")
    lists = bundled(stage(members.select(F.explode(_lists_of(F.ceil(F.col("rows") / LIST_ROWS))).alias("list"), "doc", "n", "bits")))

    # The row number serves as part: to begin with, every document stands alone.
    tried = stage(_candidates(lists.withColumn("part", F.col("doc")), percent, _closest))
    links = stage(_verified(tried, docs, width, percent))
    roots = components(links)
    if links.count() < tried.count():
        parted = lists.join(roots, F.col("doc") == F.col("node"), "left").select("bundle", "list", "doc", "n", "bits", F.coalesce("root", "doc").alias("part"))
        roots = components(links.union(_missed(_candidates(parted, percent, _maybe_linked), roots, docs, width, percent)))
    classes = first.join(roots, F.col("doc") == F.col("node"), "left").select("same", F.coalesce("root", "doc").alias("component"))
    return signed.select("doc_id", "n", "same").join(classes, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def without_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """`docs` (doc_id, text) with one row of each group of near copies, that with the smallest doc_id.

    Rows are told apart by id and text, so rows that share an id but not their
    text are judged on their own, and of rows that repeat both one stays. Texts
    without words all stay.
    """
    stage = table_stager(docs.sparkSession, "without_near_copies")
    key = F.xxhash64("doc_id", "text")
    near = near_copies(docs.select(key.alias("doc_id"), "text"), width, percent).where("n_shingles > 0").select(F.col("doc_id").alias("key"), "component_id")
    rows = stage(near.distinct().join(docs.select(key.alias("key"), F.col("doc_id").alias("id")), "key"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("first")
    copies = stage(rows.join(rows.groupBy("component_id").agg(first), "component_id").groupBy("key", "first").count().where("key != first OR count > 1"))
    marked = docs.select(F.struct("*").alias("row"), "doc_id", "text", key.alias("key"))
    single = marked.join(copies, "key", "left_anti")
    repeated = marked.join(copies.where("key = first"), "key", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated).select("row.*")
