"""Comparing embedding vectors: near duplicates, and nearest neighbours along space-filling curves."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.components import components, local_roots
from chatlake.plans.storage import table_stager

THRESHOLD = 0.9
BLOCK_ROWS = 8192
TILE_ROWS = 1024
DIMENSIONS_PER_STEP = 16
#: More than rounding can add to a cosine. Pairs this close to the threshold are decided on the vectors as given.
SLACK = 1e-9

CURVES = 4
CURVE_DIMENSIONS, CURVE_BITS = 8, 6
#: Share of all rows that a query meets along each curve.
WINDOW = 0.5
CURVE_BLOCK_ROWS = 1024


def usable(embedding: str | Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    column = F.col(embedding) if isinstance(embedding, str) else embedding
    whole = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(whole & F.exists(column, lambda x: x != 0), F.lit(False))


def _components(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows in double precision, scaled by powers of two so that no square overflows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as rows of unit length, in double precision."""
    rows = _components(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of `x` and the same row of `y`. Equal pairs always give equal results."""
    dot, xx, yy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, y), (x, x), (y, y)))
    return np.clip(dot / np.sqrt(xx) / np.sqrt(yy), -1, 1)


def _lengths(rows: DataFrame) -> list[int]:
    """Number of components of the vectors in `rows`, each once; 0 if there are none."""
    return [r[0] for r in rows.select(F.size("embedding")).distinct().collect()] or [0]


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of largest spread of all unit vectors, as columns, the largest first.

    Each task sums up products of coordinates; only one such table comes back.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["embedding"])
                total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    size = int(len(cells) ** 0.5)
    table = np.zeros(len(cells))
    for cell, value in cells:
        table[cell] = value
    return np.linalg.eigh(table.reshape(size, size))[1][:, ::-1] if size else np.eye(0)


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float, step: int = DIMENSIONS_PER_STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of `x` and of `y`, turned to principal axes, whose cosine reaches `threshold` less `SLACK`, and that cosine.

    Products are summed over the leading axes first. What the remaining axes
    can add is at most the product of the two remaining lengths, so a pair is
    given up as soon as even that would not reach the threshold.
    """
    left = [np.sqrt(np.maximum(1 - np.cumsum(m * m, axis=1), 0)) for m in (x, y)]
    bound = left[0][:, step - 1 : step] * left[1][:, step - 1] if x.shape[1] > step else 0.0
    a, b = np.nonzero(x[:, :step] @ y[:, :step].T + bound >= threshold - SLACK)
    total = np.einsum("ij,ij->i", x[a, :step], y[b, :step])
    for start in range(step, x.shape[1], step):
        stop = min(start + step, x.shape[1])
        total += np.einsum("ij,ij->i", x[a, start:stop], y[b, start:stop])
        keep = total + left[0][a, stop - 1] * left[1][b, stop - 1] * (stop < x.shape[1]) >= threshold - SLACK
        a, b, total = a[keep], b[keep], total[keep]
    return a, b, total


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding).

    Vectors of the same length link when their cosine is at least `threshold`;
    n_links counts the others linked directly and component_id is the smallest
    vec_id reachable. Unusable vectors (null, zero or with null or non-finite
    components) and rows without an id link with nothing. Equal vectors are
    compared once. Blocks of about `block_rows` vectors, in the order of the
    first axis, meet only if that axis alone does not keep them apart.
    """
    stage = table_stager(vectors.sparkSession, "near_duplicates")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    distinct = stage(rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = [_links(distinct.where(F.size("embedding") == length), threshold, block_rows, stage) for length in _lengths(distinct)]
    found = reduce(DataFrame.union, found)
    roots = components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    classes = classes.select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    usable_row = F.when(usable("embedding") & F.col("vec_id").isNotNull(), F.col("embedding"))
    joined = vectors.select(F.col("vec_id").cast("long"), usable_row.alias("embedding")).join(classes, F.col("embedding") == F.col("same"), "left")
    component = F.coalesce("root", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _links(distinct: DataFrame, threshold: float, block_rows: int, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links among `distinct` vectors of one length (id, copies, embedding).

    Rows have either `links`, how many vectors `id` links with in one pair of
    blocks, or `other`, an id that `id` is connected with.
    """
    axes = principal_axes(distinct)
    embedding = dict(distinct.dtypes)["embedding"]

    def first_axis(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "copies", "embedding")), pa.array(_matrix(batch["embedding"]) @ axes[:, 0])], names=["id", "copies", "embedding", "x"])

    placed = stage(distinct.mapInArrow(first_axis, f"id long, copies long, embedding {embedding}, x double"))
    blocks = max(1, -(-placed.count() // block_rows))
    edges = np.array(placed.approxQuantile("x", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else [])
    # Unit vectors with this cosine are at most so far apart along any axis, so the blocks that one meets are neighbours.
    reach = (2 - 2 * threshold) ** 0.5 + SLACK
    first = np.searchsorted(edges, np.append(-2.0, edges) - reach)
    last = np.searchsorted(edges, np.append(edges, 2.0) + reach, "right")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.searchsorted(edges, batch["x"].to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "copies", "embedding")), *map(pa.array, (block, first[block], last[block]))], names=["id", "copies", "embedding", "block", "first", "last"])

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "block"))
        given, turned = _components(table["embedding"]), _matrix(table["embedding"]) @ axes
        xs, ys = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links = np.zeros(len(ids), np.int64)
        a_ends, b_ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in range(0, len(xs), TILE_ROWS):
            for j in range(i if low == high else 0, len(ys), TILE_ROWS):
                x, y = xs[i : i + TILE_ROWS], ys[j : j + TILE_ROWS]
                a, b, cosine = similar_pairs(turned[x], turned[y], threshold)
                a, b = x[a], y[b]
                close = np.flatnonzero(cosine < threshold + SLACK)
                keep = np.ones(len(a), bool)
                keep[close] = cosines(given[a[close]], given[b[close]]) >= threshold
                if low == high and i == j:
                    keep &= a < b
                a, b = a[keep], b[keep]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                if len(a):
                    nodes, roots = local_roots(ids[a], ids[b])
                    a_ends.append(nodes)
                    b_ends.append(roots)
        a, b = np.concatenate(a_ends), np.concatenate(b_ends)
        none = pa.nulls(len(a), pa.int64())
        some = links > 0
        return pa.table({"id": pa.concat_arrays([pa.array(ids[some]), pa.array(a)]), "links": pa.concat_arrays([pa.array(links[some]), none]), "other": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(b)])})

    dealt = placed.mapInArrow(deal, f"id long, copies long, embedding {embedding}, block long, first long, last long")
    dealt = dealt.withColumn("other", F.explode(F.sequence("first", "last"))).select("id", "copies", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return stage(dealt.groupBy("low", "high").applyInArrow(lambda t: compare(t), "id long, links long, other long"))


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place along the Hilbert curve of each row of `cells`, whole numbers below 2**bits."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotation and reflection of each level
        for i in range(n):
            high = (x[:, i] & q) != 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(high, q - 1, swap)
            x[:, i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[:, n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> bit & 1)
    return key


def nearest(vectors: DataFrame, queries: Column, k: int = 5, curves: int = CURVES, window: float = WINDOW, block_rows: int = CURVE_BLOCK_ROWS) -> DataFrame:
    """The `k` nearest rows found for each row of `vectors` (vec_id, embedding) where `queries` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. Vectors meet others of their own
    length. Equal vectors are placed and searched once, with the smallest ids
    that a result can need. Every vector lies on `curves` Hilbert curves
    through projections that are turned and shifted differently. Along each, a
    query meets the share `window` of all vectors next to it, in blocks of
    about `block_rows`; the windows merge and the best rows stay. Unusable
    vectors and rows without an id take no part. An id that repeats with
    different vectors appears once per query, with the nearest of them.
    """
    stage = table_stager(vectors.sparkSession, "nearest")
    rows = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False))).select(F.col("vec_id").cast("long"), "embedding", "is_query")
    rows = rows.where(usable("embedding") & F.col("vec_id").isNotNull())
    # One more than `k`, as a query may find itself.
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ids = rows.select("embedding", "vec_id").distinct().withColumn("place", smallest).where(F.col("place") <= k + 1)
    ids = ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.groupBy("embedding").agg(F.max("is_query").alias("is_query"))
    distinct = stage(ids.join(asked, "embedding").select(F.col("ids")[0].alias("id"), "ids", "embedding", "is_query"))
    found = [_neighbours(distinct.where(F.size("embedding") == length), length, k + 1, curves, window, block_rows, stage) for length in _lengths(distinct)]
    found = stage(reduce(DataFrame.union, found))

    def best(found: DataFrame, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        return found.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= most)

    near = best(found.toDF("query", "vec_id", "score"), k + 1).withColumnRenamed("vec_id", "id")
    near = best(near.join(distinct.select("id", "ids"), "id").select("query", F.explode("ids").alias("vec_id"), "score"), k + 1)
    lists = near.groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
    lists = lists.join(distinct.select(F.col("id").alias("query"), "embedding"), "query").select("embedding", "near")
    found = rows.where("is_query").join(lists, "embedding").select(F.col("vec_id").alias("query"), F.inline("near")).where("query != vec_id")
    return best(found, k).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")


def _neighbours(distinct: DataFrame, size: int, k: int, curves: int, window: float, block_rows: int, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(query_id, id, score): the `k` best vectors in every block that a query meets, itself included.

    `distinct` has vectors with `size` components (id, embedding, is_query).
    """
    chance = np.random.default_rng(7)
    dims = min(CURVE_DIMENSIONS, size)
    turns = [np.linalg.qr(chance.normal(size=(size, size)))[0][:, :dims] for _ in range(curves)] if size else []
    shifts = chance.uniform(0, 1, (curves, dims))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch["embedding"]) if len(batch) else np.empty((0, size))
            ids = batch["id"].to_numpy()
            for curve, turn in enumerate(turns):
                spread = np.clip((unit @ turn) * size**0.5 / 6 + 0.5, 0, 1) * ((1 << CURVE_BITS) - 2)
                # The last bits part near copies, on each curve differently, so any number of them can be cut into blocks.
                key = hilbert_keys((spread + shifts[curve]).astype(np.int64)) << 12 | (ids * (2654435761 + 2 * curve) >> 7 & 4095)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["embedding"], batch["is_query"], pa.array(np.full(len(ids), curve, np.int32)), pa.array(key)], names=["id", "embedding", "is_query", "curve", "key"])

    placed = stage(distinct.select("id", "embedding", "is_query").mapInArrow(place, f"id long, embedding {dict(distinct.dtypes)['embedding']}, is_query boolean, curve int, key long"))
    blocks = max(1, -(-placed.count() // curves // block_rows))
    shares = [i / blocks for i in range(1, blocks)] or [0.0]
    edges = placed.groupBy("curve").agg(F.percentile_approx("key", shares, 100 * blocks).alias("edges"))
    reach = int(np.ceil(window * blocks / 2))
    placed = placed.join(F.broadcast(edges), "curve").withColumn("block", F.size(F.filter("edges", lambda e: e <= F.col("key"))) if blocks > 1 else F.lit(0)).drop("edges", "key")
    # At either end of a curve the window moves inwards, so that its width stays.
    start = F.greatest(F.lit(0), F.least(F.col("block") - reach, F.lit(blocks - 1 - 2 * reach)))
    visits = F.sequence(start, F.least(start + 2 * reach, F.lit(blocks - 1)))
    asked = placed.where("is_query").select(F.col("id").alias("query_id"), F.col("embedding").alias("vector"), F.col("curve").alias("on"), F.explode(visits).alias("at"))

    def search(questions: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(questions) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asking, ids = questions["query_id"].to_numpy(), rows["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        given, unit, ids = _components(rows["embedding"])[order], _matrix(rows["embedding"])[order], ids[order]
        out = []
        for start in range(0, len(asking), TILE_ROWS):
            vectors = questions["vector"].slice(start, TILE_ROWS)
            score = _matrix(vectors) @ unit.T
            best = _best(score, k) if len(ids) > k else np.tile(np.arange(len(ids)), (len(score), 1))
            asker = np.repeat(np.arange(len(score)), best.shape[1])
            out.append((asking[start + asker], ids[best.ravel()], cosines(_components(vectors)[asker], given[best.ravel()])))
        query, found, score = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"query_id": query, "id": found, "score": score})

    return asked.groupBy("on", "at").cogroup(placed.groupBy("curve", "block")).applyInArrow(lambda q, r: search(q, r), "query_id long, id long, score double")


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Columns of the `k` largest values of each row; of equal ones, the first columns."""
    least = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
    above = np.where(score > least, score, np.where(score == least, least, -np.inf))
    return np.argsort(-above, axis=1, kind="stable")[:, :k]
