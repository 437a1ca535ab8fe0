"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every prefix of a conversation has a digest. A count-min sketch of all digests
screens them: a count of one proves that only one conversation has the prefix,
so its node is complete where it stands. Only prefixes that others may share
are shuffled and grouped exactly.

Prefixes are told apart by 128 bits, the exclusive or of two 64-bit hashes of
every turn and its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.bitmaps import has_bits, set_bits
from chatlake.llm.words import mix
from chatlake.operators.blocks import with_running
from chatlake.plans.storage import table_stager

#: Turns of one conversation that are sorted together.
BLOCK_TURNS = 4096
#: Hash functions of the sketch, and cells of each at most. A full sketch proves less but never wrongly.
SKETCH_ROWS, SKETCH_CELLS = 4, 1 << 24
#: A parent of more than this share of all children is handed to every task; there are at most as many as the inverse.
HUB_SHARE = 1 / 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()
_PREFIX = ["p1", "p2"]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn of `turns` (conv_id, turn, role, text): the prefix that ends with it.

    Columns: conv, depth, last (whether the conversation ends here), chars,
    the digest p1, p2 of the prefix and q1, q2 of the one before.
    """
    stage = table_stager(turns.sparkSession, "prefixes")
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 60))).alias("block"),
        *(F.xxhash64(F.lit(i), *text).alias(f"h{i}") for i in (1, 2)),
        F.length(text[1]).cast("long").alias("chars"),
    )
    rows = stage(with_running(stage(rows), ["conv"], "block", [F.asc_nulls_first("turn"), "h1", "h2"], depth=(F.sum, F.lit(1))))
    here = {i: F.xxhash64("depth", f"h{i}") for i in (1, 2)}
    rows = with_running(rows, ["conv"], "block", ["depth"], **{f"p{i}": (F.bit_xor, here[i]) for i in (1, 2)})
    before = [F.col(f"p{i}").bitwiseXOR(here[i]).alias(f"q{i}") for i in (1, 2)]
    return rows.select("conv", "depth", (F.col("depth") == F.col("depth_total")).alias("last"), "chars", *_PREFIX, *before)


def _cells(batch: pa.RecordBatch, names: tuple[str, str], cells: int) -> np.ndarray:
    """The cell of each digest in every row of the sketch."""
    a, b = (batch[n].to_numpy().view(np.uint64) for n in names)
    return np.stack([mix(a + np.uint64(k) * b) % np.uint64(cells) + np.uint64(k * cells) for k in range(SKETCH_ROWS)])


def screened(rows: DataFrame) -> DataFrame:
    """`rows` of `prefixes` with `alone` and `parent_alone`: whether a sketch proves that no other conversation has the prefix."""
    cells = min(SKETCH_CELLS, max(1 << 10, 1 << (8 * rows.count()).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_cells(batch, ("p1", "p2"), cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["cell", "n"])

    sketch = rows.select("p1", "p2").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # An estimate of one needs nothing but the cells that hold more than one.
    crowded = rows.sparkSession.sparkContext.broadcast(set_bits(sketch.where("n > 1"), "cell", SKETCH_ROWS * cells))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = [~has_bits(crowded.value, _cells(batch, names, cells)).all(axis=0) for names in (("p1", "p2"), ("q1", "q2"))]
            alone[1] &= batch["depth"].to_numpy() > 1
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, alone)], names=[*batch.schema.names, "alone", "parent_alone"])

    return rows.mapInArrow(mark, "conv long, depth long, last boolean, chars long, p1 long, p2 long, q1 long, q2 long, alone boolean, parent_alone boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(p1, p2, ends_sha256) of the conversations `conv` that end at each prefix.

    Ids are sorted and joined in parallel; only the finished pieces of text of
    one prefix meet in a task, which reads them one after the other.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (batch[c].to_numpy() for c in (*_PREFIX, "conv"))
            cuts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else []
            pieces = [",".join(map(str, part.tolist())) for part in np.split(conv, cuts[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays([pa.array(x[cuts] if len(a) else x) for x in (a, b, conv)] + [pa.array(pieces, pa.string())], names=[*_PREFIX, "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, found = None, None
        for batch in batches:
            done = []
            for a, b, piece in zip(*(batch[c].to_pylist() for c in (*_PREFIX, "piece")), strict=True):
                if (a, b) == key:
                    found.update(b"," + piece.encode())
                else:
                    if key:
                        done.append((*key, found.hexdigest()))
                    key, found = (a, b), hashlib.sha256(piece.encode())
            yield _rows(done)
        if key:
            yield _rows([(*key, found.hexdigest())])

    def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=[*_PREFIX, "ends_sha256"])

    ordered = ends.repartitionByRange(*_PREFIX, "conv").sortWithinPartitions(*_PREFIX, "conv")
    pieces = ordered.mapInArrow(join, "p1 long, p2 long, first long, piece string")
    return pieces.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "first").mapInArrow(digest, "p1 long, p2 long, ends_sha256 string")


def _with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """`children` (conv, depth, q1, q2) with `parent`, the smallest conversation of the node q1, q2.

    A few nodes may have most of the children. Those are handed to every task,
    so that no join key has more than a thousandth of all rows.
    """
    most = children.count() * HUB_SHARE
    parents = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv").alias("parent"), "n_children")
    hubs = F.broadcast(parents.where(F.col("n_children") > most).drop("n_children"))
    near = children.join(hubs, ["q1", "q2"])
    far = children.join(hubs, ["q1", "q2"], "left_anti").join(parents.where(F.col("n_children") <= most).drop("n_children"), ["q1", "q2"])
    return near.union(far).select("conv", "depth", "parent")


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix in `turns` (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest conversation with the prefix and depth its number
    of turns; together they name the node, and parent_conv_id with depth - 1
    names its parent. n_convs counts the conversations that begin with it,
    n_children and n_leaves the nodes right below and the ends of branches in its
    subtree. saved_tokens sums over the subtree the characters of last turns that need no
    second copy, and ends_sha256 digests the ascending ids of the conversations that end here.

    Turns are ordered by `turn`, nulls first, equal ones by content. A null role
    or text is empty. Turns without conv_id are left out. `turnless` lists
    conversations (conv_id) that have no turn at all.
    """
    stage = table_stager(turns.sparkSession, "prefix_trie")
    rows = stage(screened(stage(prefixes(turns))))
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "chars", *_PREFIX, "q1", "q2")]
    roots = rows.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if turnless is not None:
        roots = roots.union(turnless.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(True)).distinct())
    roots = roots.select("conv", "last", *zero, F.lit(False).alias("parent_alone"))
    shared = rows.where("NOT alone").drop("alone").unionByName(roots)

    node = ["depth", *_PREFIX]
    nodes = shared.groupBy(*node).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("chars", "q1", "q2", "parent_alone")))
    nodes = stage(nodes)
    heads = rows.where("alone AND NOT parent_alone").select("conv", "depth", "q1", "q2")
    children = stage(nodes.where("depth > 0 AND NOT parent_alone").select("conv", "depth", "q1", "q2").union(heads))
    born = children.groupBy(F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(born, _PREFIX, "left").fillna(0, ["n_children"]))

    # What a node adds stands at its smallest conversation, so every subtree adds up over its conversations.
    value = nodes.select("conv", "depth", *_PREFIX, (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"), F.lit(True).alias("value"))
    tails = rows.where("alone AND last").select("conv", "depth", *_PREFIX, F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(True))
    asked = shared.select("conv", "depth", *_PREFIX, F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(False))
    path = value.union(tails).union(asked).withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS))
    path = with_running(path, ["conv"], "block", ["depth", "value"], leaves=(F.sum, F.col("leaf")), saved=(F.sum, F.col("saving")))
    below = path.where("NOT value").groupBy(*node).agg(*(F.sum(F.col(f"{c}_total") - F.col(c)).alias(c) for c in ("leaves", "saved")))

    parents = stage(_with_parents(children, nodes))
    ends = _end_digests(shared.where("last").select(*_PREFIX, "conv"))
    exact = nodes.join(below, node).join(ends, _PREFIX, "left").join(parents, ["conv", "depth"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("parent_alone"), F.col("conv")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    one, alone = F.lit(1).cast("long"), rows.where("alone")
    own = F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(F.lit(NO_ENDS))

    def tail(part: DataFrame, parent: str) -> DataFrame:
        return part.select("conv", "depth", parent, one, (~F.col("last")).cast("long"), one, F.lit(0).cast("long"), own)

    first = alone.where("NOT parent_alone").join(parents, ["conv", "depth"])
    return exact.union(tail(alone.where("parent_alone"), "conv")).union(tail(first, "parent"))
