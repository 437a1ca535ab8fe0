"""Removing passages that an earlier document already has.

Every run of `width` words is a window with a rolling hash. Windows are dealt
out by hash in packed blocks, a few bytes each, and counted; those that also
start in a document with a smaller id are removed, and neighbouring ones merge
into maximal intervals. Each block first settles repeats within itself, so a
passage that a third of all documents share reaches a task once per block.

Windows are compared by 64-bit hashes: among n windows, about n * n / 2**65
pairs agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.words import hashed_words, slices, windows

WIDTH = 13
BLOCK_WINDOWS = 1 << 21
#: Windows that one part holds at most, on average. A part is compared in memory.
PART_WINDOWS = 1 << 23
_BLOCK = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("hashes", pa.binary())])


def _first(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by hash and document without repeated pairs; the last array marks
    pairs whose hash also has a smaller document."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    keep = new.copy()
    keep[1:] |= docs[1:] != docs[:-1]
    return hashes[keep], docs[keep], ~new[keep]


def _dealt(part: np.ndarray, known: bool, docs: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((docs, part))
    part, docs, hashes = part[order], docs[order], hashes[order]
    cuts = np.concatenate([np.flatnonzero(np.diff(part, prepend=-1)), [len(part)]])
    rows = [(int(part[a]), known, docs[a:b].tobytes(), hashes[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _BLOCK, strict=True)], schema=_BLOCK)


def part_count(docs: DataFrame) -> int:
    """Parts to deal the windows of `docs` (text) into: more for more text, so that no part outgrows a task."""
    # A word and the space after it take two bytes or more.
    windows_at_most = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-windows_at_most // PART_WINDOWS))


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document (doc_id) the hashes of its windows that a smaller doc_id has too.

    `found` holds them as packed 64-bit numbers. Documents without any are left out.
    """
    parts = part_count(docs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, size = [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            h, d, again = _first(np.concatenate(hashes), np.concatenate(ids))
            yield from _dealt((h[~again] % np.uint64(parts)).astype(np.int32), False, d[~again], h[~again])
            yield from _dealt((d[again] % parts).astype(np.int32), True, d[again], h[again])

        for batch in slices(batches, "text"):
            found, bounds = windows(*hashed_words(batch["text"]), width)
            hashes.append(found)
            ids.append(np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), np.diff(bounds)))
            size += len(found)
            if size >= BLOCK_WINDOWS:
                yield from block()
                hashes, ids, size = [], [], 0
        if size:
            yield from block()

    def gathered(table: pa.Table, known: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = [r for r in table.select(["known", "docs", "hashes"]).to_pylist() if r["known"] == known]
        return np.frombuffer(b"".join(r["docs"] for r in rows), np.int64), np.frombuffer(b"".join(r["hashes"] for r in rows), np.uint64)

    def counted(table: pa.Table) -> pa.Table:
        """Blocks of one range of hashes to blocks of repeated windows, dealt by document."""
        docs, hashes = gathered(table, False)
        hashes, docs, again = _first(hashes, docs)
        settled, same = gathered(table, True)
        docs, hashes = np.concatenate([docs[again], settled]), np.concatenate([hashes[again], same])
        return pa.Table.from_batches(_dealt((docs % parts).astype(np.int32), True, docs, hashes), _BLOCK)

    def listed(table: pa.Table) -> pa.Table:
        """One row per document from the blocks dealt to its part."""
        docs, hashes = gathered(table, True)
        order = np.argsort(docs, kind="stable")
        docs, hashes = docs[order], hashes[order]
        cuts = [0, *np.flatnonzero(np.diff(docs)) + 1]
        return pa.table({"doc_id": pa.array(docs[cuts]), "found": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(docs)], strict=True)], pa.binary())})

    block = "part int, known boolean, docs binary, hashes binary"
    packed = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(blocks, block)
    repeats = packed.groupBy("part").applyInArrow(lambda t: counted(t), block)
    return repeats.groupBy("part").applyInArrow(lambda t: listed(t), "doc_id long, found binary")


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents (doc_id, text) without the passages of `width` words or more that an earlier one has.

    Adds `kept` (the remaining words joined by one space), `n_words`,
    `removed` (intervals of word numbers, end exclusive) and returns doc_id
    with these. Windows are judged on the input. Rows with the same id count as one
    document, so they remove nothing from each other; a row without an id
    keeps all its words; a null text has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = windows(*hashed_words(batch["text"]), width)
            rows = []
            for i, (text, found) in enumerate(zip(batch["text"], batch["found"], strict=True)):
                words, intervals = (text.as_py() or "").encode().split(), []
                n = len(words)
                if found.as_py():
                    again = np.isin(hashes[bounds[i] : bounds[i + 1]], np.frombuffer(found.as_py(), np.uint64))
                    edges = np.zeros(n + 1, int)
                    np.add.at(edges, np.flatnonzero(again), 1)
                    np.add.at(edges, np.flatnonzero(again) + width, -1)
                    gone = np.diff((np.cumsum(edges) > 0).astype(int), prepend=0)
                    intervals = list(zip(np.flatnonzero(gone == 1).tolist(), np.flatnonzero(gone == -1).tolist(), strict=True))
                    for start, stop in reversed(intervals):
                        del words[start:stop]
                rows.append((b" ".join(words).decode(), n, [{"start": a, "stop": b} for a, b in intervals]))
            kept, n_words, removed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=["doc_id", "kept", "n_words", "removed"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.join(repeated_windows(docs, width), "doc_id", "left").mapInArrow(cut, "doc_id long, kept string, n_words long, removed array<struct<start: long, stop: long>>")
