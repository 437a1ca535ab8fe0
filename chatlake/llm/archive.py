"""Web archives of pages as seekable Zstandard bundles.

Each task writes bundles of WARC records. Records are grouped into frames that
decompress on their own, and a seek table at the end of the file gives every
frame's size, so a reader fetches one frame instead of the whole bundle. An
index maps each record to its bundle, frame and offset within the frame.
A payload that another page has already is stored once; later pages get a
revisit record that refers to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.words import slices

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
LEAST_SHARED_BYTES = 100
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"
RECORDS = "page_id long, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder named by a URI or a local path."""
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:/", "/", 1))


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, digest: str) -> bytes:
    """One WARC record; `first` is the page that a revisit refers to, null for a response."""
    revisit = first is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Length": 0 if revisit else len(payload),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes]:
    """Headers and content of the record that begins at `offset`."""
    end = data.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    return headers, data[end + 4 : end + 4 + int(headers["Content-Length"])]


def _page(record_id: str) -> int | None:
    """The page that an id such as `<urn:page:7>` names."""
    number = record_id[10:-1]
    return int(number) if number else None


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, which decompressors skip: compressed and full size of each frame."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def frames_of(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    found, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((start, compressed))
        start += compressed
    return found


class _Bundle:
    """A bundle being written. Its name is new each time, so a repeated task never touches it."""

    def __init__(self, folder: str):
        storage, inner = _storage(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = storage.open_output_stream(f"{inner}/{self.name}", compression=None)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.written, self.held, self.rows = 0, bytearray(), []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.rows.append((page_id, len(self.held), len(data)))
        self.held += data

    def flush(self) -> list[tuple]:
        """End the frame; returns its index rows."""
        if not self.rows:
            return []
        packed = self.pack.compress(bytes(self.held))
        self.file.write(packed)
        rows = [(p, self.name, len(self.frames), self.written, len(packed), o, n) for p, o, n in self.rows]
        self.frames.append((len(packed), len(self.held)))
        self.written, self.held, self.rows = self.written + len(packed), bytearray(), []
        return rows

    def close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()


def first_pages(pages: DataFrame) -> DataFrame:
    """Payloads that several rows share: digest and the smallest page_id. One narrow aggregation."""
    return (
        pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy(F.sha2("html", 256).alias("shared"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .drop("n")
    )


def write(pages: DataFrame, folder: str) -> None:
    """Archive `pages` (page_id, url, html) in the new folder `folder`.

    Bundles go to `folder`/bundles and the index to the table `folder`/index.
    Payloads are the html in UTF-8 (null: empty). Of equal payloads of at
    least 100 bytes, the one with the smallest page_id is a response and the
    others revisit it; rows that repeat this very id are responses too, as are
    rows without an id whose payload has no numbered page.
    """
    bundles = f"{folder}/bundles"
    storage, inner = _storage(bundles)
    storage.create_dir(inner, recursive=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []
        for batch in slices(batches, "html"):
            for page_id, url, html, first, digest in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first", "digest")), strict=True):
                bundle = bundle or _Bundle(bundles)
                bundle.add(page_id, record(page_id, url, (html or "").encode(), first, digest))
                if len(bundle.held) >= FRAME_BYTES:
                    rows += bundle.flush()
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            if rows:
                yield _indexed(rows)
                rows = []
        if bundle:
            rows = bundle.flush()
            bundle.close()
            if rows:
                yield _indexed(rows)

    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    firsts = first_pages(pages)
    rows = pages.select("page_id", "url", "html", digest.alias("digest")).join(firsts, F.col("digest") == F.col("shared"), "left")
    rows = rows.withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    rows.select("page_id", "url", "html", "first", "digest").mapInArrow(pack, INDEX).write.parquet(f"{folder}/index")


def _indexed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])


def _row(data: bytes, offset: int, bundle: str) -> tuple[tuple, int]:
    """The record at `offset` as a row of `RECORDS`, and where it ends."""
    headers, payload = parse(data, offset)
    stop = data.index(b"\r\n\r\n", offset) + 8 + len(payload)
    digest, page, first = (headers.get(k, "") for k in ("WARC-Payload-Digest", "WARC-Record-ID", "WARC-Refers-To"))
    digest, kind = digest.removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {page} in {bundle}")
    return (_page(page), kind, _page(first), digest, int(headers["X-Payload-Length"]), payload if kind == "response" else None), stop


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in RECORDS.split(", ")])


def _unpacked(storage: fs.FileSystem, path: str, start: int, size: int) -> bytes:
    with storage.open_input_file(path) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def read(spark, folder: str) -> DataFrame:
    """All records of an archive: page_id, record_type, refers_to, digest, payload_bytes and payload.

    Each frame that the index names is fetched by its place in the bundle and
    unpacked once. Payloads are checked against their digests; that of a
    revisit is null.
    """
    bundles = f"{folder}/bundles"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, inner = _storage(bundles)
        for batch in batches:
            for name, frame in zip(batch["bundle"].to_pylist(), batch["frame"].to_pylist(), strict=True):
                with storage.open_input_file(f"{inner}/{name}") as file:
                    start, size = frames_of(file)[frame]
                data, rows, at = _unpacked(storage, f"{inner}/{name}", start, size), [], 0
                while at < len(data):
                    row, at = _row(data, at, name)
                    rows.append(row)
                yield _records(rows)

    frames = spark.read.parquet(f"{folder}/index").select("bundle", "frame").distinct()
    return frames.mapInArrow(unpack, RECORDS)


def fetch(pages: DataFrame, folder: str) -> DataFrame:
    """The archived records of `pages` (page_id), with the columns of `read` and whole payloads.

    The index gives each record's frame and its offset within the frame, so
    only frames that hold a wanted record are read, each once a task. A revisit
    comes with the payload of the response it refers to. Pages that are not in
    the archive have no row, repeated and null ids in `pages` count once or not at all.
    """
    bundles = f"{folder}/bundles"

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, inner = _storage(bundles)
        held, data = None, b""
        for batch in batches:
            for name, start, size, offset in zip(*(batch[c].to_pylist() for c in ("bundle", "frame_start", "frame_bytes", "offset")), strict=True):
                if held != (name, start):
                    held, data = (name, start), _unpacked(storage, f"{inner}/{name}", start, size)
                yield _records([_row(data, offset, name)[0]])

    def found(ids: DataFrame) -> DataFrame:
        places = index.join(ids.distinct(), "page_id", "left_semi").repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
        return places.mapInArrow(pick, RECORDS)

    index = pages.sparkSession.read.parquet(f"{folder}/index")
    records = found(pages.select("page_id"))
    # Rows that repeat an id are all responses with their own payload; the digest tells which one is meant.
    payloads = found(records.select(F.col("refers_to").alias("page_id")).where("page_id is not null"))
    payloads = payloads.where("payload is not null").groupBy(F.col("page_id").alias("refers_to"), "digest").agg(F.first("payload").alias("shared"))
    whole = records.join(payloads, ["refers_to", "digest"], "left").withColumn("payload", F.coalesce("payload", "shared"))
    return whole.select(*(c.split()[0] for c in RECORDS.split(", ")))
