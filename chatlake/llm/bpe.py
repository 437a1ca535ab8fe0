"""Byte-pair encoding and decoding as streams with bounded lookahead.

The encoder never needs a whole word. Merges run in order of rank, so text
that follows can change an earlier token boundary only through a chain of
later merges, each reaching one left part further back. The longest such
chain in the merge list is the sufficient lookahead: tokens that end further
than that from the end of what was read are final and are emitted. Decoding
feeds token bytes to a byte-to-text state machine that holds back at most an
unfinished character.

Works with tokenizer files of the `tokenizers` library whose model is BPE with
word ends over byte-level symbols, after NFC, white space and lower case.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_CHARS = 1 << 16
#: Characters whose new words are merged side by side, in arrays far larger than the text.
GROUP_CHARS = 1 << 17
CACHED_WORDS = 150_000
_NO_MERGE = np.int32(2**31 - 1)
_SPACES = "\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACES}\p{{L}}\p{{N}}]+|\n")
_BLOCK_END = re.compile(f"[{_SPACES}]")
_WORDS = re.compile(f"[^{_SPACES}]+")
_ODD_SPACES = re.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_SYMBOLS = _byte_symbols()
_NOTHING = np.empty(0, np.int32)


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int:
    """Symbols that must follow a token boundary before it is certain.

    `merges` is in order of rank. A merge can move the difference between two
    continuations left by the length of its left part, if its right part
    begins with what an earlier merge of the chain left unmerged.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        right = right.removesuffix(end) if end else right
        far = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), far)
        longest = max(longest, far)
    return longest + 1


class _PairTable:
    """Ranks of merges by their pair of token ids, looked up for whole arrays at once."""

    BITS = 20
    FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.keys = np.append(self._key(left, right), np.uint64(2**64 - 1))
        self.slots = []
        rest = np.arange(len(left), dtype=np.int32)
        while len(rest):  # what collides goes to a further table
            slots = np.full(1 << self.BITS, len(left), np.int32)
            at = self._slot(self.keys[rest], len(self.slots))
            slots[at] = rest
            self.slots.append(slots)
            rest = rest[slots[at] != rest]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(self.FACTORS[table])) >> np.uint64(64 - self.BITS)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        found = np.full(len(keys), _NO_MERGE, np.int32)
        for table, slots in enumerate(self.slots):
            rank = slots[self._slot(keys, table)]
            np.copyto(found, rank, where=self.keys[rank] == keys)
        return found


class Encoder:
    """Text to token ids, equal to the library's `encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.end = model["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        self.inner = np.array([vocabulary[c] for c in _SYMBOLS], np.int32)
        self.last = np.array([vocabulary[c + self.end] for c in _SYMBOLS], np.int32)
        self.pairs = _PairTable(np.array([vocabulary[a] for a, _ in merges]), np.array([vocabulary[b] for _, b in merges]))
        self.results = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.sizes = {i: len(t.removesuffix(self.end)) for t, i in vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words: dict[str, bytes] = {}

    def _merged(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that are at hand to their ends, all merged side by side.

        `data` holds the bytes of all words and `length` their sizes. Each
        round joins the lowest-ranked pair of every word, from left to right,
        and sets finished words aside. Returns all ids and the number per word.
        """
        number, ends = np.arange(len(length)), np.cumsum(length)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        counts = np.zeros(len(length), np.int64)
        owners, finished = [_NOTHING], [_NOTHING]
        while len(number):
            starts = ends - length
            rank = np.append(self.pairs.ranks(ids[:-1], ids[1:]), _NO_MERGE)
            rank[ends - 1] = _NO_MERGE
            best = np.minimum.reduceat(rank, starts)
            ready = best == _NO_MERGE
            done = np.repeat(ready, length)
            counts[number[ready]] = length[ready]
            finished.append(ids[done])
            owners.append(np.repeat(number[ready], length[ready]))
            joins = np.flatnonzero((rank == np.repeat(best, length)) & (rank != _NO_MERGE))
            if len(joins):  # of overlapping pairs, every second one
                run = np.flatnonzero(np.diff(joins, prepend=-2) != 1)
                joins = joins[(np.arange(len(joins)) - np.repeat(run, np.diff(run, append=len(joins)))) % 2 == 0]
            done[joins + 1] = True
            ids[joins] = self.results[rank[joins]]
            length = np.add.reduceat(~done, starts, dtype=np.int64)[~ready]
            ids, number, ends = ids[~done], number[~ready], np.cumsum(length)
        return np.concatenate(finished)[np.argsort(np.concatenate(owners), kind="stable")], counts

    def _word(self, word: bytes) -> np.ndarray:
        return self._merged(np.frombuffer(word, np.uint8), np.array([len(word)]))[0]

    def stream(self, word: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one word that arrives in parts, each emitted once it is certain."""
        held = b""
        for part in word:
            held += part
            while len(held) > 8 * self.lookahead:
                # Its last symbol counts as a word's end here, which lookahead covers.
                done = 0
                for token in self._word(held[: 8 * self.lookahead]).tolist():
                    if done + self.sizes[token] > 7 * self.lookahead:
                        break
                    done += self.sizes[token]
                    yield token
                held = held[done:]
        if held:
            yield from self._word(held).tolist()

    def _long(self, word: str) -> bytes:
        return np.fromiter((i for p in _PIECES.findall(word) if p != "\n" for i in self.stream([p.encode()])), np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Put the ids of `words`, texts without white space, into the cache."""
        long = [w for w in words if len(w) > 2 * self.lookahead]
        self._words.update((w, self._long(w)) for w in long)
        words = [w for w in words if len(w) <= 2 * self.lookahead] if long else words
        if not words:
            return
        # Half a surrogate pair cannot occur in a text, so its bytes mark where pieces end.
        pieces = _PIECES.findall("\n".join(words) + "\n")
        data = np.frombuffer(("\ud800".join(pieces) + "\ud800").encode("utf-8", "surrogatepass"), np.uint8)
        marks = np.flatnonzero((data[:-1] == 0xED) & (data[1:] == 0xA0))
        starts = np.concatenate([[0], marks[:-1] + 3])
        length = marks - starts
        breaks = data[starts] == ord("\n")
        text = np.ones(len(data), bool)
        text[np.concatenate([marks, marks + 1, marks + 2, starts[breaks]])] = False
        ids, counts = self._merged(data[text], length[~breaks])
        before = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(~breaks)[breaks]] * 4
        flat = ids.astype(np.int32).tobytes()
        stops = before.tolist()
        self._words.update(zip(words, (flat[a:b] for a, b in zip([0, *stops], stops, strict=False)), strict=True))

    def _split(self, text: str) -> Iterator[list[str] | bytes]:
        """Lists of words, and the ids of special tokens between them."""
        start = 0
        while start < len(text):
            cut = _BLOCK_END.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
            stop = cut.start() if cut else len(text)
            block = text[start:stop]
            for part in self._special.split(block) if self._special and "<" in block else [block]:
                if part in self.special:
                    yield np.int32(self.special[part]).tobytes()
                    continue
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield _WORDS.findall(part) if _ODD_SPACES.search(part) else part.split()
            start = stop

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """For each text its ids as 32-bit integers; none for null."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [list(self._split(t)) for t in texts]
        words = set().union(*(part for parts in split for part in parts if isinstance(part, list)))
        if new := words - self._words.keys():
            if len(self._words) + len(new) > CACHED_WORDS:
                self._words.clear()
                new = words
            self._learn(list(new))
        known = self._words
        return [b"".join([b"".join(map(known.__getitem__, part)) if isinstance(part, list) else part for part in parts]) for parts in split]


def id_lists(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    """The token ids of each text. They are gathered in one buffer, as a batch has more bytes of ids than of text."""
    ids, ends = bytearray(), [0]
    for found in encoder.encode(t.as_py() for t in texts):
        ids += found
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


class Decoder:
    """Token ids to text."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        names = {i: t for t, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        end = tokenizer["model"]["end_of_word_suffix"] or ""
        values = {c: b for b, c in enumerate(_SYMBOLS)}
        special = {t["id"] for t in tokenizer["added_tokens"]}

        def raw(i: int, token: str) -> bytes:
            if i in special:
                return token.encode() + b" "
            closed = bool(end) and token.endswith(end)
            return bytes(values[c] for c in (token.removesuffix(end) if closed else token)) + b" " * closed

        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.bytes = [raw(i, names[i]) if i in names else b"" for i in range(max(names) + 1)]

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as soon as its characters are complete; a word end becomes a space."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if text := state.decode(self.bytes[i]):
                yield text
        if text := state.decode(b"", final=True):
            yield text

    def tokens(self, ids: pa.ListArray) -> pa.Array:
        """What the library's `decode` prints for files without a decoder: tokens joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(2)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _definition(df: DataFrame, path: str):
    """The tokenizer file, read once and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encoded(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`df` with the token ids of column `text` in a new column `ids` (replaced if present).

    Null and empty texts give an empty list. All other columns are kept.
    """
    definition = _definition(df, tokenizer_path)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(_encoder(definition.value), texts)

    return df.withColumn(ids, encode(F.col(f"`{text}`")))


def decoded(df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded", as_tokens: bool = False) -> DataFrame:
    """`df` with the text of the token ids in column `ids` in a new column `text`.

    Null and empty lists give an empty text. With `as_tokens` the result is
    the vocabulary's own spelling of the tokens, joined by spaces.
    """
    definition = _definition(df, tokenizer_path)

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        decoder = _decoder(definition.value)
        if as_tokens:
            return decoder.tokens(lists)
        return pa.array(["".join(decoder.stream(x.values.to_numpy())) for x in lists], pa.string())

    return df.withColumn(text, decode(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>"))))
