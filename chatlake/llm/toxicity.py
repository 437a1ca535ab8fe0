"""Toxic documents, found by a learned lexicon that tolerates misspellings.

Words and word stems that set toxic documents apart are learned from labelled
rows and kept in a trie. A word is looked up by running its Levenshtein
automaton along the trie, so one wrong, missing or extra letter still matches,
unless that spelling is itself an ordinary word. The text around a match
tells quotation from abuse: a term within quotation marks counts for less.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.llm.sampling import bounded, held_out

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 8_000
LEXICON_SIZE = 2_000
#: A term must occur in so many toxic documents, and in this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.015
STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5
THRESHOLD = 0.3
WINDOW_CHARS = 40
QUOTED, MISSPELLED = 0.25, 0.8
_WORD = re.compile(r"[^\W_]+")
_QUOTE = re.compile("[\"“”„«»‘’]")
#: The same sign as a closing quotation mark, but within a word.
_APOSTROPHE = re.compile(r"(?<=[^\W\d_])’(?=[^\W\d_])")
_SEEN = 300_000


class Lexicon:
    """Weighted terms in a trie. A term that ends with `*` is a stem: any ending may follow."""

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.root: dict = {}
        self.ordinary = ordinary
        self._hits: dict[str, float] = {}
        self._misses: set[str] = set()
        words = [t for t in terms if not t.endswith("*") and len(t) >= FUZZY_LENGTH]
        # One edit leaves the first or the last two letters of a word as they are.
        self._heads, self._tails = {t[:2] for t in words}, {t[-2:] for t in words}
        self._exact = {t: w for t, w in terms.items() if not t.endswith("*")}
        self._stems = {t[:-1]: w for t, w in terms.items() if t.endswith("*")}
        for term in words:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = terms[term]

    def _near(self, word: str) -> float:
        """Largest weight of a term within one edit of `word`.

        Bit i of a state says that i letters of the word are read, `exact`
        without an edit and `edited` with one.
        """
        letters: dict[str, int] = {}
        for i, c in enumerate(word):
            letters[c] = letters.get(c, 0) | 1 << i
        end, best = 1 << len(word), 0.0
        stack = [(self.root, 1, 2)]
        while stack:
            node, exact, edited = stack.pop()
            for letter, child in node.items():
                if not letter:
                    if (exact | edited) & end:
                        best = max(best, child)
                    continue
                same = letters.get(letter, 0)
                now = (exact & same) << 1
                then = (edited & same) << 1 | exact << 1 | exact | now << 1
                if now | then:
                    stack.append((child, now, then))
        return best

    def weight(self, word: str) -> float:
        """How strongly `word` speaks for a toxic text; 0 if it matches nothing."""
        if word in self._exact:
            return self._exact[word]
        stem = max((self._stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) > n), default=0.0)
        if stem or word in self.ordinary or len(word) < FUZZY_LENGTH - 1:
            return stem
        return MISSPELLED * self._near(word) if word[:2] in self._heads or word[-2:] in self._tails else 0.0

    def matches(self, text: str) -> dict[str, float]:
        """The matching words of a lower-case text, each with its weight."""
        words = set(_WORD.findall(text))
        for word in words - self._misses - self._hits.keys():
            if found := self.weight(word):
                self._hits[word] = found
            else:
                self._misses.add(word)
        if len(self._misses) > _SEEN:
            self._misses.clear()
        return {w: self._hits[w] for w in words & self._hits.keys()}

    def evidence(self, text: str | None) -> float:
        """Sum of the weights of all matches in a text, quoted ones counted less."""
        text = (text or "").lower()
        found = self.matches(text)
        total = 0.0
        if found:
            text = _APOSTROPHE.sub("'", text)
            for m in _WORD.finditer(text):
                if weight := found.get(m[0]):
                    before, after = text[max(0, m.start() - WINDOW_CHARS) : m.start()], text[m.end() : m.end() + WINDOW_CHARS]
                    total += weight * (QUOTED if len(_QUOTE.findall(before)) % 2 and _QUOTE.search(after) else 1)
        return total


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per term, summed over the partition."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            (toxic if label.as_py() else clean).update(_terms(text.as_py() or ""))
    terms = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_pydict({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]}, pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))


class Model:
    """A lexicon and the slope and offset that turn its evidence into a score."""

    def __init__(self, lexicon: Lexicon, slope: float, offset: float):
        self.lexicon, self.slope, self.offset = lexicon, slope, offset

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.slope * math.log1p(self.lexicon.evidence(text)) + self.offset)))


def _logistic(points: list[tuple[float, int]], ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method."""
    slope = offset = 0.0
    for _ in range(30):
        g0 = g1 = h01 = 0.0
        h00 = h11 = 1e-6
        for x, y in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            w = p * (1 - p)
            g0, g1 = g0 + y - p, g1 + (y - p) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        g0, g1, h00, h11 = g0 - 0.1 * ridge * offset, g1 - ridge * slope, h00 + 0.1 * ridge, h11 + ridge
        det = h00 * h11 - h01 * h01
        offset, slope = offset + (h11 * g0 - h01 * g1) / det, slope + (h00 * g1 - h01 * g0) / det
    return slope, offset


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Learn a model from the documents of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks.

    Held-out and unlabelled documents are left out, and a hash picks about
    `most` of the rest. Without any toxic document, every score is low.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded(marked, most)
    # At most TRAINING_ROWS pairs of numbers, so every executor can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    terms = texts.mapInArrow(_counted, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    telling = terms.where(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * bad)).withColumn("weight", odds).where((F.col("weight") > 3) & (F.col("clean") * 50 <= F.col("toxic")))
    lexicon = {r["term"]: r["weight"] for r in telling.orderBy(F.desc("toxic"), "term").limit(LEXICON_SIZE).collect()}
    draft = Lexicon(lexicon)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(draft.evidence(t.as_py()), y.as_py(), [w for w in draft.matches((t.as_py() or "").lower()) if w not in draft._exact] if not y.as_py() else []) for t, y in zip(batch["text"], batch["toxic"], strict=True)]
            yield pa.RecordBatch.from_pydict({"evidence": [r[0] for r in rows], "toxic": [r[1] for r in rows], "variants": [r[2] for r in rows]}, pa.schema([("evidence", pa.float64()), ("toxic", pa.int64()), ("variants", pa.list_(pa.string()))]))

    rows = texts.mapInArrow(measured, "evidence double, toxic long, variants array<string>").collect()
    ordinary = frozenset(w for r in rows for w in r["variants"])
    clean = [(0.0 if set(r["variants"]) else math.log1p(r["evidence"]), 0) for r in rows if not r["toxic"]]
    return Model(Lexicon(lexicon, ordinary), *_logistic(clean + [(math.log1p(r["evidence"]), 1) for r in rows if r["toxic"]]))


def scored(df: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """`df` with the toxicity of column `text`, from 0 to 1, in a new column `score`.

    Null and empty texts get the score of a text without any match. All other
    columns are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return df.withColumn(score, toxicity(F.col(f"`{text}`")))
