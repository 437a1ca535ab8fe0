"""The languages of a document as a mixture, from n-gram likelihoods.

Each language has a distribution over hashed four-byte sequences. A text is
read as a mixture of languages whose shares expectation-maximisation
estimates. Languages that do not pay for themselves under a penalised
likelihood are dropped, and the one with the largest share is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.sampling import bounded, held_out

#: Documents that the n-gram tables are learned from, at most.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 15
ROUNDS = 12
_LETTER = regex.compile(r"\p{L}")


def grams(text: str) -> np.ndarray:
    """How often each bucket of four-byte sequences occurs in the lower-case text."""
    data = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    code = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences by language and bucket, summed over the partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            if text.as_py():
                counts[lang.as_py()] = counts.get(lang.as_py(), 0) + grams(text.as_py())
    for lang, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], names=["lang", "bucket", "n"])


class Model:
    """Probabilities of all buckets (rows) in all languages (columns)."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    def mixture(self, counts: np.ndarray) -> np.ndarray:
        """Share of every language in a text with these bucket counts."""
        at = np.flatnonzero(counts)
        weight, chance = counts[at].astype(float), self.table[at]
        total = weight.sum()

        def estimate(chosen: np.ndarray) -> tuple[np.ndarray, float]:
            part = chance[:, chosen]
            share = np.full(len(chosen), 1 / len(chosen))
            for _ in range(ROUNDS if len(chosen) > 1 else 0):
                new = share * ((weight / (part @ share)) @ part) / total
                moved, share = np.abs(new - share).max(), new
                if moved < 0.01:
                    break
            return share, float(weight @ np.log(part @ share))

        chosen = np.arange(len(self.languages))
        share, fit = estimate(chosen)
        while len(chosen) > 1:  # each language costs half the logarithm of the text's length
            fewer = np.delete(chosen, share.argmin())
            next_share, next_fit = estimate(fewer)
            if fit - next_fit > 0.5 * np.log(total) + 0.02 * total:
                break
            chosen, share, fit = fewer, next_share, next_fit
        out = np.zeros(len(self.languages))
        out[chosen] = share
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """Main language and its share; `und` and 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return "und", 0.0
        share = self.mixture(grams(text))
        return self.languages[int(share.argmax())], float(min(1.0, share.max()))


def fit(docs: DataFrame, most: int = TRAINING_ROWS) -> Model:
    """Learn a model from `docs` (doc_id, text, lang).

    Held-out documents and those without a language or text are left out, and
    a hash picks about `most` of the rest.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "text", "lang")
    counts = bounded(known, most).select("text", "lang").mapInArrow(_counted, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[rows["bucket"].to_numpy(int), np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else []] += rows["n"].to_numpy(float)
    return Model(languages, table / table.sum(axis=0))


def identified(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`df` with a new column `language` (struct of `lang` and `share`) for column `text`.

    Texts that are null or have no letter give `und` with share 0. All other
    columns are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, share double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "share"])

    return df.withColumn("language", identify(F.col(f"`{text}`")))
