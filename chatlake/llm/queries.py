"""Named analyses `(spark, folder) -> DataFrame` over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import archive, bpe, collocations, credentials, language, mixing, passages, private_data, shingle_join, toxicity, vectors
from chatlake.llm.sampling import held_out
from chatlake.session import new_run_dir
from chatlake.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = bpe.encoded(_table(spark, folder, "documents").select("doc_id", "text"), path)
    docs = bpe.decoded(docs.drop("text"), path, as_tokens=True)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cut = passages.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder and list the records read back from it."""
    target = new_run_dir(spark, "archive")
    archive.write(_table(spark, folder, "pages"), target)
    return archive.read(spark, target).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.with_spans(docs, private_data.fit(docs)).withColumn("base", F.filter("spans", lambda s: s["base"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data.BASE]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are nearly the same, by word shingles."""
    return shingle_join.near_copies(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embedding vectors with a cosine of 0.9 or more."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched along Hilbert curves."""
    return vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the documents no model learned from marked."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity.scored(docs, toxicity.fit(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, with the documents no model learned from marked."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identified(docs.select("doc_id", "text"), language.fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.share").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix weighted by source takes."""
    docs = mixing.mixed(_table(spark, folder, "documents"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.secrets(_table(spark, folder, "documents")).withColumn("base", F.filter("spans", lambda s: s["base"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, credentials.BASE)
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
