"""From raw documents to training tokens in five stages, each a stored table.

Toxic documents go, one of each group of near copies stays, personal data is
masked, sources are mixed to their target weights, and the result is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import bpe, mixing, private_data, shingle_join, toxicity
from chatlake.session import new_run_dir
from chatlake.sources.tables import table_path

#: Words per shingle, and the per cent of their shingles that near copies have in common.
COPY_WIDTH, COPY_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels of `folder`, lets pass."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    scores = toxicity.scored(docs.select(F.struct("*").alias("row"), "text"), model)
    return scores.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return shingle_join.without_near_copies(docs, width=COPY_WIDTH, percent=COPY_PERCENT)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    masked = private_data.redacted(docs, private_data.fit(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("doc_id", "source", "ids")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each result is written and read again."""
    docs, target = spark.read.parquet(table_path(folder, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
