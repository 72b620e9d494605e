"""From raw documents to token ids: filter by quality, remove copies, mix sources, encode.

Each stage takes the documents that the one before it kept. All but the last return the columns of
the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, quality_classifier
from tradebook.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, taught by the labels of the folder."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~quality_classifier.held_out())
    return quality_classifier.accepted(docs, quality_classifier.fit(docs, labels))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return exact_duplicates.without_exact_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each class of near copies."""
    return near_duplicates.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids of every document, and their number."""
    encoded = byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("source mix", mixed_sources),
    ("byte-level tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the folder's documents, storing what each returns."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
