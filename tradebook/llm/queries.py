"""The operators applied to the tables of a folder: ``{root}/documents.parquet`` and its neighbours."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import (
    byte_bpe,
    exact_duplicates,
    importance_resampling,
    licences,
    mixing,
    near_duplicates,
    nearest_neighbours,
    piece_counts,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_alignment,
    warc,
)
from tradebook.sources.checkpoints import work_folder


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it keeps the quality rules."""
    return quality_rules.quality_rules(_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    copies = exact_duplicates.exact_copies(_table(spark, root, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    marked = mixing.with_copies(_table(spark, root, "documents").select("doc_id", "text", "source"))
    return marked.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def licences_found(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.licence_scan(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a classifier that never saw the labels of a third of them."""
    docs = _table(spark, root, "documents")
    held_out = quality_classifier.held_out()
    model = quality_classifier.fit(docs, _table(spark, root, "labels").where(~held_out))
    scores = quality_classifier.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def piece_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens in every document under a unigram vocabulary."""
    return piece_counts.count_pieces(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC archives and read back."""
    path = work_folder(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).drop("url")


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level tokens, and the text that these decode to, as digests."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near copies and its number of links."""
    return near_duplicates.near_copies(_table(spark, root, "documents")).select("doc_id", "class_id", "n_links", "kept")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest."""
    kept = repeated_passages.without_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the ranks of the tenth that is drawn by it."""
    ranked = importance_resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over each other in every document."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.aligned(_table(spark, root, "documents"), *paths, keep=_sha256)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
