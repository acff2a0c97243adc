"""Corpus jobs over the tables of a data folder: each reads ``documents`` and returns one result table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import decontaminate, language, licensing, mixing, mixture, passages, quality, simhash, spotsigs, tokens, webtext
from gaugeflow.llm.work import BLANKS, fold
from gaugeflow.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that small sources count for more, in shuffled order."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    field = quality.train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return docs.select("doc_id", (fold(docs["doc_id"], 5) == 0).alias("held_out"),
                       quality.quality(docs["text"], field).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat 50 words or more of an earlier one, and the digest of the rest."""
    cut = passages.cut_repeats(read(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices that documents or their lines consist of."""
    return licensing.scan(read(spark, data_dir, "documents"), licensing.known_licences(spark))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-signature fingerprints of every document and of an edited copy, with their likeness."""
    return spotsigs.compare_with_edits(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the place."""
    return decontaminate.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(fold(docs["doc_id"], 5) != 0))
    return docs.select("doc_id", (fold(docs["doc_id"], 5) == 0).alias("held_out"),
                       language.language(docs["text"], model).alias("p")).select("doc_id", "held_out", "p.*")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte-mixing model, and under single-word counts for comparison."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 7) == 2)
    scores = mixture.score(docs, "NOT held_out")
    return scores.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", (-F.col("score") * math.log2(10)).alias("bits"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the 32,000-piece vocabulary."""
    return tokens.count_tokens(read(spark, data_dir, "documents"), tokens.default_vocabulary())


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, found by weights that the pages with a marked article teach."""
    return webtext.extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
