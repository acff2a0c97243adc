"""From raw documents to a training mix: filter, de-duplicate, decontaminate, then mix the sources.

``run(spark, data_dir)`` reads the tables ``documents``, ``labels`` and
``benchmark`` of a folder.  Every stage is written to the shared checkpoint
folder before the next one starts, so a lost executor costs no more than the
stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import decontaminate, mixing, passages, quality, simhash
from gaugeflow.llm.queries import read
from gaugeflow.llm.work import settle


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, doesn't reject."""
    return quality.keep_good(docs, quality.train(docs, read(spark, data_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else go."""
    cut = passages.cut_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, shuffled."""
    return mixing.mix(docs, mixing.tempered_weights(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", clean_documents),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made of a folder's documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
