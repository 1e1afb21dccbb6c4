"""A training corpus from raw documents: filter, deduplicate, mix and pack.

``STAGES`` lists the steps.  Each takes ``(spark, docs, folder)`` and returns a
DataFrame; all but the last keep the columns of ``documents``.  ``run`` writes
each result to the shared workspace and reads it again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import exact_dedup, near_dedup, packing, toxicity
from starloom.llm.jobs import default_tokenizer, mix_sources
from starloom.llm.tables import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    classifier = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_toxicity(docs, classifier, score="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents chosen to meet the target weights of their sources."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus/{name}")
    return docs
