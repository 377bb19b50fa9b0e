"""Prepare a training corpus: each stage takes the documents that the one before it kept.

``STAGES`` lists the stages in order. Every one but the last returns documents
with their original columns; the last returns the mixed corpus, in which
``copy`` numbers the repeats of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyaltyspark.llm import decontamination, language, mixture, near_duplicates, secrets
from loyaltyspark.llm.staging import stage
from loyaltyspark.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.remove_unclear(docs)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with live-looking secrets masked."""
    return secrets.mask_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, taken as often as their sources' weights ask for."""
    return mixture.mix_documents(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
