"""The corpus operators as jobs: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyaltyspark.llm import (
    centroids,
    decontamination,
    language,
    line_quality,
    mixture,
    near_duplicates,
    page_text,
    repeated_text,
    secrets,
    shared_lines,
    token_counts,
    web_archive,
)
from loyaltyspark.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a benchmark item."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.language_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return line_quality.quality_report(read_table(spark, folder, "documents"))


def exposed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and which of them look live."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixed corpus takes each document."""
    return mixture.mixture_report(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as archived and read back."""
    return web_archive.archive_pages(read_table(spark, folder, "pages"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that several documents share."""
    return shared_lines.shared_line_report(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding."""
    return centroids.centroid_clusters(read_table(spark, folder, "embeddings"))
