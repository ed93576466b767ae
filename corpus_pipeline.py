"""Prepare a training corpus: language, near duplicates, repeated passages, benchmark leaks, mixture.

Each stage takes the documents its predecessor kept and returns a table of
documents; the last adds sampling rates. ``run`` writes every stage's result to
the cluster's shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.benchmark_leaks import without_leaks
from aerolens.llm.language import with_known_language
from aerolens.llm.ngram_join import one_of_each_group
from aerolens.llm.repeated_text import without_repeats
from aerolens.llm.source_mixing import LANGUAGE_TARGETS, mix_domains
from aerolens.session import run_dir
from aerolens.sources.tables import table_path

PASSAGE_BYTES = 250  # 50 words of four letters and a blank


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about 50 words or more that occur more than once out of the texts."""
    return without_repeats(docs, PASSAGE_BYTES)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampling rates that bring the languages to their target shares of the tokens."""
    rates = mix_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
    return docs.drop(*(c for c in rates.columns if c != "doc_id")).join(rates, "doc_id")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
