"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as
Parquet and read again before the next one starts, so a failed stage is run
again from its input alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import fuzzy_groups, leaks, mixing, personal_data, quality_model
from storepulse.llm.common import stored
from storepulse.session import prepare


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return quality_model.good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return fuzzy_groups.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return leaks.clean_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or cut the sources to their target weights."""
    return mixing.mix_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the table ``documents`` under ``root``."""
    docs = prepare(spark).read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
