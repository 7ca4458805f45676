"""Each text operator over its whole table, with production settings.

Every function takes (spark, root), where ``root`` holds one Parquet dataset
per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    chat,
    fuzzy_groups,
    leaks,
    mixing,
    ngram_scores,
    personal_data,
    quality_model,
    ranked_search,
    similar_groups,
    text_rules,
    tokens,
    url_rules,
)
from storepulse.session import prepare


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")


#: A blocked top-level domain with an allowed corner, a blocked folder, and an allowed one.
URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def mixed_document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of all sources takes from each document."""
    mixed = mixing.mixed_sizes(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by host and path rules."""
    return url_rules.judge_urls(_table(spark, root, "pages"), spark.sql(URL_RULES))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation in its fullest form, as training text."""
    return chat.render_chats(_table(spark, root, "conversations"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 1,024-token window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(_table(spark, root, "documents"), path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_model.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it stays."""
    judged = text_rules.judge_texts(_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.personal_spans(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    counts = [personal_data.span_count(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = fuzzy_groups.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the corpus's own n-grams predict every document."""
    return ngram_scores.score_documents(_table(spark, root, "documents"), order=3)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their 3-word shingles, and the one of each group to keep."""
    groups = similar_groups.similar_text_groups(_table(spark, root, "documents"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark passage best."""
    return ranked_search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
