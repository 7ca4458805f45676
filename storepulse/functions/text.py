"""Text columns: phone masking, search tokens and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Search tokens: each Han character alone, or a maximal run of letters and
# digits that are not Han.  Text is lower-cased first.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(tel: Column | str) -> Column:
    """Characters 1-3, five asterisks, characters 9-11; null under 11 chars."""
    t = _col(tel)
    return F.when(
        F.length(t) >= 11,
        F.concat(t.substr(1, 3), F.lit("*****"), t.substr(9, 3)),
    )


def text_tokens(text: Column | str) -> Column:
    """Search tokens of a text in order of appearance; empty for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def keyword_tokens(keyword: str | None) -> list[str]:
    """Distinct tokens of a search keyword, in order of first appearance.

    Spark evaluates the rule of ``text_tokens`` on the one keyword, so names
    and keywords are always cut alike.
    """
    one = SparkSession.active().sql("SELECT 1 AS one")
    return one.select(F.array_distinct(text_tokens(F.lit(keyword).cast("string")))).first()[0]


def row_json(row_map: Column | str) -> Column:
    """A column-name to text map as one JSON object, null values omitted."""
    m = _col(row_map)
    return F.to_json(F.map_filter(m, lambda k, v: v.isNotNull()))
