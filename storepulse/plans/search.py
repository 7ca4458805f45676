"""Faceted sale search over the wide sale table.

A sale hits a keyword when its product-name tokens include every token of
the keyword (any token, for the ``match_any`` form); a keyword without
tokens hits nothing.  Facets count hits per bucket, largest first with ties
by key and null keys skipped.  Shares are in tenths of a percent with ties
rounded upward; the middle age band is the remainder and may be -0.1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import keyword_tokens, percent_complement, percent_tenths, text_tokens
from storepulse.operators.relevance import bm25, match_all, match_any
from storepulse.operators.topn import global_rank, top_buckets
from storepulse.plans.sales import AS_OF, SALE_COLUMNS, anonymous_sales, sales

DATE = "2026-03-08"
KEYWORD = "widget"


def searchable_sales(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    table: str | None = None,
    buyers: bool = True,
) -> DataFrame:
    """The wide sale rows with a ``tokens`` column for matching; without their
    buyers' columns if ``buyers`` is false.

    With ``table``, the stored wide sale table (partitioned by ``dt``, as
    written by ``sale_detail_batch_repair``) is searched instead of joining
    the raw tables again, and a date filter reads one partition only.
    """
    if table:
        wide = spark.read.parquet(table).select(*SALE_COLUMNS)
    else:
        wide = sales(spark, root, as_of) if buyers else anonymous_sales(spark, root)
    return wide.withColumn("tokens", text_tokens("sku_name"))


def _on(df: DataFrame, d: str) -> DataFrame:
    return df.where(F.col("dt") == F.lit(dt.date.fromisoformat(d)))


def hits(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    d: str | None = None,
    table: str | None = None,
    buyers: bool = True,
) -> DataFrame:
    """Sales whose tokens include every keyword token, optionally on one date."""
    df = searchable_sales(spark, root, table=table, buyers=buyers)
    if d is not None:
        df = _on(df, d)
    return df.where(match_all(F.col("tokens"), keyword_tokens(keyword)))


def search_term(spark: SparkSession, root: str, term: str = "F") -> DataFrame:
    """Sales whose buyer gender equals ``term`` exactly; no scoring."""
    return sales(spark, root).where(F.col("user_gender") == F.lit(term)).select(
        "order_detail_id", "dt", "user_gender"
    )


def search_match_all(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """A date's sales whose product name holds every keyword token."""
    return hits(spark, root, keyword, d, table, buyers=False).select("order_detail_id", "sku_name")


def search_match_any(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """A date's sales whose product name holds at least one keyword token."""
    df = _on(searchable_sales(spark, root, table=table, buyers=False), d)
    return df.where(match_any(F.col("tokens"), keyword_tokens(keyword))).select("order_detail_id", "sku_name")


def search_bool(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    gender: str = "M",
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Date filter AND exact gender filter AND all-token keyword match."""
    df = hits(spark, root, keyword, d, table).where(F.col("user_gender") == F.lit(gender))
    return df.select("order_detail_id", "sku_name", "user_gender")


def search_total(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Keyword hits per date, zero for dates with sales but no hit."""
    df = searchable_sales(spark, root, table=table, buyers=False)
    hit = match_all(F.col("tokens"), keyword_tokens(keyword))
    return df.groupBy("dt").agg(F.sum(hit.cast("long")).cast("bigint").alias("total"))


def _facet(df: DataFrame, key: str, n: int) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("hits"))
    return top_buckets(counts, key, "hits", n)


def facet_gender(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """The two most frequent buyer genders among a date's hits."""
    return _facet(hits(spark, root, keyword, d, table), "user_gender", 2).select("user_gender", "hits")


def facet_age(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """The hundred most frequent buyer ages among a date's hits."""
    return _facet(hits(spark, root, keyword, d, table), "user_age", 100).select("user_age", "hits")


def facet_with_max(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Top ten products among a date's hits, with the oldest buyer age."""
    df = hits(spark, root, keyword, d, table).where(F.col("sku_id").isNotNull())
    counts = df.groupBy("sku_id").agg(
        F.count("*").alias("hits"), F.max("user_age").cast("double").alias("max_age")
    )
    return top_buckets(counts, "sku_id", "hits", 10).select("sku_id", "hits", "max_age")


def _share_counts(
    spark: SparkSession,
    root: str,
    keyword: str,
    table: str | None = None,
) -> DataFrame:
    df = searchable_sales(spark, root, table=table)
    hit = match_all(F.col("tokens"), keyword_tokens(keyword))
    return df.groupBy("dt").agg(
        F.sum(hit.cast("long")).alias("n"),
        F.sum((hit & (F.col("user_age") < 20)).cast("long")).alias("young"),
        F.sum((hit & (F.col("user_age") > 30)).cast("long")).alias("old"),
        F.sum((hit & F.col("user_gender").eqNullSafe("M")).cast("long")).alias("male"),
    )


def age_band_share(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Per date: percent of hits aged under 20, over 30, and the remainder."""
    c = _share_counts(spark, root, keyword, table)
    under = percent_tenths("young", "n")
    over = percent_tenths("old", "n")
    return c.select(
        "dt",
        under.alias("under_20"),
        over.alias("over_30"),
        percent_complement(under, over).alias("20_to_30"),
    )


def gender_share(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Per date: percent of hits with a male buyer, and the rest as female."""
    c = _share_counts(spark, root, keyword, table)
    male = percent_tenths("male", "n")
    return c.select("dt", male.alias("male"), percent_complement(male).alias("female"))


def percent_one_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Per date: share of all sales with a male buyer, and its complement."""
    c = sales(spark, root).groupBy("dt").agg(
        F.count("*").alias("n"), F.sum(F.col("user_gender").eqNullSafe("M").cast("long")).alias("c")
    )
    share = percent_tenths("c", "n")
    return c.select(
        "dt", "n", F.col("c").cast("bigint").alias("c"),
        share.alias("share"), percent_complement(share).alias("rest"),
    )


def scored_hits(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    table: str | None = None,
    buyers: bool = False,
) -> DataFrame:
    """All-date hits with their BM25 score over the whole sale collection."""
    corpus = searchable_sales(spark, root, table=table, buyers=buyers)
    kw = keyword_tokens(keyword)
    return corpus.where(match_all(F.col("tokens"), kw)).withColumn("score", bm25(corpus, "tokens", kw))


def search_relevance(
    spark: SparkSession,
    root: str,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """Every hit ranked by score, ties by line id; ranks are 1..n."""
    scored = scored_hits(spark, root, keyword, table).select("order_detail_id", "dt", "score")
    return global_rank(scored, [F.col("score").desc(), F.col("order_detail_id").asc()], "rank")


def _page(scored: DataFrame, page: int, size: int) -> DataFrame:
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    order = [F.col("score").desc(), F.col("order_detail_id").asc()]
    skip = (page - 1) * size
    top = scored.orderBy(*order).offset(skip).limit(size) if skip else scored.orderBy(*order).limit(size)
    return top.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + skip).cast("bigint"))


def search_page(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    page: int = 1,
    size: int = 5,
    keyword: str = KEYWORD,
    table: str | None = None,
) -> DataFrame:
    """One page of a date's hits in relevance order; pages start at 1."""
    scored = _on(scored_hits(spark, root, keyword, table), d)
    return _page(scored, page, size).select("order_detail_id", "score", "pos")


def sale_search_report(
    spark: SparkSession,
    root: str,
    d: str = DATE,
    keyword: str = KEYWORD,
    page: int = 1,
    size: int = 5,
    table: str | None = None,
) -> DataFrame:
    """The search response for a date, keyword and page, as one row:
    ``total`` hits, ``stat`` (age bands, then genders) and the ``detail``
    page of wide sale rows in relevance order."""
    scored = _on(scored_hits(spark, root, keyword, table, buyers=True), d)
    detail = _page(scored, page, size).agg(
        F.sort_array(
            F.collect_list(F.struct("pos", "score", *[F.col(c) for c in SALE_COLUMNS]))
        ).alias("detail")
    )
    counts = scored.agg(
        F.count("*").alias("total"),
        F.sum((F.col("user_age") < 20).cast("long")).alias("young"),
        F.sum((F.col("user_age") > 30).cast("long")).alias("old"),
        F.sum((F.col("user_gender") == "M").cast("long")).alias("male"),
    )
    under = percent_tenths(F.coalesce("young", F.lit(0)), "total")
    over = percent_tenths(F.coalesce("old", F.lit(0)), "total")
    male = percent_tenths(F.coalesce("male", F.lit(0)), "total")

    def option(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("name"), value.alias("value"))

    stat = F.array(
        F.struct(
            F.lit("age").alias("title"),
            F.array(
                option("under_20", under),
                option("over_30", over),
                option("20_to_30", percent_complement(under, over)),
            ).alias("options"),
        ),
        F.struct(
            F.lit("gender").alias("title"),
            F.array(option("male", male), option("female", percent_complement(male))).alias("options"),
        ),
    )
    return counts.select(
        F.lit(dt.date.fromisoformat(d)).alias("dt"),
        F.lit(keyword).alias("keyword"),
        F.lit(page).alias("page"),
        F.lit(size).alias("size"),
        F.col("total").cast("bigint").alias("total"),
        stat.alias("stat"),
        F.coalesce(detail.scalar(), F.array()).alias("detail"),
    )


# DuckDB tokens: each Han character alone, or a run of non-Han letters/digits.
_TOKENS_SQL = "regexp_extract_all(lower(sku_name), '\\p{Han}|(?:[^\\P{L}\\p{Han}]|\\p{N})+')"


def _search_sql(body: str) -> str:
    from storepulse.plans.sales import SALES_SQL

    return (
        SALES_SQL
        + """,
searchable AS (
  SELECT *, coalesce(""" + _TOKENS_SQL + """, []) AS tokens FROM sales
),
hits AS (SELECT * FROM searchable WHERE list_contains(tokens, 'widget'))
"""
        + body
    )


SEARCH_TERM_SQL = _search_sql("SELECT order_detail_id, dt, user_gender FROM sales WHERE user_gender = 'F'")
SEARCH_MATCH_ALL_SQL = _search_sql(
    "SELECT order_detail_id, sku_name FROM hits WHERE dt = DATE '2026-03-08'"
)
SEARCH_MATCH_ANY_SQL = _search_sql(
    "SELECT order_detail_id, sku_name FROM searchable WHERE dt = DATE '2026-03-08' AND list_has_any(tokens, ['widget'])"
)
SEARCH_BOOL_SQL = _search_sql(
    "SELECT order_detail_id, sku_name, user_gender FROM hits WHERE dt = DATE '2026-03-08' AND user_gender = 'M'"
)
SEARCH_TOTAL_SQL = _search_sql(
    "SELECT dt, CAST(sum(CASE WHEN list_contains(tokens, 'widget') THEN 1 ELSE 0 END) AS BIGINT) AS total "
    "FROM searchable GROUP BY dt"
)
FACET_GENDER_SQL = _search_sql(
    "SELECT user_gender, CAST(count(*) AS BIGINT) AS hits FROM hits WHERE dt = DATE '2026-03-08' "
    "AND user_gender IS NOT NULL GROUP BY user_gender ORDER BY hits DESC, user_gender LIMIT 2"
)
FACET_AGE_SQL = _search_sql(
    "SELECT user_age, CAST(count(*) AS BIGINT) AS hits FROM hits WHERE dt = DATE '2026-03-08' "
    "GROUP BY user_age ORDER BY hits DESC, user_age LIMIT 100"
)
FACET_WITH_MAX_SQL = _search_sql(
    "SELECT sku_id, CAST(count(*) AS BIGINT) AS hits, CAST(max(user_age) AS DOUBLE) AS max_age FROM hits "
    "WHERE dt = DATE '2026-03-08' AND sku_id IS NOT NULL GROUP BY sku_id ORDER BY hits DESC, sku_id LIMIT 10"
)
_SHARES_SQL = """,
c AS (
  SELECT dt, sum(CASE WHEN list_contains(tokens, 'widget') THEN 1 ELSE 0 END)::DOUBLE AS n,
         sum(CASE WHEN list_contains(tokens, 'widget') AND user_age < 20 THEN 1 ELSE 0 END)::DOUBLE AS young,
         sum(CASE WHEN list_contains(tokens, 'widget') AND user_age > 30 THEN 1 ELSE 0 END)::DOUBLE AS old,
         sum(CASE WHEN list_contains(tokens, 'widget') AND user_gender = 'M' THEN 1 ELSE 0 END)::DOUBLE AS male
  FROM searchable GROUP BY dt
),
p AS (
  SELECT dt,
    CASE WHEN n = 0 THEN 0.0 ELSE floor(young * 1000.0 / n + 0.5) / 10.0 END AS under_20,
    CASE WHEN n = 0 THEN 0.0 ELSE floor(old * 1000.0 / n + 0.5) / 10.0 END AS over_30,
    CASE WHEN n = 0 THEN 0.0 ELSE floor(male * 1000.0 / n + 0.5) / 10.0 END AS male
  FROM c
)
"""
AGE_BAND_SHARE_SQL = _search_sql("").rstrip() + _SHARES_SQL + (
    'SELECT dt, under_20, over_30, floor((100.0 - under_20 - over_30) * 10.0 + 0.5) / 10.0 AS "20_to_30" FROM p'
)
GENDER_SHARE_SQL = _search_sql("").rstrip() + _SHARES_SQL + (
    "SELECT dt, male, floor((100.0 - male) * 10.0 + 0.5) / 10.0 AS female FROM p"
)
PERCENT_ONE_DECIMAL_SQL = _search_sql("").rstrip() + """,
c AS (
  SELECT dt, count(*) AS n, sum(CASE WHEN user_gender = 'M' THEN 1 ELSE 0 END) AS c FROM sales GROUP BY dt
),
p AS (SELECT dt, n, c, floor(c * 1000.0 / n + 0.5) / 10.0 AS share FROM c)
SELECT dt, CAST(n AS BIGINT) AS n, CAST(c AS BIGINT) AS c, share,
       floor((100.0 - share) * 10.0 + 0.5) / 10.0 AS rest FROM p
"""
_BM25_SQL = """,
stats AS (
  SELECT count(*)::DOUBLE AS n, avg(len(tokens))::DOUBLE AS avg_len,
         sum(CASE WHEN list_contains(tokens, 'widget') THEN 1 ELSE 0 END)::DOUBLE AS df
  FROM searchable
),
scored AS (
  SELECT h.*, round(ln(1 + (s.n - s.df + 0.5) / (s.df + 0.5))
      * len(list_filter(h.tokens, lambda x: x = 'widget'))::DOUBLE * 2.2
      / (len(list_filter(h.tokens, lambda x: x = 'widget'))::DOUBLE
         + 1.2 * (0.25 + 0.75 * len(h.tokens)::DOUBLE / s.avg_len)), 6) AS score
  FROM hits h, stats s
)
"""
SEARCH_RELEVANCE_SQL = _search_sql("").rstrip() + _BM25_SQL + (
    "SELECT order_detail_id, dt, score, "
    "row_number() OVER (ORDER BY score DESC, order_detail_id) AS rank FROM scored"
)
SEARCH_PAGE_SQL = _search_sql("").rstrip() + _BM25_SQL + (
    "SELECT order_detail_id, score, row_number() OVER (ORDER BY score DESC, order_detail_id) AS pos "
    "FROM scored WHERE dt = DATE '2026-03-08' QUALIFY pos <= 5"
)
