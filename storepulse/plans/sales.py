"""The wide sale table: order lines joined to their orders and buyers.

Orders are the latest version of each id with a valid creation time; lines
are the latest version of each line id with a plain decimal price.  A buyer
is the latest version of the order's user; a sale without a known buyer is
kept with age 0 and null gender and level, and ``user_matched`` tells them
apart.  Ages are whole 365-day years to an explicit ``as_of`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import (
    age_years,
    is_valid_datetime_text,
    money_from_text,
    plain_decimal_text,
    text_tokens,
)
from storepulse.operators.dedup import latest_by_key
from storepulse.operators.upsert import KeyedTable
from storepulse.session import fresh_dir
from storepulse.sources import SCHEMAS, read_table

AS_OF = "2026-03-15"
JOIN_BEFORE_S = 100  # a line may arrive up to 100 s before its order
JOIN_AFTER_S = 20  # ... and up to 20 s after it

SALE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt", "user_matched",
]


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per user id: its largest-seq version, whole row."""
    return latest_by_key(read_table(spark, root, "user_info"), ["id"], ["seq"])


def latest_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line id: its largest-seq version."""
    return latest_by_key(read_table(spark, root, "order_detail"), ["id"], ["seq"])


def sale_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest order versions with a valid creation time, with ``dt``."""
    from storepulse.plans.revenue import latest_orders

    return (
        latest_orders(spark, root)
        .where(is_valid_datetime_text("create_time"))
        .withColumn("dt", F.to_date(F.col("create_time").substr(1, 10)))
    )


def sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest line versions with a plain decimal price, with ``price``."""
    return (
        latest_lines(spark, root)
        .where(plain_decimal_text("order_price"))
        .withColumn("price", money_from_text("order_price"))
    )


def buyers(users: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Buyer columns keyed by user id."""
    return users.select(
        F.col("id").alias("_uid"),
        F.col("gender").alias("user_gender"),
        F.col("user_level"),
        F.coalesce(age_years("birthday", as_of), F.lit(0)).alias("user_age"),
    )


def enrich(df: DataFrame, users: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Left lookup of the buyer on ``user_id``; unknown buyers get age 0."""
    b = buyers(users, as_of)
    return (
        df.join(b, df["user_id"] == b["_uid"], "left")
        .withColumn("user_matched", F.col("_uid").isNotNull())
        .withColumn("user_age", F.coalesce("user_age", F.lit(0)))
        .drop("_uid")
    )


def matched_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line whose order_id names an order, as the wide row without buyer."""
    o = orders.select(
        F.col("id").alias("order_id"), "order_status", "create_time", "user_id", "dt",
        F.col("arrival_ts").alias("order_arrival_ts"),
    )
    l = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
        F.col("price").cast("double").alias("sku_price"),
        F.col("arrival_ts").alias("line_arrival_ts"),
    )
    return l.join(o, "order_id")


def sales(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The wide sale rows over all dates, with buyers."""
    wide = matched_sales(sale_orders(spark, root), sale_lines(spark, root))
    return enrich(wide, latest_users(spark, root), as_of).select(*SALE_COLUMNS)


def anonymous_sales(spark: SparkSession, root: str) -> DataFrame:
    """The wide sale rows over all dates, without their buyers' columns."""
    return matched_sales(sale_orders(spark, root), sale_lines(spark, root))


def user_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current-user table: latest version of every user, whole row."""
    return latest_users(spark, root)


def user_age(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each current user's age in whole 365-day years; null birthday text
    that is not a valid ``yyyy-MM-dd`` gives a null age."""
    return latest_users(spark, root).select("id", "birthday", age_years("birthday", as_of).alias("age"))


def order_line_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines paired by order id, keeping both kinds of orphans."""
    from storepulse.plans.revenue import latest_orders

    o = latest_orders(spark, root).select(F.col("id").alias("o_id"), F.col("arrival_ts").alias("order_arrival_ts"))
    l = latest_lines(spark, root).select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
        F.col("arrival_ts").alias("line_arrival_ts"),
    )
    j = o.join(l, o["o_id"] == l["l_order_id"], "full_outer")
    return j.select(
        F.coalesce("o_id", "l_order_id").alias("order_id"),
        "order_detail_id",
        F.when(F.col("o_id").isNotNull() & F.col("order_detail_id").isNotNull(), F.lit("matched"))
        .when(F.col("o_id").isNotNull(), F.lit("order_only"))
        .otherwise(F.lit("line_only"))
        .alias("status"),
        "order_arrival_ts",
        "line_arrival_ts",
    )


def _within_bounds(line_ts: str, order_ts: str) -> F.Column:
    return (F.col(line_ts) >= F.col(order_ts) - F.expr(f"INTERVAL {JOIN_BEFORE_S} SECONDS")) & (
        F.col(line_ts) <= F.col(order_ts) + F.expr(f"INTERVAL {JOIN_AFTER_S} SECONDS")
    )


def _gap_ms(line_ts: str, order_ts: str) -> F.Column:
    return (F.unix_micros(F.col(line_ts)) - F.unix_micros(F.col(order_ts))).cast("long") / 1000


def order_line_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Lines matched to their order only when they arrived from 100 s before
    to 20 s after it, both ends included."""
    wide = matched_sales(sale_orders(spark, root), sale_lines(spark, root))
    return wide.where(_within_bounds("line_arrival_ts", "order_arrival_ts")).select(
        "order_detail_id", "order_id",
        _gap_ms("line_arrival_ts", "order_arrival_ts").cast("bigint").alias("gap_ms"),
    )


def sale_detail_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Lines the live join misses: no order of that id, or one outside the bounds."""
    orders = sale_orders(spark, root).select(
        F.col("id").alias("o_id"), F.col("arrival_ts").alias("order_arrival_ts")
    )
    lines = sale_lines(spark, root).select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("arrival_ts").alias("line_arrival_ts")
    )
    j = lines.join(orders, lines["order_id"] == orders["o_id"], "left")
    missed = j.where(F.col("o_id").isNull() | ~_within_bounds("line_arrival_ts", "order_arrival_ts"))
    return missed.select(
        "order_detail_id",
        "order_id",
        F.when(F.col("o_id").isNull(), F.lit("no_order")).otherwise(F.lit("outside_bounds")).alias("reason"),
        F.when(F.col("o_id").isNotNull(), _gap_ms("line_arrival_ts", "order_arrival_ts"))
        .cast("bigint")
        .alias("gap_ms"),
    )


def sale_user_enrich(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each valid order with its buyer's gender, level and age."""
    orders = sale_orders(spark, root).select(F.col("id").alias("order_id"), "user_id")
    return enrich(orders, latest_users(spark, root), as_of).select(
        "order_id", "user_id", "user_gender", "user_level", "user_age", "user_matched"
    )


def sale_detail_project(spark: SparkSession, root: str) -> DataFrame:
    """The wide row of each matched line: five order and four line fields."""
    wide = matched_sales(sale_orders(spark, root), sale_lines(spark, root))
    return wide.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "dt",
        "sku_id", "sku_name", "sku_price",
    )


def sale_detail_batch_repair(
    spark: SparkSession, root: str, out: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Rebuild the stored sale table in batch, overwriting it by ``dt``.

    Every line joined to its order however far apart they arrived, with the
    buyer's latest details.  Lines without an order go to ``<out>_unmatched``.
    Returns the stored table read back.
    """
    out = out or fresh_dir(spark, "sale_detail")
    orders = sale_orders(spark, root).select(
        F.col("id").alias("_oid"), "order_status", "create_time", "user_id", "dt"
    )
    lines = sale_lines(spark, root).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
        F.col("price").cast("double").alias("sku_price"),
    )
    joined = fresh_dir(spark, "sale_lines")
    pairs = lines.join(orders, F.col("order_id") == F.col("_oid"), "left")
    pairs.write.parquet(joined)
    pairs = spark.read.schema(pairs.schema).parquet(joined)
    # Range partitioning by (dt, id) spreads a busy date over several tasks
    # and keeps each task's files to a few dates.
    matched = enrich(pairs.where(F.col("_oid").isNotNull()), latest_users(spark, root), as_of)
    table = matched.select(*SALE_COLUMNS).repartitionByRange("dt", "order_detail_id")
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(out)
    )
    unmatched = pairs.where(F.col("_oid").isNull()).select("order_detail_id", "order_id", F.lit("no_order").alias("reason"))
    unmatched.write.mode("overwrite").parquet(out + "_unmatched")
    stored = spark.read.schema(table.schema).parquet(out)
    return stored.select(*[F.col(c) for c in SALE_COLUMNS])


def keyed_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines applied batch by batch (UTC arrival date) to a table keyed
    by id in which a larger or equal seq replaces the stored row."""
    out = out or fresh_dir(spark, "order_lines")
    table = KeyedTable(out, SCHEMAS["order_detail"], ["id"], ["seq"], largest=True)
    lines = read_table(spark, root, "order_detail").withColumn("_batch", F.date_format("arrival_ts", "yyyyMMdd"))
    table.write_many(lines, "_batch")
    return table.read(spark)


def rows_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each current user as one JSON message, null fields omitted."""
    users = latest_users(spark, root)
    return users.select(
        "id",
        F.to_json(F.struct("id", "login_name", "user_level", "birthday", "gender")).alias("value"),
    )


def sku_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each line's product name with its search tokens."""
    return latest_lines(spark, root).select("id", "sku_name", text_tokens("sku_name").alias("tokens"))


_BASE_SQL = """
WITH orders AS (
  SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS dt FROM (
    SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
all_lines AS (
  SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
lines AS (
  SELECT *, CAST(trim(order_price) AS DECIMAL(18,2)) AS price FROM all_lines
  WHERE regexp_full_match(trim(order_price), '-?[0-9]+(\\.[0-9]+)?')
),
users AS (
  SELECT *, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(birthday, '%Y-%m-%d') IS NOT NULL
             THEN CAST(datediff('day', CAST(birthday AS DATE), DATE '2026-03-15') // 365 AS INTEGER) END AS age
  FROM user_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)"""

USER_LATEST_SQL = _BASE_SQL + """
SELECT id, login_name, user_level, birthday, gender, arrival_ts, seq FROM users
"""

USER_AGE_SQL = _BASE_SQL + """
SELECT id, birthday, age FROM users
"""

ORDER_LINE_FULL_JOIN_SQL = """
WITH o AS (SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
l AS (SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'matched'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS status,
       o.arrival_ts AS order_arrival_ts, l.arrival_ts AS line_arrival_ts
FROM o FULL OUTER JOIN l ON o.id = l.order_id
"""

ORDER_LINE_INTERVAL_JOIN_SQL = _BASE_SQL + """
SELECT l.id AS order_detail_id, l.order_id,
       CAST((epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) // 1000 AS BIGINT) AS gap_ms
FROM lines l JOIN orders o ON l.order_id = o.id
WHERE l.arrival_ts >= o.arrival_ts - INTERVAL 100 SECOND
  AND l.arrival_ts <= o.arrival_ts + INTERVAL 20 SECOND
"""

SALE_DETAIL_UNMATCHED_SQL = _BASE_SQL + """
SELECT l.id AS order_detail_id, l.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'outside_bounds' END AS reason,
       CASE WHEN o.id IS NOT NULL
            THEN CAST((epoch_us(l.arrival_ts) - epoch_us(o.arrival_ts)) // 1000 AS BIGINT) END AS gap_ms
FROM lines l LEFT JOIN orders o ON l.order_id = o.id
WHERE o.id IS NULL
   OR NOT (l.arrival_ts >= o.arrival_ts - INTERVAL 100 SECOND
           AND l.arrival_ts <= o.arrival_ts + INTERVAL 20 SECOND)
"""

SALE_USER_ENRICH_SQL = _BASE_SQL + """
SELECT o.id AS order_id, o.user_id, u.gender AS user_gender, u.user_level,
       CAST(coalesce(u.age, 0) AS INTEGER) AS user_age, u.id IS NOT NULL AS user_matched
FROM orders o LEFT JOIN users u ON o.user_id = u.id
"""

SALE_DETAIL_PROJECT_SQL = _BASE_SQL + """
SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, o.dt,
       l.sku_id, l.sku_name, CAST(l.price AS DOUBLE) AS sku_price
FROM lines l JOIN orders o ON l.order_id = o.id
"""

SALES_SQL = _BASE_SQL + """,
sales AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
         l.sku_id, u.gender AS user_gender, CAST(coalesce(u.age, 0) AS INTEGER) AS user_age,
         u.user_level, CAST(l.price AS DOUBLE) AS sku_price, l.sku_name, o.dt,
         u.id IS NOT NULL AS user_matched
  FROM lines l JOIN orders o ON l.order_id = o.id LEFT JOIN users u ON o.user_id = u.id
)"""

SALE_DETAIL_BATCH_REPAIR_SQL = SALES_SQL + """
SELECT * FROM sales
"""

KEYED_UPSERT_SQL = """
SELECT id, order_id, sku_name, sku_id, order_price, img_url, sku_num, arrival_ts, seq
FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

TEXT_TOKENS_SQL = """
SELECT id, sku_name,
       coalesce(regexp_extract_all(lower(sku_name), '\\p{Han}|(?:[^\\P{L}\\p{Han}]|\\p{N})+'), []) AS tokens
FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""
