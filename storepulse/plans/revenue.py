"""Order revenue (GMV) and the order fact table.

An order is the latest version (largest ``seq``) of an ``order_info`` id.  It
is valid when ``create_time`` is a real ``yyyy-MM-dd HH:mm:ss`` and
``total_amount`` is plain decimal text; its amount is then DECIMAL(18,2) and
its date and hour come from the creation text (shop time, no re-zoning).
Every status counts: revenue is what was ordered, paid or not.  Sums are
exact decimals and become doubles only at the end, so they do not depend on
row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import (
    is_valid_datetime_text,
    mask_phone,
    money_from_text,
    order_date_text,
    order_hour_text,
    plain_decimal_text,
    yesterday,
)
from storepulse.operators.dedup import latest_by_key
from storepulse.sources import read_table


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id: its largest-seq version, as text."""
    return latest_by_key(read_table(spark, root, "order_info"), ["id"], ["seq"])


def with_order_time(df: DataFrame) -> DataFrame:
    """``create_date`` and ``create_hour`` from valid creation text."""
    return df.withColumns(
        {
            "create_date": F.to_date(F.col("create_time").substr(1, 10)),
            "create_hour": F.col("create_time").substr(12, 2),
        }
    )


def order_rejection(df: DataFrame) -> F.Column:
    """Why an order version is unusable, or null when it is valid."""
    return (
        F.when(~plain_decimal_text("total_amount"), F.lit("total_amount is not a plain decimal"))
        .when(~is_valid_datetime_text("create_time"), F.lit("create_time is not yyyy-MM-dd HH:mm:ss"))
    )


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest order versions that are valid, with ``amount``, date and hour."""
    orders = latest_orders(spark, root)
    ok = orders.where(plain_decimal_text("total_amount") & is_valid_datetime_text("create_time"))
    return with_order_time(ok).withColumn("amount", money_from_text("total_amount"))


def order_fact(orders: DataFrame) -> DataFrame:
    """The stored order row: amount typed, phone masked, date and hour added."""
    return with_order_time(orders).withColumns(
        {
            "total_amount": money_from_text("total_amount"),
            "consignee_tel": mask_phone("consignee_tel"),
        }
    )


def gmv_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact order total and order count per creation date."""
    return valid_orders(spark, root).groupBy("create_date").agg(
        F.sum("amount").cast("double").alias("gmv"),
        F.count("*").alias("orders"),
    )


def gmv_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Order total per creation date and hour; hours sum to the day."""
    return valid_orders(spark, root).groupBy("create_date", "create_hour").agg(
        F.sum("amount").cast("double").alias("gmv")
    )


def sales_by_province(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Order count and amount per province over an inclusive date range."""
    orders = valid_orders(spark, root)
    if start is not None:
        orders = orders.where(F.col("create_date") >= F.to_date(F.lit(start)))
    if end is not None:
        orders = orders.where(F.col("create_date") <= F.to_date(F.lit(end)))
    return orders.groupBy("province_id").agg(
        F.count("*").alias("orders"), F.sum("amount").cast("double").alias("amount")
    )


def orders_on_date(
    spark: SparkSession, root: str, d: str = "2026-03-08", table: str | None = None
) -> DataFrame:
    """One day of the order fact table, selected by creation date.

    With ``table``, the stored order fact table written by the order stream
    is read, and only that date's partition is scanned.
    """
    columns = ["id", "user_id", "order_status", "province_id", "create_time", "create_hour"]
    day = dt.date.fromisoformat(d)
    if table:
        from storepulse.streaming.orders import order_table

        facts = order_table(table).read_partitions(spark, create_date=day)
        return facts.where(F.col("reject_reason").isNull()).select(
            *columns, F.col("total_amount").alias("amount")
        )
    return valid_orders(spark, root).where(F.col("create_date") == F.lit(day)).select(*columns, "amount")


def order_date_hour(spark: SparkSession, root: str) -> DataFrame:
    """Every order row's creation text split into date and hour parts."""
    raw = read_table(spark, root, "order_info")
    return raw.select(
        "seq",
        "create_time",
        order_date_text("create_time").alias("date_text"),
        order_hour_text("create_time").alias("hour_text"),
    )


def masked_phones(spark: SparkSession, root: str) -> DataFrame:
    """Each order's consignee phone, masked."""
    return latest_orders(spark, root).select("id", mask_phone("consignee_tel").alias("masked_tel"))


def money_values(spark: SparkSession, root: str) -> DataFrame:
    """Every order amount text and line price text with its decimal value."""
    orders = read_table(spark, root, "order_info").select(
        F.lit("order").alias("source"), "seq", F.col("total_amount").alias("text")
    )
    lines = read_table(spark, root, "order_detail").select(
        F.lit("line").alias("source"), "seq", F.col("order_price").alias("text")
    )
    return orders.unionByName(lines).withColumn("value", money_from_text("text"))


def province_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n provinces with the most orders; ties by province text."""
    from storepulse.operators.topn import top_buckets

    counts = (
        latest_orders(spark, root)
        .where(F.col("province_id").isNotNull())
        .groupBy("province_id")
        .agg(F.count("*").alias("orders"))
    )
    return top_buckets(counts, "province_id", "orders", n).select(
        F.col("rank").cast("int").alias("rank"), "province_id", "orders"
    )


def report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each creation date with the day before it, as the dashboard pairs them."""
    raw = read_table(spark, root, "order_info").where(is_valid_datetime_text("create_time"))
    dates = raw.select(F.to_date(F.col("create_time").substr(1, 10)).alias("report_date")).distinct()
    return dates.withColumn("yesterday", yesterday("report_date"))


VALID_ORDERS_SQL = """
WITH latest AS (
  SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
orders AS (
  SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
         substr(create_time, 12, 2) AS create_hour,
         CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
  FROM latest
  WHERE regexp_full_match(trim(total_amount), '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

GMV_TOTAL_SQL = VALID_ORDERS_SQL + """
SELECT create_date, CAST(sum(amount) AS DOUBLE) AS gmv, CAST(count(*) AS BIGINT) AS orders
FROM orders GROUP BY create_date
"""

GMV_HOURLY_SQL = VALID_ORDERS_SQL + """
SELECT create_date, create_hour, CAST(sum(amount) AS DOUBLE) AS gmv
FROM orders GROUP BY create_date, create_hour
"""

SALES_BY_PROVINCE_SQL = VALID_ORDERS_SQL + """
SELECT province_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM orders GROUP BY province_id
"""

ORDERS_ON_DATE_SQL = VALID_ORDERS_SQL + """
SELECT id, user_id, order_status, province_id, create_time, create_hour, amount
FROM orders WHERE create_date = DATE '2026-03-08'
"""

ORDER_DATE_HOUR_SQL = """
WITH t AS (
  SELECT seq, create_time, strpos(create_time, ' ') AS sp FROM order_info
),
u AS (
  SELECT *, CASE WHEN sp > 0 THEN substr(create_time, sp + 1) END AS rest FROM t
)
SELECT seq, create_time,
       CASE WHEN sp > 0 THEN substr(create_time, 1, sp - 1) ELSE create_time END AS date_text,
       CASE WHEN strpos(rest, ':') > 0 THEN substr(rest, 1, strpos(rest, ':') - 1) END AS hour_text
FROM u
"""

MASK_PHONE_SQL = """
WITH latest AS (
  SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, CASE WHEN length(consignee_tel) >= 11
                THEN substr(consignee_tel, 1, 3) || '*****' || substr(consignee_tel, 9, 3) END
       AS masked_tel
FROM latest
"""

MONEY_FROM_TEXT_SQL = """
WITH t AS (
  SELECT 'order' AS source, seq, total_amount AS text FROM order_info
  UNION ALL
  SELECT 'line' AS source, seq, order_price AS text FROM order_detail
)
SELECT source, seq, text,
       CASE WHEN regexp_full_match(trim(text), '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(text) AS DECIMAL(18,2)) END AS value
FROM t
"""

FACET_TOP_N_SQL = """
WITH latest AS (
  SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
c AS (
  SELECT province_id, count(*) AS orders FROM latest WHERE province_id IS NOT NULL
  GROUP BY province_id
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province_id) AS INTEGER) AS rank,
       province_id, CAST(orders AS BIGINT) AS orders
FROM c QUALIFY rank <= 5
"""

REPORT_DATES_SQL = """
SELECT DISTINCT CAST(substr(create_time, 1, 10) AS DATE) AS report_date,
       CAST(CAST(substr(create_time, 1, 10) AS DATE) - INTERVAL 1 DAY AS DATE) AS yesterday
FROM order_info
WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
