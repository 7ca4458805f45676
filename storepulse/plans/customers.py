"""What devices and accounts do over time: returns, purchases, and orders after abuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import is_valid_datetime_text
from storepulse.plans.activity import launches
from storepulse.plans.alerts import CLICK, _alerts_sql, actions, alerted_accounts
from storepulse.plans.revenue import latest_orders, valid_orders
from storepulse.plans.sales import latest_lines
from storepulse.sources import read_table


def _created_ms(text: str = "create_time") -> Column:
    return F.unix_millis(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices first seen on each date, and how many of them launch on each later day."""
    days = launches(spark, root).groupBy("mid", "log_date").agg(F.lit(1).alias("one"))
    # A device has one row per day by now, so its window is small.
    first = F.min("log_date").over(Window.partitionBy("mid"))
    returns = (
        days.withColumn("cohort_date", first)
        .groupBy("cohort_date", F.date_diff("log_date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("devices"))
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("devices"))).over(Window.partitionBy("cohort_date"))
    return returns.select(
        "cohort_date", "day_offset", size.alias("cohort_size"), "devices", (F.col("devices") / size).alias("share")
    )


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that clicked, carted and ordered each product, and that ordered after a click.

    Actions and purchases are reduced to one row per product and account
    before they meet, so a popular product never gathers its events.
    """
    acts = read_table(spark, root, "action_log").where(
        F.col("evid").isin(CLICK, "addCart") & F.col("uid").isNotNull() & F.col("itemid").isNotNull() & F.col("ts").isNotNull()
    )
    orders = latest_orders(spark, root).where(F.col("user_id").isNotNull() & is_valid_datetime_text("create_time"))
    lines = latest_lines(spark, root).where(F.col("sku_id").isNotNull()).select("sku_id", "order_id")
    bought = lines.join(orders.select(F.col("id").alias("order_id"), "user_id", _created_ms().alias("bought")), "order_id")
    none = F.lit(None).cast("bigint")
    steps = acts.select(
        F.col("itemid").alias("sku_id"), F.col("uid").alias("account"),
        F.when(F.col("evid") == CLICK, F.col("ts")).alias("click"), F.when(F.col("evid") == "addCart", F.col("ts")).alias("cart"),
        none.alias("bought"),
    ).unionByName(bought.select("sku_id", F.col("user_id").alias("account"), none.alias("click"), none.alias("cart"), "bought"))
    accounts = steps.groupBy("sku_id", "account").agg(F.min("click").alias("click"), F.min("cart").alias("cart"), F.max("bought").alias("bought"))
    return accounts.groupBy("sku_id").agg(
        F.count("click").alias("clicked"), F.count("cart").alias("carted"), F.count("bought").alias("ordered"),
        F.count_if(F.col("bought") >= F.col("click")).alias("converted"),
    )


def alerted_account_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts named in coupon alerts, with the orders they placed from their first alert on."""
    alerts = alerted_accounts(actions(spark, root))
    accounts = alerts.select("mid", "ts", F.explode("uids").alias("uid")).groupBy("uid").agg(
        F.count_distinct("mid").alias("devices"), F.count("*").alias("alerts"), F.min("ts").alias("first_alert")
    )
    orders = valid_orders(spark, root).select("user_id", _created_ms().alias("created"), "amount")
    later = accounts.join(orders, (F.col("uid") == F.col("user_id")) & (F.col("created") >= F.col("first_alert")), "left")
    return later.groupBy("uid", "devices", "alerts", "first_alert").agg(
        F.count("created").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount")
    )


DEVICE_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS day FROM launch_log WHERE mid IS NOT NULL AND ts IS NOT NULL
),
first AS (SELECT mid, min(day) AS cohort_date FROM days GROUP BY mid),
size AS (SELECT cohort_date, count(*) AS cohort_size FROM first GROUP BY cohort_date)
SELECT f.cohort_date, CAST(datediff('day', f.cohort_date, d.day) AS INTEGER) AS day_offset, s.cohort_size,
       count(*) AS devices, count(*) / s.cohort_size AS share
FROM days d JOIN first f USING (mid) JOIN size s USING (cohort_date)
GROUP BY f.cohort_date, day_offset, s.cohort_size
"""

_CREATED_SQL = """regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

PRODUCT_CONVERSION_SQL = f"""
WITH acts AS (
  SELECT itemid AS sku_id, uid, min(ts) FILTER (WHERE evid = 'clickItem') AS click, bool_or(evid = 'addCart') AS cart
  FROM action_log WHERE uid IS NOT NULL AND itemid IS NOT NULL AND ts IS NOT NULL AND evid IN ('clickItem', 'addCart')
  GROUP BY ALL
),
o AS (SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
l AS (SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
buys AS (
  SELECT l.sku_id, o.user_id AS uid, max(epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'))) AS bought
  FROM l JOIN o ON l.order_id = o.id WHERE l.sku_id IS NOT NULL AND o.user_id IS NOT NULL AND {_CREATED_SQL}
  GROUP BY ALL
)
SELECT sku_id, count(click) AS clicked, count(*) FILTER (WHERE cart) AS carted, count(bought) AS ordered,
       count(*) FILTER (WHERE bought >= click) AS converted
FROM acts FULL JOIN buys USING (sku_id, uid) GROUP BY sku_id
"""

ALERTED_ACCOUNT_ORDERS_SQL = _alerts_sql() + f""",
named AS (SELECT mid, ts, unnest(uids) AS uid FROM kept),
accounts AS (
  SELECT uid, count(DISTINCT mid) AS devices, count(*) AS alerts, min(ts) AS first_alert FROM named GROUP BY uid
),
o AS (
  SELECT user_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS created, CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
  FROM (SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE {_CREATED_SQL} AND regexp_full_match(trim(total_amount), '-?[0-9]+(\\.[0-9]+)?')
)
SELECT uid, devices, alerts, first_alert, count(created) AS orders, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount
FROM accounts LEFT JOIN o ON uid = user_id AND created >= first_alert GROUP BY ALL
"""
