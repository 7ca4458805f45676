"""Reference SQL (DuckDB, over the raw tables) for what each streaming job stores."""

STREAM_DAILY_DEDUP_SQL = """
WITH launches AS (
  SELECT *, CAST(epoch_ms(ts) AS DATE) AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
  FROM launch_log WHERE mid IS NOT NULL AND ts IS NOT NULL
)
SELECT mid, log_date, log_hour, ts, seq FROM launches
QUALIFY row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) = 1
"""

GMV_JOB_SQL = """
WITH latest AS (
  SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, province_id, consignee, order_comment,
       CASE WHEN length(consignee_tel) >= 11
            THEN substr(consignee_tel, 1, 3) || '*****' || substr(consignee_tel, 9, 3) END AS consignee_tel,
       order_status, payment_way, user_id, img_url,
       CAST(trim(total_amount) AS DECIMAL(18,2)) AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body, arrival_ts, seq,
       CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
FROM latest
WHERE regexp_full_match(trim(total_amount), '-?[0-9]+(\\.[0-9]+)?')
  AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

SALE_DETAIL_JOB_SQL = """
WITH orders AS (
  SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS dt FROM (
    SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
lines AS (
  SELECT *, CAST(trim(order_price) AS DECIMAL(18,2)) AS price FROM (
    SELECT * FROM order_detail QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE regexp_full_match(trim(order_price), '-?[0-9]+(\\.[0-9]+)?')
),
pairs AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
         l.sku_id, CAST(l.price AS DOUBLE) AS sku_price, l.sku_name, o.dt,
         greatest(o.arrival_ts, l.arrival_ts) AS seen_by
  FROM lines l JOIN orders o ON l.order_id = o.id
  WHERE l.arrival_ts >= o.arrival_ts - INTERVAL 100 SECOND
    AND l.arrival_ts <= o.arrival_ts + INTERVAL 20 SECOND
),
versions AS (
  SELECT p.order_detail_id, u.id AS uid, u.gender, u.user_level, u.birthday,
         row_number() OVER (PARTITION BY p.order_detail_id ORDER BY u.seq DESC) AS rn
  FROM pairs p JOIN user_info u ON u.id = p.user_id AND u.arrival_ts <= p.seen_by
),
buyer AS (SELECT * FROM versions WHERE rn = 1)
SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
       b.gender AS user_gender,
       CAST(coalesce(CASE WHEN regexp_full_match(b.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(b.birthday, '%Y-%m-%d') IS NOT NULL
                      THEN datediff('day', CAST(b.birthday AS DATE), DATE '2026-03-15') // 365 END, 0)
            AS INTEGER) AS user_age,
       b.user_level, p.sku_price, p.sku_name, p.dt, b.uid IS NOT NULL AS user_matched
FROM pairs p LEFT JOIN buyer b ON p.order_detail_id = b.order_detail_id
"""


