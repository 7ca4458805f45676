"""Daily active devices (DAU).

A launch is a ``launch_log`` row with a device id and a timestamp; copies of
one source position are one launch.  A device counts once per local calendar
day, in the hour of its earliest launch that day (smallest ``(ts, seq)``), so
hourly counts always sum to the daily count.  Device clocks are used as they
are: a clock at 0 simply dates the launch 1970-01-01.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import epoch_date_hour, is_dated
from storepulse.operators.dedup import earliest_by_key, one_per_position
from storepulse.sources import read_table
from storepulse.sources.tables import LAUNCH_FIELDS

LAUNCH_COLUMNS = [*LAUNCH_FIELDS, "ts", "arrival_ts", "seq", "log_date", "log_hour"]


def launches(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Usable launches with their local ``log_date`` and ``log_hour``."""
    return dated_launches(read_table(spark, root, "launch_log"), tz)


def dated_launches(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Launches with a device id and a timestamp inside the calendar (years 1
    to 9999), with their local date and hour."""
    return raw.where(F.col("mid").isNotNull() & F.col("ts").isNotNull() & is_dated("ts")).withColumns(epoch_date_hour("ts", tz))


def first_launches(launch_rows: DataFrame, order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Each device's earliest launch of each day, whole row."""
    return earliest_by_key(launch_rows, ["mid", "log_date"], order)


def dau_first_launch(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """One row per (device, day): that day's first launch with date and hour."""
    return first_launches(launches(spark, root, tz)).select(*LAUNCH_COLUMNS)


def stored_first_launches(spark: SparkSession, table: str) -> DataFrame:
    """The daily-active-device table written by the DAU stream: one row per
    (device, day); a filter on ``log_date`` reads only that partition."""
    from storepulse.streaming.daily_devices import dau_table

    return dau_table(table).read(spark)


def dau_total(spark: SparkSession, root: str, tz: str = "UTC", table: str | None = None) -> DataFrame:
    """Distinct devices per local date.  Accounts do not matter.

    With ``table`` (the stored DAU table, in the same ``tz``) this is a row
    count per date partition.
    """
    if table:
        return stored_first_launches(spark, table).groupBy("log_date").agg(F.count("*").alias("dau"))
    return (
        launches(spark, root, tz)
        .groupBy("log_date")
        .agg(F.count_distinct("mid").alias("dau"))
    )


def dau_hourly(spark: SparkSession, root: str, tz: str = "UTC", table: str | None = None) -> DataFrame:
    """Devices per (date, hour of their first launch that date)."""
    if table:
        return stored_first_launches(spark, table).groupBy("log_date", "log_hour").agg(
            F.count("*").alias("dau")
        )
    first = launches(spark, root, tz).groupBy("mid", "log_date").agg(
        F.min(F.struct("ts", "seq", "log_hour")).alias("_first")
    )
    return first.groupBy("log_date", F.col("_first.log_hour").alias("log_hour")).agg(
        F.count("*").alias("dau")
    )


def dau_unseen_devices(
    spark: SparkSession,
    root: str,
    cutoff: str = "2026-03-08 00:00:00",
    tz: str = "UTC",
) -> DataFrame:
    """Launches of the batch arriving in [cutoff, cutoff + 1 day) whose
    (device, date) was not already seen by launches arriving before cutoff."""
    rows = launches(spark, root, tz)
    start = F.to_timestamp(F.lit(cutoff))
    batch = one_per_position(
        rows.where(
            (F.col("arrival_ts") >= start)
            & (F.col("arrival_ts") < start + F.expr("INTERVAL 1 DAY"))
        )
    )
    # Only history of the dates the new batch touches can hide its launches;
    # the semi join on those few dates shrinks the history before the
    # anti join shuffles it.
    batch_dates = batch.select("log_date").distinct()
    earlier = (
        rows.where(F.col("arrival_ts") < start)
        .select("mid", "log_date")
        .join(batch_dates, "log_date", "left_semi")
    )
    return batch.join(earlier, ["mid", "log_date"], "left_anti").select(*LAUNCH_COLUMNS)


def dau_stage_counts(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Per arrival day: launches received, launches of (device, date) keys not
    seen in an earlier arrival day, and the number of such new keys."""
    rows = launches(spark, root, tz).withColumn("batch_date", F.to_date("arrival_ts"))
    # count_distinct aggregates in two levels, so even a device-day holding a
    # large share of all launches is never gathered as one set.
    per_batch_key = rows.groupBy("mid", "log_date", "batch_date").agg(
        F.count_distinct("seq").alias("n")
    )
    raw = per_batch_key.groupBy("batch_date").agg(F.sum("n").alias("raw"))
    first_batch = per_batch_key.groupBy("mid", "log_date").agg(
        F.min(F.struct("batch_date", "n")).alias("_fb")
    )
    fresh = first_batch.groupBy(F.col("_fb.batch_date").alias("batch_date")).agg(
        F.sum("_fb.n").alias("unseen"), F.count("*").alias("first")
    )
    return (
        raw.join(fresh, "batch_date", "left")
        .select(
            "batch_date",
            F.col("raw").cast("bigint").alias("raw"),
            F.coalesce(F.col("unseen"), F.lit(0)).cast("bigint").alias("unseen"),
            F.coalesce(F.col("first"), F.lit(0)).cast("bigint").alias("first"),
        )
    )


def device_first_dates(launch_rows: DataFrame) -> DataFrame:
    """Each device's first-ever launch date."""
    return launch_rows.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Per date, devices whose first-ever launch falls on it."""
    return (
        device_first_dates(launches(spark, root, tz))
        .groupBy(F.col("first_date").alias("log_date"))
        .agg(F.count("*").alias("new_devices"))
    )


def epoch_date_hour_of_launches(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Every launch_log row (copies and nulls kept) with local date and hour."""
    raw = read_table(spark, root, "launch_log")
    return raw.select("seq", "ts", *[c.alias(n) for n, c in epoch_date_hour("ts", tz).items()])


def approx_dau(
    spark: SparkSession, root: str, tz: str = "UTC", rsd: float = 0.02
) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date: fixed memory per
    date however many launches it holds."""
    return (
        launches(spark, root, tz)
        .groupBy("log_date")
        .agg(F.approx_count_distinct("mid", rsd).cast("bigint").alias("dau_estimate"))
    )


def weekly_active_devices_approx(
    spark: SparkSession, root: str, tz: str = "UTC", lg_config_k: int = 12
) -> DataFrame:
    """Distinct devices over the 7 days ending each active date.

    One mergeable HLL sketch per date (a few KB whatever the volume); each
    sketch is copied to the seven dates whose week it belongs to and the
    copies are unioned, so no device list is ever gathered.
    """
    daily = (
        launches(spark, root, tz)
        .groupBy("log_date")
        .agg(F.hll_sketch_agg("mid", lg_config_k).alias("sketch"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("log_date"), F.date_add("log_date", 6))).alias("as_of_date"),
        "sketch",
    )
    weekly = spread.groupBy("as_of_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    active = daily.select(F.col("log_date").alias("as_of_date"))
    return weekly.join(active, "as_of_date", "left_semi").select(
        "as_of_date", F.hll_sketch_estimate("sketch").cast("bigint").alias("wad_estimate")
    )


_LAUNCHES_SQL = """
WITH launches AS (
  SELECT *, CAST(epoch_ms(ts) AS DATE) AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
  FROM launch_log WHERE mid IS NOT NULL AND ts IS NOT NULL
)"""

DAU_FIRST_LAUNCH_SQL = _LAUNCHES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) AS rn FROM launches
)
SELECT mid, uid, appid, area, os, ch, type, vs, ts, arrival_ts, seq, log_date, log_hour
FROM ranked WHERE rn = 1
"""

DAU_TOTAL_SQL = _LAUNCHES_SQL + """
SELECT log_date, CAST(count(DISTINCT mid) AS BIGINT) AS dau FROM launches GROUP BY log_date
"""

DAU_HOURLY_SQL = _LAUNCHES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) AS rn FROM launches
)
SELECT log_date, log_hour, CAST(count(*) AS BIGINT) AS dau FROM ranked WHERE rn = 1
GROUP BY log_date, log_hour
"""

DAU_UNSEEN_DEVICES_SQL = _LAUNCHES_SQL + """,
earlier AS (
  SELECT DISTINCT mid, log_date FROM launches
  WHERE arrival_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'
),
batch AS (
  SELECT DISTINCT * FROM launches
  WHERE arrival_ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND arrival_ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
)
SELECT mid, uid, appid, area, os, ch, type, vs, ts, arrival_ts, seq, log_date, log_hour
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.mid = b.mid AND e.log_date = b.log_date)
"""

DAU_STAGE_COUNTS_SQL = _LAUNCHES_SQL + """,
l AS (
  SELECT DISTINCT seq, mid, log_date, CAST(timezone('UTC', arrival_ts) AS DATE) AS batch_date
  FROM launches
),
firsts AS (SELECT mid, log_date, min(batch_date) AS fb FROM l GROUP BY mid, log_date),
raw AS (SELECT batch_date, count(*) AS raw FROM l GROUP BY batch_date),
unseen AS (
  SELECT l.batch_date, count(*) AS unseen, count(DISTINCT (l.mid, l.log_date)) AS first
  FROM l JOIN firsts f ON l.mid = f.mid AND l.log_date = f.log_date AND l.batch_date = f.fb
  GROUP BY l.batch_date
)
SELECT r.batch_date, CAST(r.raw AS BIGINT) AS raw,
       CAST(coalesce(u.unseen, 0) AS BIGINT) AS unseen,
       CAST(coalesce(u.first, 0) AS BIGINT) AS first
FROM raw r LEFT JOIN unseen u ON r.batch_date = u.batch_date
"""

NEW_DEVICES_SQL = _LAUNCHES_SQL + """,
firsts AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT d AS log_date, CAST(count(*) AS BIGINT) AS new_devices FROM firsts GROUP BY d
"""

EPOCH_DATE_HOUR_SQL = """
SELECT seq, ts, CAST(epoch_ms(ts) AS DATE) AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM launch_log
"""
