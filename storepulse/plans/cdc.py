"""Database change-log (CDC) flattening and routing to topics.

A change entry holds the after-images of 1 to 5 changed rows as column-name
to text maps.  Only ``ROWDATA`` entries carry rows.  Routing sends order
inserts, order-line inserts and user inserts/updates of the shop database to
three topics and drops everything else, deletes included.  The legacy
routing, kept for consumers that still expect it, also sends an UPDATE on
any other table to the user topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import row_json
from storepulse.session import fresh_dir
from storepulse.sources import read_table

ROWDATA = "ROWDATA"
SHOP = "shop"
ORDER_TOPIC, LINE_TOPIC, USER_TOPIC = "shop_order", "shop_order_detail", "shop_user"


MESSAGE_SCHEMA = "value string, {time} timestamp, seq bigint, row_index int, topic string"
#: Entries per output task of a topic; keeps a busy topic from going through one task.
_SLICE = 100_000


def change_entries(spark: SparkSession, root: str) -> DataFrame:
    """The change log as delivered; copies of one position are dropped after filtering."""
    return read_table(spark, root, "change_log")


def flatten_rows(entries: DataFrame) -> DataFrame:
    """One row per changed row of each ROWDATA entry, with its 0-based index."""
    return entries.where(F.col("entry_type") == ROWDATA).select(
        "seq", "database", "table_name", "event_type", "arrival_ts",
        F.posexplode("data").alias("row_index", "row"),
    )


def topic_for(route_all_updates: bool = False) -> Column:
    """Destination topic of a changed row, or null when it is dropped."""
    table, op = F.col("table_name"), F.col("event_type")
    topic = (
        F.when((table == "order_info") & (op == "INSERT"), F.lit(ORDER_TOPIC))
        .when((table == "order_detail") & (op == "INSERT"), F.lit(LINE_TOPIC))
        .when((table == "user_info") & op.isin("INSERT", "UPDATE"), F.lit(USER_TOPIC))
    )
    if route_all_updates:
        topic = topic.when(op == "UPDATE", F.lit(USER_TOPIC))
    return topic


def routed_rows(entries: DataFrame, database: str = SHOP, route_all_updates: bool = False) -> DataFrame:
    """Changed rows of one database with their destination topic."""
    kept = entries.where((F.col("database") == database) & topic_for(route_all_updates).isNotNull())
    return flatten_rows(kept).withColumn("topic", topic_for(route_all_updates))


def distinct_rows(routed: DataFrame) -> DataFrame:
    """Routed rows without the copies of redelivered entries."""
    return routed.dropDuplicates(["seq", "row_index"])


def as_messages(routed: DataFrame) -> DataFrame:
    """Routed rows as flat JSON messages carrying position and time."""
    return routed.select(
        "topic", row_json("row").alias("value"), "arrival_ts", "seq", F.col("row_index").cast("int").alias("row_index")
    )


def cdc_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every changed row of every ROWDATA entry."""
    entries = change_entries(spark, root).where(F.col("entry_type") == ROWDATA).dropDuplicates(["seq"])
    return flatten_rows(entries).select(
        "seq", F.col("row_index").cast("int").alias("row_index"), "database", "table_name",
        "event_type", "row", "arrival_ts",
    )


def cdc_filter(spark: SparkSession, root: str, pattern: str = r"shop\..*") -> DataFrame:
    """ROWDATA entries whose ``database.table_name`` fully matches ``pattern``."""
    qualified = F.concat_ws(".", "database", "table_name")
    return change_entries(spark, root).where(
        (F.col("entry_type") == ROWDATA) & qualified.rlike(f"^(?:{pattern})\\z")
    ).dropDuplicates(["seq"])


def _route(spark: SparkSession, root: str, route_all_updates: bool) -> DataFrame:
    return distinct_rows(routed_rows(change_entries(spark, root), SHOP, route_all_updates)).select(
        "seq", F.col("row_index").cast("int").alias("row_index"), "topic", "table_name", "event_type", "row"
    )


def cdc_route(spark: SparkSession, root: str) -> DataFrame:
    """Changed rows of the shop database assigned to their topic."""
    return _route(spark, root, False)


def cdc_route_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy routing, in which an UPDATE on any table goes to the user topic."""
    return _route(spark, root, True)


def write_topics(messages: DataFrame, out: str) -> None:
    """Write messages to one folder per topic.  The write is a deterministic
    overwrite of the topics present, so rewriting the same input leaves the
    folders as they were."""
    (
        messages.withColumnRenamed("arrival_ts", "timestamp")
        .repartition("topic", F.floor(F.col("seq") / _SLICE))
        .sortWithinPartitions("topic", "seq", "row_index")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .parquet(out)
    )


def topic_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route the change log, publish one folder per topic, read it back."""
    out = out or fresh_dir(spark, "topics")
    write_topics(as_messages(distinct_rows(routed_rows(change_entries(spark, root)))), out)
    return spark.read.schema(MESSAGE_SCHEMA.format(time="timestamp")).parquet(out).select("topic", "value", "timestamp", "seq", "row_index")


_ENTRIES_SQL = """
WITH e AS (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts) = 1),
r AS (
  SELECT e.seq, CAST(u.i - 1 AS INTEGER) AS row_index, e.database, e.table_name, e.event_type,
         e.data[u.i] AS row, e.arrival_ts
  FROM e, LATERAL (SELECT unnest(range(1, len(e.data) + 1)) AS i) u
  WHERE e.entry_type = 'ROWDATA'
)"""

CDC_ROWS_SQL = _ENTRIES_SQL + """
SELECT seq, row_index, database, table_name, event_type, row, arrival_ts FROM r
"""

CDC_FILTER_SQL = """
WITH e AS (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts) = 1)
SELECT * FROM e WHERE entry_type = 'ROWDATA' AND regexp_full_match(database || '.' || table_name, 'shop\\..*')
"""

_ROUTE_SQL = _ENTRIES_SQL + """,
t AS (
  SELECT *, CASE
    WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'shop_order'
    WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'shop_order_detail'
    WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'shop_user'
    {legacy}
  END AS topic FROM r WHERE database = 'shop'
)
SELECT seq, row_index, topic, table_name, event_type, row FROM t WHERE topic IS NOT NULL
"""

CDC_ROUTE_SQL = _ROUTE_SQL.replace("{legacy}", "")
CDC_ROUTE_LEGACY_SQL = _ROUTE_SQL.replace("{legacy}", "WHEN event_type = 'UPDATE' THEN 'shop_user'")
