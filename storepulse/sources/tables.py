"""Explicit schemas and readers for the raw shop tables.

Every input carries ``arrival_ts`` (transport time) and a source position
(``seq``, or ``partition_id``/``msg_offset`` for raw topic messages).
Delivery is at-least-once, so a row may appear twice with identical values.

A table is one Parquet dataset ``<root>/<name>.parquet``.  ``stream_table``
reads the same dataset as a file stream, which is how the streaming jobs are
exercised without a message broker; ``topic_stream`` subscribes to a broker
topic when one is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.session import prepare


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_ARRIVAL = T.StructField("arrival_ts", T.TimestampType())
_SEQ = T.StructField("seq", T.LongType())

LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
ACTION_FIELDS = (
    "mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid",
)
ORDER_FIELDS = (
    "id", "province_id", "consignee", "order_comment", "consignee_tel",
    "order_status", "payment_way", "user_id", "img_url", "total_amount",
    "expire_time", "delivery_address", "create_time", "operate_time",
    "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
)
LINE_FIELDS = ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

SCHEMAS: dict[str, T.StructType] = {
    "launch_log": T.StructType(
        _strings(*LAUNCH_FIELDS) + [T.StructField("ts", T.LongType()), _ARRIVAL, _SEQ]
    ),
    "action_log": T.StructType(
        _strings(*ACTION_FIELDS) + [T.StructField("ts", T.LongType()), _ARRIVAL, _SEQ]
    ),
    "order_info": T.StructType(_strings(*ORDER_FIELDS) + [_ARRIVAL, _SEQ]),
    "order_detail": T.StructType(_strings(*LINE_FIELDS) + [_ARRIVAL, _SEQ]),
    "user_info": T.StructType(_strings(*USER_FIELDS) + [_ARRIVAL, _SEQ]),
    "change_log": T.StructType(
        _strings("database", "table_name", "entry_type", "event_type")
        + [
            T.StructField(
                "data",
                T.ArrayType(T.MapType(T.StringType(), T.StringType(), True), True),
            ),
            _ARRIVAL,
            _SEQ,
        ]
    ),
    "topic_messages": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition_id", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            _ARRIVAL,
            T.StructField("payload", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table with its explicit schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same table read as a file stream with its explicit schema."""
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A character class matches the dataset name exactly and lets a single
    # Parquet file stand in for a folder of files.
    return reader.load(f"{root.rstrip('/')}/{name}[.]parquet")


def topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest"
) -> DataFrame:
    """Subscribe to one broker topic; yields the topic_messages columns.

    Needs the Kafka connector on the classpath.  New subscriptions start at
    the latest offset; a restarted query resumes from its checkpoint.
    """
    prepare(spark)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.selectExpr(
        "topic",
        "partition AS partition_id",
        "offset AS msg_offset",
        "timestamp AS arrival_ts",
        "CAST(value AS STRING) AS payload",
    )
