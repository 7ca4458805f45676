"""Current copies of the source tables, kept from the database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.dedup import latest_by_key
from storepulse.operators.upsert import KeyedTable
from storepulse.plans.cdc import ROWDATA, flatten_rows
from storepulse.session import fresh_dir
from storepulse.streaming.common import DRAIN, Trigger, run_to_end, table_stream

_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("database", "table_name", "id")]
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("row", T.MapType(T.StringType(), T.StringType())),
    ]
)
_KEYS = ["database", "table_name", "id"]


def source_tables(path: str) -> KeyedTable:
    """One folder per source table; per row id the last change wins, and a
    deleted row stays as a mark that hides older changes read later.  Changed
    rows without an id go to the table's rejects."""
    return KeyedTable(path, _SCHEMA, _KEYS, ["seq", "row_index"], partition_by=["database", "table_name"])


def row_changes(entries: DataFrame) -> DataFrame:
    """Inserted, updated and deleted rows of a change log."""
    known = entries.where((F.col("entry_type") == ROWDATA) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    return flatten_rows(known).select(
        "database", "table_name", F.try_element_at("row", F.lit("id")).alias("id"), "seq", "row_index",
        (F.col("event_type") == "DELETE").alias("deleted"), "row",
    )


def _write(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    last = latest_by_key(changes.where("id IS NOT NULL"), _KEYS, ["seq", "row_index"])
    unnamed = changes.where("id IS NULL").dropDuplicates(["seq", "row_index"])
    table.write(last.unionByName(unnamed), batch_id)


def start_current_tables_job(entries: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Change-log stream -> current source tables (3-second micro-batches)."""
    table = source_tables(out)
    return (
        row_changes(entries).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write(table, df, batch_id))
        .trigger(**(trigger or {"processingTime": "3 seconds"}))
        .start()
    )


def read_current_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows that exist now, with the change that last wrote them."""
    return source_tables(out).read(spark).where("NOT deleted").select("database", "table_name", "id", "seq", "row")


def cdc_current_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the job over ``change_log`` and return the current rows of all source tables."""
    out = out or fresh_dir(spark, "current")
    run_to_end(start_current_tables_job(table_stream(spark, root, "change_log"), out, out + "_checkpoint", DRAIN))
    return read_current_rows(spark, out)


CDC_CURRENT_TABLES_SQL = """
WITH e AS (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts) = 1),
r AS (
  SELECT e.database, e.table_name, e.event_type, e.seq, u.i, e.data[u.i] AS row
  FROM e, LATERAL (SELECT unnest(range(1, len(e.data) + 1)) AS i) u
  WHERE e.entry_type = 'ROWDATA' AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
last AS (
  SELECT *, row['id'] AS id FROM r WHERE row['id'] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY database, table_name, row['id'] ORDER BY seq DESC, i DESC) = 1
)
SELECT database, table_name, id, seq, row FROM last WHERE event_type <> 'DELETE'
"""
