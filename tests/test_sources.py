"""Table readers: explicit schemas, exact dataset names, file streams."""

from __future__ import annotations

import os
import tempfile

from storepulse.sources import SCHEMAS, read_table, stream_table
from tests.tables import launch, ms, write_tables


def test_stream_reads_exactly_the_named_dataset(spark):
    root = write_tables(spark, {"launch_log": [launch("d1", ms(1), 1)]})
    other = [(None, None, None, None, None, None, None, None, ms(2), None, 2)]
    spark.createDataFrame(other, SCHEMAS["launch_log"]).write.parquet(os.path.join(root, "launch_log_old.parquet"))
    out = tempfile.mkdtemp(prefix="storepulse-src-")
    q = (
        stream_table(spark, root, "launch_log")
        .writeStream.format("parquet")
        .option("path", out + "/rows")
        .option("checkpointLocation", out + "/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert [r.seq for r in spark.read.parquet(out + "/rows").collect()] == [1]


def test_batch_reader_applies_the_explicit_schema(spark, small):
    df = read_table(spark, small, "topic_messages")
    assert df.schema == SCHEMAS["topic_messages"]
    assert read_table(spark, small, "change_log").schema["data"].dataType.simpleString() == "array<map<string,string>>"
