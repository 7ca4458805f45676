"""Running totals, device reach and alias reading against batch answers."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storepulse.plans import aliases
from storepulse.sources import SCHEMAS, read_table
from tests.conftest import assert_same_rows, rows_of_spark


def _by_day(spark, root, name, newest_first):
    """One table as a file stream that reads one arrival day per batch."""
    folder = tempfile.mkdtemp(prefix="storepulse-days-")
    rows = read_table(spark, root, name).withColumn("_d", F.to_date("arrival_ts"))
    days = sorted((r._d for r in rows.select("_d").distinct().collect()), reverse=newest_first)
    for i, day in enumerate(days):
        rows.where(F.col("_d") == day).drop("_d").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        for file in os.listdir(f"{folder}/part{i:03d}"):
            os.utime(f"{folder}/part{i:03d}/{file}", (1e9 + i, 1e9 + i))
    return days, spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(folder + "/*")


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_alias_gives_the_documents_of_each_collection(spark, request, tables):
    root = request.getfixturevalue(tables)
    latest: dict = {}
    for name in ("order_info", "order_detail", "user_info"):
        for r in read_table(spark, root, name).collect():
            if r.seq >= latest.get((name, r.id), r).seq:
                latest[name, r.id] = r
    bodies = {k: {c: v for c, v in r.asDict().items() if v is not None and c not in aliases.TRANSPORT} for k, r in latest.items()}

    def documents(**kw):
        rows = aliases.alias_documents(spark, root, **kw).collect()
        found = {(r.collection, r.id): json.loads(r.body) for r in rows}
        assert len(found) == len(rows)
        return found

    assert documents() == bodies
    assert documents(field="gender", value="F") == {k: b for k, b in bodies.items() if b.get("gender") == "F"}
    assert documents(field="Gender", value="F") == {} == documents(field="seq", value="1")


def test_alias_skips_members_without_the_field(spark, small):
    plan = aliases.alias_documents(spark, small, field="gender", value="F")._jdf.queryExecution().executedPlan().toString()
    assert "user_info" in plan and "order_info" not in plan and "order_detail" not in plan
