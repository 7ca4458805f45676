"""Several stored collections read under one alias, as one list of documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.dedup import latest_by_key
from storepulse.sources import read_table

#: Columns that say where a row came from, not what the document holds.
TRANSPORT = ("arrival_ts", "seq")
DOCUMENTS = "collection string, id string, body string"


def read_alias(spark: SparkSession, members: dict[str, DataFrame], field: str | None = None, value: object = None) -> DataFrame:
    """collection, id and body of every document of the ``members``, by name.

    The collections may have different columns: a body is a JSON object of those
    that a document fills.  With ``field``, only documents whose column of exactly
    that name equals ``value`` count; a collection without the column can't
    have any, so it is left out of the plan and never read.
    """
    found = spark.createDataFrame([], DOCUMENTS)
    for name, documents in members.items():
        if field is not None:
            if field not in documents.columns:
                continue
            documents = documents.where(F.col(f"`{field}`") == F.lit(value))
        body = F.to_json(F.struct(*[f"`{c}`" for c in documents.columns]), {"ignoreNullFields": "true"})
        found = found.unionByName(documents.select(F.lit(name).alias("collection"), "id", body.alias("body")))
    return found


def alias_documents(
    spark: SparkSession, root: str, collections: Sequence[str] = ("order_info", "order_detail", "user_info"),
    field: str | None = None, value: str | None = None,
) -> DataFrame:
    """Current orders, order lines and users as one list, or those with a given field value.

    A document is the newest version of its id; older ones never match.
    """
    members = {name: latest_by_key(read_table(spark, root, name), ["id"], ["seq"]).drop(*TRANSPORT) for name in collections}
    return read_alias(spark, members, field, value)
