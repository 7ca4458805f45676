"""Idempotent keyed tables on plain Parquet (merge on read).

Each write lands in its own ``batch_id=N`` folder (below any date partition
folders) with dynamic partition overwrite, so replaying batch N rewrites the
same folders and changes nothing.  Readers resolve one row per key with an
ordering, e.g. the largest ``seq``; a date filter still prunes folders
because the date is the outer partition.  ``compact`` folds all batches into
a new folder, never over the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.dedup import earliest_by_key, latest_by_key

BATCH = "batch_id"
#: Batch number of compacted rows; streams count from 0.
COMPACTED = -1


class KeyedTable:
    """A table keyed by ``keys`` in which the row with the largest (or
    smallest) ``order`` wins, written batch by batch."""

    def __init__(
        self,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        order: Sequence[str],
        largest: bool = True,
        partition_by: Sequence[str] = (),
        missing_key: dict[str, F.Column] | None = None,
    ):
        self.path = path.rstrip("/")
        # Optional replacement for a null key column, e.g. one derived from
        # the row's source position, so a replayed row gets the same key.
        self.missing_key = dict(missing_key or {})
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.largest = largest
        self.partition_by = list(partition_by)

    @property
    def rejects_path(self) -> str:
        return self.path + "_rejects"

    def _stored_schema(self) -> T.StructType:
        fields = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [self.schema[p] for p in self.partition_by]
        return T.StructType(fields + parts + [T.StructField(BATCH, T.LongType())])

    def _fill_keys(self, df: DataFrame) -> DataFrame:
        for key, derived in self.missing_key.items():
            df = df.withColumn(key, F.coalesce(F.col(key), derived))
        return df

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch; rows with a null key go to the rejects table."""
        df = self._fill_keys(df)
        key_ok = F.lit(True)
        for k in self.keys:
            key_ok = key_ok & F.col(k).isNotNull()
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        df = df.withColumn("_key_ok", key_ok).withColumn(BATCH, F.lit(batch_id).cast("long"))
        df = df.persist()
        try:
            (
                df.where("_key_ok").drop("_key_ok")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.partition_by, BATCH)
                .parquet(self.path)
            )
            rejected = df.where(~F.col("_key_ok")).drop("_key_ok").withColumn(
                "reason", F.lit("null key")
            )
            (
                rejected.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(self.rejects_path)
            )
        finally:
            df.unpersist()

    def write_many(self, df: DataFrame, batch_col: str) -> None:
        """Store several batches at once; ``batch_col`` names each row's batch."""
        df = self._fill_keys(df)
        key_ok = F.lit(True)
        for k in self.keys:
            key_ok = key_ok & F.col(k).isNotNull()
        typed = df.select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
            F.col(batch_col).cast("long").alias(BATCH),
        )
        (
            typed.where(key_ok)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, BATCH)
            .parquet(self.path)
        )
        (
            typed.where(~key_ok)
            .withColumn("reason", F.lit("null key"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.rejects_path)
        )

    def raw(self, spark: SparkSession) -> DataFrame:
        """Every stored row of every batch."""
        try:
            return spark.read.schema(self._stored_schema()).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return spark.createDataFrame([], self._stored_schema())

    def folders(self, spark: SparkSession, column: str, values: Sequence[object]) -> DataFrame:
        """Every stored row whose first partition column has one of ``values``.

        Only those folders are listed, so the cost does not grow with the table.
        """
        names = ",".join(str(v) for v in values)
        reader = spark.read.schema(self._stored_schema()).option("basePath", self.path)
        try:
            return reader.parquet(f"{self.path}/{column}={{{names}}}")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return spark.createDataFrame([], self._stored_schema())

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key: the winner under the table's ordering."""
        rows = self.raw(spark)
        order = self.order + [BATCH]
        pick = latest_by_key if self.largest else earliest_by_key
        return pick(rows, self.keys, order).select(*self.schema.names)

    def read_partitions(self, spark: SparkSession, **values) -> DataFrame:
        """The resolved rows of some partitions only, e.g. ``create_date=d``.

        The partition filter is applied before keys are resolved, so whole
        rows are read from those folders only.  A newer version of a key may lie in another
        partition; unless the partition is part of the key, the other folders' keys and
        ordering columns are read as well, and rows they supersede are dropped.
        """
        stored = self.raw(spark)
        rows = stored
        for column, value in values.items():
            rows = rows.where(F.col(column) == F.lit(value))
        order = self.order + [BATCH]
        pick = latest_by_key if self.largest else earliest_by_key
        found = pick(rows, self.keys, order)
        if not set(values) <= set(self.keys):
            best = F.max if self.largest else F.min
            winners = stored.groupBy(*self.keys).agg(best(F.struct(*order)).alias("_best"))
            found = found.withColumn("_best", F.struct(*order)).join(winners, [*self.keys, "_best"], "left_semi")
        return found.select(*self.schema.names)

    def compact(self, spark: SparkSession, target: str) -> "KeyedTable":
        """Write the resolved table to a new folder and return it.

        The rows form a batch of their own, numbered below every stream's, so
        a stream that starts on the new folder, with a new checkpoint or the
        old one, never overwrites them.  A stream may go on writing to the
        old folder meanwhile; its newer batches can be compacted again.
        """
        table = KeyedTable(
            target, self.schema, self.keys, self.order, self.largest, self.partition_by, self.missing_key
        )
        table.write(self.read(spark), COMPACTED)
        return table
