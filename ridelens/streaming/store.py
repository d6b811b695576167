"""Building blocks for streams that keep Parquet tables current.

Structured Streaming delivers each micro-batch at least once to
``foreachBatch``; the helpers below make every write of a batch idempotent:

* the rows of batch ``N`` go to partition ``batch=N`` of an event store and
  replace whatever a failed earlier attempt of the same batch left there;
* result tables are partitioned by a key (a date, a provider, a bucket of ids)
  and only the partitions a batch touches are recomputed and replaced, with
  dynamic partition overwrite, which acts as a merge by key on plain Parquet;
* rows of one partition are brought together before they are written, or else
  every task would add a small file to every partition;
* a :class:`KeyedTable` takes only the changed rows of a batch and keeps the
  latest row of each key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.sources.sinks import write_table

BATCH = "batch"
BUCKET = "bucket"
REMOVED = "removed"


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame that the optimizer knows to be empty, so that joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where("false")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing is stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return no_rows(spark, schema)


def store_batch(rows: DataFrame, store: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows under ``batch=<batch_id>``, replacing an earlier attempt of that batch."""
    staged = rows.withColumn(BATCH, F.lit(int(batch_id)))
    if partition_by:
        staged = staged.hint("rebalance", *partition_by)
    write_table(staged, store, partition_by=[*partition_by, BATCH], replace_partitions=True)


def stored_rows(spark: SparkSession, store: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the event store, optionally only those of batches before ``before``."""
    full = StructType([*schema.fields]).add(BATCH, "integer")
    rows = read_or_empty(spark, store, full)
    if before is not None:
        rows = rows.where(F.col(BATCH) < F.lit(int(before)))
    return rows


def id_bucket(column: str | Column, width: int) -> Column:
    """Number of the range of ``width`` ids that an id lies in."""
    return F.floor((F.col(column) if isinstance(column, str) else column) / F.lit(width)).cast("long")


def stored_buckets(spark: SparkSession, store: str, schema: StructType, buckets: Sequence[int]) -> DataFrame:
    """Rows of an event store partitioned by ``bucket`` and batch, for the given buckets only.

    Only the folders of these buckets are listed, so the cost follows what a batch touches and not the store's age.
    """
    full = StructType([*schema.fields]).add(BUCKET, "long").add(BATCH, "integer")
    folders = f"{store}/{BUCKET}={{{','.join(str(b) for b in sorted(buckets))}}}"
    try:
        return spark.read.schema(full).option("basePath", store).parquet(folders)
    except AnalysisException:
        return no_rows(spark, full)


def touched(spark: SparkSession, store: str, batch_id: int, column: str) -> list:
    """Values of a partition column that batch ``batch_id`` wrote to the store; bounded by the partitions.

    Empty when nothing has been stored yet, as after batches without relevant rows.
    """
    try:
        rows = spark.read.parquet(store).where(F.col(BATCH) == F.lit(int(batch_id)))
    except AnalysisException:
        return []
    return [r[0] for r in rows.select(column).distinct().collect()]


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces exactly the partitions present in ``df`` under ``path``."""
    write_table(df.hint("rebalance", *partition_by), path, partition_by=partition_by, replace_partitions=True)


def checkpoint_dir(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of stream ``name`` under the cluster's shared checkpoint folder."""
    from ridelens.sources.tables import shared_dir

    return os.path.join(shared_dir(spark), "ridelens-streams", name)


class KeyedTable:
    """Rows by key under ``path``, where a later batch's row replaces an earlier one's.

    A batch writes its own keys only, to ``bucket=<id range of the key>/batch=N``. A key's current row is that of its
    latest batch; a key written with ``removed`` set has none. Keys are ids that grow with time, so that a batch of
    recent rows reads few buckets.
    """

    def __init__(self, path: str, schema: StructType, key: str, width: int):
        self.path, self.schema, self.key, self.width = path, schema, key, width

    def put(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Stores one batch's rows, or those of several batches that a column ``batch`` tells apart.

        ``rows`` may have a boolean column ``removed``.
        """
        removed = F.col(REMOVED) if REMOVED in rows.columns else F.lit(False)
        batch = F.col(BATCH) if batch_id is None else F.lit(int(batch_id))
        staged = rows.select(*self.schema.fieldNames(), removed.alias(REMOVED), id_bucket(self.key, self.width).alias(BUCKET), batch.alias(BATCH))
        write_table(staged.hint("rebalance", BUCKET, BATCH), self.path, partition_by=[BUCKET, BATCH], replace_partitions=True)

    def current(self, spark: SparkSession, buckets: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """The current row of each key, optionally of some buckets only and as it was before a batch."""
        stored = StructType([*self.schema.fields]).add(REMOVED, "boolean")
        if buckets is None:
            rows = read_or_empty(spark, self.path, StructType([*stored.fields]).add(BUCKET, "long").add(BATCH, "integer"))
        else:
            rows = stored_buckets(spark, self.path, stored, buckets)
        if before is not None:
            rows = rows.where(F.col(BATCH) < F.lit(int(before)))
        values = [c for c in stored.fieldNames() if c != self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*values), BATCH).alias("row")).select(self.key, "row.*")
        return newest.where(~F.col(REMOVED)).select(*self.schema.fieldNames())
