"""Keeping a copy of source tables up to date by importing only what changed.

The source is asked for the rows that entered or changed since the last finished import. They are merged into the copy by
id, and each import is entered in a log once its tables are written. After a stop, the next run goes on from there and
writes an unfinished import again. Imports that were missed are made up for in one pass over their changes.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import Window

from ridelens.functions.time import ntz
from ridelens.sources.schemas import TABLE_SCHEMAS
from ridelens.sources.sinks import store_table, write_table
from ridelens.streaming.store import BATCH, KeyedTable, read_or_empty

CHANGED_AT = "changed_at"
COUNTS = ("new_rows", "changed_rows", "copy_rows", "pending_rows")
LOG = StructType([StructField("source_table", StringType()), StructField("import_at", TimestampNTZType()), *[StructField(c, LongType()) for c in COUNTS]])
#: Ids per bucket of a copy.
BUCKET_WIDTH = 1 << 20


class SourceCopy:
    """Copies of source tables under ``root``.

    ``status_columns`` names the tables and the column whose value ``pending`` is counted. ``read(table, since, until)``
    returns the table's rows that changed from ``since`` (from the beginning when None) and before ``until``, with the
    time in ``changed_at``; a source that keeps no old versions returns each row once, as it is.
    """

    def __init__(self, root: str, read: Callable[[str, dt.datetime | None, dt.datetime], DataFrame], status_columns: Mapping[str, str]):
        self.root, self.read, self.status_columns = root, read, status_columns
        self.copies = {name: KeyedTable(os.path.join(root, name), TABLE_SCHEMAS[name], "id", BUCKET_WIDTH) for name in status_columns}

    def imports(self, spark: SparkSession) -> DataFrame:
        """Per table and finished import: rows new in the copy, rows changed in it, and all and pending rows afterwards."""
        return read_or_empty(spark, os.path.join(self.root, "imports"), LOG).select(*LOG.fieldNames())

    def copy(self, spark: SparkSession, table: str) -> DataFrame:
        """The copy of a table as of the last finished import."""
        last = self.imports(spark).agg(F.max("import_at")).first()[0]
        return self.copies[table].current(spark, before=_number(last) + 1 if last else 0)

    def run(self, spark: SparkSession, times: Sequence[dt.datetime]) -> list[dt.datetime]:
        """Makes the imports of ``times`` that are not finished yet, in order; returns their times."""
        finished = self.imports(spark).groupBy("source_table").agg(F.max_by(F.struct(*LOG.fieldNames()), "import_at").alias("last")).collect()
        before = {r.source_table: r["last"] for r in finished}
        since = min((r.import_at for r in before.values()), default=None) if len(before) == len(self.copies) else None
        due = sorted(t for t in times if since is None or t > since)
        if not due:
            return []
        log = []
        for table in self.copies:
            found = self._merge(spark, table, since, due)
            rows, pending = (before[table].copy_rows, before[table].pending_rows) if since else (0, 0)
            for at in due:
                new, changed, more = found.get(_number(at), (0, 0, 0))
                rows, pending = rows + new, pending + more
                log.append((table, at, new, changed, rows, pending))
        write_table(spark.createDataFrame(log, LOG).coalesce(1).withColumn("until", F.lit(_number(due[-1]))), os.path.join(self.root, "imports"), ["until"], replace_partitions=True)
        return due

    def _merge(self, spark: SparkSession, table: str, since: dt.datetime | None, due: list[dt.datetime]) -> dict[int, tuple[int, int, int]]:
        """Merges one table's changes and returns, by import, its new and changed rows and by how many more are pending."""
        copy, status = self.copies[table], self.status_columns[table]
        changes = self.read(table, since, due[-1])
        # The first import after a change brings it; of several changes it brings the last.
        batch = F.element_at(F.filter(F.array(*[F.struct(ntz(t).alias("at"), F.lit(_number(t)).alias("number")) for t in due]), lambda t: t["at"] > F.col(CHANGED_AT)), 1)
        columns = [c for c in copy.schema.fieldNames() if c != "id"]
        newest = F.max_by(F.struct(*columns), CHANGED_AT).alias("row")
        rows = changes.withColumn(BATCH, batch["number"]).groupBy("id", BATCH).agg(newest).select("id", BATCH, "row.*")
        rows = store_table(spark, rows, "imported_changes")
        buckets = [r[0] for r in rows.select(F.floor(F.col("id") / BUCKET_WIDTH)).distinct().collect()]
        known = copy.current(spark, buckets, before=_number(due[0])).select("id", F.lit(True).alias("known"), F.col(status).alias("known_status"))
        copy.put(rows)
        earlier = F.lag(F.struct(F.lit(True).alias("known"), F.col(status).alias("status"))).over(Window.partitionBy("id").orderBy(BATCH))
        steps = rows.select("id", BATCH, status, earlier.alias("earlier")).join(known, "id", "left")
        was_known = F.coalesce(F.col("earlier.known"), F.col("known"), F.lit(False))
        was = F.when(F.col("earlier").isNotNull(), F.col("earlier.status")).otherwise(F.col("known_status"))
        pending = lambda value: F.count(F.when(value == "pending", 1))
        counts = steps.groupBy(BATCH).agg(F.count(F.when(~was_known, 1)), F.count(F.when(was_known, 1)), pending(F.col(status)) - pending(was))
        return {r[0]: tuple(r)[1:] for r in counts.collect()}


def _number(at: dt.datetime) -> int:
    """Minutes from 1970 to a time, which number its import."""
    return int((at - dt.datetime(1970, 1, 1)).total_seconds() // 60)
