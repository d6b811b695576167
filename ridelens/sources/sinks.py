"""Writing result tables.

Reports are written as Parquet. Jobs that own a table write it and hand back
a DataFrame over the written files, so the caller reads what was stored and
the plan's lineage ends at the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.tables import run_dir, shared_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    A plain write refuses to touch an existing table, so nothing already stored
    at a caller's path is ever deleted. With ``replace_partitions`` the table is
    one this library maintains incrementally: only the partitions present in
    ``df`` are replaced, which makes re-running a batch or a date idempotent.
    """
    if replace_partitions:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_dates(df: DataFrame, path: str, column: str, dates: Sequence[dt.date]) -> None:
    """Replaces the partitions of ``dates`` under ``path`` by the rows of ``df`` with these dates.

    Each date also gets one row that holds nothing but the date. It marks the date as finished, and replaces what an
    earlier run stored for a date that has no rows any more.
    """
    finished = df.sparkSession.createDataFrame([(d,) for d in dates], f"{column} date")
    rows = df.where(F.col(column).isin(list(dates))).unionByName(finished, allowMissingColumns=True)
    write_table(rows, path, partition_by=[column], replace_partitions=True)


def finished_dates(spark: SparkSession, path: str, column: str) -> set[dt.date]:
    """The dates that :func:`replace_dates` has stored under ``path``."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return set()
    return {row[0] for row in stored.select(column).distinct().collect()}


def store_table(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    path: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder under the shared folder when None) and read it back.

    A partitioned table is written through a rebalance on its partition
    columns: adaptive execution then splits a large partition value over
    several tasks and packs small ones together, so file sizes follow the data.
    """
    target = path or run_dir(spark, job)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    write_table(df, target, partition_by)
    return spark.read.parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the cluster's shared checkpoint folder and returns a frame over the result.

    Used where one intermediate feeds several branches of a plan: the inputs
    are scanned once, and the lineage is cut, so a lost executor recomputes
    from the checkpoint rather than from the raw logs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
