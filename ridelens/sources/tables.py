"""Reading the ride-dispatch tables and locating shared storage.

Tables are stored as one Parquet file or folder per table under a root path
(``<root>/<name>.parquet``). :class:`Tables` reads each lazily with its declared
schema, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    Files that land in the table's folder ``<root>/<name>.parquet`` are picked
    up in arrival order. A table stored as one local file is streamed through
    a glob filter on its parent folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).rides``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_table_stream(self.spark, self.root, name, max_files_per_trigger)


class BucketedLog(Tables):
    """:class:`Tables` whose dispatch log is a catalog table bucketed by offer.

    Reports per offer then aggregate the log where it lies: its events are not shuffled, however often it is read.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        super().__init__(spark, root)
        self.table = table

    def store(self, buckets: int, path: str | None = None) -> None:
        """Writes the log as ``table``, at ``path`` or in the warehouse. A bucket should fit an executor's memory."""
        log = read_table(self.spark, self.root, "dispatch_events").repartition(buckets, "ride_offer_id")
        writer = log.write.bucketBy(buckets, "ride_offer_id").sortBy("ride_offer_id")
        (writer.option("path", path) if path else writer).saveAsTable(self.table)

    @property
    def dispatch_events(self) -> DataFrame:
        return self.spark.table(self.table)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, or else from the checkpoint
    folder already set on the session's context. Only a local session that
    names neither gets a folder under the system temporary directory, set as
    the context's checkpoint folder so later calls agree; a cluster session
    without one is an error, because a machine-local folder is not shared
    between executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current is not None:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(os.path.join(os.environ.get("TMPDIR", "/tmp"), f"ridelens-{uuid.uuid4().hex[:12]}"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "ridelens", job, uuid.uuid4().hex[:12])
