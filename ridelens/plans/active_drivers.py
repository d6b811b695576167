"""Drivers active in the last week and four weeks, from stored summaries of each day.

A day's drivers are stored as a sketch of their codes. Sketches of several days, or of parts of a day that reached the log
late, merge into one that counts each driver once, so that no report reads older parts of the log again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.sources.tables import Tables, run_dir
from ridelens.streaming.store import BATCH, store_batch

#: A sketch has two to this power of registers: a standard error of 0.8%.
SKETCH_SIZE = 14


class ActiveDriverDays:
    """Sketches of the drivers of each fleet and date under ``path``, fed by batches of the dispatch log."""

    def __init__(self, path: str):
        self.path = path

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Adds the batch's drivers to the dates of their events; events may come late or again."""
        seen = batch.where("driver_id is not null").select("fleet_id", F.to_date("event_at_local").alias("event_date"), "driver_id")
        days = seen.groupBy("fleet_id", "event_date").agg(F.hll_sketch_agg("driver_id", SKETCH_SIZE).alias("drivers"))
        store_batch(days, self.path, batch_id)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 day") -> StreamingQuery:
        writer = events.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def rolling(self, spark: SparkSession, short: int = 7, long: int = 28) -> DataFrame:
        """Per fleet and date, from its first to its last: about how many drivers had an event in the days up to it."""
        days = spark.read.parquet(self.path).drop(BATCH).groupBy("fleet_id", "event_date").agg(F.hll_union_agg("drivers").alias("drivers"))
        ends = days.groupBy("fleet_id").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
        dates = ends.select("fleet_id", F.explode(F.sequence("first", "last")).alias("event_date"))
        # Each day counts for the dates that follow it within the longer window.
        counted = days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(long - 1)))).withColumn("event_date", F.date_add("event_date", F.col("age")))
        estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("long")
        totals = counted.groupBy("fleet_id", "event_date").agg(
            estimate(F.when(F.col("age") < short, F.col("drivers"))).alias(f"drivers_{short}d"), estimate(F.col("drivers")).alias(f"drivers_{long}d")
        )
        return dates.join(totals, ["fleet_id", "event_date"], "left").fillna(0)


def rolling_active_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the dispatch log into daily summaries and returns the weekly and four-weekly active drivers."""
    out = run_dir(spark, "rolling_active_drivers")
    days = ActiveDriverDays(os.path.join(out, "days"))
    days.start(Tables(spark, root).stream("dispatch_events"), os.path.join(out, "checkpoint")).awaitTermination()
    return days.rolling(spark)
