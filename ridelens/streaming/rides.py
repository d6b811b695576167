"""Streams over the ride log and the offers: per-ride facts and the
per-provider response-time summary kept current as rows arrive.

Response summary: an offer arrives when it is made and again when it is
answered. Every version goes to a store by id range; for the ranges a batch
touches, the latest version of each offer is folded into exact counts per
(provider, status, second). The summary is a weighted aggregate over those
counts, whose number is bounded by the distinct response times and id ranges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ridelens.functions.time import seconds_between
from ridelens.plans.params import CLOSED_OFFER_STATUSES, RideCohort
from ridelens.plans.rides import DEFAULT_RIDES, assemble_ride_facts, select_immediate, summarize_ride_log
from ridelens.sources.tables import Tables, run_dir
from ridelens.streaming.ride_tables import RIDE_BUCKET_WIDTH, Rides, RideTable, combined_stream
from ridelens.streaming.store import BATCH, checkpoint_dir, id_bucket, replace_partitions, store_batch

# Offer ids per range of the response-summary store.
OFFER_BUCKET_WIDTH = 1 << 20
OFFER_COLUMNS = ["id", "provider_id", "status", "created_at", "updated_at"]
SUMMARY_PROBS = [0.5, 0.75, 0.95, 0.99]


class RideFactsTable(RideTable):
    """The per-ride facts of a cohort of rides, fed by rides, strategies, offers and the ride log; ``t`` gives the providers."""

    schema = StructType(
        [
            StructField("ride_id", LongType()),
            StructField("provider_id", LongType()),
            StructField("asap", IntegerType()),
            StructField("ride_status_code", StringType()),
            StructField("pickup_time_local", TimestampNTZType()),
            StructField("latitude", DoubleType()),
            StructField("longitude", DoubleType()),
            StructField("dispatch_mode", StringType()),
            StructField("offer_count", LongType()),
            StructField("assigned_count", LongType()),
            StructField("seconds_to_cancel", LongType()),
        ]
    )

    def __init__(self, t: Tables, root: str, c: RideCohort = DEFAULT_RIDES, bucket_width: int = RIDE_BUCKET_WIDTH):
        super().__init__(root, bucket_width)
        self.t, self.c = t, c

    def rows_of(self, rides: Rides) -> DataFrame:
        # A ride with a strategy counts as dispatched even without offers.
        counts = rides.offers.groupBy("ride_id").agg(F.count("id").alias("offer_count"))
        immediate = select_immediate(rides.rides, self.t, self.c)
        return assemble_ride_facts(immediate, counts, summarize_ride_log(rides.events))


class ResponseSummaryTable:
    """Per-provider and status response-time summary under ``root``, fed by batches of offers in any of their versions."""

    def __init__(self, root: str, below: int = 200, statuses: tuple[str, ...] = CLOSED_OFFER_STATUSES):
        self.below, self.statuses = below, statuses
        self.versions = os.path.join(root, "offer_versions")
        self.counts = os.path.join(root, "response_counts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's offer versions, then recounts the id ranges it touched."""
        spark = batch.sparkSession
        rows = batch.select(*OFFER_COLUMNS).distinct().withColumn("bucket", id_bucket("id", OFFER_BUCKET_WIDTH))
        buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]
        store_batch(rows, self.versions, batch_id, partition_by=["bucket"])
        if not buckets:
            return
        stored = spark.read.parquet(self.versions).where(F.col("bucket").isin(buckets))
        version = F.struct("updated_at", BATCH, "status", "provider_id", "created_at")
        latest = stored.groupBy("bucket", "id").agg(F.max(version).alias("v")).select("bucket", "v.*")
        # Offers outside the summary are counted without a time, so that a range never loses its last row.
        secs = seconds_between("created_at", "updated_at")
        timed = F.when(F.col("status").isin(list(self.statuses)) & (secs < F.lit(self.below)), secs)
        counts = latest.groupBy("bucket", "provider_id", "status", timed.alias("seconds")).agg(F.count(F.lit(1)).alias("c"))
        replace_partitions(counts, self.counts, ["bucket"])

    def start(self, offers: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        writer = offers.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The summary of all offers counted so far."""
        counts = spark.read.parquet(self.counts).where("seconds is not null")
        merged = counts.groupBy("provider_id", "status", "seconds").agg(F.sum("c").alias("c"))
        summary = merged.groupBy("provider_id", "status").agg(
            F.sum("c").cast("long").alias("n"),
            (F.sum(F.col("seconds") * F.col("c")) / F.sum("c")).cast("double").alias("mean"),
            F.percentile(F.col("seconds"), SUMMARY_PROBS, F.col("c")).alias("q"),
        )
        quantiles = [F.col("q")[i].alias(name) for i, name in enumerate(["median", "p75", "p95", "p99"])]
        return summary.select("provider_id", "status", "n", "mean", *quantiles)


def ride_facts_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams rides, strategies, offers and the ride log through the per-ride facts table and returns the table."""
    t = Tables(spark, root)
    out = run_dir(spark, "ride_facts_upsert")
    table = RideFactsTable(t, out)
    names = ["rides", "ride_offer_strategies", "ride_offers", "ride_events"]
    changes = combined_stream(**{name: t.stream(name) for name in names})
    table.start(changes, checkpoint_dir(spark, os.path.basename(out))).awaitTermination()
    return table.read(spark)


def response_summary_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the offers through the per-provider response-time summary and returns it."""
    t = Tables(spark, root)
    out = run_dir(spark, "response_summary_stream")
    table = ResponseSummaryTable(out)
    table.start(t.stream("ride_offers"), checkpoint_dir(spark, os.path.basename(out))).awaitTermination()
    return table.read(spark)
