"""Streams over the dispatch log: a deduplicated copy of the log, and the
per-offer protocol table and daily offer-quality report kept current as events
and offers arrive.

Copies of an event may arrive any time apart, and fleets in different zones
write different clocks, so no watermark can tell when an event id is done with.
Each batch is therefore compared with what is already stored, and no event is
dropped for being late.

The quality tables are maintained in ``foreachBatch``. Offers and counted
events are stored by ranges of offer ids. A batch works out the offers that it
touched from what is stored about them, and writes only their rows. The
difference to their earlier rows, summed per local date, goes to a log of
changes, from which the report's touched dates are added up. An event may
arrive before its offer. A retried batch rewrites the same folders, so a stop
and restart never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ridelens.functions.time import to_local
from ridelens.plans.offer_quality import DEFAULT_WINDOW, protocol_counts, quality_counts, quality_report, select_counted
from ridelens.plans.params import OfferWindow
from ridelens.sources.sinks import materialize
from ridelens.sources.tables import Tables, run_dir
from ridelens.streaming.ride_tables import combined_stream
from ridelens.streaming.store import (
    BATCH,
    BUCKET,
    KeyedTable,
    checkpoint_dir,
    id_bucket,
    replace_partitions,
    store_batch,
    stored_buckets,
    stored_rows,
    touched,
)

# Offer ids per range of the stored tables.
OFFER_BUCKET_WIDTH = 1 << 18
COUNTS = ["offers", "failing", "unanswered", "unanswered_metered"]

OFFERS = StructType([StructField("offer_id", LongType()), StructField("local_date", DateType())])
EVENTS = StructType([StructField("offer_id", LongType()), StructField("id", LongType()), StructField("description", StringType())])
PROTOCOL = StructType(
    [
        StructField("offer_id", LongType()),
        StructField("n_offer_events", LongType()),
        StructField("n_response_events", LongType()),
        StructField("protocol_ok", IntegerType()),
        StructField("n_response_types", LongType()),
        StructField("n_driver_response_types", LongType()),
        StructField("unanswered", IntegerType()),
        StructField("has_meter_on", IntegerType()),
        StructField("local_date", DateType()),
    ]
)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


class DeduplicatedLog:
    """The dispatch log at ``path`` with each event once, fed by batches that may repeat events."""

    def __init__(self, path: str):
        self.path = path

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's events whose ids no earlier batch has stored."""
        new = batch.dropDuplicates(["id"])
        earlier = stored_rows(batch.sparkSession, self.path, batch.schema, before=batch_id)
        lo, hi = batch.agg(F.min("id"), F.max("id")).first()
        if lo is not None:
            # The range reaches the scan, which skips files and row groups of other ids.
            new = new.join(earlier.where(F.col("id").between(lo, hi)).select("id"), "id", "left_anti")
        store_batch(new.select(*batch.columns), self.path, batch_id)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        writer = events.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, available_now, interval).start()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(BATCH)


class OfferQualityTables:
    """Per-offer protocol table and daily report under ``root``, fed by streams of offers and the dispatch log.

    Batches hold ``ride_offers`` and ``dispatch_events`` as :func:`ride_tables.combined_stream` arranges them; ``t``
    gives the event types.
    """

    def __init__(self, t: Tables, root: str, w: OfferWindow = DEFAULT_WINDOW, bucket_width: int = OFFER_BUCKET_WIDTH):
        self.t, self.w, self.width = t, w, bucket_width
        self.events = os.path.join(root, "counted_events")
        self.offers = KeyedTable(os.path.join(root, "offers"), OFFERS, "offer_id", bucket_width)
        self.protocol = KeyedTable(os.path.join(root, "offer_protocol"), PROTOCOL, "offer_id", bucket_width)
        self.changes = os.path.join(root, "date_changes")
        self.report = os.path.join(root, "daily_offer_quality")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's offers and counted events, then renews its offers and the dates they count for."""
        spark = batch.sparkSession
        events = select_counted(batch.where("dispatch_events is not null").select("dispatch_events.*"), self.t, self.w)
        events = events.select(F.col("ride_offer_id").alias("offer_id"), "id", "description").distinct()
        store_batch(events.withColumn(BUCKET, id_bucket("offer_id", self.width)), self.events, batch_id, partition_by=[BUCKET])
        offers = batch.where("ride_offers is not null").select("ride_offers.*")
        if self.w.provider_id is not None:
            offers = offers.where(F.col("provider_id") == self.w.provider_id)
        offers = offers.select(F.col("id").alias("offer_id"), F.to_date(to_local("created_at", self.w.zone)).alias("local_date"))
        self.offers.put(offers.distinct(), batch_id)

        changed = events.select("offer_id").union(offers.select("offer_id")).distinct()
        buckets = [r[0] for r in changed.select(id_bucket("offer_id", self.width)).distinct().collect()]
        if not buckets:
            return
        changed = materialize(changed)
        known = self.offers.current(spark, buckets).join(changed, "offer_id", "left_semi")
        stored = stored_buckets(spark, self.events, EVENTS, buckets).select(*EVENTS.fieldNames()).distinct()
        counts = protocol_counts(stored.join(known, "offer_id"), ("offer_id", "local_date"))
        self.protocol.put(counts.select(*PROTOCOL.fieldNames()), batch_id)
        self._report(spark, changed, buckets, batch_id)

    def _report(self, spark: SparkSession, changed: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Adds what the batch changed to the counts of the dates that its offers belong to."""
        now = self.protocol.current(spark, buckets).join(changed, "offer_id", "left_semi")
        before = self.protocol.current(spark, buckets, before=batch_id).join(changed, "offer_id", "left_semi")
        differences = quality_counts(now, ["local_date"]).unionByName(
            quality_counts(before, ["local_date"]).select("local_date", *[(-F.col(c)).alias(c) for c in COUNTS])
        )
        sums = [F.sum(c).alias(c) for c in COUNTS]
        store_batch(differences.groupBy("local_date").agg(*sums), self.changes, batch_id, partition_by=["local_date"])
        dates = touched(spark, self.changes, batch_id, "local_date")
        if dates:
            counts = spark.read.parquet(self.changes).where(F.col("local_date").isin(dates)).groupBy("local_date").agg(*sums)
            replace_partitions(quality_report(counts, ["local_date"]), self.report, ["local_date"])

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _trigger(writer, available_now, interval).start()

    def read_report(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.parquet(self.report)
        return stored.select("local_date", *[c for c in stored.columns if c != "local_date"])

    def read_protocol(self, spark: SparkSession) -> DataFrame:
        return self.protocol.current(spark).drop("local_date")


# --------------------------------------------------------------------------
# Entry points of (spark, root): stream the stored log through to the end
# --------------------------------------------------------------------------


def dispatch_event_dedup_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the dispatch log into a deduplicated table and returns that table."""
    out = run_dir(spark, "dispatch_event_dedup_stream")
    log = DeduplicatedLog(out)
    log.start(Tables(spark, root).stream("dispatch_events"), checkpoint_dir(spark, os.path.basename(out))).awaitTermination()
    return log.read(spark)


def offer_quality_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams offers and the dispatch log through the offer-quality tables and returns the daily report."""
    t = Tables(spark, root)
    out = run_dir(spark, "offer_quality_stream")
    tables = OfferQualityTables(t, out)
    changes = combined_stream(ride_offers=t.stream("ride_offers"), dispatch_events=t.stream("dispatch_events"))
    tables.start(changes, checkpoint_dir(spark, os.path.basename(out))).awaitTermination()
    return tables.read_report(spark)


def offer_protocol_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams offers and the dispatch log through the offer-quality tables and returns the per-offer protocol table."""
    t = Tables(spark, root)
    out = run_dir(spark, "offer_protocol_upsert")
    tables = OfferQualityTables(t, out)
    changes = combined_stream(ride_offers=t.stream("ride_offers"), dispatch_events=t.stream("dispatch_events"))
    tables.start(changes, checkpoint_dir(spark, os.path.basename(out))).awaitTermination()
    return tables.read_protocol(spark)
