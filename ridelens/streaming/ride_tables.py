"""Tables with one row per ride, kept current from streams whose rows arrive in any order.

An offer names its strategy, and the strategy names the ride. Either may arrive first: an offer whose strategy is not
known yet waits in a store of its own, and is linked to its ride in the batch that brings the strategy. Everything that
belongs to a ride is then stored under ``bucket=<range of ride ids>/batch=N``.

Each batch also logs the ids of the rides that it touched, whichever stream touched them. Only these rides are worked
out again, from what is stored about them, and only their rows are written. A retried batch rewrites its own folders,
so that a stop and restart neither loses nor repeats a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from ridelens.sources.schemas import RIDE_EVENTS, RIDE_OFFERS, RIDES
from ridelens.streaming.store import BATCH, BUCKET, REMOVED, KeyedTable, id_bucket, read_or_empty, store_batch, stored_buckets

# Ride ids (and strategy ids) per bucket.
RIDE_BUCKET_WIDTH = 1 << 16

LINK = StructType([StructField("id", LongType()), StructField("ride_id", LongType())])
RIDE_IDS = StructType([StructField("ride_id", LongType())])


def combined_stream(**streams: DataFrame) -> DataFrame:
    """One stream of several sources' rows, each row in a struct column with its source's name."""
    combined = None
    for name, rows in streams.items():
        part = rows.select(F.struct(*rows.columns).alias(name))
        combined = part if combined is None else combined.unionByName(part, allowMissingColumns=True)
    return combined


class RideTable:
    """One row per ride under ``root``; a subclass names its ``schema`` and works out its rows in :meth:`rows_of`.

    Batches hold the rows of ``rides``, ``ride_offer_strategies``, ``ride_offers`` and ``ride_events``, or of some of
    them, as :func:`combined_stream` arranges them. An offer may arrive in several versions; the one with the greatest
    ``offer_version`` counts.
    """

    schema: StructType

    def __init__(self, root: str, bucket_width: int = RIDE_BUCKET_WIDTH, offer_version: str = "updated_at"):
        self.root, self.width, self.offer_version = root, bucket_width, offer_version
        self.table = KeyedTable(os.path.join(root, "rows"), self.schema, "ride_id", bucket_width)
        # An offer's versions are told apart by ``version`` and, where it is equal, by the batch that brought them.
        version = StructField("version", TimestampNTZType() if offer_version == "updated_at" else LongType())
        versions = [version, StructField("arrived", IntegerType())]
        self.offer_schema = StructType([*versions, *[f for f in RIDE_OFFERS if f.name != "provider_id"]])
        self.linked_schema = StructType([*self.offer_schema.fields, StructField("ride_id", LongType())])

    def rows_of(self, rides: Rides) -> DataFrame:
        """The rows, by ``ride_id``, of the touched rides that belong in the table."""
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's rows by ride and renews the rows of the rides that it touched."""
        spark = batch.sparkSession
        touched = []
        if "rides" in batch.columns:
            rides = batch.where("rides is not null").select("rides.*").withColumn("ride_id", F.col("id"))
            touched.append(self._store(rides, "rides", batch_id))
        if "ride_events" in batch.columns:
            events = batch.where("ride_events is not null").select("ride_events.*").distinct()
            touched.append(self._store(events, "ride_events", batch_id))
        if "ride_offer_strategies" in batch.columns:
            touched.append(self._link(batch, batch_id))
        changed = touched[0]
        for more in touched[1:]:
            changed = changed.union(more)
        store_batch(changed.distinct(), self._path("changes"), batch_id)
        changed = read_or_empty(spark, self._path(f"changes/{BATCH}={batch_id}"), RIDE_IDS)
        buckets = self._buckets(changed, "ride_id")
        if buckets:
            rows = changed.join(self.rows_of(Rides(self, changed, buckets)).withColumn(REMOVED, F.lit(False)), "ride_id", "left")
            self.table.put(rows.fillna(True, [REMOVED]), batch_id)

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _buckets(self, rows: DataFrame, column: str) -> list[int]:
        ranges = rows.select(id_bucket(column, self.width).alias(BUCKET)).distinct()
        return [r[0] for r in ranges.collect() if r[0] is not None]

    def _store(self, rows: DataFrame, name: str, batch_id: int, key: str = "ride_id") -> DataFrame:
        """Stores rows by the range of ``key`` and returns the keys."""
        rows = rows.where(F.col(key).isNotNull())
        store_batch(rows.withColumn(BUCKET, id_bucket(key, self.width)), self._path(name), batch_id, partition_by=[BUCKET])
        return rows.select(key)

    def _link(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores the offers whose ride this batch made known, and returns the ids of their rides."""
        spark = batch.sparkSession
        strategies = batch.where("ride_offer_strategies is not null").select("ride_offer_strategies.id", "ride_offer_strategies.ride_id")
        strategies = strategies.where("ride_id is not null").distinct()
        self._store(strategies, "strategies", batch_id, key="id")
        offers = batch.where("ride_offers is not null").select("ride_offers.*").where("ride_offer_strategy_id is not null")
        version = F.col(self.offer_version).cast(self.offer_schema["version"].dataType)
        offers = offers.withColumns({"version": version, "arrived": F.lit(int(batch_id))})
        offers = offers.select(*self.offer_schema.fieldNames()).distinct()

        known = stored_buckets(spark, self._path("strategies"), LINK, self._buckets(offers, "ride_offer_strategy_id"))
        known = known.where(F.col(BATCH) <= batch_id).select(F.col("id").alias("ride_offer_strategy_id"), "ride_id").distinct()
        self._store(offers.join(known, "ride_offer_strategy_id", "left_anti"), "waiting", batch_id, key="ride_offer_strategy_id")
        waiting = stored_buckets(spark, self._path("waiting"), self.offer_schema, self._buckets(strategies, "id"))
        waiting = waiting.where(F.col(BATCH) < batch_id).select(*self.offer_schema.fieldNames())
        new = strategies.withColumnRenamed("id", "ride_offer_strategy_id")
        linked = offers.join(known, "ride_offer_strategy_id").unionByName(waiting.join(new, "ride_offer_strategy_id"))
        # A strategy without offers is known by a row without an offer id.
        linked = linked.unionByName(new, allowMissingColumns=True)
        return self._store(linked, "offers", batch_id)

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        """Follows a :func:`combined_stream`."""
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self.table.current(spark)


class Rides:
    """What is stored about the rides that a batch touched."""

    def __init__(self, table: RideTable, changed: DataFrame, buckets: list[int]):
        self.table, self.changed, self.buckets = table, changed, buckets

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        rows = stored_buckets(self.changed.sparkSession, self.table._path(name), schema, self.buckets)
        return rows.join(self.changed, "ride_id", "left_semi")

    @property
    def rides(self) -> DataFrame:
        """The latest version of each ride, with its id as ``ride_id``."""
        rows = self._stored("rides", StructType([*RIDES.fields, StructField("ride_id", LongType())]))
        newest = F.max_by(F.struct(*[c for c in RIDES.fieldNames() if c != "id"]), F.struct("updated_at", BATCH))
        return rows.groupBy("ride_id").agg(newest.alias("ride")).select("ride_id", "ride.*")

    @property
    def events(self) -> DataFrame:
        """The ride log's rows; copies of an event may be among them."""
        return self._stored("ride_events", RIDE_EVENTS).select(*RIDE_EVENTS.fieldNames())

    @property
    def offers(self) -> DataFrame:
        """The latest version of each offer, with its ride; a ride's strategies without offers give a row without id."""
        rows = self._stored("offers", self.table.linked_schema)
        fields = ["version", "arrived", "status", "created_at", "updated_at"]
        newest = F.max(F.struct(*fields)).alias("offer")
        return rows.groupBy("ride_id", "id").agg(newest).select("ride_id", "id", *[f"offer.{f}" for f in fields])
