"""Each ride's dispatch state and the rides that wait too long, kept current while all logs stream in."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ridelens.plans.params import ASSIGNED, RIDER_CANCEL
from ridelens.sources.tables import Tables, run_dir
from ridelens.streaming.ride_tables import RIDE_BUCKET_WIDTH, Rides, RideTable, combined_stream

PENDING = "if(status = 'pending', 1, null)"


class DispatchBoard(RideTable):
    """One row per ride with offers: how many, how many open and accepted, the latest one, and the latest answer.

    Follows offers, which carry a ``version`` number, and strategies. Offers without a strategy are left out.
    """

    schema = StructType(
        [
            StructField("ride_id", LongType()),
            StructField("offers", LongType()),
            StructField("open_offers", LongType()),
            StructField("accepted_offers", LongType()),
            StructField("latest_offer_id", LongType()),
            StructField("latest_status", StringType()),
            StructField("last_answer_at", TimestampNTZType()),
        ]
    )

    def __init__(self, root: str, bucket_width: int = RIDE_BUCKET_WIDTH):
        super().__init__(root, bucket_width, offer_version="version")

    def rows_of(self, rides: Rides) -> DataFrame:
        latest = F.max(F.struct("created_at", "id", "status"))
        return (
            rides.offers.where("id is not null")
            .groupBy("ride_id")
            .agg(
                F.count("id").alias("offers"),
                F.count(F.expr(PENDING)).alias("open_offers"),
                F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted_offers"),
                latest["id"].alias("latest_offer_id"),
                latest["status"].alias("latest_status"),
                F.max("updated_at").alias("last_answer_at"),
            )
        )


class WaitingRides(RideTable):
    """An alert for each immediate ride that was neither assigned nor cancelled within ``patience`` of its booking.

    ``alert_at`` is the end of that time. An alert is withdrawn when an assignment or cancel from before ``alert_at``
    arrives late. ``assigned_at`` is the ride's first assignment, if one came after all.
    """

    schema = StructType(
        [
            StructField("ride_id", LongType()),
            StructField("provider_id", LongType()),
            StructField("alert_at", TimestampNTZType()),
            StructField("offers", LongType()),
            StructField("open_offers", LongType()),
            StructField("assigned_at", TimestampNTZType()),
        ]
    )

    def __init__(self, root: str, bucket_width: int = RIDE_BUCKET_WIDTH, patience: timedelta = timedelta(seconds=240)):
        super().__init__(root, bucket_width)
        self.patience = patience

    def rows_of(self, rides: Rides) -> DataFrame:
        ends = rides.events.where(F.col("name").isin(ASSIGNED, RIDER_CANCEL)).groupBy("ride_id")
        ends = ends.agg(F.min("event_at").alias("end"), F.min(F.when(F.col("name") == ASSIGNED, F.col("event_at"))).alias("assigned_at"))
        offers = rides.offers.groupBy("ride_id").agg(F.count("id").alias("offers"), F.count(F.expr(PENDING)).alias("open_offers"))
        booked = rides.rides.where("pickup_now = 1").select("ride_id", "provider_id", (F.col("created_at") + F.lit(self.patience)).alias("alert_at"))
        late = booked.join(ends, "ride_id", "left").where("end is null or end > alert_at")
        return late.join(offers, "ride_id", "left").fillna(0, ["offers", "open_offers"]).select(*self.schema.fieldNames())


def waiting_ride_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams rides, strategies, offers and the ride log to their end and returns the alerts that stand."""
    t, out = Tables(spark, root), run_dir(spark, "waiting_ride_alerts")
    alerts = WaitingRides(os.path.join(out, "tables"))
    names = ["rides", "ride_offer_strategies", "ride_offers", "ride_events"]
    changes = combined_stream(**{name: t.stream(name) for name in names})
    alerts.start(changes, os.path.join(out, "checkpoint")).awaitTermination()
    return alerts.read(spark)
