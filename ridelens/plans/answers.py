"""How drivers answer offers: who they are, whether they were free, how long an
offer should wait for them, and the whole course of a ride.

The dispatch log is reduced to distinct events or to one row per offer or driver
name before it meets another table. A driver's log is read day by day, with the
state at the end of earlier days carried over, so that a code shared by very many
events is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.text import name_key, share
from ridelens.functions.time import seconds_between, to_local, to_utc
from ridelens.operators.joins import join_dimension
from ridelens.plans.dimensions import event_types, provider_zones
from ridelens.plans.logs import one_copy_per_event
from ridelens.plans.params import CLOSED_OFFER_STATUSES, METER_OFF_EVENT, METER_ON_EVENT, OFFER_EVENT, RESPONSE_EVENTS
from ridelens.sources.sinks import materialize
from ridelens.sources.tables import Tables

# Offer timeouts to compare, in seconds.
TIMEOUTS = tuple(range(5, 61, 5))
# Response times from here on are taken for errors of the log.
LONGEST_RESPONSE = 200
# Stands for the hour of steps without a time, after all others.
NO_HOUR = 2**62


def _is_response() -> Column:
    return F.col("description").isin(list(RESPONSE_EVENTS))


def answer_time_agreement(t: Tables) -> DataFrame:
    """Per provider and status: how far an offer's last update lies from its first answer in the dispatch log.

    Both are compared on the provider's clock; offers without an update, or of a provider without a valid zone, are
    left out. Differences are whole seconds, positive when the update is later.
    """
    zones = provider_zones(t).where(F.col("zone").isNotNull()).select("provider_id", "zone")
    offers = t.ride_offers.where(F.col("updated_at").isNotNull()).select(
        F.col("id").alias("ride_offer_id"), "provider_id", "status", "updated_at"
    )
    events = t.dispatch_events.select("ride_offer_id", "dispatch_event_type_id", "event_at_local")
    answers = join_dimension(events, event_types(t).where(_is_response()), "dispatch_event_type_id", "inner")
    first = answers.groupBy("ride_offer_id").agg(F.min("event_at_local").alias("answered_at"))
    both = join_dimension(offers, zones, "provider_id", "inner").join(first, "ride_offer_id", "left")
    compared = both.withColumn("difference", seconds_between("answered_at", to_local("updated_at", F.col("zone"))))
    return compared.groupBy("provider_id", "status").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("answered_at").alias("logged"),
        F.count(F.when(F.col("difference") == 0, 1)).alias("same_second"),
        F.percentile("difference", F.lit(0.5)).alias("median_difference"),
        F.percentile(F.abs("difference"), F.lit(0.95)).alias("p95_abs_difference"),
    )


def offer_timeout_tradeoff(t: Tables, timeouts: tuple[int, ...] = TIMEOUTS) -> DataFrame:
    """Per provider and possible timeout: acceptances that would come too late, and seconds spent waiting for answers.

    Covers closed offers answered within ``LONGEST_RESPONSE`` seconds. They are counted by response time first, and
    only these counts are repeated for every timeout.
    """
    offers = t.ride_offers.where(F.col("status").isin(list(CLOSED_OFFER_STATUSES))).select(
        "provider_id",
        F.col("status").isin("accepted", "accepted_late").alias("accepted"),
        seconds_between("created_at", "updated_at").alias("seconds"),
    )
    counts = offers.where(F.col("seconds") < LONGEST_RESPONSE).groupBy("provider_id", "accepted", "seconds").count()
    each = counts.withColumn("timeout_seconds", F.explode(F.array(*[F.lit(s) for s in timeouts])))
    in_time = F.col("accepted") & (F.col("seconds") <= F.col("timeout_seconds"))
    totals = each.groupBy("provider_id", "timeout_seconds").agg(
        F.sum("count").alias("offers"),
        F.sum(F.when(F.col("accepted"), F.col("count")).otherwise(0)).alias("accepts"),
        F.sum(F.when(in_time, F.col("count")).otherwise(0)).alias("accepts_in_time"),
        F.sum(F.least("seconds", "timeout_seconds") * F.col("count")).alias("waiting_seconds"),
    )
    lost = share(F.col("accepts") - F.col("accepts_in_time"), "accepts")
    return totals.select(
        "provider_id", "timeout_seconds", "offers", "accepts", "accepts_in_time", lost.alias("lost_share"), "waiting_seconds"
    )


def offer_response_by_driver_state(t: Tables) -> DataFrame:
    """Per fleet and state of the driver when the offer came: offer events, and how many offers got no answer.

    A driver is ``on trip`` or ``free`` by the last meter event before the offer event, and ``unknown`` without one.
    """
    columns = ["id", "ride_offer_id", "dispatch_event_type_id", "fleet_id", "driver_id", "event_at_local"]
    events = join_dimension(one_copy_per_event(t.dispatch_events.select(*columns)), event_types(t), "dispatch_event_type_id", "inner")
    meter = F.col("description").isin(METER_ON_EVENT, METER_OFF_EVENT)
    driver, day = ["fleet_id", "driver_id"], F.to_date("event_at_local").alias("day")
    seen = events.where(F.col("driver_id").isNotNull() & (meter | (F.col("description") == OFFER_EVENT))).select("*", day)

    # Among equal times offers come first, so that only earlier meter events count.
    within = Window.partitionBy(*driver, "day").orderBy("event_at_local", meter, "id")
    today = F.last(F.when(meter, F.col("description")), ignorenulls=True).over(within)
    offers = seen.withColumn("today", today).where(F.col("description") == OFFER_EVENT)

    last = F.max(F.when(meter, F.struct("event_at_local", "id", "description"))).alias("last")
    before = Window.partitionBy(*driver).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = seen.groupBy(*driver, "day").agg(last).select(
        *driver, "day", F.last("last.description", ignorenulls=True).over(before).alias("earlier")
    )
    last_meter = F.coalesce("today", "earlier")
    state = F.when(last_meter == METER_ON_EVENT, "on trip").when(last_meter == METER_OFF_EVENT, "free").otherwise("unknown")
    per_offer = offers.join(earlier, [*driver, "day"], "left").groupBy("ride_offer_id", "fleet_id", state.alias("driver_state")).count()

    responses = join_dimension(
        t.dispatch_events.select("ride_offer_id", "dispatch_event_type_id"), event_types(t).where(_is_response()), "dispatch_event_type_id", "inner"
    )
    answered = responses.select("ride_offer_id").distinct().withColumn("answered", F.lit(True))
    out = per_offer.join(answered, "ride_offer_id", "left").groupBy("fleet_id", "driver_state").agg(
        F.sum("count").alias("offer_events"),
        F.sum(F.when(F.col("answered").isNull(), F.col("count")).otherwise(0)).alias("unanswered"),
    )
    return out.withColumn("unanswered_share", share("unanswered", "offer_events"))


def dispatch_driver_resolution(t: Tables) -> DataFrame:
    """Which driver each fleet code and name in the dispatch log stands for, and on what basis.

    ``both``: one member of the fleet has the code and the name. ``code``: one has the code, and a name is missing on
    either side. ``name``: nobody has the code and one has the name. ``none``: anything else, also ambiguous cases.
    """
    events = one_copy_per_event(t.dispatch_events.select("id", "fleet_id", "driver_id", "driver_name"))
    written = events.groupBy("fleet_id", "driver_id", "driver_name").count()
    logged = written.groupBy("fleet_id", "driver_id", name_key("driver_name").alias("name_key")).agg(F.sum("count").alias("events"))

    full_name = F.concat("first_name", F.lit(" "), "last_name")
    drivers = t.drivers.select(F.col("user_id").alias("member"), name_key(full_name).alias("name_key"))
    codes = t.drivers_fleets.select("fleet_id", F.col("driver_code").alias("code"), F.col("driver_id").alias("member"))
    members = codes.join(drivers, "member").select("fleet_id", F.col("code").alias("driver_id"), "name_key", "member").distinct()

    def holders(keys: list[str], name: str) -> DataFrame:
        """Members for each combination of ``keys``: whether there is just one, and one of them."""
        found = members.groupBy(*keys).agg(
            F.min("member").alias(name), (F.min("member") == F.max("member")).alias(f"one_{name}"), F.max("name_key").alias("known_name")
        )
        return found if name == "by_code" else found.drop("known_name")

    out = logged
    for keys, name in ((["fleet_id", "driver_id", "name_key"], "by_both"), (["fleet_id", "driver_id"], "by_code"), (["fleet_id", "name_key"], "by_name")):
        out = join_dimension(out, holders(keys, name), keys, "left")
    nameless = F.col("name_key").isNull() | F.col("known_name").isNull()
    basis = (
        F.when(F.col("one_by_both"), "both")
        .when(F.col("one_by_code") & nameless, "code")
        .when(F.col("by_code").isNull() & F.col("one_by_name"), "name")
        .otherwise("none")
    )
    user = F.when(basis == "both", F.col("by_both")).when(basis == "code", F.col("by_code")).when(basis == "name", F.col("by_name"))
    return out.select("fleet_id", "driver_id", "name_key", "events", user.alias("user_id"), basis.alias("basis"))


def ride_timeline(t: Tables) -> DataFrame:
    """Everything that happened to each ride, in order: its own log, its offers, their answers and the dispatch log.

    Dispatch times are turned from the provider's clock into UTC; steps without a time come last. Steps are numbered
    inside each hour of a ride and shifted by the number of earlier ones, so that a ride with a very long log is ordered
    by many tasks.
    """
    zones = provider_zones(t).select("provider_id", "zone")
    strategies = t.ride_offer_strategies.select(F.col("id").alias("ride_offer_strategy_id"), "ride_id")
    offers = t.ride_offers.where(F.col("ride_offer_strategy_id").isNotNull()).join(strategies, "ride_offer_strategy_id")
    offers = materialize(offers.select("id", "ride_id", "provider_id", "status", "created_at", "updated_at"))

    def steps(rows: DataFrame, place: int, source: str, at: Column | str, what: Column | str) -> DataFrame:
        at, what = (F.col(c) if isinstance(c, str) else c for c in (at, what))
        return rows.select(
            "ride_id", F.lit(place).alias("place"), F.lit(source).alias("source"), F.col("id").alias("source_id"), at.alias("at_utc"), what.alias("what")
        )

    offered = join_dimension(offers.select(F.col("id").alias("ride_offer_id"), "ride_id", "provider_id"), zones, "provider_id", "left")
    events = one_copy_per_event(t.dispatch_events.select("id", "ride_offer_id", "dispatch_event_type_id", "event_at_local"))
    dispatched = join_dimension(events, event_types(t), "dispatch_event_type_id", "left").join(offered, "ride_offer_id")
    every = (
        steps(one_copy_per_event(t.ride_events.select("id", "ride_id", "name", "event_at")), 1, "ride", "event_at", "name")
        .unionByName(steps(offers, 2, "offer", "created_at", F.lit("offered")))
        .unionByName(steps(offers.where(F.col("updated_at").isNotNull()), 3, "answer", "updated_at", "status"))
        .unionByName(steps(dispatched, 4, "dispatch", to_utc("event_at_local", F.col("zone")), "description"))
    )
    booked = every.join(t.rides.select(F.col("id").alias("ride_id"), "created_at"), "ride_id")
    booked = booked.withColumn("seconds_since_booking", seconds_between("created_at", "at_utc")).drop("created_at")
    booked = materialize(booked.withColumn("hour", F.coalesce(F.floor(F.col("seconds_since_booking") / 3600), F.lit(NO_HOUR))))

    earlier = Window.partitionBy("ride_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = booked.groupBy("ride_id", "hour").agg(F.count(F.lit(1)).alias("steps"))
    hours = hours.select("ride_id", "hour", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("ride_id", "hour").orderBy(F.asc_nulls_last("at_utc"), "place", "source_id")
    return booked.join(hours, ["ride_id", "hour"]).select(
        "ride_id",
        (F.col("before") + F.row_number().over(order)).cast("int").alias("step"),
        "at_utc",
        "seconds_since_booking",
        "source",
        "source_id",
        "what",
    )


# --------------------------------------------------------------------------
# Entry points of (spark, root)
# --------------------------------------------------------------------------


def answer_time_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return answer_time_agreement(Tables(spark, root))


def offer_timeout_tradeoff_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_timeout_tradeoff(Tables(spark, root))


def offer_response_by_driver_state_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_response_by_driver_state(Tables(spark, root))


def dispatch_driver_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_driver_resolution(Tables(spark, root))


def ride_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_timeline(Tables(spark, root))
