"""Raw logs: ingestion into clean tables and checks of their quality.

The dispatch and ride logs arrive with repeated rows (identical copies of an
event). Jobs that group by a coarse key such as a fleet and day first keep one
copy per event id, shuffling by id so that no fleet or day lands in one task,
and then aggregate with map-side partial aggregation. Ingestion writes its
date partitions through a rebalance on the date, so adaptive execution splits
a busy date over several tasks and packs quiet dates together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.text import share
from ridelens.functions.time import exact_seconds_between, seconds_between, to_local, valid_zone_name
from ridelens.operators.joins import join_dimension
from ridelens.plans.dimensions import event_types, provider_zones
from ridelens.operators.distributions import exact_quantiles, quantile_summary
from ridelens.plans.params import (
    ACCEPT_EVENT,
    AUTO_REJECT_EVENT,
    MANUAL_REJECT_EVENT,
    OFFER_EVENT,
    RESPONSE_EVENTS,
)
from ridelens.sources.schemas import DISPATCH_EVENTS
from ridelens.sources.sinks import store_table
from ridelens.sources.tables import Tables

# A dispatch event is late when it reached the log more than this many seconds after it happened.
LATE_AFTER_SECONDS = 300
DELAY_PROBS = (0.5, 0.9, 0.95, 0.97, 0.99, 0.999, 1.0)


def one_copy_per_event(events: DataFrame) -> DataFrame:
    """Keeps one row per event id; copies of an event are identical rows.

    Because copies are whole-row equal, dropping repeated rows keeps exactly
    one row per id. Spark plans that as a hash aggregate on the row, partially
    inside each scan task; dropping repeated ids instead would have to carry
    the string columns through a sort-based aggregate and sort the whole log.
    """
    return events.distinct()


# --------------------------------------------------------------------------
# Ingestion
# --------------------------------------------------------------------------


def ingest_dispatch_events(t: Tables) -> DataFrame:
    """The dispatch log with one row per event id, its type description and its local event date."""
    events = one_copy_per_event(t.dispatch_events).withColumn("event_date", F.to_date("event_at_local"))
    clean = join_dimension(events, event_types(t), "dispatch_event_type_id", "left")
    return clean.select(*DISPATCH_EVENTS.fieldNames(), "description", "event_date")


def ingest_ride_events(t: Tables) -> DataFrame:
    """The ride log with one row per event id and its UTC event date (NULL without a time)."""
    events = one_copy_per_event(t.ride_events).withColumn("event_date", F.to_date("event_at"))
    return events.select("id", "ride_id", "name", "event_at", "event_date")


# --------------------------------------------------------------------------
# Quality checks
# --------------------------------------------------------------------------


def orphan_links(t: Tables) -> DataFrame:
    """For each link between the tables, how many distinct ids of the checked table point nowhere."""
    offers, strategies, rides = t.ride_offers, t.ride_offer_strategies, t.rides
    events, ride_log, members, drivers = t.dispatch_events, t.ride_events, t.drivers_fleets, t.drivers

    def unlinked(name: str, rows: DataFrame, keys: list[str], parents: DataFrame) -> DataFrame:
        """Rows by distinct id whose ``keys`` no parent has; they are counted per key before they meet the parents."""
        counts = rows.select("id", *keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        missing = counts.join(parents.toDF(*keys), keys, "left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).select(F.lit(name).alias("check"), "rows")

    def unknown_driver(name: str, rows: DataFrame, keys: list[str], lookup: DataFrame) -> DataFrame:
        """The same against the driver tables, size-checked lookups: the log is not shuffled by a busy driver's code."""
        missing = join_dimension(rows, lookup.toDF(*keys), keys, "left_anti")
        return missing.agg(F.count_distinct("id").alias("rows")).select(F.lit(name).alias("check"), "rows")

    strategy = F.col("ride_offer_strategy_id")
    no_strategy = offers.where(strategy.isNull()).agg(F.count_distinct("id").alias("rows"))
    checks = [
        no_strategy.select(F.lit("offer_without_strategy").alias("check"), "rows"),
        unlinked("offer_unknown_strategy", offers.where(strategy.isNotNull()), ["ride_offer_strategy_id"], strategies.select("id")),
        unlinked("strategy_unknown_ride", strategies, ["ride_id"], rides.select("id")),
        unlinked("dispatch_unknown_offer", events, ["ride_offer_id"], offers.select("id")),
        unlinked("ride_event_unknown_ride", ride_log, ["ride_id"], rides.select("id")),
        unknown_driver("membership_unknown_driver", members, ["driver_id"], drivers.select("user_id")),
        unknown_driver("dispatch_unknown_code", events.where(F.col("driver_id").isNotNull()), ["driver_id", "fleet_id"], members.select("driver_code", "fleet_id")),
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def late_dispatch_events(t: Tables, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per fleet and local event date: events, late events and the worst delay in seconds."""
    events = one_copy_per_event(t.dispatch_events.select("id", "fleet_id", "event_at_local", "logged_at_local"))
    delay = exact_seconds_between("event_at_local", "logged_at_local")
    return events.groupBy("fleet_id", F.to_date("event_at_local").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > F.lit(late_after_seconds), 1)).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def dispatch_event_type_daily(t: Tables) -> DataFrame:
    """Per fleet, local event date and event type: events, distinct drivers, and the type's description."""
    events = one_copy_per_event(
        t.dispatch_events.select("id", "fleet_id", "event_at_local", "dispatch_event_type_id", "driver_id")
    )
    daily = events.groupBy("fleet_id", F.to_date("event_at_local").alias("event_date"), "dispatch_event_type_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("driver_id").alias("drivers")
    )
    out = join_dimension(daily, event_types(t), "dispatch_event_type_id", "left")
    return out.select("fleet_id", "event_date", "dispatch_event_type_id", "description", "events", "drivers")


def approx_daily_active_drivers(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Per fleet and local event date: exact event count and approximate distinct drivers (HyperLogLog++)."""
    events = one_copy_per_event(t.dispatch_events.select("id", "fleet_id", "event_at_local", "driver_id"))
    return events.groupBy("fleet_id", F.to_date("event_at_local").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("driver_id", relative_error).cast("long").alias("drivers"),
    )


def ambiguous_driver_codes(t: Tables) -> DataFrame:
    """Fleet driver codes held by two or more drivers, with those drivers' ids."""
    members = t.drivers_fleets.where(F.col("driver_id").isNotNull())
    codes = members.groupBy("fleet_id", "driver_code").agg(F.count_distinct("driver_id").alias("users"))
    ambiguous = codes.where(F.col("users") >= 2)
    holders = members.join(ambiguous.select("fleet_id", "driver_code"), ["fleet_id", "driver_code"], "left_semi")
    ids = holders.groupBy("fleet_id", "driver_code").agg(
        F.array_join(F.sort_array(F.collect_set("driver_id")).cast("array<string>"), ",").alias("driver_ids")
    )
    return ambiguous.join(ids, ["fleet_id", "driver_code"], "inner").select("fleet_id", "driver_code", "users", "driver_ids")


def offers_without_events(t: Tables) -> DataFrame:
    """Per provider and UTC creation date: offers, offers with no dispatch event, and offers with no offer event."""
    events = join_dimension(
        t.dispatch_events.select("ride_offer_id", "dispatch_event_type_id"), event_types(t), "dispatch_event_type_id", "left"
    )
    traces = events.groupBy("ride_offer_id").agg(
        F.max(F.when(F.col("description") == OFFER_EVENT, 1).otherwise(0)).alias("has_offer_event")
    )
    offers = t.ride_offers.select(F.col("id").alias("ride_offer_id"), "provider_id", "created_at")
    out = offers.join(traces, "ride_offer_id", "left")
    return out.groupBy("provider_id", F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(F.col("has_offer_event").isNull(), 1)).alias("without_events"),
        F.count(F.when(F.coalesce(F.col("has_offer_event"), F.lit(0)) == 0, 1)).alias("without_offer_event"),
    )


def ride_local_time_check(t: Tables) -> DataFrame:
    """Per provider: rides whose stored local pickup time differs from the UTC pickup time on the zone clock."""
    zones = provider_zones(t).select("provider_id", "zone")
    rides = join_dimension(t.rides.select("provider_id", "pickup_time", "pickup_time_local"), zones, "provider_id", "left")
    expected = to_local("pickup_time", F.col("zone"))
    checked = expected.isNotNull() & F.col("pickup_time_local").isNotNull()
    diff = F.abs(seconds_between(expected, "pickup_time_local"))
    return rides.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(checked, 1)).alias("checked"),
        F.count(F.when(checked & (expected != F.col("pickup_time_local")), 1)).alias("mismatched"),
        F.max(F.when(checked, diff)).alias("max_abs_diff_seconds"),
    )


def driver_offer_stats(t: Tables) -> DataFrame:
    """Per fleet driver code: offers received, accepted, rejected by hand and auto-rejected, by distinct offer."""
    events = t.dispatch_events.where(F.col("driver_id").isNotNull()).select(
        "fleet_id", "driver_id", "ride_offer_id", "dispatch_event_type_id"
    )
    events = join_dimension(events, event_types(t), "dispatch_event_type_id", "left")
    kinds = {
        "offers": OFFER_EVENT,
        "accepts": ACCEPT_EVENT,
        "manual_rejects": MANUAL_REJECT_EVENT,
        "auto_rejects": AUTO_REJECT_EVENT,
    }
    per_offer = events.groupBy("fleet_id", "driver_id", "ride_offer_id").agg(
        *[F.max(F.when(F.col("description") == desc, 1).otherwise(0)).alias(name) for name, desc in kinds.items()]
    )
    per_code = per_offer.groupBy("fleet_id", "driver_id").agg(*[F.sum(name).cast("long").alias(name) for name in kinds])
    return per_code.withColumn("acceptance_share", share("accepts", "offers"))


def offer_acceptance_by_provider_day(t: Tables) -> DataFrame:
    """Per provider and UTC creation date: offers by exact status and the acceptance rate."""
    statuses = ["accepted", "accepted_late", "rejected", "expired", "failed"]
    grouped = t.ride_offers.groupBy("provider_id", F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("offers"), *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in statuses]
    )
    other = F.col("offers")
    for s in statuses:
        other = other - F.col(s)
    return grouped.select(
        "provider_id",
        "created_date",
        "offers",
        *statuses,
        other.alias("other"),
        share("accepted", "offers").alias("acceptance_rate"),
    )


def dispatch_response_latency(t: Tables) -> DataFrame:
    """Per fleet driver code: how long its drivers take to answer an offer, as the dispatch log itself records it.

    For each offer with exactly one offer event (by distinct id), a driver code
    on that event and at least one response event: signed whole seconds from
    the offer event to the earliest response event. Per (fleet_id, driver_id)
    of the offer event: offers, and the median and p90 of those seconds.
    """
    events = one_copy_per_event(
        t.dispatch_events.select("id", "ride_offer_id", "dispatch_event_type_id", "fleet_id", "driver_id", "event_at_local")
    )
    events = join_dimension(events, event_types(t), "dispatch_event_type_id", "left")
    is_offer = F.col("description") == OFFER_EVENT
    is_response = F.col("description").isin(list(RESPONSE_EVENTS))
    per_offer = events.groupBy("ride_offer_id").agg(
        F.count(F.when(is_offer, F.col("id"))).alias("offer_events"),
        F.max(F.when(is_offer, F.col("event_at_local"))).alias("offer_at"),
        F.max(F.when(is_offer, F.col("fleet_id"))).alias("fleet_id"),
        F.max(F.when(is_offer, F.col("driver_id"))).alias("driver_id"),
        F.min(F.when(is_response, F.col("event_at_local"))).alias("first_response_at"),
    )
    answered = per_offer.where(
        (F.col("offer_events") == 1) & F.col("driver_id").isNotNull() & F.col("first_response_at").isNotNull()
    ).withColumn("seconds", seconds_between("offer_at", "first_response_at"))
    return quantile_summary(
        answered, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}, by=["fleet_id", "driver_id"], count_name="offers"
    )


def provider_zone_coverage(t: Tables) -> DataFrame:
    """Per provider seen in the providers, offers or rides tables: its zone's state and how many offers
    and rides the local-clock reports drop for it.

    ``zone_state`` is ``valid``, ``no_zone_id``, ``unknown_zone_id`` (no zone row), ``invalid_name`` (the
    row's name is NULL or not a zone id) or ``unknown_provider``.
    """
    zones = t.time_zones.select(F.col("id").alias("time_zone_id"), F.col("name").alias("zone_name"), F.lit(1).alias("_zone_row"))
    providers = t.providers.select(F.col("id").alias("provider_id"), F.col("name").alias("provider_name"), "time_zone_id")
    known = join_dimension(providers, zones, "time_zone_id", "left").withColumn("_provider_row", F.lit(1))
    offers = t.ride_offers.groupBy("provider_id").agg(F.count(F.lit(1)).alias("offers"))
    rides = t.rides.groupBy("provider_id").agg(F.count(F.lit(1)).alias("rides"))
    out = known.join(offers, "provider_id", "full").join(rides, "provider_id", "full")
    state = (
        F.when(F.col("_provider_row").isNull(), "unknown_provider")
        .when(F.col("time_zone_id").isNull(), "no_zone_id")
        .when(F.col("_zone_row").isNull(), "unknown_zone_id")
        .when(~valid_zone_name("zone_name"), "invalid_name")
        .otherwise("valid")
    )
    return out.select(
        "provider_id",
        "provider_name",
        "zone_name",
        state.alias("zone_state"),
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("rides", F.lit(0)).alias("rides"),
    )


# --------------------------------------------------------------------------
# Entry points of (spark, root)
# --------------------------------------------------------------------------


def ingest_dispatch_events_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes the clean dispatch log partitioned by event date and returns the written table."""
    clean = ingest_dispatch_events(Tables(spark, root))
    return store_table(spark, clean, "dispatch_events", output, partition_by=["event_date"])


def ingest_ride_events_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes the clean ride log partitioned by event date and returns the written table."""
    clean = ingest_ride_events(Tables(spark, root))
    return store_table(spark, clean, "ride_events", output, partition_by=["event_date"])


def orphan_links_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_links(Tables(spark, root))


def late_dispatch_events_job(spark: SparkSession, root: str) -> DataFrame:
    return late_dispatch_events(Tables(spark, root))


def dispatch_event_type_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_event_type_daily(Tables(spark, root))


def approx_daily_active_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_drivers(Tables(spark, root))


def ambiguous_driver_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return ambiguous_driver_codes(Tables(spark, root))


def offers_without_events_job(spark: SparkSession, root: str) -> DataFrame:
    return offers_without_events(Tables(spark, root))


def ride_local_time_check_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_local_time_check(Tables(spark, root))


def driver_offer_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_offer_stats(Tables(spark, root))


def offer_acceptance_by_provider_day_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_acceptance_by_provider_day(Tables(spark, root))


def dispatch_log_delay(t: Tables, probs: Sequence[float] = DELAY_PROBS) -> DataFrame:
    """Exact quantiles, in seconds, of how long after it happened each event of the dispatch log arrived there."""
    delay = F.round(exact_seconds_between("event_at_local", "logged_at_local") * 1_000_000).cast("long")
    delays = store_table(t.spark, t.dispatch_events.select("id", delay.alias("micros")).distinct().select("micros"), "dispatch_log_delay")
    found = exact_quantiles(delays, "micros", probs)
    return t.spark.createDataFrame([(p, micros / 1_000_000) for p, micros in found.items()], "prob double, delay_seconds double")


def dispatch_log_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_log_delay(Tables(spark, root))


def import_source_tables_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Copies the dispatch and ride tables into columnar files and lists each copy with its row count.

    The source here is the stored extract under ``root``; against the live
    database the same copy runs through :func:`ridelens.sources.jdbc.import_from_database`.
    """
    from ridelens.sources.jdbc import import_tables
    from ridelens.sources.tables import read_table, run_dir

    target = output or run_dir(spark, "import_source_tables")
    paths = import_tables(lambda name: read_table(spark, root, name), target)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def provider_zone_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_zone_coverage(Tables(spark, root))


def dispatch_response_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_response_latency(Tables(spark, root))
