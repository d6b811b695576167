"""Rides: how many offers a ride needs, how soon riders cancel, how long
assignment takes, and per-provider ride KPIs.

Each log is reduced to one row per ride before it meets the rides: offers are
counted per ride through their strategies, the ride log is narrowed by event
name at the scan, freed of copies and aggregated per ride (first cancel, first
and last assignment, assignment count). Reports on recent rides read only the
id range of these rides from the logs. The ride selections are plain filters on
stored columns, so they reach the Parquet scan, and the small provider table is
joined after a size check.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions.text import share
from ridelens.functions.time import ntz, seconds_between
from ridelens.operators.distributions import (
    approx_quantile_summary,
    histogram,
    kernel_density_auto,
    linear_fit,
    pair_counts,
    quantile_summary,
)
from ridelens.operators.joins import id_range, join_dimension
from ridelens.plans.dimensions import real_providers
from ridelens.plans.params import ASSIGNED, RIDER_CANCEL, AssignCohort, RideCohort
from ridelens.sources.sinks import store_table, write_table
from ridelens.sources.tables import Tables, run_dir

DEFAULT_RIDES = RideCohort()
DEFAULT_ASSIGN = AssignCohort()


# --------------------------------------------------------------------------
# Per-ride building blocks
# --------------------------------------------------------------------------


def ride_offer_counts(t: Tables) -> DataFrame:
    """``ride_id, offer_count`` for rides with at least one strategy.

    Offers are counted over all strategies of the ride; a strategy without
    offers contributes 0. Offer ids are unique, so a count is a distinct count.
    Offers are first counted per strategy and strategies then summed per ride,
    each step pre-aggregated inside the scan tasks, so neither a strategy with
    very many offers nor a ride with very many strategies forms a large group
    in one task. Callers narrow the result to their rides by joining on
    ``ride_id``.
    """
    return count_offers_per_ride(t.ride_offer_strategies, t.ride_offers)


def count_offers_per_ride(strategies: DataFrame, offers: DataFrame) -> DataFrame:
    """:func:`ride_offer_counts` over any frames of strategy rows and offer rows."""
    per_strategy = offers.groupBy(F.col("ride_offer_strategy_id").alias("strategy_id")).agg(
        F.count("id").alias("offers")
    )
    joined = strategies.select(F.col("id").alias("strategy_id"), "ride_id").join(per_strategy, "strategy_id", "left")
    return joined.groupBy("ride_id").agg(F.sum(F.coalesce(F.col("offers"), F.lit(0))).alias("offer_count"))


def ride_log_summary(t: Tables) -> DataFrame:
    """Per ride with an assignment or rider-cancel event: counts and first and last times.

    ``assigned_count`` counts distinct assignment ids; the times skip NULLs.
    """
    return summarize_ride_log(t.ride_events)


def summarize_ride_log(ride_events: DataFrame) -> DataFrame:
    """:func:`ride_log_summary` over any frame of ride-log rows (``id, ride_id, name, event_at``).

    Copies are dropped and each ride's events reduced inside every scan task
    before the shuffle, so a ride with a very long log reaches its join as one
    row. Callers narrow the result to their rides by joining on ``ride_id``.
    """
    events = ride_events.where(F.col("name").isin(ASSIGNED, RIDER_CANCEL)).select("ride_id", "id", "name", "event_at")
    events = events.distinct()
    assigned = F.col("name") == ASSIGNED
    cancel = F.col("name") == RIDER_CANCEL
    return events.groupBy("ride_id").agg(
        F.count(F.when(assigned, F.col("id"))).alias("assigned_count"),
        F.min(F.when(cancel, F.col("event_at"))).alias("first_cancel_at"),
        F.min(F.when(assigned, F.col("event_at"))).alias("first_assign_at"),
        F.max(F.when(assigned, F.col("event_at"))).alias("last_assign_at"),
    )


def immediate_rides(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Immediate rides of listed channels and final statuses of real providers, picked up after the cutoff."""
    return select_immediate(t.rides.withColumnRenamed("id", "ride_id"), t, c)


def select_immediate(rides: DataFrame, t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """The rows of ``rides`` that :func:`immediate_rides` selects; their id is ``ride_id``."""
    rides = rides.where(
        (F.col("pickup_now") == 1)
        & F.col("booking_channel_id").isin(list(c.channels))
        & F.col("ride_status_code").isin(list(c.statuses))
        & (F.col("pickup_time") > ntz(c.cutoff))
    )
    if c.providers is not None:
        rides = rides.where(F.col("provider_id").isin(list(c.providers)))
    real = real_providers(t).select("provider_id")
    return join_dimension(rides, real, "provider_id", "left_semi")


def ride_facts(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Per immediate ride: dispatch mode, offer count, assignment count and seconds to rider cancel."""
    rides = immediate_rides(t, c)
    recent = id_range(rides, "ride_id")
    strategies = t.ride_offer_strategies.where(recent)
    offers = t.ride_offers.where(id_range(strategies.withColumnRenamed("id", "ride_offer_strategy_id"), "ride_offer_strategy_id"))
    return assemble_ride_facts(rides, count_offers_per_ride(strategies, offers), summarize_ride_log(t.ride_events.where(recent)))


def assemble_ride_facts(rides: DataFrame, counts: DataFrame, log: DataFrame) -> DataFrame:
    """Joins per-ride offer counts and ride-log summaries onto selected rides as the ride-facts columns."""
    out = rides.join(counts, "ride_id", "left").join(log, "ride_id", "left")
    return out.select(
        "ride_id",
        "provider_id",
        F.col("pickup_now").alias("asap"),
        "ride_status_code",
        "pickup_time_local",
        F.col("from_latitude").alias("latitude"),
        F.col("from_longitude").alias("longitude"),
        F.when(F.col("offer_count").isNotNull(), F.lit("D2D")).otherwise(F.lit("")).alias("dispatch_mode"),
        F.coalesce(F.col("offer_count"), F.lit(0)).cast("long").alias("offer_count"),
        F.coalesce(F.col("assigned_count"), F.lit(0)).cast("long").alias("assigned_count"),
        seconds_between("created_at", "first_cancel_at").alias("seconds_to_cancel"),
    )


def city_rides(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Ride facts narrowed to the cohort's city providers."""
    return ride_facts(t, c).where(F.col("provider_id").isin(list(c.city)))


def _canceled(df: DataFrame) -> Column:
    return F.col("ride_status_code") == F.lit("canceled")


def _cohorts(df: DataFrame) -> DataFrame:
    """Each ride once in ``all`` and again in ``completed`` or ``canceled`` by status."""
    labels = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(F.col("ride_status_code") == "completed", F.lit("completed")),
            F.when(F.col("ride_status_code") == "canceled", F.lit("canceled")),
        )
    )
    return df.withColumn("cohort", F.explode(labels))


# --------------------------------------------------------------------------
# City statistics
# --------------------------------------------------------------------------


def offers_per_ride(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Total offers and offers per ride for all city rides and for cancelled ones; both rows always."""
    return offer_totals(city_rides(t, c))


def offer_totals(city: DataFrame) -> DataFrame:
    """Rides, offers and offers per ride over ride facts, and over the cancelled rides among them."""
    totals = city.agg(
        F.count(F.lit(1)).alias("all_rides"),
        F.coalesce(F.sum("offer_count"), F.lit(0)).alias("all_offers"),
        F.count(F.when(_canceled(city), 1)).alias("canceled_rides"),
        F.coalesce(F.sum(F.when(_canceled(city), F.col("offer_count"))), F.lit(0)).alias("canceled_offers"),
    )
    rows = F.array(
        F.struct(F.lit("all").alias("cohort"), F.col("all_rides").alias("rides"), F.col("all_offers").alias("offers")),
        F.struct(
            F.lit("canceled").alias("cohort"), F.col("canceled_rides").alias("rides"), F.col("canceled_offers").alias("offers")
        ),
    )
    out = totals.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        "cohort",
        F.col("rides").cast("long"),
        F.col("offers").cast("long"),
        share("offers", "rides").alias("offers_per_ride"),
    )


def offer_count_histograms(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Offers-per-ride histograms: all city rides at 10 target bins, completed at 15, cancelled at 10."""
    rows = _cohorts(city_rides(t, c))
    target = F.when(F.col("cohort") == "completed", F.lit(15)).otherwise(F.lit(10))
    return histogram(rows, "offer_count", target, by=["cohort"])


def offer_count_summary(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Median, p75, p85 and p95 of offers per ride for all, completed and cancelled city rides."""
    rows = _cohorts(city_rides(t, c))
    return quantile_summary(rows, "offer_count", {"median": 0.5, "p75": 0.75, "p85": 0.85, "p95": 0.95}, by=["cohort"])


def _canceled_city(t: Tables, c: RideCohort) -> DataFrame:
    city = city_rides(t, c)
    return city.where(_canceled(city))


def cancel_time_histogram(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Histogram of seconds to rider cancel of cancelled city rides, targeting 100 bins."""
    return histogram(_canceled_city(t, c), "seconds_to_cancel", 100)


def cancel_time_summary(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """n, median, p75, p85, p90 and p95 of seconds to rider cancel of cancelled city rides."""
    probs = {"median": 0.5, "p75": 0.75, "p85": 0.85, "p90": 0.9, "p95": 0.95}
    return quantile_summary(_canceled_city(t, c), "seconds_to_cancel", probs)


def cancel_time_vs_offers(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Scatter counts of offer count against seconds to cancel for cancelled city rides."""
    return pair_counts(_canceled_city(t, c), "offer_count", "seconds_to_cancel")


def cancel_time_fit(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Least-squares line of seconds to cancel on offer count for cancelled city rides."""
    return linear_fit(_canceled_city(t, c), "seconds_to_cancel", "offer_count")


# --------------------------------------------------------------------------
# Every provider
# --------------------------------------------------------------------------


def offers_per_ride_by_provider(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Per provider: rides, offers per ride, cancelled rides, their offers per ride and median time to cancel."""
    facts = ride_facts(t, c)
    canceled = _canceled(facts)
    out = facts.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("offer_count").alias("offers"),
        F.count(F.when(canceled, 1)).alias("canceled_rides"),
        F.sum(F.when(canceled, F.col("offer_count"))).alias("canceled_offers"),
        F.percentile(F.when(canceled, F.col("seconds_to_cancel")), F.lit(0.5)).alias("median_seconds_to_cancel"),
    )
    return out.select(
        "provider_id",
        "rides",
        F.col("offers").cast("long"),
        share("offers", "rides").alias("offers_per_ride"),
        "canceled_rides",
        share("canceled_offers", "canceled_rides").alias("canceled_offers_per_ride"),
        "median_seconds_to_cancel",
    )


def cancel_time_fit_by_provider(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Per provider with cancelled rides that have a cancel time: the least-squares line and n."""
    facts = ride_facts(t, c)
    pairs = facts.where(_canceled(facts) & F.col("seconds_to_cancel").isNotNull())
    return linear_fit(pairs, "seconds_to_cancel", "offer_count", by=["provider_id"])


def cancel_time_summary_by_provider(t: Tables, c: RideCohort = DEFAULT_RIDES) -> DataFrame:
    """Per provider: n, median, p75, p90 and p95 of seconds to rider cancel of cancelled rides."""
    rides = immediate_rides(t, c)
    rides = rides.where(F.col("ride_status_code") == "canceled")
    log = summarize_ride_log(t.ride_events.where(id_range(rides, "ride_id")))
    timed = rides.join(log, "ride_id", "inner").withColumn(
        "seconds_to_cancel", seconds_between("created_at", "first_cancel_at")
    )
    timed = timed.where(F.col("seconds_to_cancel").isNotNull())
    probs = {"median": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}
    return quantile_summary(timed, "seconds_to_cancel", probs, by=["provider_id"])


# --------------------------------------------------------------------------
# Time to assign
# --------------------------------------------------------------------------


def time_to_assign(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """Seconds from booking to the last assignment, for recent near-immediate rides of real providers.

    A ride needs an offer strategy, a booking lead under ``max_lead_seconds``
    (negative leads included) and an assignment event with a time.
    """
    rides = t.rides.where(F.col("pickup_time") > ntz(c.cutoff)).where(
        seconds_between("created_at", "pickup_time") < F.lit(c.max_lead_seconds)
    )
    rides = rides.select(F.col("id").alias("ride_id"), "provider_id", "created_at", "pickup_time_local")
    rides = join_dimension(rides, real_providers(t), "provider_id", "inner")
    # Strategies and assignments are reduced to one row per ride inside the
    # scan tasks before they are shuffled, so a ride with very many of either
    # is never a large group in the joins.
    recent = id_range(rides, "ride_id")
    with_strategy = t.ride_offer_strategies.where(recent).select("ride_id").distinct()
    rides = rides.join(with_strategy, "ride_id", "left_semi")
    assigned = t.ride_events.where(recent & (F.col("name") == ASSIGNED) & F.col("event_at").isNotNull())
    last = assigned.groupBy("ride_id").agg(F.max("event_at").alias("last_assign_at"))
    out = rides.join(last, "ride_id", "inner")
    return out.select(
        seconds_between("created_at", "last_assign_at").alias("seconds_to_assign"),
        "ride_id",
        "provider_name",
        "pickup_time_local",
    )


def _fleet(t: Tables, c: AssignCohort) -> DataFrame:
    return time_to_assign(t, c).where(F.col("provider_name") == F.lit(c.fleet_name))


def assign_time_histogram(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """One fleet's time-to-assign histogram, targeting 1500 bins."""
    return histogram(_fleet(t, c), "seconds_to_assign", 1500)


def assign_time_summary(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """One fleet's n, median, p75 and p95 of time to assign."""
    return quantile_summary(_fleet(t, c), "seconds_to_assign", {"median": 0.5, "p75": 0.75, "p95": 0.95})


def assign_time_density(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """One fleet's kernel density of time to assign with Silverman's bandwidth, on 512 points."""
    return kernel_density_auto(_fleet(t, c), "seconds_to_assign", points=512)


def assign_time_summary_by_provider(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """Per provider name: n, median, p75 and p95 of time to assign."""
    return quantile_summary(
        time_to_assign(t, c), "seconds_to_assign", {"median": 0.5, "p75": 0.75, "p95": 0.95}, by=["provider_name"]
    )


def approx_assign_time_quantiles(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """Per provider name: exact n and approximate p50, p75 and p95 of time to assign from sketches."""
    out = approx_quantile_summary(
        time_to_assign(t, c), "seconds_to_assign", {"p50": 0.5, "p75": 0.75, "p95": 0.95}, by=["provider_name"]
    )
    return out.select("provider_name", "n", *[F.col(k).cast("double").alias(k) for k in ("p50", "p75", "p95")])


def assign_time_by_local_hour(t: Tables, c: AssignCohort = DEFAULT_ASSIGN) -> DataFrame:
    """Per provider name and local pickup hour: rides and median time to assign."""
    rows = time_to_assign(t, c).withColumn("local_hour", F.hour("pickup_time_local"))
    return quantile_summary(
        rows, "seconds_to_assign", {"median": 0.5}, by=["provider_name", "local_hour"], count_name="rides"
    )


# --------------------------------------------------------------------------
# All rides
# --------------------------------------------------------------------------


def provider_daily_kpis(t: Tables) -> DataFrame:
    """Per provider and local pickup date: rides, cancel share, offers per ride and assigned share."""
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id", "ride_status_code", "pickup_time_local")
    counts = ride_offer_counts(t)
    assigned = t.ride_events.where(F.col("name") == ASSIGNED).select("ride_id").distinct().withColumn("assigned", F.lit(1))
    out = rides.join(counts, "ride_id", "left").join(assigned, "ride_id", "left")
    grouped = out.groupBy("provider_id", F.to_date("pickup_time_local").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("ride_status_code") == "canceled", 1)).alias("canceled"),
        F.sum(F.coalesce(F.col("offer_count"), F.lit(0))).alias("offers"),
        F.count(F.col("assigned")).alias("assigned_rides"),
    )
    return grouped.select(
        "provider_id",
        "pickup_date",
        "rides",
        share("canceled", "rides").alias("canceled_share"),
        share("offers", "rides").alias("offers_per_ride"),
        share("assigned_rides", "rides").alias("assigned_share"),
    )


def dispatch_funnel_by_provider_day(t: Tables) -> DataFrame:
    """Per provider and local pickup date: how far rides got through dispatch.

    Counts rides, then those with an offer strategy, with an offer, with an
    accepted offer, with an assignment in the ride log, and completed (exact
    status), with the completed share of all rides. Each stage is reduced to
    one row per ride inside the scan tasks before it meets the rides, so a
    busy ride, strategy or log never forms a large group.
    """
    accepted = F.col("status") == "accepted"
    per_strategy = t.ride_offers.groupBy(F.col("ride_offer_strategy_id").alias("strategy_id")).agg(
        F.count("id").alias("offers"), F.count(F.when(accepted, F.col("id"))).alias("accepted_offers")
    )
    strategies = t.ride_offer_strategies.select(F.col("id").alias("strategy_id"), "ride_id")
    per_ride = strategies.join(per_strategy, "strategy_id", "left").groupBy("ride_id").agg(
        F.sum(F.coalesce(F.col("offers"), F.lit(0))).alias("offers"),
        F.sum(F.coalesce(F.col("accepted_offers"), F.lit(0))).alias("accepted_offers"),
    )
    assigned = t.ride_events.where(F.col("name") == ASSIGNED).select("ride_id").distinct().withColumn("assigned", F.lit(1))
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id", "ride_status_code", "pickup_time_local")
    out = rides.join(per_ride.withColumn("has_strategy", F.lit(1)), "ride_id", "left").join(assigned, "ride_id", "left")
    completed = F.col("ride_status_code") == "completed"
    grouped = out.groupBy("provider_id", F.to_date("pickup_time_local").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("has_strategy").alias("with_strategy"),
        F.count(F.when(F.col("offers") > 0, 1)).alias("with_offer"),
        F.count(F.when(F.col("accepted_offers") > 0, 1)).alias("with_accepted_offer"),
        F.count("assigned").alias("assigned"),
        F.count(F.when(completed, 1)).alias("completed"),
    )
    return grouped.withColumn("completed_share", share("completed", "rides"))


def daily_ride_status_counts(t: Tables) -> DataFrame:
    """Per provider and local pickup date: rides by exact final status, and the cancel share."""
    status = F.col("ride_status_code")
    grouped = t.rides.groupBy("provider_id", F.to_date("pickup_time_local").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(status == "completed", 1)).alias("completed"),
        F.count(F.when(status == "canceled", 1)).alias("canceled"),
        F.count(F.when(status == "missed", 1)).alias("missed"),
    )
    return grouped.select(
        "provider_id",
        "pickup_date",
        "rides",
        "completed",
        "canceled",
        "missed",
        (F.col("rides") - F.col("completed") - F.col("canceled") - F.col("missed")).alias("other"),
        share("canceled", "rides").alias("canceled_share"),
    )


def ride_reassignments(t: Tables) -> DataFrame:
    """Per provider: rides, rides assigned at least once, rides assigned twice or more, and their share."""
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id")
    log = ride_log_summary(t).select("ride_id", "assigned_count")
    out = rides.join(log, "ride_id", "left")
    n = F.coalesce(F.col("assigned_count"), F.lit(0))
    grouped = out.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(n >= 1, 1)).alias("assigned_rides"),
        F.count(F.when(n >= 2, 1)).alias("reassigned_rides"),
    )
    return grouped.withColumn("reassigned_share", share("reassigned_rides", "assigned_rides"))


def cancel_before_assign(t: Tables) -> DataFrame:
    """Per provider: cancelled rides split by whether the rider cancelled before a driver was assigned."""
    rides = t.rides.where(F.col("ride_status_code") == "canceled").select(F.col("id").alias("ride_id"), "provider_id")
    log = ride_log_summary(t)
    out = rides.join(log, "ride_id", "left")
    cancel, assign = F.col("first_cancel_at"), F.col("first_assign_at")
    has_cancel = cancel.isNotNull()
    return out.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("canceled_rides"),
        F.count(F.when(has_cancel, 1)).alias("with_cancel_event"),
        F.count(F.when(has_cancel & (assign.isNull() | (assign > cancel)), 1)).alias("canceled_unassigned"),
        F.count(F.when(has_cancel & assign.isNotNull() & (assign <= cancel), 1)).alias("canceled_after_assign"),
    )


def time_to_first_accept(t: Tables) -> DataFrame:
    """Per ride: offers, accepted offers and seconds from booking to the first accepted offer's answer.

    Offer ids are unique, so offers are counted per strategy inside the scan
    tasks and the strategy counts summed per ride; neither a strategy with
    very many offers nor a ride with very many strategies forms a large group.
    """
    accepted = F.col("status") == "accepted"
    offers = t.ride_offers.groupBy(F.col("ride_offer_strategy_id").alias("strategy_id")).agg(
        F.count("id").alias("offers"),
        F.count(F.when(accepted, F.col("id"))).alias("accepted_offers"),
        F.min(F.when(accepted, F.col("updated_at"))).alias("first_accept_at"),
    )
    strategies = t.ride_offer_strategies.select(F.col("id").alias("strategy_id"), "ride_id")
    per_ride = strategies.join(offers, "strategy_id", "inner").groupBy("ride_id").agg(
        F.sum("offers").alias("offers"),
        F.sum("accepted_offers").alias("accepted_offers"),
        F.min("first_accept_at").alias("first_accept_at"),
    )
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id", "created_at")
    out = rides.join(per_ride, "ride_id", "left")
    return out.select(
        "ride_id",
        "provider_id",
        F.coalesce(F.col("offers"), F.lit(0)).cast("long").alias("offers"),
        F.coalesce(F.col("accepted_offers"), F.lit(0)).cast("long").alias("accepted_offers"),
        seconds_between("created_at", "first_accept_at").alias("seconds_to_first_accept"),
    )


def approx_offer_count_quantiles(t: Tables) -> DataFrame:
    """Per provider over every ride: exact ride count and approximate p50, p75 and p95 of offers per ride."""
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id")
    out = rides.join(ride_offer_counts(t), "ride_id", "left").withColumn(
        "offer_count", F.coalesce(F.col("offer_count"), F.lit(0)).cast("long")
    )
    return approx_quantile_summary(
        out, "offer_count", {"p50": 0.5, "p75": 0.75, "p95": 0.95}, by=["provider_id"], count_name="rides"
    )



def strategy_outcomes_by_provider(t: Tables) -> DataFrame:
    """Per provider: how its offer strategies (dispatch attempts) end.

    A strategy belongs to the provider of its ride. Per strategy: the offers it
    made, whether one of them was accepted, and whole seconds from the
    strategy's creation to the earliest answer (``updated_at``) of an accepted
    offer. Per provider: strategies, strategies that made an offer, accepted
    strategies and their share of all strategies, the median offers of the
    strategies that made one, and the count, median and p90 of the seconds to
    acceptance where that time is known.

    Offers are reduced to one row per strategy inside the scan tasks before
    they are shuffled, and the per-provider statistics come from one
    aggregation whose quantiles skip the strategies they do not apply to.
    """
    accepted = F.col("status") == "accepted"
    offers = t.ride_offers.groupBy(F.col("ride_offer_strategy_id").alias("strategy_id")).agg(
        F.count("id").alias("offers"),
        F.count(F.when(accepted, F.col("id"))).alias("accepted_offers"),
        F.min(F.when(accepted, F.col("updated_at"))).alias("first_accept_at"),
    )
    strategies = t.ride_offer_strategies.select(
        F.col("id").alias("strategy_id"), "ride_id", F.col("created_at").alias("strategy_created_at")
    )
    rides = t.rides.select(F.col("id").alias("ride_id"), "provider_id")
    per_strategy = strategies.join(offers, "strategy_id", "left")
    per_strategy = per_strategy.join(rides, "ride_id", "inner").select(
        "provider_id",
        F.coalesce(F.col("offers"), F.lit(0)).alias("offers"),
        F.coalesce(F.col("accepted_offers"), F.lit(0)).alias("accepted_offers"),
        seconds_between("strategy_created_at", "first_accept_at").alias("seconds_to_accept"),
    )
    made_offer = F.col("offers") > 0
    grouped = per_strategy.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("strategies"),
        F.count(F.when(made_offer, 1)).alias("offering_strategies"),
        F.count(F.when(F.col("accepted_offers") > 0, 1)).alias("accepted_strategies"),
        F.percentile(F.when(made_offer, F.col("offers")), 0.5).alias("median_offers"),
        F.count("seconds_to_accept").alias("timed_strategies"),
        F.percentile(F.col("seconds_to_accept"), [0.5, 0.9]).alias("_q"),
    )
    return grouped.select(
        "provider_id",
        "strategies",
        "offering_strategies",
        "accepted_strategies",
        share("accepted_strategies", "strategies").alias("accepted_share"),
        "median_offers",
        "timed_strategies",
        F.col("_q")[0].alias("median_seconds_to_accept"),
        F.col("_q")[1].alias("p90_seconds_to_accept"),
    )

# --------------------------------------------------------------------------
# The whole analysis
# --------------------------------------------------------------------------


def assign_cancel_report(
    t: Tables, output: str, c: RideCohort = DEFAULT_RIDES, a: AssignCohort = DEFAULT_ASSIGN
) -> dict[str, str]:
    """Runs the whole ride analysis and writes each section under ``output``.

    Ride facts and times to assign are written first; every city and fleet
    statistic is computed from those stored tables. Returns section -> path.
    """
    spark = t.spark
    facts_path = os.path.join(output, "ride_facts")
    assign_path = os.path.join(output, "time_to_assign")
    write_table(ride_facts(t, c), facts_path)
    write_table(time_to_assign(t, a), assign_path)
    facts = spark.read.parquet(facts_path)
    assigns = spark.read.parquet(assign_path)
    city = facts.where(F.col("provider_id").isin(list(c.city)))
    canceled = city.where(F.col("ride_status_code") == "canceled")
    fleet = assigns.where(F.col("provider_name") == F.lit(a.fleet_name))
    sections = {
        "offers_per_ride": offer_totals(city),
        "offer_count_histograms": histogram(
            _cohorts(city), "offer_count", F.when(F.col("cohort") == "completed", 15).otherwise(10), by=["cohort"]
        ),
        "offer_count_summary": quantile_summary(
            _cohorts(city), "offer_count", {"median": 0.5, "p75": 0.75, "p85": 0.85, "p95": 0.95}, by=["cohort"]
        ),
        "cancel_time_histogram": histogram(canceled, "seconds_to_cancel", 100),
        "cancel_time_summary": quantile_summary(
            canceled, "seconds_to_cancel", {"median": 0.5, "p75": 0.75, "p85": 0.85, "p90": 0.9, "p95": 0.95}
        ),
        "cancel_time_vs_offers": pair_counts(canceled, "offer_count", "seconds_to_cancel"),
        "cancel_time_fit": linear_fit(canceled, "seconds_to_cancel", "offer_count"),
        "assign_time_histogram": histogram(fleet, "seconds_to_assign", 1500),
        "assign_time_summary": quantile_summary(fleet, "seconds_to_assign", {"median": 0.5, "p75": 0.75, "p95": 0.95}),
        "assign_time_density": kernel_density_auto(fleet, "seconds_to_assign", points=512),
    }
    paths = {"ride_facts": facts_path, "time_to_assign": assign_path}
    for name, df in sections.items():
        path = os.path.join(output, name)
        write_table(df, path)
        paths[name] = path
    return paths


def rider_patience_curve(t: Tables) -> DataFrame:
    """Per provider: the share of riders who would still be waiting after so many seconds if no driver had been assigned.

    This is the Kaplan-Meier estimate over immediate rides. A ride's wait ends with the rider's cancel, or uncancelled
    with its first assignment or, without either, its last update. Rides are reduced to counts per second waited first.
    """
    ends = t.ride_events.where(F.col("name").isin(ASSIGNED, RIDER_CANCEL) & F.col("event_at").isNotNull())
    # Of a cancel and an assignment at the same time, the cancel counts.
    first = F.min(F.struct("event_at", (F.col("name") == ASSIGNED).alias("assigned")))
    ends = ends.groupBy("ride_id").agg(first.alias("end"))
    rides = t.rides.where("pickup_now = 1").select(F.col("id").alias("ride_id"), "provider_id", "created_at", "updated_at").join(ends, "ride_id", "left")
    waited = F.greatest(seconds_between("created_at", F.coalesce("end.event_at", "updated_at")), F.lit(0))
    counts = rides.groupBy("provider_id", waited.alias("seconds")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("end.assigned"), 1)).alias("cancels"))
    by_time = Window.partitionBy("provider_id").orderBy("seconds")
    curve = counts.withColumn("at_risk", F.sum("n").over(Window.partitionBy("provider_id").orderBy(F.desc("seconds"))))
    curve = curve.withColumn("still_waiting", F.product(1 - F.col("cancels") / F.col("at_risk")).over(by_time))
    return curve.where("cancels > 0").select("provider_id", "seconds", "at_risk", "cancels", "still_waiting")


def unassigned_rides_by_area(t: Tables, per_degree: int = 64) -> DataFrame:
    """Per square of ``1 / per_degree`` degrees: rides, those never assigned a driver, and of these those never offered to one."""
    latitude, longitude = F.col("from_latitude"), F.col("from_longitude")
    placed = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    corner = lambda degrees: F.floor(degrees * per_degree) / per_degree
    rides = t.rides.where(placed).select(F.col("id").alias("ride_id"), corner(latitude).alias("area_latitude"), corner(longitude).alias("area_longitude"))
    rides = rides.join(ride_log_summary(t).select("ride_id", "assigned_count"), "ride_id", "left").join(ride_offer_counts(t), "ride_id", "left")
    unassigned = F.coalesce("assigned_count", F.lit(0)) == 0
    areas = rides.groupBy("area_latitude", "area_longitude").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(unassigned, 1)).alias("unassigned"),
        F.count(F.when(unassigned & (F.coalesce("offer_count", F.lit(0)) == 0), 1)).alias("never_offered"),
    )
    return areas.withColumn("unassigned_share", F.col("unassigned") / F.col("rides"))


# --------------------------------------------------------------------------
# Entry points of (spark, root)
# --------------------------------------------------------------------------


def ride_facts_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the per-ride table from the tables under ``root`` and writes it to ``output``."""
    return store_table(spark, ride_facts(Tables(spark, root)), "ride_facts", output)


def time_to_assign_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the per-ride time-to-assign table and writes it to ``output``."""
    return store_table(spark, time_to_assign(Tables(spark, root)), "time_to_assign", output)


def offers_per_ride_job(spark: SparkSession, root: str) -> DataFrame:
    return offers_per_ride(Tables(spark, root))


def offer_count_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_count_histograms(Tables(spark, root))


def offer_count_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_count_summary(Tables(spark, root))


def cancel_time_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_histogram(Tables(spark, root))


def cancel_time_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_summary(Tables(spark, root))


def cancel_time_vs_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_vs_offers(Tables(spark, root))


def cancel_time_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_fit(Tables(spark, root))


def strategy_outcomes_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return strategy_outcomes_by_provider(Tables(spark, root))


def offers_per_ride_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return offers_per_ride_by_provider(Tables(spark, root))


def cancel_time_fit_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_fit_by_provider(Tables(spark, root))


def cancel_time_summary_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_time_summary_by_provider(Tables(spark, root))


def assign_time_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_time_histogram(Tables(spark, root))


def assign_time_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_time_summary(Tables(spark, root))


def assign_time_density_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_time_density(Tables(spark, root))


def assign_time_summary_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_time_summary_by_provider(Tables(spark, root))


def approx_assign_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_assign_time_quantiles(Tables(spark, root))


def assign_time_by_local_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_time_by_local_hour(Tables(spark, root))


def dispatch_funnel_by_provider_day_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_funnel_by_provider_day(Tables(spark, root))


def provider_daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_daily_kpis(Tables(spark, root))


def daily_ride_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_ride_status_counts(Tables(spark, root))


def ride_reassignments_job(spark: SparkSession, root: str) -> DataFrame:
    return ride_reassignments(Tables(spark, root))


def cancel_before_assign_job(spark: SparkSession, root: str) -> DataFrame:
    return cancel_before_assign(Tables(spark, root))


def time_to_first_accept_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_first_accept(Tables(spark, root))


def approx_offer_count_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_offer_count_quantiles(Tables(spark, root))


def assign_cancel_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole ride analysis into a fresh folder and lists the written sections with their row counts."""
    paths = assign_cancel_report(Tables(spark, root), run_dir(spark, "assign_cancel_report"))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("section"), "rows")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rider_patience_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return rider_patience_curve(Tables(spark, root))


def unassigned_rides_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return unassigned_rides_by_area(Tables(spark, root))
