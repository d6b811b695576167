"""Offer quality: does the dispatch log hold exactly one offer event and one
response event for each offer?

The dispatch log is reduced to one row per offer before anything else is
joined: counted events are filtered on the stored ``event_at_local`` column
(so the range reaches the Parquet scan), shuffled once by offer id, copies of
an event dropped inside that partitioning, and aggregated per offer without a
further shuffle. The ride log is likewise reduced to one row per ride before
it meets the offers, so the two logs never multiply each other's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.text import distinct_list, indicator, percent_label, share
from ridelens.functions.time import ntz, report_window, timestamp_text, to_local, weekday_name
from ridelens.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, id_range, join_dimension, left_join_nullable
from ridelens.plans.dimensions import provider_zones
from ridelens.plans.params import (
    ACCEPT_EVENT,
    AUTO_REJECT_EVENT,
    DIFFERENT_PICKUP,
    MANUAL_REJECT_EVENT,
    METER_ON_EVENT,
    NO_SHOW,
    OFFER_EVENT,
    RAPID_METER,
    RESPONSE_EVENTS,
    RIDER_CANCEL,
    OfferWindow,
)
from ridelens.sources.sinks import finished_dates, materialize, replace_dates, store_table
from ridelens.sources.tables import Tables, run_dir

DEFAULT_WINDOW = OfferWindow()
# Offer columns carried through the per-offer aggregation; an offer id determines them.
OFFER_COLUMNS = ("ride_offer_strategy_id", "provider_id", "status", "offer_created_at")


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def counted_events(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Dispatch events of a listed type inside the window, with their type description."""
    return select_counted(t.dispatch_events, t, w)


def select_counted(events: DataFrame, t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """The events of ``events`` (the dispatch log or a batch of it) that the window counts, with descriptions."""
    start, end = report_window(w.as_of, w.days, w.floor)
    events = events.where(
        F.col("dispatch_event_type_id").isin(list(w.event_type_ids))
        & (F.col("event_at_local") >= ntz(start))
        & (F.col("event_at_local") < ntz(end))
    )
    types = t.dispatch_event_types.select(F.col("id").alias("dispatch_event_type_id"), "description")
    return join_dimension(events, types, "dispatch_event_type_id", "left")


def window_offers(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Offers of the window's provider (all offers when it names none)."""
    offers = t.ride_offers
    if w.provider_id is not None:
        offers = offers.where(F.col("provider_id") == F.lit(w.provider_id))
    return offers.select(
        F.col("id").alias("offer_id"),
        "ride_offer_strategy_id",
        "provider_id",
        "status",
        F.col("created_at").alias("offer_created_at"),
    )


def counted_event_copies_dropped(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """The window's counted dispatch events, each once, with its type description.

    Copies of an event are identical rows. They are dropped by a partial
    aggregate inside each scan task before anything is shuffled, so a group of
    copies, however large, reaches the shuffle as at most one row per task and
    never piles up in the task that owns its offer id.
    """
    start, end = report_window(w.as_of, w.days, w.floor)
    events = t.dispatch_events.where(
        F.col("dispatch_event_type_id").isin(list(w.event_type_ids))
        & (F.col("event_at_local") >= ntz(start))
        & (F.col("event_at_local") < ntz(end))
    )
    # Copies are dropped before the description is attached, so reports that
    # read only counts deduplicate on fixed-width columns with a hash aggregate.
    events = events.dropDuplicates(["ride_offer_id", "id"])
    types = t.dispatch_event_types.select(F.col("id").alias("dispatch_event_type_id"), "description")
    return join_dimension(events, types, "dispatch_event_type_id", "left")


def _is(description: str):
    return F.col("description") == F.lit(description)


def offer_event_aggregates(
    t: Tables, w: OfferWindow = DEFAULT_WINDOW, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per offer with a counted event: event counts, kinds, flags and lists.

    When the window's offers pass the broadcast size check, they are broadcast
    to the events, which drops other offers' events before anything is
    shuffled. Otherwise the events are aggregated per offer first (partially
    inside the scan tasks, so a busy offer reaches the shuffle as one row per
    task) and the per-offer rows are joined to the offers afterwards.
    Columns not read downstream are pruned from the aggregation by Catalyst,
    so reports that need only the counts do not build the lists.
    """
    offers = window_offers(t, w)
    events = counted_event_copies_dropped(t, w)
    if fits_broadcast(offers, broadcast_rows):
        rows = events.join(F.broadcast(offers), F.col("ride_offer_id") == F.col("offer_id"), "inner")
        return aggregate_offer_events(rows)
    per_offer = aggregate_offer_events(events, carry=())
    measures = [c for c in per_offer.columns if c != "offer_id"]
    return per_offer.join(offers, "offer_id", "inner").select("offer_id", *OFFER_COLUMNS, *measures)


def aggregate_offer_events(
    rows: DataFrame, keys: tuple[str, ...] = (), carry: tuple[str, ...] = OFFER_COLUMNS
) -> DataFrame:
    """Aggregates rows of (offer, distinct counted event) per offer and any extra ``keys``.

    ``carry`` names columns of ``rows`` that the offer id determines; they are
    kept as grouping columns.
    """
    is_offer = _is(OFFER_EVENT)
    lists = [
        distinct_list(F.when(is_offer, timestamp_text("event_at_local"))).alias("offer_event_times"),
        distinct_list(F.when(is_offer, F.col("id"))).alias("offer_event_ids"),
        F.size(F.collect_set("driver_id")).cast("long").alias("driver_count"),
        distinct_list("driver_id").alias("event_driver_codes"),
        F.collect_set("driver_id").alias("driver_codes"),
        F.collect_set(F.when(F.col("driver_id").isNotNull(), F.struct("fleet_id", "driver_id"))).alias("fleet_codes"),
        distinct_list("driver_name").alias("event_driver_names"),
        F.size(F.collect_set("driver_name")).cast("long").alias("driver_name_count"),
        distinct_list("provider_ride_id").alias("provider_ride_ids"),
        F.max(F.when(is_offer, F.col("event_at_local"))).alias("offer_event_at_local"),
        F.max(F.when(is_offer, F.col("driver_id"))).alias("offer_driver_id"),
        F.max(F.when(is_offer, F.col("driver_name"))).alias("offer_driver_name"),
    ]
    return protocol_counts(rows, (*keys, "ride_offer_id", *carry), lists).withColumnRenamed("ride_offer_id", "offer_id")


def protocol_counts(rows: DataFrame, keys: tuple[str, ...], more: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``: counts and kinds of the distinct counted events in ``rows`` and the check's verdicts.

    ``more`` holds further aggregates over the same rows.
    """
    is_response = F.col("description").isin(list(RESPONSE_EVENTS))
    has = {
        "has_offer": OFFER_EVENT,
        "has_accept": ACCEPT_EVENT,
        "has_manual_reject": MANUAL_REJECT_EVENT,
        "has_auto_reject": AUTO_REJECT_EVENT,
        "has_meter_on": METER_ON_EVENT,
    }
    agg = rows.groupBy(*keys).agg(
        F.count(F.when(_is(OFFER_EVENT), F.col("id"))).alias("n_offer_events"),
        F.count(F.when(is_response, F.col("id"))).alias("n_response_events"),
        *[F.max(indicator(_is(desc))).alias(name) for name, desc in has.items()],
        *more,
    )
    return with_verdicts(agg).select(
        "*",
        (F.col("has_accept") + F.col("has_manual_reject") + F.col("has_auto_reject")).cast("long").alias("n_response_types"),
        (F.col("has_accept") + F.col("has_manual_reject")).cast("long").alias("n_driver_response_types"),
    )


def with_verdicts(per_offer: DataFrame) -> DataFrame:
    """Adds whether an offer has exactly one offer event and one response event, and whether it has no response."""
    offered = F.col("n_offer_events") == 1
    return per_offer.withColumns(
        {
            "protocol_ok": indicator(offered & (F.col("n_response_events") == 1)),
            "unanswered": indicator(offered & (F.col("n_response_events") == 0)),
        }
    )


def with_local_creation(per_offer: DataFrame, zone) -> DataFrame:
    """Adds the offer's creation time, date and hour on the ``zone`` clock."""
    local = to_local("offer_created_at", zone)
    return per_offer.withColumn("created_at_local", local).withColumns(
        {
            "created_date_local": F.to_date("created_at_local"),
            "created_hour_local": F.hour("created_at_local"),
        }
    )


def stored_offers(per_offer: DataFrame, *columns: str) -> DataFrame:
    """The given columns of per-offer rows, computed once for the several uses that :func:`with_ride` makes of them."""
    return materialize(per_offer.select("offer_id", "ride_offer_strategy_id", *columns))


def with_ride(per_offer: DataFrame, t: Tables, events: bool = False) -> DataFrame:
    """Adds the offer's ride (through its strategy), the ride's driver and status, and with ``events`` its outcome events.

    ``per_offer`` should be stored; only the id ranges that it refers to are read from the other tables.
    """
    strategies = t.ride_offer_strategies.select(F.col("id").alias("ride_offer_strategy_id"), "ride_id")
    strategies = strategies.where(id_range(per_offer, "ride_offer_strategy_id"))
    referred = id_range(strategies, "ride_id")
    rides = t.rides.select(
        F.col("id").alias("ride_id"),
        F.col("driver_id").alias("ride_driver_id"),
        F.col("driver_name").alias("ride_driver_name"),
        F.col("ride_status_code").alias("ride_status"),
    ).where(referred)
    # Offers without a known strategy have no ride. They stay out of these joins, where a missing key would pile them up.
    linked = per_offer.select("offer_id", "ride_offer_strategy_id").join(strategies, "ride_offer_strategy_id")
    linked = linked.drop("ride_offer_strategy_id").join(rides, "ride_id", "left")
    if events:
        linked = linked.join(ride_event_flags(t.ride_events.where(referred)), "ride_id", "left")
    return per_offer.join(linked, "offer_id", "left")


def ride_event_flags(ride_events: DataFrame) -> DataFrame:
    """Per ride with an outcome event: which outcome events its ride log holds, by distinct event id.

    The ride log is narrowed by event name at the scan; copies are dropped and
    each ride's events reduced inside every scan task before the shuffle, so a
    ride with a very long log reaches the join as one row. Callers narrow the
    result to their rides by joining on ``ride_id``.
    """
    names = [RIDER_CANCEL, NO_SHOW, RAPID_METER, DIFFERENT_PICKUP]
    events = ride_events.where(F.col("name").isin(names)).select("ride_id", "id", "name").distinct()
    return events.groupBy("ride_id").agg(
        F.max(indicator(F.col("name") == RIDER_CANCEL)).alias("has_cancel_event"),
        F.max(indicator(F.col("name") == NO_SHOW)).alias("has_no_show_event"),
        F.count(F.when(F.col("name") == RAPID_METER, F.col("id"))).alias("rapid_meter_events"),
        F.count(F.when(F.col("name") == DIFFERENT_PICKUP, F.col("id"))).alias("different_pickup_events"),
    )


def with_ride_outcomes(per_offer: DataFrame, t: Tables) -> DataFrame:
    """Adds the offer's ride, acceptance and ride outcome flags to stored per-offer rows with a ``status``."""
    out = with_ride(per_offer, t, events=True)
    status = F.col("ride_status")
    cancel = F.coalesce(F.col("has_cancel_event"), F.lit(0)) == 1
    no_show_event = F.coalesce(F.col("has_no_show_event"), F.lit(0))
    rapid = F.coalesce(F.col("rapid_meter_events"), F.lit(0)).cast("long")
    different = F.coalesce(F.col("different_pickup_events"), F.lit(0)).cast("long")
    completed = status == F.lit("completed")
    return out.withColumns(
        {
            "offer_accepted": indicator(F.col("status") == F.lit("accepted")),
            "ride_completed": F.when(status.isNotNull(), indicator(completed)),
            "rider_cancel_final": indicator(cancel & status.isNotNull() & ~completed),
            "has_no_show_event": no_show_event.cast("int"),
            "ride_missed": indicator(status == F.lit("missed")),
            "no_show": indicator((no_show_event == 1) & (status == F.lit("missed"))),
            "rapid_meter_events": rapid,
            "different_pickup_events": different,
            "successful_pickup": indicator(completed & (rapid == 0) & (different == 0)),
        }
    )


def matched_driver_lists(t: Tables, per_offer: DataFrame, fleet_id: int) -> DataFrame:
    """Per offer: lists over the driver profiles its counted events' codes resolve to in one fleet.

    ``per_offer`` carries each offer's set of driver codes (``driver_codes``).
    """
    codes = per_offer.select("offer_id", F.explode("driver_codes").alias("driver_code"))
    members = t.drivers_fleets.where(F.col("fleet_id") == F.lit(fleet_id)).select(
        "driver_code", F.col("driver_id").alias("user_id")
    )
    profiles = t.drivers.select("user_id", "first_name", "last_name", "email", "cell_number", "account_state", "hex_id")
    fleet_profiles = members.join(profiles, "user_id", "left")
    matched = join_dimension(codes, fleet_profiles, "driver_code", "inner")
    fields = ["first_name", "last_name", "email", "cell_number", "account_state", "hex_id"]
    return matched.groupBy("offer_id").agg(
        distinct_list("driver_code").alias("driver_code"), *[distinct_list(f).alias(f) for f in fields]
    )


def quality_counts(per_offer: DataFrame, keys: list) -> DataFrame:
    """Offers, failing, unanswered and unanswered-but-metered counts per ``keys``."""
    failing = F.col("protocol_ok") == 0
    unanswered = F.col("unanswered") == 1
    return per_offer.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(failing, 1)).alias("failing"),
        F.count(F.when(unanswered, 1)).alias("unanswered"),
        F.count(F.when(unanswered & (F.col("has_meter_on") == 1), 1)).alias("unanswered_metered"),
    )


def quality_report(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The report columns: weekday of ``local_date``, counts and their percent texts."""
    return counts.select(
        *keys,
        weekday_name("local_date").alias("weekday"),
        "offers",
        "failing",
        percent_label("failing", "offers").alias("failing_pct"),
        "unanswered",
        percent_label("unanswered", "offers").alias("unanswered_pct"),
        percent_label("unanswered", "failing").alias("unanswered_of_failing_pct"),
        "unanswered_metered",
        percent_label("unanswered_metered", "offers").alias("unanswered_metered_pct"),
    )


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def daily_offer_quality(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per local creation date: offers, and counts and shares failing the
    one-offer-one-response check, unanswered, and unanswered but metered.

    An offer is grouped by its creation date on the report zone's clock, even
    when that date precedes the event window.
    """
    per_offer = with_local_creation(offer_event_aggregates(t, w), w.zone).withColumn(
        "local_date", F.col("created_date_local")
    )
    return quality_report(quality_counts(per_offer, ["local_date"]), ["local_date"])


def offer_protocol_check(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per offer with a counted event: offer and response event counts and the check's verdict."""
    return offer_event_aggregates(t, w).select(
        "offer_id",
        "n_offer_events",
        "n_response_events",
        "protocol_ok",
        "n_response_types",
        "n_driver_response_types",
        "unanswered",
        "has_meter_on",
    )


def offer_event_summary(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per offer: local creation time and what its counted dispatch events were."""
    strategies = t.ride_offer_strategies.select(F.col("id").alias("ride_offer_strategy_id"), "ride_id")
    # Stored, because the join reads offers with and without a strategy apart from each other.
    stored = materialize(with_local_creation(offer_event_aggregates(t, w), w.zone).drop("driver_codes", "fleet_codes"))
    per_offer = left_join_nullable(stored, strategies, "ride_offer_strategy_id")
    return per_offer.select(
        "offer_id",
        "ride_id",
        "status",
        "created_at_local",
        "created_date_local",
        "created_hour_local",
        "offer_event_times",
        F.col("n_offer_events").alias("offer_event_count"),
        "offer_event_ids",
        "driver_count",
        "event_driver_codes",
        "event_driver_names",
        "provider_ride_ids",
        "has_offer",
        "has_accept",
        "has_manual_reject",
        "has_auto_reject",
        "has_meter_on",
    )


def offer_driver_identity(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per offer: the dispatch log's driver codes resolved to profiles in one fleet,
    and whether the dispatch driver names equal the ride's driver name."""
    per_offer = stored_offers(offer_event_aggregates(t, w), "driver_codes", "event_driver_names")
    lists = matched_driver_lists(t, per_offer, w.fleet_id)
    out = with_ride(per_offer, t).join(lists, "offer_id", "left")
    return out.select(
        "offer_id",
        "driver_code",
        "first_name",
        "last_name",
        "email",
        "cell_number",
        "account_state",
        "hex_id",
        "ride_driver_id",
        "ride_driver_name",
        "event_driver_names",
        indicator(F.col("event_driver_names") == F.col("ride_driver_name")).alias("driver_name_match"),
    )


def offer_ride_outcomes(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per offer: whether it was accepted and how its ride ended."""
    per_offer = with_ride_outcomes(stored_offers(offer_event_aggregates(t, w), "status"), t)
    return per_offer.select(
        "offer_id",
        "ride_id",
        "offer_accepted",
        "ride_status",
        "ride_completed",
        "rider_cancel_final",
        "has_no_show_event",
        "ride_missed",
        "no_show",
        "rapid_meter_events",
        "different_pickup_events",
        "successful_pickup",
    )


def offer_facts(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """The whole per-offer table: event summary, protocol check, driver identity and ride outcomes."""
    base = materialize(with_local_creation(offer_event_aggregates(t, w), w.zone))
    per_offer = with_ride_outcomes(base, t)
    lists = matched_driver_lists(t, base, w.fleet_id)
    out = per_offer.join(lists, "offer_id", "left")
    return out.select(
        "ride_id",
        "offer_id",
        "status",
        "created_date_local",
        "created_hour_local",
        "created_at_local",
        F.col("offer_event_times").alias("offer_event_dates"),
        "offer_event_times",
        "driver_count",
        "event_driver_codes",
        "event_driver_names",
        F.col("n_offer_events").alias("offer_event_count"),
        "offer_event_ids",
        "provider_ride_ids",
        "protocol_ok",
        "n_offer_events",
        "n_response_events",
        "n_response_types",
        "n_driver_response_types",
        "has_offer",
        "has_accept",
        "has_manual_reject",
        "has_auto_reject",
        "has_meter_on",
        "driver_code",
        "first_name",
        "last_name",
        "email",
        "cell_number",
        "account_state",
        "hex_id",
        "ride_driver_id",
        "ride_driver_name",
        "offer_accepted",
        indicator(F.col("event_driver_names") == F.col("ride_driver_name")).alias("driver_name_match"),
        "rider_cancel_final",
        "has_no_show_event",
        "ride_missed",
        "no_show",
        "ride_status",
        "ride_completed",
        "rapid_meter_events",
        "different_pickup_events",
        "successful_pickup",
    ).withColumn(
        "offer_event_dates",
        # Dates of the offer events, from the same sorted, distinct timestamps.
        F.when(
            F.col("offer_event_dates").isNotNull(),
            F.array_join(F.array_distinct(F.transform(F.split("offer_event_dates", ","), lambda s: F.substring(s, 1, 10))), ","),
        ),
    )


def daily_offer_quality_by_provider(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """The daily offer-quality report for every provider, each on its own zone's clock.

    Offers whose provider has no valid zone form one NULL-date group.
    """
    w_all = OfferWindow(
        provider_id=None, as_of=w.as_of, days=w.days, floor=w.floor, zone=w.zone, event_type_ids=w.event_type_ids, fleet_id=w.fleet_id
    )
    zones = provider_zones(t)
    per_offer = join_dimension(offer_event_aggregates(t, w_all), zones, "provider_id", "left")
    per_offer = per_offer.withColumn("local_date", F.to_date(to_local("offer_created_at", F.col("zone"))))
    keys = ["provider_id", "local_date"]
    return quality_report(quality_counts(per_offer, keys), keys)


def hourly_offer_quality(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Offer-quality counts and shares by local hour of offer creation over the whole window."""
    per_offer = with_local_creation(offer_event_aggregates(t, w), w.zone).withColumn("hour", F.col("created_hour_local"))
    counts = quality_counts(per_offer, ["hour"])
    return counts.select(
        "hour",
        "offers",
        "failing",
        "unanswered",
        "unanswered_metered",
        share("failing", "offers").alias("failing_share"),
        share("unanswered", "offers").alias("unanswered_share"),
    )


def daily_offer_outcomes(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per local creation date: offers, accepted, and how their rides ended (counted per offer)."""
    base = stored_offers(with_local_creation(offer_event_aggregates(t, w), w.zone), "status", "created_date_local")
    per_offer = with_ride_outcomes(base, t)
    return per_offer.groupBy(F.col("created_date_local").alias("local_date")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(F.col("offer_accepted") == 1, 1)).alias("accepted"),
        F.count(F.when(F.col("rider_cancel_final") == 1, 1)).alias("rider_cancel_final"),
        F.count(F.when(F.col("no_show") == 1, 1)).alias("no_show"),
        F.count(F.when(F.col("successful_pickup") == 1, 1)).alias("successful_pickup"),
    )


def unanswered_offers(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Offers with exactly one offer event and no response event, with that offer event's details."""
    per_offer = with_local_creation(offer_event_aggregates(t, w), w.zone).where(F.col("unanswered") == 1)
    return per_offer.select(
        "offer_id",
        "status",
        "created_at_local",
        "offer_event_at_local",
        F.col("offer_driver_id").alias("driver_id"),
        F.col("offer_driver_name").alias("driver_name"),
        "has_meter_on",
    )


def protocol_failures_by_driver(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per fleet driver code: offers it handled, and how many failed the check or went unanswered.

    An offer counts for every (fleet, code) pair among its counted events.
    """
    per_offer = offer_event_aggregates(t, w)
    pairs = per_offer.select("protocol_ok", "unanswered", F.explode("fleet_codes").alias("code")).select(
        "code.fleet_id", "code.driver_id", "protocol_ok", "unanswered"
    )
    counts = pairs.groupBy("fleet_id", "driver_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(F.col("protocol_ok") == 0, 1)).alias("failing"),
        F.count(F.when(F.col("unanswered") == 1, 1)).alias("unanswered"),
    )
    return counts.withColumn("failing_share", share("failing", "offers"))


def driver_name_mismatches(t: Tables, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """Offers whose dispatch driver names differ from the driver name stored on the ride."""
    named = offer_event_aggregates(t, w).where(F.col("event_driver_names").isNotNull())
    per_offer = with_ride(stored_offers(named, "event_driver_names", "driver_name_count"), t)
    return per_offer.where(
        F.col("ride_driver_name").isNotNull() & (F.col("event_driver_names") != F.col("ride_driver_name"))
    ).select("offer_id", "ride_id", "event_driver_names", "ride_driver_name", F.col("driver_name_count").alias("name_count"))


# --------------------------------------------------------------------------
# Backfill over many as-of dates
# --------------------------------------------------------------------------


def counted_days(
    t: Tables,
    first: dt.date,
    last: dt.date,
    w: OfferWindow = DEFAULT_WINDOW,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per offer and event date from ``first`` to ``last``: distinct offer and response events, and whether the meter started.

    Counts of different dates add up to those of any window. Copies are dropped and each offer's events reduced inside
    the scan tasks.
    """
    events = t.dispatch_events.where(
        F.col("dispatch_event_type_id").isin(list(w.event_type_ids))
        & (F.col("event_at_local") >= ntz(first))
        & (F.col("event_at_local") < ntz(last + dt.timedelta(days=1)))
    )
    events = events.dropDuplicates(["ride_offer_id", "id"])
    types = t.dispatch_event_types.select(F.col("id").alias("dispatch_event_type_id"), "description")
    events = join_dimension(events, types, "dispatch_event_type_id", "left")
    offers = window_offers(t, w).select(F.col("offer_id").alias("ride_offer_id"), "offer_created_at")
    measures = [
        F.count(F.when(_is(OFFER_EVENT), F.col("id"))).alias("offer_events"),
        F.count(F.when(F.col("description").isin(list(RESPONSE_EVENTS)), F.col("id"))).alias("response_events"),
        F.max(indicator(_is(METER_ON_EVENT))).alias("meter_on"),
    ]
    event_date = F.to_date("event_at_local").alias("event_date")
    # As in offer_event_aggregates: broadcast offers that pass the size check,
    # else reduce events per (offer, date) before joining the offers.
    if fits_broadcast(offers, broadcast_rows):
        rows = events.join(F.broadcast(offers), "ride_offer_id", "inner")
        return rows.groupBy("ride_offer_id", "offer_created_at", event_date).agg(*measures)
    return events.groupBy("ride_offer_id", event_date).agg(*measures).join(offers, "ride_offer_id", "inner")


def report_of_days(per_day: DataFrame, first: dt.date, last: dt.date, w: OfferWindow = DEFAULT_WINDOW) -> DataFrame:
    """The daily report for every as-of date from ``first`` to ``last``, added up from :func:`counted_days`.

    A date ``d`` counts for the as-of dates in ``[d + 1, d + days]`` (and not before the floor), so each of its rows is
    repeated at most ``days`` times; raw log rows never are.
    """
    if w.floor is not None:
        per_day = per_day.where(F.col("event_date") >= F.lit(w.floor))
    lo = F.greatest(F.date_add(F.col("event_date"), 1), F.lit(first))
    hi = F.least(F.date_add(F.col("event_date"), w.days), F.lit(last))
    expanded = per_day.where(lo <= hi).withColumn("as_of", F.explode(F.sequence(lo, hi)))
    per_offer = expanded.groupBy("as_of", "ride_offer_id", "offer_created_at").agg(
        F.sum("offer_events").alias("n_offer_events"),
        F.sum("response_events").alias("n_response_events"),
        F.max("meter_on").alias("has_meter_on"),
    )
    per_offer = with_local_creation(with_verdicts(per_offer), w.zone).withColumn("local_date", F.col("created_date_local"))
    keys = ["as_of", "local_date"]
    return quality_report(quality_counts(per_offer, keys), keys)


def _window_dates(first: dt.date, last: dt.date, w: OfferWindow) -> tuple[dt.date, dt.date]:
    """First and last event date that the reports from ``first`` to ``last`` count."""
    return report_window(first, w.days, w.floor)[0].date(), last - dt.timedelta(days=1)


def daily_offer_quality_range(
    t: Tables,
    first: dt.date,
    last: dt.date,
    w: OfferWindow = DEFAULT_WINDOW,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The daily report for every as-of date from ``first`` to ``last``, in one job."""
    return report_of_days(counted_days(t, *_window_dates(first, last, w), w, broadcast_rows), first, last, w)


class CountedDays:
    """:func:`counted_days` kept under ``path``, one partition per event date, so that no date's log is read for every report.

    Events arrive late. The newest ``settling`` stored dates are therefore counted again when newer ones are added.
    """

    def __init__(self, t: Tables, path: str, w: OfferWindow = DEFAULT_WINDOW, settling: int = 2):
        self.t, self.path, self.w, self.settling = t, path, w, settling

    def add(self, first: dt.date, last: dt.date, again: Sequence[dt.date] = ()) -> list[dt.date]:
        """Counts the dates from ``first`` to ``last`` that are missing, unsettled or listed in ``again``; returns them."""
        stored = sorted(finished_dates(self.t.spark, self.path, "event_date"))
        done = set(stored)
        if stored and last > stored[-1]:
            done -= set(stored[len(stored) - self.settling :])
        dates = [d for d in _dates(first, last) if d not in done or d in again]
        if dates:
            counts = counted_days(self.t, dates[0], dates[-1], self.w)
            replace_dates(counts, self.path, "event_date", dates)
        return dates

    def report(self, first: dt.date, last: dt.date, again: Sequence[dt.date] = ()) -> DataFrame:
        """The daily report for every as-of date from ``first`` to ``last``; reads only dates of the log not counted yet."""
        start, end = _window_dates(first, last, self.w)
        self.add(start, end, again)
        days = self.t.spark.read.parquet(self.path).where(F.col("event_date").between(start, end) & F.col("ride_offer_id").isNotNull())
        return report_of_days(days, first, last, self.w)


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def daily_offer_quality_backfill(
    t: Tables,
    output: str,
    first: dt.date = dt.date(2024, 3, 20),
    last: dt.date = dt.date(2024, 4, 16),
    w: OfferWindow = DEFAULT_WINDOW,
    chunk_days: int = 7,
    rerun: tuple[dt.date, ...] = (),
    days: CountedDays | None = None,
) -> list[dt.date]:
    """Stores the daily report of every as-of date in ``[first, last]`` under ``output``, one partition each.

    Dates already stored are skipped unless listed in ``rerun``, so a stopped
    backfill resumes where it ended; each chunk of ``chunk_days`` dates is one
    job that replaces only its own partitions, also when a date has no rows any
    more. With ``days`` the log's dates are counted once for all reports, except
    those that a rerun reads again. Returns the dates computed.
    """
    done = finished_dates(t.spark, output, "as_of") - set(rerun)
    pending = [d for d in _dates(first, last) if d not in done]
    for i in range(0, len(pending), chunk_days):
        chunk = pending[i : i + chunk_days]
        if days is None:
            report = daily_offer_quality_range(t, chunk[0], chunk[-1], w)
        else:
            again = {d for as_of in set(chunk) & set(rerun) for d in _dates(*_window_dates(as_of, as_of, w))}
            report = days.report(chunk[0], chunk[-1], sorted(again))
        replace_dates(report, output, "as_of", chunk)
    return pending


def stored_reports(spark: SparkSession, output: str) -> DataFrame:
    """The reports that :func:`daily_offer_quality_backfill` stored."""
    stored = spark.read.parquet(output).where("local_date is not null")
    return stored.select("as_of", *[c for c in stored.columns if c != "as_of"])


# --------------------------------------------------------------------------
# Entry points of (spark, root)
# --------------------------------------------------------------------------


def daily_offer_quality_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the daily report from the tables under ``root`` and writes it to ``output``."""
    return store_table(spark, daily_offer_quality(Tables(spark, root)), "daily_offer_quality", output)


def offer_protocol_check_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_protocol_check(Tables(spark, root))


def offer_event_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_event_summary(Tables(spark, root))


def offer_driver_identity_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_driver_identity(Tables(spark, root))


def offer_ride_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_ride_outcomes(Tables(spark, root))


def offer_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_facts(Tables(spark, root))


def daily_offer_quality_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_offer_quality_by_provider(Tables(spark, root))


def hourly_offer_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_offer_quality(Tables(spark, root))


def daily_offer_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_offer_outcomes(Tables(spark, root))


def unanswered_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return unanswered_offers(Tables(spark, root))


def protocol_failures_by_driver_job(spark: SparkSession, root: str) -> DataFrame:
    return protocol_failures_by_driver(Tables(spark, root))


def driver_name_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_name_mismatches(Tables(spark, root))


def daily_offer_quality_backfill_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Backfills the daily report for every as-of date of the default range and returns the stored reports."""
    target = output or run_dir(spark, "daily_offer_quality_backfill")
    t = Tables(spark, root)
    daily_offer_quality_backfill(t, target, days=CountedDays(t, run_dir(spark, "counted_offer_days")))
    return stored_reports(spark, target)
