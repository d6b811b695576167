"""Report parameters and the vocabularies the reports classify by.

Thresholds and vocabularies are properties of the dispatch system. Ids, names
and dates belong to one deployment; the defaults below describe the sample
deployment the library ships its examples for, and callers pass their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Dispatch event type descriptions, compared exactly.
OFFER_EVENT = "Ride Offer"
RESPONSE_EVENTS = ("Accept", "Ride Manual Reject", "Ride Auto-Reject")
DRIVER_RESPONSE_EVENTS = ("Accept", "Ride Manual Reject")
ACCEPT_EVENT = "Accept"
MANUAL_REJECT_EVENT = "Ride Manual Reject"
AUTO_REJECT_EVENT = "Ride Auto-Reject"
METER_ON_EVENT = "Meter On/Load"
METER_OFF_EVENT = "Meter Off"

# Ride log event names.
ASSIGNED = "assigned"
RIDER_CANCEL = "canceled_with_dispatch_system"
NO_SHOW = "no_show"
RAPID_METER = "rapid_meter_detected"
DIFFERENT_PICKUP = "likely_different_pickup"

# Offer outcomes that count as answered or closed.
CLOSED_OFFER_STATUSES = ("accepted", "rejected", "expired", "accepted_late", "failed")
# Final ride statuses.
FINAL_RIDE_STATUSES = ("completed", "canceled", "missed")


@dataclass(frozen=True)
class OfferWindow:
    """Which dispatch events and offers the offer-quality reports read.

    Events count when their type id is listed and
    ``max(as_of - days, floor) <= event_at_local < as_of``; offers are those of
    ``provider_id`` (every provider when None) with a counted event. Local
    creation dates are taken on the ``zone`` clock; ``fleet_id`` resolves the
    dispatch log's driver codes to driver profiles.
    """

    provider_id: int | None = 3126
    as_of: dt.date = dt.date(2024, 4, 16)
    days: int = 14
    floor: dt.date | None = dt.date(2014, 4, 15)
    zone: str = "America/Chicago"
    event_type_ids: tuple[int, ...] = (1, 19, 20, 26, 2)
    fleet_id: int = 514


@dataclass(frozen=True)
class ResponseCohort:
    """The base offers of the response-time analysis.

    Offers of ``providers`` (every provider when None) with a closed status,
    created between ``start`` and ``end`` inclusive (every date when None).
    Response times at or above ``below`` seconds are trimmed; ``since`` marks a
    policy change after which the recent summaries look.
    """

    providers: tuple[int, ...] | None = (3126, 3100, 3155)
    statuses: tuple[str, ...] = CLOSED_OFFER_STATUSES
    start: dt.datetime | None = dt.datetime(2024, 3, 8)
    end: dt.datetime | None = dt.datetime(2024, 3, 13)
    below: int = 200
    since: dt.datetime = dt.datetime(2024, 3, 10)


@dataclass(frozen=True)
class RideCohort:
    """Immediate rides of the ride analysis.

    Rides with ``pickup_now = 1``, a listed booking channel and final status, a
    non-virtual provider (restricted to ``providers`` when given) and
    ``pickup_time > as_of - days``. ``city`` narrows the per-city statistics.
    """

    as_of: dt.date = dt.date(2024, 4, 16)
    days: int = 3
    channels: tuple[int, ...] = (5, 9)
    statuses: tuple[str, ...] = FINAL_RIDE_STATUSES
    providers: tuple[int, ...] | None = None
    city: tuple[int, ...] = (3126, 3100, 3155)

    @property
    def cutoff(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of - dt.timedelta(days=self.days), dt.time())


@dataclass(frozen=True)
class AssignCohort:
    """Rides of the time-to-assign analysis.

    Rides of non-virtual providers with an offer strategy,
    ``pickup_time > as_of - days`` and a booking lead under ``max_lead_seconds``;
    ``fleet_name`` picks one provider name for the per-fleet statistics.
    """

    as_of: dt.date = dt.date(2024, 4, 16)
    days: int = 3
    max_lead_seconds: int = 240
    fleet_name: str = "Summit Green Cab"

    @property
    def cutoff(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of - dt.timedelta(days=self.days), dt.time())
