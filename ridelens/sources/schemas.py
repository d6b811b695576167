"""Declared schemas of the ride-dispatch tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with a drifted column type fails at the scan rather than deep inside a
report. Times are ``timestamp_ntz``: columns without a suffix hold UTC wall
clock, columns ending in ``_local`` hold the provider's wall clock.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TIME_ZONES = _schema(("id", LongType()), ("name", StringType()))

PROVIDERS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("time_zone_id", LongType()),
    ("virtual", IntegerType()),
)

DISPATCH_EVENT_TYPES = _schema(("id", LongType()), ("description", StringType()))

DRIVERS = _schema(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("cell_number", StringType()),
    ("account_state", StringType()),
    ("hex_id", StringType()),
    ("created_at", TimestampNTZType()),
)

DRIVERS_FLEETS = _schema(
    ("id", LongType()),
    ("driver_id", LongType()),
    ("driver_code", StringType()),
    ("fleet_id", LongType()),
    ("created_at", TimestampNTZType()),
)

RIDES = _schema(
    ("id", LongType()),
    ("provider_id", LongType()),
    ("booking_channel_id", LongType()),
    ("pickup_now", IntegerType()),
    ("ride_status_code", StringType()),
    ("created_at", TimestampNTZType()),
    ("pickup_time", TimestampNTZType()),
    ("pickup_time_local", TimestampNTZType()),
    ("from_latitude", DoubleType()),
    ("from_longitude", DoubleType()),
    ("driver_id", LongType()),
    ("driver_name", StringType()),
    ("updated_at", TimestampNTZType()),
)

RIDE_OFFER_STRATEGIES = _schema(
    ("id", LongType()),
    ("ride_id", LongType()),
    ("created_at", TimestampNTZType()),
)

RIDE_OFFERS = _schema(
    ("id", LongType()),
    ("ride_offer_strategy_id", LongType()),
    ("provider_id", LongType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

DISPATCH_EVENTS = _schema(
    ("id", LongType()),
    ("ride_offer_id", LongType()),
    ("dispatch_event_type_id", LongType()),
    ("fleet_id", LongType()),
    ("driver_id", StringType()),
    ("driver_name", StringType()),
    ("provider_ride_id", StringType()),
    ("event_at_local", TimestampNTZType()),
    ("logged_at_local", TimestampNTZType()),
)

RIDE_EVENTS = _schema(
    ("id", LongType()),
    ("ride_id", LongType()),
    ("name", StringType()),
    ("event_at", TimestampNTZType()),
)

BOUNCE_PAYMENTS = _schema(
    ("id", LongType()),
    ("ride_id", LongType()),
    ("amount_cents", LongType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
)

# Logical table name -> declared schema.
TABLE_SCHEMAS: dict[str, StructType] = {
    "time_zones": TIME_ZONES,
    "providers": PROVIDERS,
    "dispatch_event_types": DISPATCH_EVENT_TYPES,
    "drivers": DRIVERS,
    "drivers_fleets": DRIVERS_FLEETS,
    "rides": RIDES,
    "ride_offer_strategies": RIDE_OFFER_STRATEGIES,
    "ride_offers": RIDE_OFFERS,
    "dispatch_events": DISPATCH_EVENTS,
    "ride_events": RIDE_EVENTS,
    "bounce_payments": BOUNCE_PAYMENTS,
}
