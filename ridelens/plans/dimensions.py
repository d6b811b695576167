"""Lookups over the small provider, zone and event-type dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.time import zone_or_null
from ridelens.operators.joins import join_dimension
from ridelens.sources.tables import Tables


def provider_zones(t: Tables) -> DataFrame:
    """``provider_id, provider_name, zone``; ``zone`` only when it names a valid zone id.

    A provider without a zone id, with an id that matches no zone row, or with
    a zone name that is not a zone id gets a NULL zone.
    """
    zones = t.time_zones.select(F.col("id").alias("time_zone_id"), F.col("name").alias("zone_name"))
    providers = t.providers.select(F.col("id").alias("provider_id"), F.col("name").alias("provider_name"), "time_zone_id")
    joined = join_dimension(providers, zones, "time_zone_id", "left")
    return joined.select("provider_id", "provider_name", zone_or_null("zone_name").alias("zone"))


def real_providers(t: Tables) -> DataFrame:
    """``provider_id, provider_name`` of the providers that are not virtual."""
    return t.providers.where(F.col("virtual") == 0).select(
        F.col("id").alias("provider_id"), F.col("name").alias("provider_name")
    )


def event_types(t: Tables) -> DataFrame:
    """``dispatch_event_type_id, description`` of every type of dispatch event."""
    return t.dispatch_event_types.select(F.col("id").alias("dispatch_event_type_id"), "description")
