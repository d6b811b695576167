"""Loading the raw tables so that every link in the clean copies leads to a row of another clean copy.

Tables are loaded in the order of their links. A row whose link is empty, leads nowhere or leads to a quarantined row is
quarantined with the reason, so that an unknown ride takes its strategies, their offers and these offers' events along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import fits_broadcast, left_join_nullable
from ridelens.plans.logs import one_copy_per_event
from ridelens.sources.sinks import materialize, write_table
from ridelens.sources.tables import Tables, run_dir, table_path

#: Tables in the order they are loaded, with each link's column and the table and key it leads to.
LINKS: dict[str, list[tuple[str, str, str]]] = {
    "providers": [],
    "dispatch_event_types": [],
    "drivers": [],
    "rides": [("provider_id", "providers", "id")],
    "ride_offer_strategies": [("ride_id", "rides", "id")],
    "ride_events": [("ride_id", "rides", "id")],
    "bounce_payments": [("ride_id", "rides", "id")],
    "ride_offers": [("provider_id", "providers", "id"), ("ride_offer_strategy_id", "ride_offer_strategies", "id")],
    "dispatch_events": [("ride_offer_id", "ride_offers", "id"), ("dispatch_event_type_id", "dispatch_event_types", "id")],
    "drivers_fleets": [("driver_id", "drivers", "user_id")],
}
#: Tables in which rows may be delivered more than once.
LOGS = ("dispatch_events", "ride_events")


def checked_rows(rows: DataFrame, links: list[tuple[str, str, str]], loaded: dict[str, DataFrame]) -> DataFrame:
    """Adds the first broken ``link`` of each row, in the order of ``links``, and its ``cause``; both are NULL for clean rows.

    ``loaded`` holds the tables that the links lead to, checked in the same way.
    """
    columns, link, cause = rows.columns, F.lit(None).cast("string"), F.lit(None).cast("string")
    for column, table, key in reversed(links):
        state = f"{column}_state"
        parents = loaded[table].select(F.col(key).alias(column), F.when(F.col("cause").isNull(), "clean").otherwise("quarantined").alias(state))
        rows = left_join_nullable(rows, F.broadcast(parents) if fits_broadcast(parents) else parents, column)
        found = F.when(F.col(column).isNull(), "missing").otherwise(F.coalesce(state, F.lit("unknown")))
        link = F.when(found != "clean", F.lit(column)).otherwise(link)
        cause = F.when(found != "clean", found).otherwise(cause)
    return rows.select(*columns, link.alias("link"), cause.alias("cause"))


def load_clean_tables(t: Tables, output: str) -> DataFrame:
    """Writes the clean copies under ``<output>/clean`` and the other rows, whole and with their reason, under ``<output>/quarantine``.

    Both have the layout that :class:`Tables` reads. Returns ``source_table, id, link, cause`` of each quarantined row.
    """
    loaded: dict[str, DataFrame] = {}
    reasons = []
    for name, links in LINKS.items():
        rows = getattr(t, name)
        rows = checked_rows(one_copy_per_event(rows) if name in LOGS else rows, links, loaded)
        loaded[name] = materialize(rows) if links else rows
        write_table(loaded[name].where("cause is null").drop("link", "cause"), table_path(os.path.join(output, "clean"), name))
        if links:
            path = table_path(os.path.join(output, "quarantine"), name)
            write_table(loaded[name].where("cause is not null"), path)
            reasons.append(t.spark.read.parquet(path).select(F.lit(name).alias("source_table"), "id", "link", "cause"))
    found = reasons[0]
    for more in reasons[1:]:
        found = found.unionByName(more)
    return found


def load_clean_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads the tables under ``root`` and returns the rows that were quarantined."""
    return load_clean_tables(Tables(spark, root), run_dir(spark, "load_clean_tables"))


# The quarantined rows, each table checked against those before it.
LOAD_CLEAN_TABLES_SQL = """
WITH bad_rides AS (
  SELECT id, 'provider_id' AS link, CASE WHEN provider_id IS NULL THEN 'missing' ELSE 'unknown' END AS cause
  FROM rides r WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.id = r.provider_id)
), of_rides AS (
  SELECT 'ride_offer_strategies' AS source_table, id, ride_id FROM ride_offer_strategies
  UNION SELECT 'ride_events', id, ride_id FROM ride_events
  UNION SELECT 'bounce_payments', id, ride_id FROM bounce_payments
), bad_of_rides AS (
  SELECT source_table, id, 'ride_id' AS link,
         CASE WHEN ride_id IS NULL THEN 'missing' WHEN ride_id IN (SELECT id FROM bad_rides) THEN 'quarantined' ELSE 'unknown' END AS cause
  FROM of_rides c
  WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.id = c.ride_id) OR ride_id IN (SELECT id FROM bad_rides)
), offers AS (
  SELECT o.id,
         CASE WHEN provider_id IS NULL THEN 'missing'
              WHEN NOT EXISTS (SELECT 1 FROM providers p WHERE p.id = o.provider_id) THEN 'unknown' END AS provider_cause,
         CASE WHEN ride_offer_strategy_id IS NULL THEN 'missing'
              WHEN b.id IS NOT NULL THEN 'quarantined'
              WHEN NOT EXISTS (SELECT 1 FROM ride_offer_strategies s WHERE s.id = o.ride_offer_strategy_id) THEN 'unknown' END AS strategy_cause
  FROM ride_offers o LEFT JOIN bad_of_rides b ON b.source_table = 'ride_offer_strategies' AND b.id = o.ride_offer_strategy_id
), bad_offers AS (
  SELECT id, CASE WHEN provider_cause IS NULL THEN 'ride_offer_strategy_id' ELSE 'provider_id' END AS link,
         coalesce(provider_cause, strategy_cause) AS cause
  FROM offers WHERE provider_cause IS NOT NULL OR strategy_cause IS NOT NULL
), events AS (
  SELECT DISTINCT e.id,
         CASE WHEN ride_offer_id IS NULL THEN 'missing' WHEN b.id IS NOT NULL THEN 'quarantined'
              WHEN o.id IS NULL THEN 'unknown' END AS offer_cause,
         CASE WHEN dispatch_event_type_id IS NULL THEN 'missing' WHEN y.id IS NULL THEN 'unknown' END AS type_cause
  FROM dispatch_events e LEFT JOIN ride_offers o ON o.id = e.ride_offer_id LEFT JOIN bad_offers b ON b.id = e.ride_offer_id
  LEFT JOIN dispatch_event_types y ON y.id = e.dispatch_event_type_id
)
SELECT 'rides' AS source_table, id, link, cause FROM bad_rides
UNION ALL SELECT * FROM bad_of_rides
UNION ALL SELECT 'ride_offers', id, link, cause FROM bad_offers
UNION ALL SELECT 'dispatch_events', id, CASE WHEN offer_cause IS NULL THEN 'dispatch_event_type_id' ELSE 'ride_offer_id' END,
       coalesce(offer_cause, type_cause)
FROM events WHERE offer_cause IS NOT NULL OR type_cause IS NOT NULL
UNION ALL SELECT 'drivers_fleets', id, 'driver_id', CASE WHEN driver_id IS NULL THEN 'missing' ELSE 'unknown' END
FROM drivers_fleets f WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.user_id = f.driver_id)
"""
