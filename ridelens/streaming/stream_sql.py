"""Reference SQL (DuckDB dialect) for the streamed tables: once the whole log
has streamed through, each must equal the batch result stated here."""

from ridelens.plans.offer_quality_sql import DAILY_OFFER_QUALITY_SQL, OFFER_PROTOCOL_CHECK_SQL
from ridelens.plans.response_sql import RESPONSE_SUMMARY_BY_PROVIDER_SQL
from ridelens.plans.rides_sql import RIDE_FACTS_SQL

# One row per distinct dispatch event; copies of an event are identical rows.
DISPATCH_EVENT_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM dispatch_events"
OFFER_QUALITY_STREAM_SQL = DAILY_OFFER_QUALITY_SQL
OFFER_PROTOCOL_UPSERT_SQL = OFFER_PROTOCOL_CHECK_SQL
RIDE_FACTS_UPSERT_SQL = RIDE_FACTS_SQL
RESPONSE_SUMMARY_STREAM_SQL = RESPONSE_SUMMARY_BY_PROVIDER_SQL

# Immediate rides neither assigned nor cancelled within 240 seconds of their booking.
WAITING_RIDE_ALERTS_SQL = """
WITH ends AS (
  SELECT ride_id, min(event_at) AS ended_at, min(event_at) FILTER (name = 'assigned') AS assigned_at
  FROM ride_events WHERE name IN ('assigned', 'canceled_with_dispatch_system') GROUP BY ride_id
), offered AS (
  SELECT s.ride_id, count(DISTINCT o.id) AS offers, count(DISTINCT o.id) FILTER (o.status = 'pending') AS open_offers
  FROM ride_offers o JOIN ride_offer_strategies s ON s.id = o.ride_offer_strategy_id GROUP BY s.ride_id
)
SELECT r.id AS ride_id, r.provider_id, r.created_at + INTERVAL 240 SECOND AS alert_at,
       coalesce(f.offers, 0) AS offers, coalesce(f.open_offers, 0) AS open_offers, e.assigned_at
FROM rides r LEFT JOIN ends e ON e.ride_id = r.id LEFT JOIN offered f ON f.ride_id = r.id
WHERE r.pickup_now = 1 AND (e.ended_at IS NULL OR e.ended_at > r.created_at + INTERVAL 240 SECOND)
"""
