"""Reference SQL (DuckDB dialect) stating what the log ingestion and quality checks return."""

INGEST_DISPATCH_EVENTS_SQL = """
SELECT DISTINCT e.id, e.ride_offer_id, e.dispatch_event_type_id, e.fleet_id, e.driver_id, e.driver_name,
       e.provider_ride_id, e.event_at_local, e.logged_at_local, t.description,
       CAST(e.event_at_local AS DATE) AS event_date
FROM dispatch_events e
LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
"""

INGEST_RIDE_EVENTS_SQL = """
SELECT DISTINCT id, ride_id, name, event_at, CAST(event_at AS DATE) AS event_date
FROM ride_events
"""

ORPHAN_LINKS_SQL = """
SELECT 'offer_without_strategy' AS "check",
       CAST(count(DISTINCT id) AS BIGINT) AS "rows"
FROM ride_offers WHERE ride_offer_strategy_id IS NULL
UNION ALL
SELECT 'offer_unknown_strategy', count(DISTINCT o.id)
FROM ride_offers o
WHERE o.ride_offer_strategy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ride_offer_strategies s WHERE s.id = o.ride_offer_strategy_id)
UNION ALL
SELECT 'strategy_unknown_ride', count(DISTINCT s.id)
FROM ride_offer_strategies s WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.id = s.ride_id)
UNION ALL
SELECT 'dispatch_unknown_offer', count(DISTINCT e.id)
FROM dispatch_events e WHERE NOT EXISTS (SELECT 1 FROM ride_offers o WHERE o.id = e.ride_offer_id)
UNION ALL
SELECT 'ride_event_unknown_ride', count(DISTINCT e.id)
FROM ride_events e WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.id = e.ride_id)
UNION ALL
SELECT 'membership_unknown_driver', count(DISTINCT m.id)
FROM drivers_fleets m WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.user_id = m.driver_id)
UNION ALL
SELECT 'dispatch_unknown_code', count(DISTINCT e.id)
FROM dispatch_events e
WHERE e.driver_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM drivers_fleets m WHERE m.driver_code = e.driver_id AND m.fleet_id = e.fleet_id)
"""

LATE_DISPATCH_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT id, fleet_id, event_at_local, logged_at_local FROM dispatch_events)
SELECT fleet_id, CAST(event_at_local AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(CASE WHEN epoch(logged_at_local - event_at_local) > 300 THEN 1 END) AS BIGINT) AS late_events,
       max(epoch(logged_at_local - event_at_local)) AS max_delay_seconds
FROM events
GROUP BY 1, 2
"""

DISPATCH_EVENT_TYPE_DAILY_SQL = """
WITH events AS (SELECT DISTINCT id, fleet_id, event_at_local, dispatch_event_type_id, driver_id FROM dispatch_events)
SELECT e.fleet_id, CAST(e.event_at_local AS DATE) AS event_date, e.dispatch_event_type_id, t.description,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT e.driver_id) AS BIGINT) AS drivers
FROM events e
LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
GROUP BY 1, 2, 3, 4
"""

# Ids are listed in numeric order, so the list is built from sorted numbers.
AMBIGUOUS_DRIVER_CODES_SQL = """
SELECT fleet_id, driver_code, CAST(count(DISTINCT driver_id) AS BIGINT) AS users,
       array_to_string(list_sort(list(DISTINCT driver_id)), ',') AS driver_ids
FROM drivers_fleets
WHERE driver_id IS NOT NULL
GROUP BY fleet_id, driver_code
HAVING count(DISTINCT driver_id) >= 2
"""

OFFERS_WITHOUT_EVENTS_SQL = """
SELECT o.provider_id, CAST(o.created_at AS DATE) AS created_date, CAST(count(DISTINCT o.id) AS BIGINT) AS offers,
       CAST(count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM dispatch_events e WHERE e.ride_offer_id = o.id)
                          THEN o.id END) AS BIGINT) AS without_events,
       CAST(count(DISTINCT CASE WHEN NOT EXISTS (
                SELECT 1 FROM dispatch_events e JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
                WHERE e.ride_offer_id = o.id AND t.description = 'Ride Offer')
                          THEN o.id END) AS BIGINT) AS without_offer_event
FROM ride_offers o
GROUP BY 1, 2
"""

RIDE_LOCAL_TIME_CHECK_SQL = """
WITH zones AS (
    SELECT p.id AS provider_id,
           CASE WHEN z.name IN (SELECT name FROM pg_timezone_names()) THEN z.name END AS zone
    FROM providers p LEFT JOIN time_zones z ON z.id = p.time_zone_id
),
checked AS (
    SELECT r.provider_id, r.pickup_time_local,
           CASE WHEN z.zone IS NOT NULL THEN CAST(timezone(z.zone, timezone('UTC', r.pickup_time)) AS TIMESTAMP) END
               AS expected
    FROM rides r LEFT JOIN zones z ON z.provider_id = r.provider_id
)
SELECT provider_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(CASE WHEN expected IS NOT NULL AND pickup_time_local IS NOT NULL THEN 1 END) AS BIGINT) AS checked,
       CAST(count(CASE WHEN expected IS NOT NULL AND pickup_time_local IS NOT NULL
                        AND expected <> pickup_time_local THEN 1 END) AS BIGINT) AS mismatched,
       CAST(max(CASE WHEN expected IS NOT NULL AND pickup_time_local IS NOT NULL
                     THEN abs(trunc(epoch(pickup_time_local - expected))) END) AS BIGINT) AS max_abs_diff_seconds
FROM checked
GROUP BY provider_id
"""

DRIVER_OFFER_STATS_SQL = """
WITH e AS (
    SELECT e.fleet_id, e.driver_id, e.ride_offer_id, t.description
    FROM dispatch_events e LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
    WHERE e.driver_id IS NOT NULL
)
SELECT fleet_id, driver_id,
       CAST(count(DISTINCT CASE WHEN description = 'Ride Offer' THEN ride_offer_id END) AS BIGINT) AS offers,
       CAST(count(DISTINCT CASE WHEN description = 'Accept' THEN ride_offer_id END) AS BIGINT) AS accepts,
       CAST(count(DISTINCT CASE WHEN description = 'Ride Manual Reject' THEN ride_offer_id END) AS BIGINT)
           AS manual_rejects,
       CAST(count(DISTINCT CASE WHEN description = 'Ride Auto-Reject' THEN ride_offer_id END) AS BIGINT) AS auto_rejects,
       CASE WHEN count(DISTINCT CASE WHEN description = 'Ride Offer' THEN ride_offer_id END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN description = 'Accept' THEN ride_offer_id END)
                 / count(DISTINCT CASE WHEN description = 'Ride Offer' THEN ride_offer_id END) END AS acceptance_share
FROM e
GROUP BY fleet_id, driver_id
"""

OFFER_ACCEPTANCE_BY_PROVIDER_DAY_SQL = """
SELECT provider_id, CAST(created_at AS DATE) AS created_date, CAST(count(*) AS BIGINT) AS offers,
       CAST(count(CASE WHEN status = 'accepted' THEN 1 END) AS BIGINT) AS accepted,
       CAST(count(CASE WHEN status = 'accepted_late' THEN 1 END) AS BIGINT) AS accepted_late,
       CAST(count(CASE WHEN status = 'rejected' THEN 1 END) AS BIGINT) AS rejected,
       CAST(count(CASE WHEN status = 'expired' THEN 1 END) AS BIGINT) AS expired,
       CAST(count(CASE WHEN status = 'failed' THEN 1 END) AS BIGINT) AS failed,
       CAST(count(CASE WHEN status IS NULL
                       OR status NOT IN ('accepted', 'accepted_late', 'rejected', 'expired', 'failed') THEN 1 END)
            AS BIGINT) AS other,
       count(CASE WHEN status = 'accepted' THEN 1 END) / count(*) AS acceptance_rate
FROM ride_offers
GROUP BY 1, 2
"""

IMPORT_SOURCE_TABLES_SQL = """
SELECT 'rides' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM rides
UNION ALL SELECT 'ride_offers', count(*) FROM ride_offers
UNION ALL SELECT 'ride_offer_strategies', count(*) FROM ride_offer_strategies
UNION ALL SELECT 'dispatch_events', count(*) FROM dispatch_events
UNION ALL SELECT 'ride_events', count(*) FROM ride_events
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'time_zones', count(*) FROM time_zones
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'drivers_fleets', count(*) FROM drivers_fleets
UNION ALL SELECT 'dispatch_event_types', count(*) FROM dispatch_event_types
"""

PROVIDER_ZONE_COVERAGE_SQL = """
WITH ids AS (
    SELECT id AS provider_id FROM providers
    UNION SELECT provider_id FROM ride_offers
    UNION SELECT provider_id FROM rides
)
SELECT i.provider_id, p.name AS provider_name, z.name AS zone_name,
       CASE WHEN p.id IS NULL THEN 'unknown_provider'
            WHEN p.time_zone_id IS NULL THEN 'no_zone_id'
            WHEN z.id IS NULL THEN 'unknown_zone_id'
            WHEN z.name IS NULL OR z.name NOT IN (SELECT name FROM pg_timezone_names()) THEN 'invalid_name'
            ELSE 'valid' END AS zone_state,
       CAST((SELECT count(*) FROM ride_offers o WHERE o.provider_id = i.provider_id) AS BIGINT) AS offers,
       CAST((SELECT count(*) FROM rides r WHERE r.provider_id = i.provider_id) AS BIGINT) AS rides
FROM ids i
LEFT JOIN providers p ON p.id = i.provider_id
LEFT JOIN time_zones z ON z.id = p.time_zone_id
"""

DISPATCH_RESPONSE_LATENCY_SQL = """
WITH events AS (
    SELECT DISTINCT e.id, e.ride_offer_id, e.fleet_id, e.driver_id, e.event_at_local, t.description
    FROM dispatch_events e LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
),
offer_events AS (
    SELECT ride_offer_id, count(*) AS n, max(event_at_local) AS offer_at, max(fleet_id) AS fleet_id,
           max(driver_id) AS driver_id
    FROM events WHERE description = 'Ride Offer'
    GROUP BY ride_offer_id
),
responses AS (
    SELECT ride_offer_id, min(event_at_local) AS first_response_at
    FROM events WHERE description IN ('Accept', 'Ride Manual Reject', 'Ride Auto-Reject')
    GROUP BY ride_offer_id
),
answered AS (
    SELECT o.fleet_id, o.driver_id, CAST(trunc(epoch(r.first_response_at - o.offer_at)) AS BIGINT) AS seconds
    FROM offer_events o JOIN responses r ON r.ride_offer_id = o.ride_offer_id
    WHERE o.n = 1 AND o.driver_id IS NOT NULL
)
SELECT fleet_id, driver_id, CAST(count(*) AS BIGINT) AS offers,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM answered
GROUP BY fleet_id, driver_id
"""

DISPATCH_LOG_DELAY_SQL = """
WITH delays AS (
  SELECT DISTINCT id, epoch_us(logged_at_local) - epoch_us(event_at_local) AS micros FROM dispatch_events
), probs AS (
  SELECT unnest([0.5, 0.9, 0.95, 0.97, 0.99, 0.999, 1.0])::DOUBLE AS prob
), ranked AS (
  SELECT micros, row_number() OVER (ORDER BY micros) - 1 AS place, count(*) OVER () AS n FROM delays
), places AS (
  SELECT prob, (SELECT count(*) - 1 FROM delays) * prob AS place FROM probs
)
SELECT p.prob, (a.micros + (b.micros - a.micros) * (p.place - floor(p.place))) / 1000000 AS delay_seconds
FROM places p JOIN ranked a ON a.place = floor(p.place) JOIN ranked b ON b.place = ceil(p.place)
"""
