"""Reference SQL (DuckDB dialect) stating what the analyses of drivers' answers return."""

_RESPONSES = "('Accept', 'Ride Manual Reject', 'Ride Auto-Reject')"

_ZONES = """
zones AS (
    SELECT p.id AS provider_id, z.name AS zone
    FROM providers p JOIN time_zones z ON z.id = p.time_zone_id
    WHERE z.name IN (SELECT name FROM pg_timezone_names())
)
"""

ANSWER_TIME_AGREEMENT_SQL = f"""
WITH {_ZONES},
compared AS (
    SELECT o.provider_id, o.status,
           CAST(trunc(epoch(CAST(timezone(z.zone, timezone('UTC', o.updated_at)) AS TIMESTAMP)
               - (SELECT min(e.event_at_local)
                  FROM dispatch_events e JOIN dispatch_event_types d ON d.id = e.dispatch_event_type_id
                  WHERE e.ride_offer_id = o.id AND d.description IN {_RESPONSES}))) AS BIGINT) AS difference
    FROM ride_offers o JOIN zones z USING (provider_id)
    WHERE o.updated_at IS NOT NULL
)
SELECT provider_id, status, count(*) AS offers, count(difference) AS logged,
       count(*) FILTER (difference = 0) AS same_second,
       quantile_cont(CAST(difference AS DOUBLE), 0.5) AS median_difference,
       quantile_cont(CAST(abs(difference) AS DOUBLE), 0.95) AS p95_abs_difference
FROM compared
GROUP BY provider_id, status
"""

OFFER_TIMEOUT_TRADEOFF_SQL = """
WITH timed AS (
    SELECT provider_id, status LIKE 'accepted%' AS accepted, CAST(trunc(epoch(updated_at - created_at)) AS BIGINT) AS seconds
    FROM ride_offers
    WHERE status IN ('accepted', 'rejected', 'expired', 'accepted_late', 'failed')
)
SELECT provider_id, CAST(timeout AS INT) AS timeout_seconds, count(*) AS offers,
       count(*) FILTER (accepted) AS accepts,
       count(*) FILTER (accepted AND seconds <= timeout) AS accepts_in_time,
       count(*) FILTER (accepted AND seconds > timeout) / nullif(count(*) FILTER (accepted), 0) AS lost_share,
       CAST(sum(least(seconds, timeout)) AS BIGINT) AS waiting_seconds
FROM timed, range(5, 61, 5) AS r(timeout)
WHERE seconds < 200
GROUP BY provider_id, timeout
"""

OFFER_RESPONSE_BY_DRIVER_STATE_SQL = f"""
WITH events AS (
    SELECT DISTINCT e.id, e.ride_offer_id, e.fleet_id, e.driver_id, e.event_at_local, d.description
    FROM dispatch_events e JOIN dispatch_event_types d ON d.id = e.dispatch_event_type_id
),
meters AS (
    SELECT fleet_id, driver_id, event_at_local, arg_max(description, id) AS description
    FROM events WHERE description IN ('Meter On/Load', 'Meter Off')
    GROUP BY fleet_id, driver_id, event_at_local
),
states AS (
    SELECT o.fleet_id, CASE m.description WHEN 'Meter On/Load' THEN 'on trip' WHEN 'Meter Off' THEN 'free' ELSE 'unknown' END AS driver_state,
           o.ride_offer_id NOT IN (SELECT ride_offer_id FROM events WHERE description IN {_RESPONSES}) AS unanswered
    FROM (SELECT * FROM events WHERE description = 'Ride Offer' AND driver_id IS NOT NULL) o
    ASOF LEFT JOIN meters m
    ON m.fleet_id = o.fleet_id AND m.driver_id = o.driver_id AND m.event_at_local < o.event_at_local
)
SELECT fleet_id, driver_state, count(*) AS offer_events, count(*) FILTER (unanswered) AS unanswered,
       count(*) FILTER (unanswered) / count(*) AS unanswered_share
FROM states
GROUP BY fleet_id, driver_state
"""


def _name_key(name: str) -> str:
    return f"nullif(trim(regexp_replace(nfc_normalize(lower(nfc_normalize({name}))), '\\s+', ' ', 'g')), '')"


DISPATCH_DRIVER_RESOLUTION_SQL = f"""
WITH logged AS (
    SELECT fleet_id, driver_id, {_name_key("driver_name")} AS name_key, count(DISTINCT id) AS events
    FROM dispatch_events GROUP BY ALL
),
members AS (
    SELECT DISTINCT f.fleet_id, f.driver_code, d.user_id, {_name_key("d.first_name || ' ' || d.last_name")} AS member_name
    FROM drivers_fleets f JOIN drivers d ON d.user_id = f.driver_id
),
found AS (
    SELECT l.fleet_id, l.driver_id, l.name_key, l.events,
           count(DISTINCT m.user_id) FILTER (driver_code = l.driver_id) AS with_code,
           count(DISTINCT m.user_id) FILTER (member_name = l.name_key) AS with_name,
           count(DISTINCT m.user_id) FILTER (driver_code = l.driver_id AND member_name = l.name_key) AS with_both,
           bool_or(member_name IS NOT NULL) FILTER (driver_code = l.driver_id) AS code_has_name,
           min(m.user_id) FILTER (driver_code = l.driver_id) AS by_code,
           min(m.user_id) FILTER (member_name = l.name_key) AS by_name,
           min(m.user_id) FILTER (driver_code = l.driver_id AND member_name = l.name_key) AS by_both
    FROM logged l LEFT JOIN members m ON m.fleet_id = l.fleet_id
    GROUP BY ALL
),
decided AS (
    SELECT *, CASE WHEN with_both = 1 THEN 'both'
                   WHEN with_code = 1 AND (name_key IS NULL OR NOT code_has_name) THEN 'code'
                   WHEN with_code = 0 AND with_name = 1 THEN 'name'
                   ELSE 'none' END AS basis
    FROM found
)
SELECT fleet_id, driver_id, name_key, events,
       CASE basis WHEN 'both' THEN by_both WHEN 'code' THEN by_code WHEN 'name' THEN by_name END AS user_id, basis
FROM decided
"""

RIDE_TIMELINE_SQL = f"""
WITH {_ZONES},
offers AS (
    SELECT s.ride_id, o.* FROM ride_offers o JOIN ride_offer_strategies s ON s.id = o.ride_offer_strategy_id
),
steps AS (
    SELECT DISTINCT ride_id, 1 AS place, 'ride' AS source, id AS source_id, event_at AS at_utc, name AS what FROM ride_events
    UNION ALL
    SELECT ride_id, 2, 'offer', id, created_at, 'offered' FROM offers
    UNION ALL
    SELECT ride_id, 3, 'answer', id, updated_at, status FROM offers WHERE updated_at IS NOT NULL
    UNION ALL
    SELECT DISTINCT o.ride_id, 4, 'dispatch', e.id,
           CASE WHEN z.zone IS NOT NULL THEN CAST(timezone('UTC', timezone(z.zone, e.event_at_local)) AS TIMESTAMP) END, d.description
    FROM dispatch_events e JOIN offers o ON o.id = e.ride_offer_id
    LEFT JOIN zones z USING (provider_id)
    LEFT JOIN dispatch_event_types d ON d.id = e.dispatch_event_type_id
)
SELECT s.ride_id,
       CAST(row_number() OVER (PARTITION BY s.ride_id ORDER BY s.at_utc NULLS LAST, s.place, s.source_id) AS INT) AS step,
       s.at_utc, CAST(trunc(epoch(s.at_utc - r.created_at)) AS BIGINT) AS seconds_since_booking, s.source, s.source_id, s.what
FROM steps s JOIN rides r ON r.id = s.ride_id
"""
