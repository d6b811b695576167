"""Reference SQL (DuckDB dialect) stating what the offer-quality reports return.

Each statement reads the tables as views under their own names and is written
join-first, aggregate-after, so it checks the aggregate-first Spark plans
independently. Percent texts are computed in integer hundredths and rounded
half away from zero.
"""

# Counted events of the default window, one row per distinct event id.
_COUNTED = """
counted AS (
    SELECT DISTINCT e.id, e.ride_offer_id, e.fleet_id, e.driver_id, e.driver_name, e.provider_ride_id,
           e.event_at_local, t.description
    FROM dispatch_events e
    LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
    WHERE e.dispatch_event_type_id IN (1, 19, 20, 26, 2)
      AND e.event_at_local >= TIMESTAMP '2024-04-02 00:00:00'
      AND e.event_at_local < TIMESTAMP '2024-04-16 00:00:00'
),
per_offer AS (
    SELECT o.id AS offer_id, o.provider_id, o.status, o.created_at, o.ride_offer_strategy_id,
           count(CASE WHEN c.description = 'Ride Offer' THEN 1 END) AS n_offer_events,
           count(CASE WHEN c.description IN ('Accept', 'Ride Manual Reject', 'Ride Auto-Reject') THEN 1 END)
               AS n_response_events,
           count(DISTINCT CASE WHEN c.description IN ('Accept', 'Ride Manual Reject', 'Ride Auto-Reject')
               THEN c.description END) AS n_response_types,
           count(DISTINCT CASE WHEN c.description IN ('Accept', 'Ride Manual Reject')
               THEN c.description END) AS n_driver_response_types,
           max(CASE WHEN c.description = 'Meter On/Load' THEN 1 ELSE 0 END) AS has_meter_on
    FROM ride_offers o
    JOIN counted c ON c.ride_offer_id = o.id
    WHERE o.provider_id = 3126
    GROUP BY o.id, o.provider_id, o.status, o.created_at, o.ride_offer_strategy_id
),
verdicts AS (
    SELECT *,
           CASE WHEN n_offer_events = 1 AND n_response_events = 1 THEN 1 ELSE 0 END AS protocol_ok,
           CASE WHEN n_offer_events = 1 AND n_response_events = 0 THEN 1 ELSE 0 END AS unanswered,
           CAST(timezone('America/Chicago', timezone('UTC', created_at)) AS TIMESTAMP) AS created_at_local
    FROM per_offer
)
"""


def _pct(part: str, whole: str) -> str:
    hundredths = f"(({part}) * 20000 + ({whole})) // (2 * ({whole}))"
    return (
        f"CASE WHEN ({whole}) = 0 THEN NULL ELSE "
        f"printf('%d.%02d%%', {hundredths} // 100, {hundredths} % 100) END"
    )


DAILY_OFFER_QUALITY_SQL = f"""
WITH {_COUNTED},
daily AS (
    SELECT CAST(created_at_local AS DATE) AS local_date,
           CAST(count(*) AS BIGINT) AS offers,
           CAST(count(CASE WHEN protocol_ok = 0 THEN 1 END) AS BIGINT) AS failing,
           CAST(count(CASE WHEN unanswered = 1 THEN 1 END) AS BIGINT) AS unanswered,
           CAST(count(CASE WHEN unanswered = 1 AND has_meter_on = 1 THEN 1 END) AS BIGINT) AS unanswered_metered
    FROM verdicts
    GROUP BY 1
)
SELECT local_date, dayname(local_date) AS weekday,
       offers, failing, {_pct('failing', 'offers')} AS failing_pct,
       unanswered, {_pct('unanswered', 'offers')} AS unanswered_pct,
       {_pct('unanswered', 'failing')} AS unanswered_of_failing_pct,
       unanswered_metered, {_pct('unanswered_metered', 'offers')} AS unanswered_metered_pct
FROM daily
"""

OFFER_PROTOCOL_CHECK_SQL = f"""
WITH {_COUNTED}
SELECT offer_id, CAST(n_offer_events AS BIGINT) AS n_offer_events,
       CAST(n_response_events AS BIGINT) AS n_response_events,
       CAST(protocol_ok AS INTEGER) AS protocol_ok,
       CAST(n_response_types AS BIGINT) AS n_response_types,
       CAST(n_driver_response_types AS BIGINT) AS n_driver_response_types,
       CAST(unanswered AS INTEGER) AS unanswered,
       CAST(has_meter_on AS INTEGER) AS has_meter_on
FROM verdicts
"""

HOURLY_OFFER_QUALITY_SQL = f"""
WITH {_COUNTED}
SELECT CAST(hour(created_at_local) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS offers,
       CAST(count(CASE WHEN protocol_ok = 0 THEN 1 END) AS BIGINT) AS failing,
       CAST(count(CASE WHEN unanswered = 1 THEN 1 END) AS BIGINT) AS unanswered,
       CAST(count(CASE WHEN unanswered = 1 AND has_meter_on = 1 THEN 1 END) AS BIGINT) AS unanswered_metered,
       count(CASE WHEN protocol_ok = 0 THEN 1 END) / count(*) AS failing_share,
       count(CASE WHEN unanswered = 1 THEN 1 END) / count(*) AS unanswered_share
FROM verdicts
GROUP BY 1
"""

UNANSWERED_OFFERS_SQL = f"""
WITH {_COUNTED},
offer_event AS (
    SELECT ride_offer_id, event_at_local, driver_id, driver_name
    FROM counted WHERE description = 'Ride Offer'
)
SELECT v.offer_id, v.status, v.created_at_local, e.event_at_local AS offer_event_at_local,
       e.driver_id, e.driver_name, CAST(v.has_meter_on AS INTEGER) AS has_meter_on
FROM verdicts v
JOIN offer_event e ON e.ride_offer_id = v.offer_id
WHERE v.unanswered = 1
"""

PROTOCOL_FAILURES_BY_DRIVER_SQL = f"""
WITH {_COUNTED},
pairs AS (
    SELECT DISTINCT ride_offer_id AS offer_id, fleet_id, driver_id
    FROM counted c JOIN ride_offers o ON o.id = c.ride_offer_id AND o.provider_id = 3126
    WHERE driver_id IS NOT NULL
)
SELECT p.fleet_id, p.driver_id,
       CAST(count(*) AS BIGINT) AS offers,
       CAST(count(CASE WHEN v.protocol_ok = 0 THEN 1 END) AS BIGINT) AS failing,
       CAST(count(CASE WHEN v.unanswered = 1 THEN 1 END) AS BIGINT) AS unanswered,
       count(CASE WHEN v.protocol_ok = 0 THEN 1 END) / count(*) AS failing_share
FROM pairs p JOIN verdicts v ON v.offer_id = p.offer_id
GROUP BY p.fleet_id, p.driver_id
"""

OFFER_RIDE_OUTCOMES_SQL = f"""
WITH {_COUNTED},
ride_of_offer AS (
    SELECT v.offer_id, v.status, r.id AS ride_id, r.ride_status_code AS ride_status
    FROM verdicts v
    LEFT JOIN ride_offer_strategies s ON s.id = v.ride_offer_strategy_id
    LEFT JOIN rides r ON r.id = s.ride_id
),
ride_log AS (
    SELECT DISTINCT id, ride_id, name FROM ride_events WHERE name <> 'position'
),
joined AS (
    SELECT x.offer_id, x.status, x.ride_id, x.ride_status,
           max(CASE WHEN l.name = 'canceled_with_dispatch_system' THEN 1 ELSE 0 END) AS has_cancel,
           max(CASE WHEN l.name = 'no_show' THEN 1 ELSE 0 END) AS has_no_show_event,
           count(CASE WHEN l.name = 'rapid_meter_detected' THEN 1 END) AS rapid_meter_events,
           count(CASE WHEN l.name = 'likely_different_pickup' THEN 1 END) AS different_pickup_events
    FROM ride_of_offer x
    LEFT JOIN ride_log l ON l.ride_id = x.ride_id
    GROUP BY x.offer_id, x.status, x.ride_id, x.ride_status
)
SELECT offer_id, ride_id,
       CAST(CASE WHEN status = 'accepted' THEN 1 ELSE 0 END AS INTEGER) AS offer_accepted,
       ride_status,
       CAST(CASE WHEN ride_status IS NULL THEN NULL WHEN ride_status = 'completed' THEN 1 ELSE 0 END AS INTEGER)
           AS ride_completed,
       CAST(CASE WHEN has_cancel = 1 AND ride_status IS NOT NULL AND ride_status <> 'completed' THEN 1 ELSE 0 END
           AS INTEGER) AS rider_cancel_final,
       CAST(has_no_show_event AS INTEGER) AS has_no_show_event,
       CAST(CASE WHEN ride_status = 'missed' THEN 1 ELSE 0 END AS INTEGER) AS ride_missed,
       CAST(CASE WHEN has_no_show_event = 1 AND ride_status = 'missed' THEN 1 ELSE 0 END AS INTEGER) AS no_show,
       CAST(rapid_meter_events AS BIGINT) AS rapid_meter_events,
       CAST(different_pickup_events AS BIGINT) AS different_pickup_events,
       CAST(CASE WHEN ride_status = 'completed' AND rapid_meter_events = 0 AND different_pickup_events = 0
           THEN 1 ELSE 0 END AS INTEGER) AS successful_pickup
FROM joined
"""

DAILY_OFFER_OUTCOMES_SQL = f"""
WITH outcomes AS ({OFFER_RIDE_OUTCOMES_SQL}),
{_COUNTED}
SELECT CAST(v.created_at_local AS DATE) AS local_date,
       CAST(count(*) AS BIGINT) AS offers,
       CAST(count(CASE WHEN o.offer_accepted = 1 THEN 1 END) AS BIGINT) AS accepted,
       CAST(count(CASE WHEN o.rider_cancel_final = 1 THEN 1 END) AS BIGINT) AS rider_cancel_final,
       CAST(count(CASE WHEN o.no_show = 1 THEN 1 END) AS BIGINT) AS no_show,
       CAST(count(CASE WHEN o.successful_pickup = 1 THEN 1 END) AS BIGINT) AS successful_pickup
FROM verdicts v JOIN outcomes o ON o.offer_id = v.offer_id
GROUP BY 1
"""


def _list(expr: str, cond: str = "TRUE") -> str:
    """Distinct non-NULL values ascending, joined by ','; NULL when there are none."""
    return (
        f"CASE WHEN count(DISTINCT CASE WHEN {cond} THEN {expr} END) = 0 THEN NULL "
        f"ELSE array_to_string(list_sort(list(DISTINCT {expr}) FILTER (WHERE {cond} AND {expr} IS NOT NULL)), ',') END"
    )


_TS = "strftime({}, '%Y-%m-%d %H:%M:%S')"

OFFER_EVENT_SUMMARY_SQL = f"""
WITH {_COUNTED},
lists AS (
    SELECT c.ride_offer_id AS offer_id,
           {_list(_TS.format('c.event_at_local'), "c.description = 'Ride Offer'")} AS offer_event_times,
           {_list('c.id', "c.description = 'Ride Offer'")} AS offer_event_ids,
           CAST(count(DISTINCT c.driver_id) AS BIGINT) AS driver_count,
           {_list('c.driver_id')} AS event_driver_codes,
           {_list('c.driver_name')} AS event_driver_names,
           {_list('c.provider_ride_id')} AS provider_ride_ids,
           max(CASE WHEN c.description = 'Ride Offer' THEN 1 ELSE 0 END) AS has_offer,
           max(CASE WHEN c.description = 'Accept' THEN 1 ELSE 0 END) AS has_accept,
           max(CASE WHEN c.description = 'Ride Manual Reject' THEN 1 ELSE 0 END) AS has_manual_reject,
           max(CASE WHEN c.description = 'Ride Auto-Reject' THEN 1 ELSE 0 END) AS has_auto_reject
    FROM counted c
    GROUP BY c.ride_offer_id
)
SELECT v.offer_id, s.ride_id, v.status, v.created_at_local,
       CAST(v.created_at_local AS DATE) AS created_date_local,
       CAST(hour(v.created_at_local) AS INTEGER) AS created_hour_local,
       l.offer_event_times, CAST(v.n_offer_events AS BIGINT) AS offer_event_count, l.offer_event_ids,
       l.driver_count, l.event_driver_codes, l.event_driver_names, l.provider_ride_ids,
       CAST(l.has_offer AS INTEGER) AS has_offer, CAST(l.has_accept AS INTEGER) AS has_accept,
       CAST(l.has_manual_reject AS INTEGER) AS has_manual_reject,
       CAST(l.has_auto_reject AS INTEGER) AS has_auto_reject, CAST(v.has_meter_on AS INTEGER) AS has_meter_on
FROM verdicts v
JOIN lists l ON l.offer_id = v.offer_id
LEFT JOIN ride_offer_strategies s ON s.id = v.ride_offer_strategy_id
"""

_NAMES = f"""
names AS (
    SELECT ride_offer_id AS offer_id, {_list('driver_name')} AS event_driver_names,
           CAST(count(DISTINCT driver_name) AS BIGINT) AS name_count
    FROM counted
    GROUP BY ride_offer_id
),
ride_of_offer AS (
    SELECT v.offer_id, s.ride_id, r.driver_id AS ride_driver_id, r.driver_name AS ride_driver_name
    FROM verdicts v
    LEFT JOIN ride_offer_strategies s ON s.id = v.ride_offer_strategy_id
    LEFT JOIN rides r ON r.id = s.ride_id
)
"""

OFFER_DRIVER_IDENTITY_SQL = f"""
WITH {_COUNTED}, {_NAMES},
matched AS (
    SELECT c.ride_offer_id AS offer_id, m.driver_code, d.first_name, d.last_name, d.email, d.cell_number,
           d.account_state, d.hex_id
    FROM counted c
    JOIN drivers_fleets m ON m.driver_code = c.driver_id AND m.fleet_id = 514
    LEFT JOIN drivers d ON d.user_id = m.driver_id
),
lists AS (
    SELECT offer_id, {_list('driver_code')} AS driver_code, {_list('first_name')} AS first_name,
           {_list('last_name')} AS last_name, {_list('email')} AS email, {_list('cell_number')} AS cell_number,
           {_list('account_state')} AS account_state, {_list('hex_id')} AS hex_id
    FROM matched
    GROUP BY offer_id
)
SELECT v.offer_id, l.driver_code, l.first_name, l.last_name, l.email, l.cell_number, l.account_state, l.hex_id,
       x.ride_driver_id, x.ride_driver_name, n.event_driver_names,
       CAST(CASE WHEN n.event_driver_names = x.ride_driver_name THEN 1 ELSE 0 END AS INTEGER) AS driver_name_match
FROM verdicts v
LEFT JOIN lists l ON l.offer_id = v.offer_id
JOIN ride_of_offer x ON x.offer_id = v.offer_id
JOIN names n ON n.offer_id = v.offer_id
"""

DRIVER_NAME_MISMATCHES_SQL = f"""
WITH {_COUNTED}, {_NAMES}
SELECT x.offer_id, x.ride_id, n.event_driver_names, x.ride_driver_name, n.name_count
FROM ride_of_offer x
JOIN names n ON n.offer_id = x.offer_id
WHERE n.event_driver_names IS NOT NULL AND x.ride_driver_name IS NOT NULL
  AND n.event_driver_names <> x.ride_driver_name
"""

DAILY_OFFER_QUALITY_BY_PROVIDER_SQL = f"""
WITH {_COUNTED.replace("WHERE o.provider_id = 3126", "")},
zones AS (
    SELECT p.id AS provider_id,
           CASE WHEN z.name IN (SELECT name FROM pg_timezone_names()) THEN z.name END AS zone
    FROM providers p LEFT JOIN time_zones z ON z.id = p.time_zone_id
),
dated AS (
    SELECT v.*,
           CASE WHEN z.zone IS NOT NULL
                THEN CAST(CAST(timezone(z.zone, timezone('UTC', v.created_at)) AS TIMESTAMP) AS DATE) END AS local_date
    FROM verdicts v LEFT JOIN zones z ON z.provider_id = v.provider_id
),
daily AS (
    SELECT provider_id, local_date,
           CAST(count(*) AS BIGINT) AS offers,
           CAST(count(CASE WHEN protocol_ok = 0 THEN 1 END) AS BIGINT) AS failing,
           CAST(count(CASE WHEN unanswered = 1 THEN 1 END) AS BIGINT) AS unanswered,
           CAST(count(CASE WHEN unanswered = 1 AND has_meter_on = 1 THEN 1 END) AS BIGINT) AS unanswered_metered
    FROM dated
    GROUP BY provider_id, local_date
)
SELECT provider_id, local_date, dayname(local_date) AS weekday,
       offers, failing, {_pct('failing', 'offers')} AS failing_pct,
       unanswered, {_pct('unanswered', 'offers')} AS unanswered_pct,
       {_pct('unanswered', 'failing')} AS unanswered_of_failing_pct,
       unanswered_metered, {_pct('unanswered_metered', 'offers')} AS unanswered_metered_pct
FROM daily
"""

# Each as-of date from 2024-03-20 to 2024-04-16 reports on its own fourteen-day window.
DAILY_OFFER_QUALITY_BACKFILL_SQL = f"""
WITH as_of_dates AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM range(DATE '2024-03-20', DATE '2024-04-17', INTERVAL 1 DAY) r(d)
),
counted AS (
    SELECT DISTINCT a.as_of, e.id, e.ride_offer_id, t.description
    FROM dispatch_events e
    JOIN as_of_dates a
      ON e.event_at_local >= greatest(a.as_of - INTERVAL 14 DAY, TIMESTAMP '2014-04-15 00:00:00')
     AND e.event_at_local < a.as_of
    LEFT JOIN dispatch_event_types t ON t.id = e.dispatch_event_type_id
    WHERE e.dispatch_event_type_id IN (1, 19, 20, 26, 2)
),
per_offer AS (
    SELECT c.as_of, o.id AS offer_id,
           CAST(CAST(timezone('America/Chicago', timezone('UTC', o.created_at)) AS TIMESTAMP) AS DATE) AS local_date,
           count(CASE WHEN c.description = 'Ride Offer' THEN 1 END) AS n_offer_events,
           count(CASE WHEN c.description IN ('Accept', 'Ride Manual Reject', 'Ride Auto-Reject') THEN 1 END)
               AS n_response_events,
           max(CASE WHEN c.description = 'Meter On/Load' THEN 1 ELSE 0 END) AS has_meter_on
    FROM ride_offers o
    JOIN counted c ON c.ride_offer_id = o.id
    WHERE o.provider_id = 3126
    GROUP BY c.as_of, o.id, o.created_at
),
daily AS (
    SELECT as_of, local_date, CAST(count(*) AS BIGINT) AS offers,
           CAST(count(CASE WHEN NOT (n_offer_events = 1 AND n_response_events = 1) THEN 1 END) AS BIGINT) AS failing,
           CAST(count(CASE WHEN n_offer_events = 1 AND n_response_events = 0 THEN 1 END) AS BIGINT) AS unanswered,
           CAST(count(CASE WHEN n_offer_events = 1 AND n_response_events = 0 AND has_meter_on = 1 THEN 1 END)
                AS BIGINT) AS unanswered_metered
    FROM per_offer
    GROUP BY as_of, local_date
)
SELECT as_of, local_date, dayname(local_date) AS weekday,
       offers, failing, {_pct('failing', 'offers')} AS failing_pct,
       unanswered, {_pct('unanswered', 'offers')} AS unanswered_pct,
       {_pct('unanswered', 'failing')} AS unanswered_of_failing_pct,
       unanswered_metered, {_pct('unanswered_metered', 'offers')} AS unanswered_metered_pct
FROM daily
"""
