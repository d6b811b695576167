"""Reference SQL (DuckDB dialect) stating what the ride analyses return.

Per-ride facts are written as correlated subqueries over the raw logs, one per
fact, so they check the Spark plans that reduce each log per ride first.
"""

from ridelens.plans.response_sql import histogram_sql

_SECONDS = "CAST(trunc(epoch(({end}) - ({start}))) AS BIGINT)"


def _seconds(start: str, end: str) -> str:
    return _SECONDS.format(start=start, end=end)


# Immediate rides of channels 5 and 9, final statuses, real providers, picked up after 2024-04-13.
_FACTS = f"""
rides_sel AS (
    SELECT r.*
    FROM rides r
    WHERE r.pickup_now = 1 AND r.booking_channel_id IN (5, 9)
      AND r.ride_status_code IN ('completed', 'canceled', 'missed')
      AND r.pickup_time > TIMESTAMP '2024-04-13 00:00:00'
      AND r.provider_id IN (SELECT id FROM providers WHERE virtual = 0)
),
facts AS (
    SELECT r.id AS ride_id, r.provider_id, r.pickup_now AS asap, r.ride_status_code, r.pickup_time_local,
           r.from_latitude AS latitude, r.from_longitude AS longitude,
           CASE WHEN EXISTS (SELECT 1 FROM ride_offer_strategies s WHERE s.ride_id = r.id) THEN 'D2D' ELSE '' END
               AS dispatch_mode,
           CAST((SELECT count(DISTINCT o.id)
                 FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id
                 WHERE s.ride_id = r.id) AS BIGINT) AS offer_count,
           CAST((SELECT count(DISTINCT e.id) FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned')
               AS BIGINT) AS assigned_count,
           {_seconds('r.created_at', "(SELECT min(e.event_at) FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'canceled_with_dispatch_system')")}
               AS seconds_to_cancel
    FROM rides_sel r
),
city AS (SELECT * FROM facts WHERE provider_id IN (3126, 3100, 3155)),
canceled_city AS (SELECT * FROM city WHERE ride_status_code = 'canceled')
"""

_ASSIGN = f"""
assigns AS (
    SELECT {_seconds('r.created_at', 'max(e.event_at)')} AS seconds_to_assign,
           r.id AS ride_id, p.name AS provider_name, r.pickup_time_local
    FROM rides r
    JOIN providers p ON p.id = r.provider_id AND p.virtual = 0
    JOIN ride_events e ON e.ride_id = r.id AND e.name = 'assigned' AND e.event_at IS NOT NULL
    WHERE r.pickup_time > TIMESTAMP '2024-04-13 00:00:00'
      AND epoch(r.pickup_time - r.created_at) < 240
      AND EXISTS (SELECT 1 FROM ride_offer_strategies s WHERE s.ride_id = r.id)
    GROUP BY r.id, p.name, r.pickup_time_local, r.created_at
),
fleet AS (SELECT * FROM assigns WHERE provider_name = 'Summit Green Cab')
"""


def _quantiles(value: str, source: str, keys: list[str], probs: dict[str, float], count_name: str = "n") -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    names = list(probs)
    plist = ", ".join(str(probs[n]) for n in names)
    qcols = ", ".join(f"q[{i + 1}] AS {n}" for i, n in enumerate(names))
    return f"""
SELECT {kc}{count_name}, {qcols}
FROM (
    SELECT {kc}CAST(count({value}) AS BIGINT) AS {count_name}, quantile_cont({value}, [{plist}]) AS q
    FROM {source}
    {'GROUP BY ' + k if keys else ''}
)
"""


RIDE_FACTS_SQL = f"""
WITH {_FACTS}
SELECT * FROM facts
"""

OFFERS_PER_RIDE_SQL = f"""
WITH {_FACTS}
SELECT 'all' AS cohort, CAST(count(*) AS BIGINT) AS rides, CAST(coalesce(sum(offer_count), 0) AS BIGINT) AS offers,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(offer_count), 0) / count(*) END AS offers_per_ride
FROM city
UNION ALL
SELECT 'canceled', CAST(count(*) AS BIGINT), CAST(coalesce(sum(offer_count), 0) AS BIGINT),
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(offer_count), 0) / count(*) END
FROM canceled_city
"""

_CITY_COHORTS = """
SELECT 'all' AS cohort, * FROM city
UNION ALL SELECT 'completed', * FROM city WHERE ride_status_code = 'completed'
UNION ALL SELECT 'canceled', * FROM city WHERE ride_status_code = 'canceled'
"""

OFFER_COUNT_HISTOGRAMS_SQL = histogram_sql(
    _FACTS + f", cohorts AS ({_CITY_COHORTS})",
    "SELECT cohort, CAST(offer_count AS DOUBLE) AS v FROM cohorts",
    ["cohort"],
    "CASE WHEN cohort = 'completed' THEN 15 ELSE 10 END",
)

OFFER_COUNT_SUMMARY_SQL = f"""
WITH {_FACTS}, cohorts AS ({_CITY_COHORTS})
{_quantiles('offer_count', 'cohorts', ['cohort'], {'median': 0.5, 'p75': 0.75, 'p85': 0.85, 'p95': 0.95})}
"""

CANCEL_TIME_HISTOGRAM_SQL = histogram_sql(
    _FACTS,
    "SELECT CAST(seconds_to_cancel AS DOUBLE) AS v FROM canceled_city WHERE seconds_to_cancel IS NOT NULL",
    [],
    "100",
)

CANCEL_TIME_SUMMARY_SQL = f"""
WITH {_FACTS}
{_quantiles('seconds_to_cancel', 'canceled_city', [], {'median': 0.5, 'p75': 0.75, 'p85': 0.85, 'p90': 0.9, 'p95': 0.95})}
"""

CANCEL_TIME_VS_OFFERS_SQL = f"""
WITH {_FACTS}
SELECT offer_count, seconds_to_cancel, CAST(count(*) AS BIGINT) AS n
FROM canceled_city
WHERE seconds_to_cancel IS NOT NULL
GROUP BY 1, 2
"""


def _fit(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    return f"""
SELECT {kc}
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL
            ELSE covar_pop(y, x) / var_pop(x) END AS slope,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL
            ELSE avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) END AS intercept,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT {kc}CAST(offer_count AS DOUBLE) AS x, CAST(seconds_to_cancel AS DOUBLE) AS y
      FROM {source} WHERE seconds_to_cancel IS NOT NULL AND offer_count IS NOT NULL)
{'GROUP BY ' + k if keys else ''}
"""


CANCEL_TIME_FIT_SQL = f"""
WITH {_FACTS}
{_fit('canceled_city', [])}
"""

CANCEL_TIME_FIT_BY_PROVIDER_SQL = f"""
WITH {_FACTS},
canceled AS (SELECT * FROM facts WHERE ride_status_code = 'canceled')
{_fit('canceled', ['provider_id'])}
"""

OFFERS_PER_RIDE_BY_PROVIDER_SQL = f"""
WITH {_FACTS}
SELECT provider_id, CAST(count(*) AS BIGINT) AS rides, CAST(sum(offer_count) AS BIGINT) AS offers,
       sum(offer_count) / count(*) AS offers_per_ride,
       CAST(count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) AS BIGINT) AS canceled_rides,
       CASE WHEN count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) = 0 THEN NULL
            ELSE sum(CASE WHEN ride_status_code = 'canceled' THEN offer_count END)
                 / count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) END AS canceled_offers_per_ride,
       quantile_cont(CASE WHEN ride_status_code = 'canceled' THEN seconds_to_cancel END, 0.5) AS median_seconds_to_cancel
FROM facts
GROUP BY provider_id
"""

CANCEL_TIME_SUMMARY_BY_PROVIDER_SQL = f"""
WITH {_FACTS},
timed AS (SELECT * FROM facts WHERE ride_status_code = 'canceled' AND seconds_to_cancel IS NOT NULL)
{_quantiles('seconds_to_cancel', 'timed', ['provider_id'], {'median': 0.5, 'p75': 0.75, 'p90': 0.9, 'p95': 0.95})}
"""

TIME_TO_ASSIGN_SQL = f"""
WITH {_ASSIGN}
SELECT * FROM assigns
"""

ASSIGN_TIME_HISTOGRAM_SQL = histogram_sql(
    _ASSIGN, "SELECT CAST(seconds_to_assign AS DOUBLE) AS v FROM fleet", [], "1500"
)

ASSIGN_TIME_SUMMARY_SQL = f"""
WITH {_ASSIGN}
{_quantiles('seconds_to_assign', 'fleet', [], {'median': 0.5, 'p75': 0.75, 'p95': 0.95})}
"""

ASSIGN_TIME_SUMMARY_BY_PROVIDER_SQL = f"""
WITH {_ASSIGN}
{_quantiles('seconds_to_assign', 'assigns', ['provider_name'], {'median': 0.5, 'p75': 0.75, 'p95': 0.95})}
"""

ASSIGN_TIME_BY_LOCAL_HOUR_SQL = f"""
WITH {_ASSIGN},
hours AS (SELECT *, CAST(hour(pickup_time_local) AS INTEGER) AS local_hour FROM assigns)
{_quantiles('seconds_to_assign', 'hours', ['provider_name', 'local_hour'], {'median': 0.5}, count_name='rides')}
"""

ASSIGN_TIME_DENSITY_SQL = f"""
WITH {_ASSIGN},
stats AS (
    SELECT count(*) AS n, stddev_samp(seconds_to_assign) AS sd,
           quantile_cont(seconds_to_assign, 0.75) - quantile_cont(seconds_to_assign, 0.25) AS iqr,
           min(seconds_to_assign) AS vmin, max(seconds_to_assign) AS vmax
    FROM fleet
),
bw AS (
    SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34)
                          WHEN sd <> 0 THEN sd
                          WHEN abs(vmin) <> 0 THEN abs(vmin)
                          ELSE 1.0 END) * pow(n, -0.2) AS h
    FROM stats WHERE n >= 2
),
grid AS (
    SELECT i AS point, (vmin - 3 * h) + ((vmax + 3 * h) - (vmin - 3 * h)) * i / 511 AS x, h, n
    FROM bw, range(0, 512) g(i)
)
SELECT CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - f.seconds_to_assign) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g CROSS JOIN fleet f
GROUP BY g.point, g.x, g.h, g.n
"""

PROVIDER_DAILY_KPIS_SQL = """
WITH per_ride AS (
    SELECT r.id, r.provider_id, r.ride_status_code, CAST(r.pickup_time_local AS DATE) AS pickup_date,
           (SELECT count(DISTINCT o.id) FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id
            WHERE s.ride_id = r.id) AS offer_count,
           EXISTS (SELECT 1 FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned') AS assigned
    FROM rides r
)
SELECT provider_id, pickup_date, CAST(count(*) AS BIGINT) AS rides,
       count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) / count(*) AS canceled_share,
       sum(offer_count) / count(*) AS offers_per_ride,
       count(CASE WHEN assigned THEN 1 END) / count(*) AS assigned_share
FROM per_ride
GROUP BY 1, 2
"""

DAILY_RIDE_STATUS_COUNTS_SQL = """
SELECT provider_id, CAST(pickup_time_local AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(CASE WHEN ride_status_code = 'completed' THEN 1 END) AS BIGINT) AS completed,
       CAST(count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) AS BIGINT) AS canceled,
       CAST(count(CASE WHEN ride_status_code = 'missed' THEN 1 END) AS BIGINT) AS missed,
       CAST(count(CASE WHEN ride_status_code IS NULL OR ride_status_code NOT IN ('completed', 'canceled', 'missed')
                       THEN 1 END) AS BIGINT) AS other,
       count(CASE WHEN ride_status_code = 'canceled' THEN 1 END) / count(*) AS canceled_share
FROM rides
GROUP BY 1, 2
"""

RIDE_REASSIGNMENTS_SQL = """
WITH per_ride AS (
    SELECT r.id, r.provider_id,
           (SELECT count(DISTINCT e.id) FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned') AS k
    FROM rides r
)
SELECT provider_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(CASE WHEN k >= 1 THEN 1 END) AS BIGINT) AS assigned_rides,
       CAST(count(CASE WHEN k >= 2 THEN 1 END) AS BIGINT) AS reassigned_rides,
       CASE WHEN count(CASE WHEN k >= 1 THEN 1 END) = 0 THEN NULL
            ELSE count(CASE WHEN k >= 2 THEN 1 END) / count(CASE WHEN k >= 1 THEN 1 END) END AS reassigned_share
FROM per_ride
GROUP BY provider_id
"""

CANCEL_BEFORE_ASSIGN_SQL = """
WITH per_ride AS (
    SELECT r.id, r.provider_id,
           (SELECT min(e.event_at) FROM ride_events e
            WHERE e.ride_id = r.id AND e.name = 'canceled_with_dispatch_system') AS c,
           (SELECT min(e.event_at) FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned') AS a
    FROM rides r
    WHERE r.ride_status_code = 'canceled'
)
SELECT provider_id, CAST(count(*) AS BIGINT) AS canceled_rides,
       CAST(count(c) AS BIGINT) AS with_cancel_event,
       CAST(count(CASE WHEN c IS NOT NULL AND (a IS NULL OR a > c) THEN 1 END) AS BIGINT) AS canceled_unassigned,
       CAST(count(CASE WHEN c IS NOT NULL AND a <= c THEN 1 END) AS BIGINT) AS canceled_after_assign
FROM per_ride
GROUP BY provider_id
"""

TIME_TO_FIRST_ACCEPT_SQL = f"""
SELECT r.id AS ride_id, r.provider_id,
       CAST((SELECT count(DISTINCT o.id) FROM ride_offer_strategies s
             JOIN ride_offers o ON o.ride_offer_strategy_id = s.id WHERE s.ride_id = r.id) AS BIGINT) AS offers,
       CAST((SELECT count(DISTINCT o.id) FROM ride_offer_strategies s
             JOIN ride_offers o ON o.ride_offer_strategy_id = s.id
             WHERE s.ride_id = r.id AND o.status = 'accepted') AS BIGINT) AS accepted_offers,
       {_seconds('r.created_at', "(SELECT min(o.updated_at) FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id WHERE s.ride_id = r.id AND o.status = 'accepted')")}
           AS seconds_to_first_accept
FROM rides r
"""

# Per strategy: offers, accepted offers and the first accepted answer; per provider of the strategy's ride.
STRATEGY_OUTCOMES_BY_PROVIDER_SQL = f"""
WITH per_strategy AS (
    SELECT r.provider_id,
           (SELECT count(o.id) FROM ride_offers o WHERE o.ride_offer_strategy_id = s.id) AS offers,
           (SELECT count(o.id) FROM ride_offers o WHERE o.ride_offer_strategy_id = s.id AND o.status = 'accepted')
               AS accepted_offers,
           {_seconds('s.created_at', "(SELECT min(o.updated_at) FROM ride_offers o WHERE o.ride_offer_strategy_id = s.id AND o.status = 'accepted')")}
               AS seconds_to_accept
    FROM ride_offer_strategies s
    JOIN rides r ON r.id = s.ride_id
)
SELECT provider_id,
       CAST(count(*) AS BIGINT) AS strategies,
       CAST(count(CASE WHEN offers > 0 THEN 1 END) AS BIGINT) AS offering_strategies,
       CAST(count(CASE WHEN accepted_offers > 0 THEN 1 END) AS BIGINT) AS accepted_strategies,
       CAST(count(CASE WHEN accepted_offers > 0 THEN 1 END) AS DOUBLE) / count(*) AS accepted_share,
       quantile_cont(CASE WHEN offers > 0 THEN offers END, 0.5) AS median_offers,
       CAST(count(seconds_to_accept) AS BIGINT) AS timed_strategies,
       quantile_cont(seconds_to_accept, 0.5) AS median_seconds_to_accept,
       quantile_cont(seconds_to_accept, 0.9) AS p90_seconds_to_accept
FROM per_strategy
GROUP BY provider_id
"""

# Per ride: dispatch stages reached, as existence tests over the raw tables.
DISPATCH_FUNNEL_BY_PROVIDER_DAY_SQL = """
WITH per_ride AS (
    SELECT r.provider_id, CAST(r.pickup_time_local AS DATE) AS pickup_date, r.ride_status_code,
           EXISTS (SELECT 1 FROM ride_offer_strategies s WHERE s.ride_id = r.id) AS has_strategy,
           EXISTS (SELECT 1 FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id
                   WHERE s.ride_id = r.id) AS has_offer,
           EXISTS (SELECT 1 FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id
                   WHERE s.ride_id = r.id AND o.status = 'accepted') AS has_accepted,
           EXISTS (SELECT 1 FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned') AS has_assigned
    FROM rides r
)
SELECT provider_id, pickup_date,
       CAST(count(*) AS BIGINT) AS rides,
       CAST(count(CASE WHEN has_strategy THEN 1 END) AS BIGINT) AS with_strategy,
       CAST(count(CASE WHEN has_offer THEN 1 END) AS BIGINT) AS with_offer,
       CAST(count(CASE WHEN has_accepted THEN 1 END) AS BIGINT) AS with_accepted_offer,
       CAST(count(CASE WHEN has_assigned THEN 1 END) AS BIGINT) AS assigned,
       CAST(count(CASE WHEN ride_status_code = 'completed' THEN 1 END) AS BIGINT) AS completed,
       count(CASE WHEN ride_status_code = 'completed' THEN 1 END) / count(*) AS completed_share
FROM per_ride
GROUP BY 1, 2
"""

RIDER_PATIENCE_CURVE_SQL = """
WITH ends AS (
  SELECT ride_id, min(event_at) AS end_at, min(event_at) FILTER (name = 'canceled_with_dispatch_system') AS cancel_at
  FROM ride_events WHERE name IN ('canceled_with_dispatch_system', 'assigned') GROUP BY ride_id
), waits AS (
  SELECT r.provider_id, greatest((epoch_us(coalesce(e.end_at, r.updated_at)) - epoch_us(r.created_at)) // 1000000, 0) AS seconds,
         coalesce(e.cancel_at = e.end_at, false) AS cancelled
  FROM rides r LEFT JOIN ends e ON e.ride_id = r.id WHERE r.pickup_now = 1
), counts AS (
  SELECT provider_id, seconds, count(*) AS n, count(*) FILTER (cancelled) AS cancels FROM waits GROUP BY ALL
), curve AS (
  SELECT *, sum(n) OVER (PARTITION BY provider_id ORDER BY seconds DESC) AS at_risk FROM counts
)
SELECT * EXCLUDE n FROM (
  SELECT provider_id, seconds, n, CAST(at_risk AS BIGINT) AS at_risk, cancels,
         product(1 - cancels / at_risk) OVER (PARTITION BY provider_id ORDER BY seconds) AS still_waiting
  FROM curve
) WHERE cancels > 0
"""

UNASSIGNED_RIDES_BY_AREA_SQL = """
WITH placed AS (
  SELECT id, floor(from_latitude * 64) / 64 AS area_latitude, floor(from_longitude * 64) / 64 AS area_longitude,
         NOT EXISTS (SELECT 1 FROM ride_events e WHERE e.ride_id = r.id AND e.name = 'assigned') AS unassigned,
         EXISTS (SELECT 1 FROM ride_offer_strategies s JOIN ride_offers o ON o.ride_offer_strategy_id = s.id WHERE s.ride_id = r.id) AS offered
  FROM rides r
  WHERE from_latitude BETWEEN -90 AND 90 AND from_longitude BETWEEN -180 AND 180 AND NOT (from_latitude = 0 AND from_longitude = 0)
)
SELECT area_latitude, area_longitude, count(*) AS rides, count(*) FILTER (unassigned) AS unassigned,
       count(*) FILTER (unassigned AND NOT offered) AS never_offered, count(*) FILTER (unassigned) / count(*) AS unassigned_share
FROM placed GROUP BY area_latitude, area_longitude
"""
