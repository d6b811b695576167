"""Reference SQL (DuckDB dialect) stating what the response-time analyses return.

Written join-first and row-by-row (grids are cross joins, bins come from
arithmetic on every row), so it checks the aggregate-first Spark plans.
"""

_STATUSES = "('accepted', 'rejected', 'expired', 'accepted_late', 'failed')"

# Offers of every provider and date with a closed status and a trimmed response time.
_ALL_TRIMMED = f"""
all_trimmed AS (
    SELECT *
    FROM (
        SELECT *, CAST(trunc(epoch(updated_at - created_at)) AS BIGINT) AS seconds_to_response
        FROM ride_offers
        WHERE status IN {_STATUSES}
    )
    WHERE seconds_to_response IS NOT NULL AND seconds_to_response < 200
)
"""

# The base cohort: three providers, closed statuses, created 2024-03-08 to 2024-03-13 inclusive.
_BASE = f"""
base AS (
    SELECT *, CAST(trunc(epoch(updated_at - created_at)) AS BIGINT) AS seconds_to_response
    FROM ride_offers
    WHERE status IN {_STATUSES}
      AND provider_id IN (3126, 3100, 3155)
      AND created_at BETWEEN TIMESTAMP '2024-03-08 00:00:00' AND TIMESTAMP '2024-03-13 00:00:00'
),
trimmed AS (
    SELECT * FROM base WHERE seconds_to_response IS NOT NULL AND seconds_to_response < 200
),
recent AS (
    SELECT * FROM trimmed WHERE created_at > TIMESTAMP '2024-03-10 00:00:00'
)
"""

# Provider name and zone; the zone only when ICU knows the name as a zone id.
_ZONES = """
zones AS (
    SELECT p.id AS provider_id, p.name AS provider_name,
           CASE WHEN z.name IN (SELECT name FROM pg_timezone_names()) THEN z.name END AS time_zone
    FROM providers p
    LEFT JOIN time_zones z ON z.id = p.time_zone_id
)
"""


def _local(ts: str, zone: str) -> str:
    return f"CASE WHEN {zone} IS NOT NULL THEN CAST(timezone({zone}, timezone('UTC', {ts})) AS TIMESTAMP) END"


def histogram_sql(ctes: str, values: str, keys: list[str], target: str) -> str:
    """Round-edged histogram of ``values`` (a query yielding ``keys..., v``) per key group."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    on = " AND ".join(f"e.{c} IS NOT DISTINCT FROM c.{c}" for c in keys) or "TRUE"
    on_vals = " AND ".join(f"e.{c} IS NOT DISTINCT FROM x.{c}" for c in keys) or "TRUE"
    group = f"GROUP BY {k}" if keys else ""
    return f"""
WITH {ctes},
vals AS ({values}),
stats AS (SELECT {kc}count(*) AS total, min(v) AS vmin, max(v) AS vmax FROM vals {group}),
targets AS (SELECT *, {target} AS target FROM stats),
cells AS (SELECT *, (vmax - vmin) / target AS cell FROM targets),
bases AS (SELECT *, pow(10.0, floor(log10(CASE WHEN cell > 0 THEN cell ELSE 1 END))) AS base FROM cells),
widths AS (
    SELECT *, CASE WHEN vmax = vmin THEN 1.0
                   WHEN cell / base <= 1.4 THEN base
                   WHEN cell / base <= 2.8 THEN 2 * base
                   WHEN cell / base <= 7 THEN 5 * base
                   ELSE 10 * base END AS width
    FROM bases
),
edges AS (
    SELECT *,
           CASE WHEN vmax = vmin THEN 0 ELSE floor(vmin / width) END AS lo_idx,
           CASE WHEN vmax = vmin THEN 1 ELSE CAST(ceil(vmax / width) - floor(vmin / width) AS INTEGER) END AS bins,
           CASE WHEN vmax = vmin THEN vmin ELSE floor(vmin / width) * width END AS origin
    FROM widths
),
binned AS (
    SELECT {', '.join('x.' + c for c in keys) + (', ' if keys else '')}
           greatest(1, least(e.bins, CAST(ceil((x.v - e.origin) / e.width - 1e-7) AS INTEGER))) AS bin
    FROM vals x JOIN edges e ON {on_vals}
),
counts AS (SELECT {kc}bin, count(*) AS n FROM binned GROUP BY {kc}bin),
spine AS (SELECT *, unnest(range(1, bins + 1)) AS bin FROM edges)
SELECT {', '.join('e.' + c for c in keys) + (', ' if keys else '')}
       CAST(e.bin AS INTEGER) AS bin,
       CASE WHEN e.vmax = e.vmin THEN e.origin ELSE (e.lo_idx + e.bin - 1) * e.width END AS bin_lo,
       CASE WHEN e.vmax = e.vmin THEN e.origin + 1 ELSE (e.lo_idx + e.bin) * e.width END AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / (e.total * e.width) AS density
FROM spine e
LEFT JOIN counts c ON {on} AND c.bin = e.bin
"""


def _summary(source: str, keys: list[str], probs: dict[str, float], mean: bool = True) -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    names = list(probs)
    plist = ", ".join(str(probs[n]) for n in names)
    qcols = ", ".join(f"q[{i + 1}] AS {n}" for i, n in enumerate(names))
    mean_col = "mean, " if mean else ""
    return f"""
SELECT {kc}n, {mean_col}{qcols}
FROM (
    SELECT {kc}CAST(count(seconds_to_response) AS BIGINT) AS n,
           avg(seconds_to_response) AS mean,
           quantile_cont(seconds_to_response, [{plist}]) AS q
    FROM {source}
    {'GROUP BY ' + k if keys else ''}
)
"""


LOCALIZED_OFFERS_SQL = f"""
WITH {_BASE}, {_ZONES}
SELECT o.id, o.ride_offer_strategy_id, o.provider_id, o.status, o.created_at, o.updated_at,
       z.provider_name, z.time_zone, {_local('o.created_at', 'z.time_zone')} AS created_at_local
FROM base o LEFT JOIN zones z ON z.provider_id = o.provider_id
"""

OFFER_RESPONSE_TIMES_SQL = f"""
WITH {_BASE}, {_ZONES}
SELECT o.id, o.provider_id, o.status, o.created_at, o.updated_at,
       z.provider_name, z.time_zone, {_local('o.created_at', 'z.time_zone')} AS created_at_local,
       o.seconds_to_response
FROM trimmed o LEFT JOIN zones z ON z.provider_id = o.provider_id
"""

RESPONSE_HISTOGRAM_SQL = histogram_sql(
    _BASE, "SELECT CAST(seconds_to_response AS DOUBLE) AS v FROM trimmed", [], "ceil(log2(total) + 1)"
)

RESPONSE_HISTOGRAM_BY_STATUS_SQL = histogram_sql(
    _BASE,
    "SELECT status, CAST(seconds_to_response AS DOUBLE) AS v FROM trimmed "
    "WHERE status IN ('accepted', 'rejected', 'expired', 'accepted_late')",
    ["status"],
    "100",
)

RECENT_RESPONSE_HISTOGRAMS_SQL = histogram_sql(
    _BASE,
    "SELECT status, CAST(seconds_to_response AS DOUBLE) AS v FROM recent "
    "WHERE status IN ('accepted', 'rejected', 'expired')",
    ["status"],
    "CASE WHEN status = 'expired' THEN 75 ELSE 100 END",
)

RESPONSE_HISTOGRAM_BY_PROVIDER_SQL = histogram_sql(
    _ALL_TRIMMED,
    "SELECT provider_id, CAST(seconds_to_response AS DOUBLE) AS v FROM all_trimmed",
    ["provider_id"],
    "ceil(log2(total) + 1)",
)

RESPONSE_DENSITY_BY_STATUS_SQL = f"""
WITH {_BASE},
grid AS (SELECT i AS point, 150.0 * i / 49 AS x FROM range(0, 50) g(i)),
sizes AS (SELECT status, count(*) AS n FROM trimmed GROUP BY status)
SELECT t.status, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - t.seconds_to_response) / 10.0, 2))) / (s.n * 10.0 * sqrt(2 * pi())) AS density
FROM trimmed t CROSS JOIN grid g JOIN sizes s ON s.status = t.status
GROUP BY t.status, g.point, g.x, s.n
"""

_DAYS = """
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM trimmed) b,
         range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
    WHERE b.lo IS NOT NULL
)
"""

OFFERS_PER_DAY_SQL = f"""
WITH {_BASE}, {_DAYS}
SELECT d.day, CAST(count(t.id) AS BIGINT) AS n,
       count(t.id) / (SELECT count(*) FROM trimmed) AS share
FROM days d LEFT JOIN trimmed t ON CAST(t.created_at AS DATE) = d.day
GROUP BY d.day
"""

DAILY_MEAN_RESPONSE_SQL = f"""
WITH {_BASE}, {_DAYS}
SELECT d.day, CAST(count(t.id) AS BIGINT) AS n, avg(t.seconds_to_response) AS mean_seconds
FROM days d LEFT JOIN trimmed t ON CAST(t.created_at AS DATE) = d.day
GROUP BY d.day
"""

DAILY_MEAN_RESPONSE_BY_STATUS_SQL = f"""
WITH {_BASE}, {_DAYS}
SELECT d.day,
       avg(CASE WHEN t.status = 'accepted' THEN t.seconds_to_response END) AS accepted,
       avg(CASE WHEN t.status = 'rejected' THEN t.seconds_to_response END) AS rejected,
       avg(CASE WHEN t.status = 'expired' THEN t.seconds_to_response END) AS expired,
       avg(CASE WHEN t.status = 'accepted_late' THEN t.seconds_to_response END) AS accepted_late,
       avg(CASE WHEN t.status = 'failed' THEN t.seconds_to_response END) AS failed
FROM days d LEFT JOIN trimmed t ON CAST(t.created_at AS DATE) = d.day
GROUP BY d.day
"""

RECENT_RESPONSE_SUMMARY_SQL = f"""
WITH {_BASE}
{_summary("recent WHERE status IN ('accepted', 'rejected')", ["status"], {"median": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99})}
"""

ACCEPTANCE_TAIL_QUANTILES_SQL = f"""
WITH {_BASE},
accepted AS (SELECT seconds_to_response FROM recent WHERE status = 'accepted'),
q AS (
    SELECT quantile_cont(seconds_to_response, [0.9, 0.95, 0.97, 0.99]) AS qs, count(*) AS n FROM accepted
)
SELECT CAST(p.prob AS DOUBLE) AS prob, q.qs[p.i] AS value
FROM q, (VALUES (1, 0.9), (2, 0.95), (3, 0.97), (4, 0.99)) p(i, prob)
WHERE q.n > 0
"""

POLICY_CHANGE_COMPARISON_SQL = f"""
WITH {_BASE},
periods AS (
    SELECT *, CASE WHEN created_at <= TIMESTAMP '2024-03-10 00:00:00' THEN 'before' ELSE 'after' END AS period
    FROM trimmed WHERE status IN ('accepted', 'rejected', 'expired')
)
{_summary("periods", ["status", "period"], {"median": 0.5, "p95": 0.95})}
"""

RESPONSE_SUMMARY_BY_PROVIDER_SQL = f"""
WITH {_ALL_TRIMMED}
{_summary("all_trimmed", ["provider_id", "status"], {"median": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99})}
"""

DAILY_RESPONSE_QUANTILES_SQL = f"""
WITH {_ALL_TRIMMED},
daily AS (SELECT *, CAST(created_at AS DATE) AS day FROM all_trimmed)
{_summary("daily", ["provider_id", "day"], {"median": 0.5, "p90": 0.9}, mean=False)}
"""

RESPONSE_TIME_BY_LOCAL_HOUR_SQL = f"""
WITH {_ALL_TRIMMED}, {_ZONES},
local AS (
    SELECT o.*, CAST(hour({_local('o.created_at', 'z.time_zone')}) AS INTEGER) AS local_hour
    FROM all_trimmed o JOIN zones z ON z.provider_id = o.provider_id
    WHERE z.time_zone IS NOT NULL
)
{_summary("local", ["provider_id", "local_hour"], {"median": 0.5})}
"""

OFFERS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {_ZONES},
local AS (
    SELECT o.provider_id, {_local('o.created_at', 'z.time_zone')} AS created_at_local
    FROM ride_offers o JOIN zones z ON z.provider_id = o.provider_id
    WHERE z.time_zone IS NOT NULL
)
SELECT provider_id, dayname(created_at_local) AS weekday, CAST(hour(created_at_local) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS offers
FROM local
GROUP BY 1, 2, 3
"""

OFFER_STATUS_LEVELS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS offers,
       CAST(row_number() OVER (ORDER BY status COLLATE "binary") AS INTEGER) AS position
FROM ride_offers
WHERE status IS NOT NULL
GROUP BY status
"""
