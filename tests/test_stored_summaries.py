"""Reports that read a stored form of the dispatch log instead of the log itself."""

import re

import duckdb
import pytest

from oracle import assert_same
from ridelens.plans import logs, logs_sql, offer_quality, offer_quality_sql
from ridelens.plans.active_drivers import ActiveDriverDays, rolling_active_drivers_job
from ridelens.sources.tables import BucketedLog, Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_delay_equals_reference(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(logs.dispatch_log_delay_job(spark, root), logs_sql.DISPATCH_LOG_DELAY_SQL, root) == 7


def exact_actives(root, fleet_dates):
    """Distinct drivers of the 7 and 28 days up to each date."""
    events = duckdb.sql(f"SELECT DISTINCT fleet_id, event_at_local::DATE AS d, driver_id FROM '{root}/dispatch_events.parquet' WHERE driver_id IS NOT NULL").fetchall()
    by_fleet = {}
    for fleet, day, driver in events:
        by_fleet.setdefault(fleet, []).append((day, driver))
    return {(f, d): tuple(len({x for e, x in by_fleet[f] if 0 <= (d - e).days < n}) for n in (7, 28)) for f, d in fleet_dates}


def test_active_drivers_are_near_exact_counts(spark, sf001):
    rows = {(r.fleet_id, r.event_date): (r.drivers_7d, r.drivers_28d) for r in rolling_active_drivers_job(spark, sf001).collect()}
    expected = exact_actives(sf001, rows)
    assert len(rows) > 1_000
    for key, counts in rows.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(counts, expected[key]))


def test_late_events_correct_a_stored_date(spark, tmp_path):
    """Made-up events: the second batch brings another driver of the first date, copies, and a date after a gap."""
    days = ActiveDriverDays(str(tmp_path / "days"))
    event = lambda *rows: spark.createDataFrame(rows, "fleet_id long, driver_id string, day string").selectExpr("fleet_id", "driver_id", "cast(day as timestamp_ntz) as event_at_local")
    days.process(event((1, "a", "2024-03-01"), (1, None, "2024-02-01")), 0)
    for _ in range(2):
        days.process(event((1, "b", "2024-03-01"), (1, "a", "2024-03-01"), (1, "a", "2024-03-10")), 1)
    got = [(r.drivers_7d, r.drivers_28d) for r in days.rolling(spark).orderBy("event_date").collect()]
    assert got == [(2, 2)] * 7 + [(0, 2)] * 2 + [(1, 2)]


def test_reports_on_a_bucketed_log_do_not_shuffle_it(spark, sf001, tmp_path, capsys):
    t = BucketedLog(spark, sf001, "dispatch_log_by_offer")
    t.store(4, str(tmp_path / "log"))
    try:
        assert t.dispatch_events.count() == Tables(spark, sf001).dispatch_events.count()
        offer_quality.offer_event_aggregates(t, broadcast_rows=0).select("offer_id", "protocol_ok").explain()
        plan = capsys.readouterr().out
        assert "dispatch_log_by_offer" in plan and not re.search(r"Exchange hashpartitioning\(ride_offer_id", plan)
        assert_same(offer_quality.offer_protocol_check(t), offer_quality_sql.OFFER_PROTOCOL_CHECK_SQL, sf001)
    finally:
        spark.sql("DROP TABLE dispatch_log_by_offer")
