"""Log ingestion and quality checks against their reference SQL, plus the approximate driver count."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from ridelens.plans import logs as r
from ridelens.plans import logs_sql as sql
from ridelens.sources.tables import Tables

# The import job is checked in test_import, through its written copy.
# The import job is checked in test_import, through its written copy.
NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL") and n != "IMPORT_SOURCE_TABLES_SQL")


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(r, name)(Tables(spark, sf001)), getattr(sql, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(r, name)(Tables(spark, odd)), getattr(sql, name.upper() + "_SQL"), odd)


def test_approx_active_drivers_within_bound(spark, sf001):
    t = Tables(spark, sf001)
    approx = r.approx_daily_active_drivers(t)
    exact = t.dispatch_events.groupBy("fleet_id", F.to_date("event_at_local").alias("event_date")).agg(
        F.count_distinct("driver_id").alias("exact"), F.count_distinct("id").alias("exact_events")
    )
    rows = approx.join(exact, ["fleet_id", "event_date"], "full").collect()
    assert rows
    for row in rows:
        assert row.events == row.exact_events
        assert abs(row.drivers - row.exact) <= max(1, 0.05 * row.exact)


def test_ingested_table_is_partitioned_by_date_and_free_of_copies(spark, sf001, tmp_path):
    out = r.ingest_dispatch_events_job(spark, sf001, str(tmp_path / "dispatch_events"))
    assert out.count() == out.select("id").distinct().count()
    assert any(p.name.startswith("event_date=") for p in (tmp_path / "dispatch_events").iterdir())
