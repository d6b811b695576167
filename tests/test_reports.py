"""The whole-analysis reports: every section they write equals the standalone query of the same name."""

from pyspark.sql import functions as F

from oracle import assert_same
from ridelens.plans import response, response_sql, rides, rides_sql
from ridelens.sources.tables import Tables


def _check_sections(spark, root, paths, sql_module):
    for name, path in paths.items():
        sql = getattr(sql_module, f"{name.upper()}_SQL")
        assert_same(spark.read.parquet(path), sql, root)


def test_response_time_report_sections(spark, sf001, tmp_path):
    paths = response.response_time_report(Tables(spark, sf001), str(tmp_path / "report"))
    assert set(paths) == {
        "offer_response_times",
        "response_histogram",
        "response_density_by_status",
        "response_histogram_by_status",
        "offers_per_day",
        "daily_mean_response",
        "daily_mean_response_by_status",
        "recent_response_histograms",
        "recent_response_summary",
        "acceptance_tail_quantiles",
    }
    _check_sections(spark, sf001, paths, response_sql)


def test_assign_cancel_report_sections(spark, sf001, tmp_path):
    paths = rides.assign_cancel_report(Tables(spark, sf001), str(tmp_path / "report"))
    assert {"ride_facts", "time_to_assign", "offers_per_ride", "cancel_time_fit", "assign_time_density"} <= set(paths)
    _check_sections(spark, sf001, paths, rides_sql)


def test_report_jobs_list_row_counts(spark, sf001):
    out = response.response_time_report_job(spark, sf001)
    counts = {r.section: r.rows for r in out.collect()}
    assert counts["offer_response_times"] == response.offer_response_times(Tables(spark, sf001)).count()
    assert counts["response_density_by_status"] == response.response_density_by_status(Tables(spark, sf001)).count()
    assert out.where(F.col("rows") < 0).count() == 0
