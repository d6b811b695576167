"""Physical-plan checks: filters reach the scans, the flagship reads three tables, and no Python runs in a plan."""

import re

import pytest

from ridelens.plans import logs, offer_quality, response, rides
from ridelens.sources.tables import Tables


def _formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_flagship_pushes_the_event_window_into_the_scan(spark, sf001, capsys):
    text = _formatted(offer_quality.daily_offer_quality(Tables(spark, sf001)), capsys)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(event_at_local", text)
    assert re.search(r"PushedFilters: \[.*EqualTo\(provider_id,3126\)", text)
    tables = set(re.findall(r"/([a-z_]+)\.parquet\]", text))
    assert tables == {"dispatch_events", "dispatch_event_types", "ride_offers"}


def test_flagship_reads_only_the_columns_it_needs(spark, sf001, capsys):
    text = _formatted(offer_quality.daily_offer_quality(Tables(spark, sf001)), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    event_schema = next(s for s in schemas if "ride_offer_id" in s)
    assert "driver_name" not in event_schema and "provider_ride_id" not in event_schema


QUERIES = [
    offer_quality.daily_offer_quality,
    offer_quality.offer_event_summary,
    offer_quality.daily_offer_quality_by_provider,
    response.response_summary_by_provider,
    response.response_density_by_status,
    response.response_histogram_by_provider,
    rides.ride_facts,
    rides.assign_time_density,
    rides.provider_daily_kpis,
    logs.ingest_dispatch_events,
    logs.orphan_links,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query, capsys):
    text = _formatted(query(Tables(spark, sf001)), capsys)
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


HOT_KEY_QUERIES = [
    offer_quality.daily_offer_quality,
    offer_quality.offer_protocol_check,
    offer_quality.offer_ride_outcomes,
    rides.ride_facts,
    rides.time_to_assign,
    rides.time_to_first_accept,
    rides.strategy_outcomes_by_provider,
    rides.dispatch_funnel_by_provider_day,
    logs.dispatch_response_latency,
    logs.orphan_links,
]


@pytest.mark.parametrize("query", HOT_KEY_QUERIES, ids=[q.__name__ for q in HOT_KEY_QUERIES])
def test_log_shuffles_by_parent_key_move_pre_aggregated_rows(spark, sf001, query, capsys):
    """Every shuffle by an offer, ride or strategy key is fed by a partial aggregate, so copies of an event
    and the rows of a busy offer or ride are reduced inside the scan tasks before they move."""
    query(Tables(spark, sf001)).explain()
    lines = capsys.readouterr().out.splitlines()
    keyed = [
        i
        for i, line in enumerate(lines)
        if re.search(r"Exchange hashpartitioning\((ride_offer_id|ride_id|ride_offer_strategy_id)#", line)
    ]
    assert keyed
    for i in keyed:
        assert re.search(r"(Hash|ObjectHash|Sort)Aggregate\(", lines[i + 1]), lines[i + 1]


def test_link_checks_do_not_shuffle_the_dispatch_log_by_driver_code(spark, sf001, capsys):
    """Driver tables that pass the size check are broadcast lookups, so no task collects one busy code's events."""
    # Spark's own size estimate is switched off, so only the library's size check can choose a broadcast.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        logs.orphan_links(Tables(spark, sf001)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    text = capsys.readouterr().out
    assert "BroadcastHashJoin" in text
    assert not re.search(r"Exchange hashpartitioning\(driver_id#", text)


@pytest.mark.parametrize("query", [rides.ride_facts, rides.time_to_assign, offer_quality.offer_ride_outcomes], ids=lambda q: q.__name__)
def test_reports_on_recent_rides_read_a_range_of_the_ride_log(spark, sf001, query, capsys):
    text = _formatted(query(Tables(spark, sf001)), capsys)
    scans = [part for part in text.split("Scan parquet") if "ride_events.parquet" in part.split("ReadSchema")[0]]
    assert scans and all("GreaterThanOrEqual(ride_id," in s and "LessThanOrEqual(ride_id," in s for s in scans)


def test_ride_outcomes_store_no_names(spark, sf001, capsys):
    text = _formatted(offer_quality.offer_ride_outcomes(Tables(spark, sf001)), capsys)
    assert "event_driver_names" not in text
