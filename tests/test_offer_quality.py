"""The offer-quality reports against their reference SQL, on the sample and odd tables, plus hand-made cases."""

import datetime as dt

import pytest

from oracle import assert_same
from ridelens.plans import offer_quality as oq
from ridelens.plans import offer_quality_sql as sql
from ridelens.sources.tables import Tables

# The backfill writes a table per as-of date and is checked in test_backfill.
NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL") and n != "DAILY_OFFER_QUALITY_BACKFILL_SQL")


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert assert_same(getattr(oq, name)(Tables(spark, sf001)), getattr(sql, name.upper() + "_SQL"), sf001) > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(oq, name)(Tables(spark, odd)), getattr(sql, name.upper() + "_SQL"), odd)


def test_offer_facts_agrees_with_its_parts(spark, sf001):
    t = Tables(spark, sf001)
    facts = oq.offer_facts(t)
    assert len(facts.columns) == 44
    assert facts.count() == oq.offer_protocol_check(t).count()
    outcomes = {r.offer_id: r for r in oq.offer_ride_outcomes(t).collect()}
    for row in facts.collect():
        assert row.successful_pickup == outcomes[row.offer_id].successful_pickup
        assert row.protocol_ok == int(row.n_offer_events == 1 and row.n_response_events == 1)


def test_report_counts_are_nested(spark, sf001):
    for row in oq.daily_offer_quality(Tables(spark, sf001)).collect():
        assert row.unanswered_metered <= row.unanswered <= row.failing <= row.offers


def test_percent_labels_round_half_away_from_zero(spark):
    from ridelens.functions.text import percent_label

    df = spark.createDataFrame([(1, 8), (23, 160), (0, 5), (1, 0)], "part long, whole long")
    got = [r.p for r in df.select(percent_label("part", "whole").alias("p")).collect()]
    assert got == ["12.50%", "14.38%", "0.00%", None]


def test_local_clock_crosses_daylight_saving(spark):
    from pyspark.sql import functions as F

    from ridelens.functions.time import to_local

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 7, 59, 59),), (dt.datetime(2024, 3, 10, 8, 0, 0),)], "ts timestamp_ntz"
    )
    got = [r.local for r in df.select(to_local(F.col("ts"), "America/Chicago").alias("local")).collect()]
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0, 0)]


def test_report_ignores_session_zone_and_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    before = sorted(map(tuple, oq.daily_offer_quality(t).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, oq.daily_offer_quality(t).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("provider", [3126, None])
def test_per_offer_table_is_the_same_with_or_without_broadcast_offers(spark, request, which, provider):
    """Offers too many to broadcast are joined after the per-offer aggregation; the rows do not change."""
    t = Tables(spark, request.getfixturevalue(which))
    w = oq.OfferWindow(provider_id=provider)
    broadcast = oq.offer_event_aggregates(t, w)
    shuffled = oq.offer_event_aggregates(t, w, broadcast_rows=0)
    assert shuffled.columns == broadcast.columns
    assert _rows(shuffled) == _rows(broadcast)
