"""The as-of backfill: matches its reference SQL, resumes after a stop and replaces a rerun date."""

import datetime as dt
from dataclasses import replace

from oracle import assert_same
from ridelens.plans import offer_quality as oq
from ridelens.plans import offer_quality_sql as sql
from ridelens.sources.tables import Tables


def test_backfill_resumes_and_matches_reference(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    out = str(tmp_path / "backfill")
    first = oq.daily_offer_quality_backfill(t, out, last=dt.date(2024, 3, 31), chunk_days=5)
    assert first[0] == dt.date(2024, 3, 20) and first[-1] == dt.date(2024, 3, 31)
    # A second run over the whole range computes only the dates not stored yet.
    second = oq.daily_offer_quality_backfill(t, out, chunk_days=5)
    assert second[0] == dt.date(2024, 4, 1) and second[-1] == dt.date(2024, 4, 16)
    assert_same(oq.stored_reports(spark, out), sql.DAILY_OFFER_QUALITY_BACKFILL_SQL, sf001)
    # Rerunning one date replaces its partition and leaves the table unchanged.
    again = oq.daily_offer_quality_backfill(t, out, rerun=(dt.date(2024, 4, 10),))
    assert again == [dt.date(2024, 4, 10)]
    assert_same(oq.stored_reports(spark, out), sql.DAILY_OFFER_QUALITY_BACKFILL_SQL, sf001)
    # A rerun that finds no events any more leaves no rows.
    oq.daily_offer_quality_backfill(t, out, w=replace(oq.DEFAULT_WINDOW, provider_id=-1), rerun=(dt.date(2024, 4, 10),))
    dates = {r.as_of for r in oq.stored_reports(spark, out).select("as_of").distinct().collect()}
    assert len(dates) == 27 and dt.date(2024, 4, 10) not in dates


def test_next_report_reads_only_new_dates(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    days = oq.CountedDays(t, str(tmp_path / "days"), settling=1)
    expected = lambda day: sorted(map(tuple, oq.daily_offer_quality_range(t, day, day).collect()))
    assert sorted(map(tuple, days.report(dt.date(2024, 4, 15), dt.date(2024, 4, 15)).collect())) == expected(dt.date(2024, 4, 15))
    # The newest stored date was perhaps incomplete and is counted again with the new one.
    assert days.add(dt.date(2024, 4, 2), dt.date(2024, 4, 15)) == [dt.date(2024, 4, 14), dt.date(2024, 4, 15)]
    assert days.add(dt.date(2024, 4, 2), dt.date(2024, 4, 15)) == []
    assert sorted(map(tuple, days.report(dt.date(2024, 4, 16), dt.date(2024, 4, 16)).collect())) == expected(dt.date(2024, 4, 16))


def test_backfill_from_counted_days(spark, odd, tmp_path):
    t = Tables(spark, odd)
    days = oq.CountedDays(t, str(tmp_path / "days"))
    oq.daily_offer_quality_backfill(t, str(tmp_path / "out"), days=days)
    assert_same(oq.stored_reports(spark, str(tmp_path / "out")), sql.DAILY_OFFER_QUALITY_BACKFILL_SQL, odd)


def test_single_as_of_equals_daily_report(spark, sf001):
    t = Tables(spark, sf001)
    ranged = oq.daily_offer_quality_range(t, dt.date(2024, 4, 16), dt.date(2024, 4, 16)).drop("as_of")
    daily = oq.daily_offer_quality(t)
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, daily.collect()))


def test_range_is_the_same_with_or_without_broadcast_offers(spark, odd):
    t = Tables(spark, odd)
    first, last = dt.date(2024, 4, 1), dt.date(2024, 4, 16)
    broadcast = oq.daily_offer_quality_range(t, first, last)
    shuffled = oq.daily_offer_quality_range(t, first, last, broadcast_rows=0)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
