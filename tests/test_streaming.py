"""Streams fed file by file, stopped midway and restarted, must end equal to the batch results."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from ridelens.plans import offer_quality_sql, response_sql, rides_sql
from ridelens.sources.tables import Tables, read_table_stream
from ridelens.streaming.dispatch import DeduplicatedLog, OfferQualityTables
from ridelens.streaming.ride_tables import RIDE_BUCKET_WIDTH, combined_stream
from ridelens.streaming.rides import ResponseSummaryTable, RideFactsTable

PARTS = 6


def _split(source_root: str, name: str, landing_root: str) -> list[str]:
    """Writes the table as PARTS files in stored order, in a staging folder; returns their paths."""
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    staging = os.path.join(landing_root, "_staging", name)
    os.makedirs(staging, exist_ok=True)
    step = (table.num_rows + PARTS - 1) // PARTS
    paths = []
    for i in range(PARTS):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], landing_root: str, name: str) -> None:
    folder = os.path.join(landing_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for path in paths:
        os.rename(path, os.path.join(folder, os.path.basename(path)))


def _run_in_two_halves(spark, sf001, tmp_path, name, start):
    landing = str(tmp_path / "landing")
    parts = _split(sf001, name, landing)
    checkpoint = str(tmp_path / "checkpoint")
    _arrive(parts[: PARTS // 2], landing, name)
    start(read_table_stream(spark, landing, name, max_files_per_trigger=1), checkpoint).awaitTermination()
    # The stream stopped; the rest of the log arrives and the stream restarts from its checkpoint.
    _arrive(parts[PARTS // 2 :], landing, name)
    start(read_table_stream(spark, landing, name, max_files_per_trigger=1), checkpoint).awaitTermination()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_dedup_stream_keeps_each_event_once_across_restart(spark, root, tmp_path):
    log = DeduplicatedLog(str(tmp_path / "out"))
    _run_in_two_halves(spark, root, tmp_path, "dispatch_events", log.start)
    got = log.read(spark)
    ids = spark.read.parquet(os.path.join(root, "dispatch_events.parquet")).select("id").distinct()
    assert got.count() == ids.count() == got.join(ids, "id").count()
    if root.endswith("sf0.01"):
        assert_same(got, "SELECT DISTINCT * FROM dispatch_events", root)


def test_offer_quality_tables_across_restart(spark, root, tmp_path):
    """Offers are streamed too, so that most of them arrive after their events."""
    t = Tables(spark, root)
    tables = OfferQualityTables(t, str(tmp_path / "tables"))
    offers = t.stream("ride_offers")
    start = lambda events, checkpoint: tables.start(combined_stream(ride_offers=offers, dispatch_events=events), checkpoint)
    _run_in_two_halves(spark, root, tmp_path, "dispatch_events", start)
    assert_same(tables.read_report(spark), offer_quality_sql.DAILY_OFFER_QUALITY_SQL, root)
    assert_same(tables.read_protocol(spark), offer_quality_sql.OFFER_PROTOCOL_CHECK_SQL, root)


def test_report_follows_late_offers_and_repeated_batches(spark, sf001, tmp_path):
    """Made-up events: one offer is answered before it is known, and a retried batch changes nothing."""
    tables = OfferQualityTables(Tables(spark, sf001), str(tmp_path / "tables"), bucket_width=1)
    at = datetime(2024, 4, 10, 12)
    offer = "id long, provider_id long, created_at timestamp_ntz"
    event = "id long, ride_offer_id long, dispatch_event_type_id int, event_at_local timestamp_ntz"
    none = {"offers": [], "events": []}

    def process(batch_id, **rows):
        rows = none | rows
        tables.process(combined_stream(ride_offers=spark.createDataFrame(rows["offers"], offer), dispatch_events=spark.createDataFrame(rows["events"], event)), batch_id)
        return [(r.offers, r.failing, r.unanswered) for r in tables.read_report(spark).collect()]

    assert process(0, offers=[(1, 3126, at), (3, 1, at)], events=[(10, 1, 1, at), (20, 2, 1, at), (21, 2, 19, at), (30, 3, 1, at)]) == [(1, 1, 1)]
    for _ in range(2):
        assert process(1, offers=[(2, 3126, at)], events=[(10, 1, 1, at)]) == [(2, 1, 1)]
    assert process(2, events=[(11, 1, 20, at)]) == [(2, 0, 0)]
    assert process(3, events=[(12, 1, 20, at)]) == [(2, 1, 0)]


def test_events_of_a_fleet_three_zones_west_arrive_last_and_stay(spark, tmp_path):
    """Made-up events: the later batch is stamped three hours earlier and repeats one event of the first."""
    log = DeduplicatedLog(str(tmp_path / "out"))
    schema = "id long, logged_at_local timestamp_ntz"
    east, west = datetime(2024, 3, 1, 12), datetime(2024, 3, 1, 9)
    log.process(spark.createDataFrame([(1, east), (3, east)], schema), 0)
    log.process(spark.createDataFrame([(2, west), (3, east), (4, west), (4, west)], schema), 1)
    log.process(spark.createDataFrame([(2, west), (3, east), (4, west), (4, west)], schema), 1)
    log.process(spark.createDataFrame([], schema), 2)
    assert sorted(r.id for r in log.read(spark).collect()) == [1, 2, 3, 4]


def test_an_offer_counts_once_with_its_answer(spark, tmp_path):
    """Made-up offers: one is pending in the first batch and accepted in the second; its first version comes again."""
    table = ResponseSummaryTable(str(tmp_path / "tables"))
    at = lambda second: datetime(2024, 3, 1, 12, 0, second)
    schema = "id long, provider_id long, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
    table.process(spark.createDataFrame([(1, 7, "pending", at(0), None), (2, 7, "accepted", at(0), at(10))], schema), 0)
    table.process(spark.createDataFrame([(1, 7, "accepted", at(0), at(30))], schema), 1)
    table.process(spark.createDataFrame([(1, 7, "pending", at(0), None)], schema), 2)
    assert [(r.status, r.n, r.mean) for r in table.read(spark).collect()] == [("accepted", 2, 20.0)]


@pytest.mark.parametrize("width", [RIDE_BUCKET_WIDTH, 256])
def test_ride_facts_table_across_restart(spark, sf001, tmp_path, width):
    """With narrow buckets a batch touches many id ranges, including far-away ones of unknown rides."""
    t = Tables(spark, sf001)
    table = RideFactsTable(t, str(tmp_path / "tables"), bucket_width=width)
    others = {name: t.stream(name) for name in ("rides", "ride_offer_strategies", "ride_offers")}
    start = lambda events, checkpoint: table.start(combined_stream(ride_events=events, **others), checkpoint)
    _run_in_two_halves(spark, sf001, tmp_path, "ride_events", start)
    assert_same(table.read(spark), rides_sql.RIDE_FACTS_SQL, sf001)


@pytest.mark.parametrize("repeat", [False, True])
def test_response_summary_across_restart(spark, sf001, tmp_path, repeat):
    table = ResponseSummaryTable(str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    parts = _split(sf001, "ride_offers", landing)
    if repeat:
        # A file delivered a second time must not count its offers twice.
        extra = os.path.join(os.path.dirname(parts[0]), "part-again.parquet")
        pq.write_table(pq.read_table(parts[0]), extra)
        parts.append(extra)
    checkpoint = str(tmp_path / "checkpoint")
    _arrive(parts[:3], landing, "ride_offers")
    table.start(read_table_stream(spark, landing, "ride_offers", 1), checkpoint).awaitTermination()
    _arrive(parts[3:], landing, "ride_offers")
    table.start(read_table_stream(spark, landing, "ride_offers", 1), checkpoint).awaitTermination()
    assert_same(table.read(spark), response_sql.RESPONSE_SUMMARY_BY_PROVIDER_SQL, sf001)
