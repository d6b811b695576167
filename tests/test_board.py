"""Per-ride tables follow rows that arrive in any order, across restarts. All rows here are made up."""

from datetime import datetime

import pytest

from oracle import assert_same
from ridelens.plans.params import RideCohort
from ridelens.sources.schemas import TABLE_SCHEMAS
from ridelens.sources.tables import Tables
from ridelens.streaming.board import DispatchBoard, WaitingRides, waiting_ride_alerts_job
from ridelens.streaming.ride_tables import combined_stream
from ridelens.streaming.rides import RideFactsTable
from ridelens.streaming.store import KeyedTable, replace_partitions, store_batch
from ridelens.streaming.stream_sql import WAITING_RIDE_ALERTS_SQL

SCHEMAS = {
    "rides": "id long, provider_id long, booking_channel_id int, pickup_now int, ride_status_code string, created_at timestamp_ntz,"
    " pickup_time timestamp_ntz, pickup_time_local timestamp_ntz, updated_at timestamp_ntz",
    "ride_offer_strategies": "id long, ride_id long",
    "ride_offers": "id long, ride_offer_strategy_id long, status string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "ride_events": "id long, ride_id long, name string, event_at timestamp_ntz",
}


def at(minute, second=0):
    return datetime(2024, 4, 15, 8, minute, second)


def ride(i, status="completed"):
    return (i, 7, 5, 1, status, at(0), at(1), at(1), at(2))


class Feed:
    """Lands rows as files and runs a table over them, starting anew from its checkpoint each time."""

    def __init__(self, spark, tmp_path, table, schemas):
        self.spark, self.tmp_path, self.table, self.schemas = spark, tmp_path, table, schemas
        for name in schemas:
            (tmp_path / name).mkdir()

    def arrive(self, **tables):
        for name, rows in tables.items():
            self.spark.createDataFrame(rows, self.schemas[name]).coalesce(1).write.mode("append").parquet(str(self.tmp_path / name))
        streams = {}
        for name, schema in self.schemas.items():
            rows = self.spark.readStream.schema(schema).parquet(str(self.tmp_path / name))
            unused = [f for f in TABLE_SCHEMAS[name] if f.name not in rows.columns]
            streams[name] = rows.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in unused])
        table = self.table()
        table.start(combined_stream(**streams), str(self.tmp_path / "checkpoint")).awaitTermination()
        return {r.ride_id: tuple(r)[1:] for r in table.read(self.spark).collect()}


def test_board_follows_offers(spark, tmp_path):
    schemas = {"ride_offer_strategies": SCHEMAS["ride_offer_strategies"], "ride_offers": SCHEMAS["ride_offers"] + ", version int"}
    feed = Feed(spark, tmp_path, lambda: DispatchBoard(str(tmp_path / "board")), schemas)
    first = feed.arrive(
        ride_offer_strategies=[(1, 70), (2, 70), (3, 80)],
        ride_offers=[(10, 1, "pending", at(1), None, 1), (30, 3, "accepted", at(2), at(3), 2), (40, None, "pending", at(1), None, 1), (50, 9, "pending", at(1), None, 1)],
    )
    assert first == {70: (1, 1, 0, 10, "pending", None), 80: (1, 0, 1, 30, "accepted", at(3))}
    # An earlier offer is answered, another strategy of the ride makes a new one, and an old version comes late.
    second = feed.arrive(ride_offers=[(10, 1, "rejected", at(1), at(4), 2), (11, 2, "pending", at(1), None, 1), (30, 3, "pending", at(2), None, 1)])
    assert second == {70: (2, 1, 0, 11, "pending", at(4)), 80: (1, 0, 1, 30, "accepted", at(3))}
    assert feed.arrive(ride_offers=[(10, 1, "rejected", at(1), at(4), 2)]) == second
    # The strategy of offer 50 arrives after it, with nothing else.
    assert feed.arrive(ride_offer_strategies=[(9, 90)]) == second | {90: (1, 1, 0, 50, "pending", None)}


def test_an_offer_alone_updates_its_ride(spark, tmp_path, sf001):
    cohort = RideCohort(channels=(5,))
    t = Tables(spark, sf001)
    provider = t.providers.where("virtual = 0").first().id
    row = (1, provider, *ride(1)[2:])
    feed = Feed(spark, tmp_path, lambda: RideFactsTable(t, str(tmp_path / "facts"), cohort), SCHEMAS)
    assigned = [(1, 1, "assigned", at(1)), (1, 1, "assigned", at(1))]
    facts = lambda rows: {i: r[6:] for i, r in rows.items()}
    assert facts(feed.arrive(rides=[row])) == {1: ("", 0, 0, None)}
    assert facts(feed.arrive(ride_offer_strategies=[(5, 1)], ride_offers=[(10, 5, "pending", at(1), None)], ride_events=assigned)) == {1: ("D2D", 1, 1, None)}
    assert facts(feed.arrive(ride_offers=[(11, 5, "pending", at(1), None), (10, 5, "accepted", at(1), at(2))])) == {1: ("D2D", 2, 1, None)}
    # A ride that leaves the cohort leaves the table.
    assert feed.arrive(rides=[(*row[:4], "pending", *row[5:8], at(9))]) == {}


@pytest.mark.parametrize("width", [1, 1 << 16])
def test_alerts_come_and_go(spark, tmp_path, width):
    feed = Feed(spark, tmp_path, lambda: WaitingRides(str(tmp_path / "alerts"), width), SCHEMAS)
    assert feed.arrive(ride_offers=[(10, 5, "pending", at(1), None)], ride_events=[(1, 2, "assigned", at(4, 1)), (2, 3, "assigned", None)]) == {}
    first = feed.arrive(rides=[ride(1), ride(2), ride(3)])
    assert first == {1: (7, at(4), 0, 0, None), 2: (7, at(4), 0, 0, at(4, 1)), 3: (7, at(4), 0, 0, None)}
    assert feed.arrive(ride_offer_strategies=[(5, 1)])[1] == (7, at(4), 1, 1, None)
    # An assignment exactly at the alert's time and a cancel from before it arrive late.
    assert feed.arrive(ride_events=[(3, 1, "assigned", at(4)), (4, 2, "canceled_with_dispatch_system", at(3))]) == {3: first[3]}


def test_partitions_get_one_file_from_many_tasks(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("(id * 7) % 400 as id", "id % 5 as bucket")
    table = KeyedTable(str(tmp_path / "keyed"), rows.select("id").schema, "id", 80)
    store_batch(rows, str(tmp_path / "store"), 0, ["bucket"])
    replace_partitions(rows, str(tmp_path / "replaced"), ["bucket"])
    table.put(rows.select("id"), 0)
    for name in ("store", "replaced", "keyed"):
        assert len(list((tmp_path / name).rglob("*.parquet"))) == 5, name
        assert spark.read.parquet(str(tmp_path / name)).distinct().count() == 400


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_reference(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(waiting_ride_alerts_job(spark, root), WAITING_RIDE_ALERTS_SQL, root)
