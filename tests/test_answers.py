"""Analyses of drivers' answers against their reference SQL and hand-worked cases."""

from datetime import datetime

import pytest

from oracle import assert_same
from ridelens.plans import answers
from ridelens.plans import answers_sql as sql
from ridelens.sources.schemas import TABLE_SCHEMAS
from ridelens.sources.tables import Tables

NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert assert_same(getattr(answers, name)(Tables(spark, root)), getattr(sql, name.upper() + "_SQL"), root)


class Given:
    """Tables made of the given rows, each a dict of the columns that matter."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def __getattr__(self, name):
        schema = TABLE_SCHEMAS[name]
        rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in self.rows.get(name, [])]
        return self.spark.createDataFrame(rows, schema)


TYPES = [{"id": 1, "description": "Ride Offer"}, {"id": 2, "description": "Meter On/Load"}, {"id": 3, "description": "Meter Off"}, {"id": 19, "description": "Accept"}]


def at(day, hour):
    return datetime(2024, 3, day, hour)


def event(i, kind, when, offer=1, driver="a"):
    return {"id": i, "ride_offer_id": offer, "dispatch_event_type_id": kind, "fleet_id": 5, "driver_id": driver, "event_at_local": when}


def test_driver_state_carries_over_days_and_ignores_equal_times(spark):
    log = [
        event(1, 1, at(1, 8), offer=1),  # nothing known yet
        event(2, 2, at(1, 9), offer=1),
        event(3, 1, at(3, 7), offer=2),  # meter on since two days before
        event(4, 3, at(3, 9), offer=1),
        event(5, 1, at(3, 9), offer=3),  # the meter goes off at the same moment, which is too late
        event(6, 1, at(3, 10), offer=4),
        event(6, 1, at(3, 10), offer=4),
        event(7, 19, at(9, 1), offer=4, driver="b"),
        event(8, 1, at(3, 10), offer=5, driver=None),
    ]
    got = answers.offer_response_by_driver_state(Given(spark, dispatch_events=log, dispatch_event_types=TYPES)).collect()
    assert {tuple(r) for r in got} == {(5, "unknown", 1, 1, 1.0), (5, "on trip", 2, 2, 1.0), (5, "free", 1, 0, 0.0)}


def test_driver_resolution_rules(spark):
    people = [(1, "José", "Gil"), (2, "Ann", None), (3, "Bo", "Li"), (4, "Bo", "Li"), (5, "Eve", "Fox")]
    codes = [("10", 1), ("10", 5), ("20", 2), ("30", 3), ("40", 4), ("50", 99)]
    names = [("10", " JOSÉ  gil"), ("10", None), ("20", "Ann Ray"), ("30", "bo li"), ("77", "Bo Li"), ("50", "eve fox"), (None, "Eve Fox"), (None, None)]
    got = answers.dispatch_driver_resolution(
        Given(
            spark,
            drivers=[{"user_id": i, "first_name": a, "last_name": b} for i, a, b in people],
            drivers_fleets=[{"id": k, "fleet_id": 5, "driver_code": c, "driver_id": i} for k, (c, i) in enumerate(codes)],
            dispatch_events=[{"id": k, "fleet_id": 5, "driver_id": c, "driver_name": n} for k, (c, n) in enumerate(names)] * 2,
        )
    ).collect()
    assert {(r.driver_id, r.name_key, r.events, r.user_id, r.basis) for r in got} == {
        ("10", "josé gil", 1, 1, "both"),
        ("10", None, 1, None, "none"),
        ("20", "ann ray", 1, 2, "code"),
        ("30", "bo li", 1, 3, "both"),
        ("77", "bo li", 1, None, "none"),
        ("50", "eve fox", 1, 5, "name"),
        (None, "eve fox", 1, 5, "name"),
        (None, None, 1, None, "none"),
    }


def test_steps_of_a_ride_over_many_hours_are_numbered_through(spark):
    log = [{"id": i, "ride_id": 1, "name": "position", "event_at": at(1 + i % 3, i % 24)} for i in range(200)]
    log += [{"id": 200, "ride_id": 1, "name": "position"}, {"id": 201, "ride_id": 2, "name": "position"}]
    rides = [{"id": 1, "created_at": at(2, 5)}, {"id": 2, "created_at": at(2, 5)}]
    rows = answers.ride_timeline(Given(spark, ride_events=log, rides=rides)).collect()
    got = [r.source_id for r in sorted(rows, key=lambda r: r.step) if r.ride_id == 1]
    assert got == [*sorted(range(200), key=lambda i: (log[i]["event_at"], i)), 200]
    assert sorted(r.step for r in rows if r.ride_id == 1) == list(range(1, 202))
    assert [(r.step, r.seconds_since_booking) for r in rows if r.ride_id == 2] == [(1, None)]
