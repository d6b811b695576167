"""Hand-worked offer-quality and ride cases on tiny tables built here (all rows made up for the tests)."""

import datetime as dt

from ridelens.plans import logs
from ridelens.plans import offer_quality as oq
from ridelens.plans import rides as rd
from ridelens.sources.schemas import TABLE_SCHEMAS
from ridelens.sources.tables import Tables

D = dt.datetime
TYPES = [(1, "Ride Offer"), (19, "Accept"), (20, "Ride Manual Reject"), (26, "Ride Auto-Reject"), (2, "Meter On/Load")]


def _tables(spark, root, **rows):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return Tables(spark, root)


def _offer(i, created):
    return (i, None, 3126, "accepted", created, created)


def _event(event_id, offer_id, type_id, at):
    return (event_id, offer_id, type_id, 514, "D1", "Driver One", "P1", at, at)


def test_seven_offers_on_one_day(spark, tmp_path):
    day = D(2024, 4, 10, 15, 0)
    offers = [_offer(i, day) for i in range(1, 8)]
    events = [
        _event(1, 1, 1, day), _event(2, 1, 19, day),  # offer event, accept: passes
        _event(3, 2, 1, day),  # offer event only: unanswered
        _event(4, 3, 1, day), _event(5, 3, 2, day),  # offer event, meter on: unanswered and metered
        _event(6, 4, 1, day), _event(7, 4, 1, day), _event(8, 4, 19, day),  # two offer events, accept
        _event(9, 5, 1, day), _event(10, 5, 19, day), _event(11, 5, 19, day),  # offer event, two accepts
        _event(12, 6, 2, day),  # meter on only: present, failing, not unanswered
        _event(12, 6, 2, day),  # a repeated delivery of the same event
    ]
    t = _tables(spark, str(tmp_path), ride_offers=offers, dispatch_events=events, dispatch_event_types=TYPES)
    row = oq.daily_offer_quality(t).first()
    got = (row.offers, row.failing, row.failing_pct, row.unanswered, row.unanswered_pct, row.unanswered_of_failing_pct)
    assert got == (6, 5, "83.33%", 2, "33.33%", "40.00%")
    assert (row.unanswered_metered, row.unanswered_metered_pct) == (1, "16.67%")
    checks = {r.offer_id: r for r in oq.offer_protocol_check(t).collect()}
    assert 7 not in checks
    assert (checks[5].n_response_events, checks[5].n_response_types) == (2, 1)


def test_one_passing_offer_has_no_failing_share(spark, tmp_path):
    day = D(2024, 4, 10, 15, 0)
    t = _tables(
        spark,
        str(tmp_path),
        ride_offers=[_offer(1, day)],
        dispatch_events=[_event(1, 1, 1, day), _event(2, 1, 19, day)],
        dispatch_event_types=TYPES,
    )
    row = oq.daily_offer_quality(t).first()
    assert (row.failing_pct, row.unanswered_of_failing_pct) == ("0.00%", None)


def test_offer_created_before_window_falls_on_earlier_date(spark, tmp_path):
    # Created and offered 5 s before the window opens on the local clock, accepted 5 s into it.
    created = D(2024, 4, 2, 4, 59, 55)  # 2024-04-01 23:59:55 in Chicago
    t = _tables(
        spark,
        str(tmp_path),
        ride_offers=[_offer(1, created)],
        dispatch_events=[_event(1, 1, 1, D(2024, 4, 1, 23, 59, 55)), _event(2, 1, 19, D(2024, 4, 2, 0, 0, 5))],
        dispatch_event_types=TYPES,
    )
    row = oq.daily_offer_quality(t).first()
    assert (row.local_date, row.failing, row.unanswered) == (dt.date(2024, 4, 1), 1, 0)


def test_ride_cancel_and_offer_counts(spark, tmp_path):
    created = D(2024, 4, 14, 12, 0, 0)
    ride = (1, 3126, 5, 1, "canceled", created, created, created, 41.0, -87.0, None, None, created)
    strategies = [(10, 1, created), (11, 1, created)]
    offers = [(100, 10, 3126, "rejected", created, created), (101, 10, 3126, "expired", created, created),
              (102, 11, 3126, "accepted", created, created)]
    events = [(1, 1, "canceled_with_dispatch_system", D(2024, 4, 14, 12, 0, 40)),
              (2, 1, "canceled_with_dispatch_system", D(2024, 4, 14, 12, 1, 30)),
              (3, 1, "assigned", D(2024, 4, 14, 12, 0, 30)), (3, 1, "assigned", D(2024, 4, 14, 12, 0, 30))]
    t = _tables(
        spark, str(tmp_path), rides=[ride], ride_offer_strategies=strategies, ride_offers=offers, ride_events=events,
        providers=[(3126, "Summit Green Cab", 1, 0)],
    )
    row = rd.ride_facts(t).first()
    assert (row.seconds_to_cancel, row.offer_count, row.assigned_count, row.dispatch_mode) == (40, 3, 1, "D2D")


def test_time_to_assign_uses_last_assignment_and_lead_limit(spark, tmp_path):
    created = D(2024, 4, 14, 12, 0, 0)
    rides = [
        (i, 3126, 5, 1, "completed", created, created + dt.timedelta(seconds=lead), created, 41.0, -87.0, None, None, created)
        for i, lead in [(1, -10), (2, 239), (3, 240)]
    ]
    strategies = [(10 + i, i, created) for i in (1, 2, 3)]
    events = [(10 * i + k, i, "assigned", created + dt.timedelta(seconds=s)) for i in (1, 2, 3) for k, s in [(1, 30), (2, 120)]]
    t = _tables(
        spark, str(tmp_path), rides=rides, ride_offer_strategies=strategies, ride_events=events,
        providers=[(3126, "Summit Green Cab", 1, 0)],
    )
    got = {r.ride_id: r.seconds_to_assign for r in rd.time_to_assign(t).collect()}
    assert got == {1: 120, 2: 120}


def test_hot_groups_of_copies_and_a_busy_ride(spark, tmp_path):
    # One offer event delivered thousands of times, and one ride with hundreds of offers and a long
    # ride log with repeated assignment rows: results count each event once.
    day = D(2024, 4, 10, 15, 0)
    copies = [_event(1, 1, 1, day)] * 3000 + [_event(2, 1, 19, day)] * 7
    others = [_event(10 + i, 2, 1, day) for i in range(3)]
    created = D(2024, 4, 14, 12, 0, 0)
    ride = (1, 3126, 5, 1, "completed", created, created, created, 41.0, -87.0, None, None, created)
    strategies = [(10, 1, created), (11, 1, created)]
    offers = [_offer(1, day), _offer(2, day)] + [
        (1000 + i, 10 + i % 2, 3126, "rejected", created, created) for i in range(500)
    ]
    ride_log = [(7, 1, "assigned", D(2024, 4, 14, 12, 0, 30))] * 2000 + [
        (8 + i, 1, "assigned", D(2024, 4, 14, 12, 1, i)) for i in range(3)
    ]
    t = _tables(
        spark,
        str(tmp_path),
        rides=[ride],
        ride_offer_strategies=strategies,
        ride_offers=offers,
        ride_events=ride_log,
        dispatch_events=copies + others,
        dispatch_event_types=TYPES,
        providers=[(3126, "Summit Green Cab", 1, 0)],
    )
    checks = {r.offer_id: r for r in oq.offer_protocol_check(t).collect()}
    assert (checks[1].n_offer_events, checks[1].n_response_events, checks[1].protocol_ok) == (1, 1, 1)
    assert (checks[2].n_offer_events, checks[2].protocol_ok) == (3, 0)
    row = rd.ride_facts(t).first()
    assert (row.offer_count, row.assigned_count) == (500, 4)


def test_every_column_of_the_offer_table(spark, tmp_path):
    # People, contacts and rides are made up for this test.
    day, late = D(2024, 4, 10, 15, 0), D(2024, 4, 11, 4, 59, 45)  # 10:00:00 and 23:59:45 in Chicago

    def event(i, offer, kind, code, name, ride, at):
        return (i, offer, kind, 514, code, name, ride, at, at)

    answered = event(2, 1, 19, "D1", "Ana Ruiz", "P1", D(2024, 4, 10, 10, 0, 9))
    t = _tables(
        spark,
        str(tmp_path),
        ride_offers=[(1, 10, 3126, "accepted", day, day), (2, None, 3126, "rejected", late, late), (3, 12, 3126, "expired", day, day)],
        ride_offer_strategies=[(10, 5, day), (12, 6, day)],
        rides=[
            (5, 3126, 5, 1, "completed", day, day, day, 41.0, -87.0, 7, "Ana Ruiz", day),
            (6, 3126, 5, 1, "missed", day, day, day, 41.0, -87.0, None, None, day),
        ],
        ride_events=[
            (1, 5, "rapid_meter_detected", day),
            (2, 6, "canceled_with_dispatch_system", day),
            (3, 6, "no_show", day),
            (4, 6, "likely_different_pickup", day),
            (4, 6, "likely_different_pickup", day),  # delivered twice
        ],
        dispatch_events=[
            event(1, 1, 1, "D1", "Ana Ruiz", "P1", D(2024, 4, 10, 10, 0, 1)),
            answered,
            answered,
            event(3, 2, 1, "D9", "Bo", "P2", D(2024, 4, 10, 23, 59, 50)),
            event(4, 2, 1, None, None, None, D(2024, 4, 11, 0, 0, 10)),
            event(5, 2, 20, "D9", "Bo", "P2", D(2024, 4, 11, 0, 0, 12)),
            event(6, 2, 26, "D8", "BO", "P2", D(2024, 4, 11, 0, 0, 20)),
            event(7, 2, 2, "D9", "Bo", "P2", D(2024, 4, 11, 0, 1, 0)),
            event(8, 3, 1, "D2", "Cy", "P3", D(2024, 4, 10, 10, 0, 2)),
        ],
        dispatch_event_types=TYPES,
        drivers_fleets=[(1, 7, "D1", 514, day), (2, 8, "D1", 514, day), (3, 9, "D2", 515, day)],
        drivers=[
            (7, "Ana", "Ruiz", "ana@example.com", "555-0100", "active", "00aa", day),
            (8, "Eva", None, None, "555-0100", "suspended", "00bb", day),
            (9, "Cy", "Lee", None, None, "active", "00cc", day),
        ],
    )
    morning, night = dt.date(2024, 4, 10), "2024-04-10 23:59:50,2024-04-11 00:00:10"
    expected = {
        "ride_id": (5, None, 6),
        "offer_id": (1, 2, 3),
        "status": ("accepted", "rejected", "expired"),
        "created_date_local": (morning, morning, morning),
        "created_hour_local": (10, 23, 10),
        "created_at_local": (D(2024, 4, 10, 10), D(2024, 4, 10, 23, 59, 45), D(2024, 4, 10, 10)),
        "offer_event_dates": ("2024-04-10", "2024-04-10,2024-04-11", "2024-04-10"),
        "offer_event_times": ("2024-04-10 10:00:01", night, "2024-04-10 10:00:02"),
        "driver_count": (1, 2, 1),
        "event_driver_codes": ("D1", "D8,D9", "D2"),
        "event_driver_names": ("Ana Ruiz", "BO,Bo", "Cy"),
        "offer_event_count": (1, 2, 1),
        "offer_event_ids": ("1", "3,4", "8"),
        "provider_ride_ids": ("P1", "P2", "P3"),
        "protocol_ok": (1, 0, 0),
        "n_offer_events": (1, 2, 1),
        "n_response_events": (1, 2, 0),
        "n_response_types": (1, 2, 0),
        "n_driver_response_types": (1, 1, 0),
        "has_offer": (1, 1, 1),
        "has_accept": (1, 0, 0),
        "has_manual_reject": (0, 1, 0),
        "has_auto_reject": (0, 1, 0),
        "has_meter_on": (0, 1, 0),
        "driver_code": ("D1", None, None),
        "first_name": ("Ana,Eva", None, None),
        "last_name": ("Ruiz", None, None),
        "email": ("ana@example.com", None, None),
        "cell_number": ("555-0100", None, None),
        "account_state": ("active,suspended", None, None),
        "hex_id": ("00aa,00bb", None, None),
        "ride_driver_id": (7, None, None),
        "ride_driver_name": ("Ana Ruiz", None, None),
        "offer_accepted": (1, 0, 0),
        "driver_name_match": (1, 0, 0),
        "rider_cancel_final": (0, 0, 1),
        "has_no_show_event": (0, 0, 1),
        "ride_missed": (0, 0, 1),
        "no_show": (0, 0, 1),
        "ride_status": ("completed", None, "missed"),
        "ride_completed": (1, None, 0),
        "rapid_meter_events": (1, 0, 0),
        "different_pickup_events": (0, 0, 1),
        "successful_pickup": (0, 0, 0),
    }
    facts = oq.offer_facts(t)
    rows = facts.orderBy("offer_id").collect()
    assert facts.columns == list(expected)
    assert {name: tuple(r[name] for r in rows) for name in facts.columns} == expected
    assert [tuple(r) for r in logs.ambiguous_driver_codes(t).collect()] == [(514, "D1", 2, "7,8")]
