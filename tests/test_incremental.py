"""Nightly imports bring only changes, and go on after a stop. The offers are made up for the test."""

from datetime import datetime

from ridelens.sources.incremental import SourceCopy


def at(day, hour=0):
    return datetime(2024, 3, day, hour)


def test_imports_go_on_after_a_stop(spark, tmp_path):
    offers = {}
    asked = []

    def read(table, since, until):
        asked.append((since, until))
        rows = [(i, 1, 7, status, at(1), changed, changed) for i, (status, changed) in offers.items() if changed < until and (since is None or changed >= since)]
        names = "id long, ride_offer_strategy_id long, provider_id long, status string, created_at timestamp_ntz, updated_at timestamp_ntz, changed_at timestamp_ntz"
        return spark.createDataFrame(rows, names)

    copy = SourceCopy(str(tmp_path / "copy"), read, {"ride_offers": "status"})
    log = lambda: [tuple(r)[2:] for r in copy.imports(spark).orderBy("import_at").collect()]
    state = lambda: {r.id: r.status for r in copy.copy(spark, "ride_offers").collect()}
    offers |= {1: ("pending", at(1, 3)), 2: ("accepted", at(1, 9)), 3: ("pending", at(2, 5))}
    assert copy.run(spark, [at(2)]) == [at(2)]
    assert (log(), state()) == ([(2, 0, 2, 1)], {1: "pending", 2: "accepted"})
    assert copy.run(spark, [at(2)]) == []
    offers[1] = "rejected", at(3, 1)
    finished = copy.imports
    # The second run writes its rows but stops before it is finished.
    copy._merge(spark, "ride_offers", at(2), [at(3), at(4)])
    assert finished(spark).count() == 1 and state() == {1: "pending", 2: "accepted"}
    assert copy.run(spark, [at(2), at(3), at(4), at(5)]) == [at(3), at(4), at(5)]
    assert log() == [(2, 0, 2, 1), (1, 0, 3, 2), (0, 1, 3, 1), (0, 0, 3, 1)]
    assert state() == {1: "rejected", 2: "accepted", 3: "pending"} and asked[-1] == (at(2), at(5))
