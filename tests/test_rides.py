"""The ride analyses against their reference SQL, plus checks of the approximate quantiles."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from ridelens.plans import rides as r
from ridelens.plans import rides_sql as sql
from ridelens.sources.tables import Tables

NAMES = sorted(n[:-4].lower() for n in dir(sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert assert_same(getattr(r, name)(Tables(spark, sf001)), getattr(sql, name.upper() + "_SQL"), sf001) > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(r, name)(Tables(spark, odd)), getattr(sql, name.upper() + "_SQL"), odd)


def _rank_ok(values, value, p):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_assign_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {row.provider_name: row for row in r.approx_assign_time_quantiles(t).collect()}
    exact = r.time_to_assign(t).groupBy("provider_name").agg(F.sort_array(F.collect_list("seconds_to_assign")).alias("vs"))
    for row in exact.collect():
        g = got[row.provider_name]
        assert g.n == len(row.vs)
        for p, name in [(0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(row.vs, getattr(g, name), p)


def test_approx_offer_count_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {row.provider_id: row for row in r.approx_offer_count_quantiles(t).collect()}
    counts = (
        t.rides.select(F.col("id").alias("ride_id"), "provider_id")
        .join(r.ride_offer_counts(t), "ride_id", "left")
        .withColumn("offer_count", F.coalesce("offer_count", F.lit(0)))
        .groupBy("provider_id")
        .agg(F.sort_array(F.collect_list("offer_count")).alias("vs"))
    )
    for row in counts.collect():
        g = got[row.provider_id]
        assert g.rides == len(row.vs)
        for p, name in [(0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _rank_ok(row.vs, getattr(g, name), p)


def test_density_integrates_to_about_one(spark, sf001):
    rows = r.assign_time_density(Tables(spark, sf001)).orderBy("point").collect()
    assert len(rows) == 512
    step = rows[1].x - rows[0].x
    assert abs(sum(row.density for row in rows) * step - 1.0) < 0.01


def test_linear_fit_on_hand_made_pairs(spark):
    from ridelens.operators.distributions import linear_fit

    df = spark.createDataFrame([(1, 30.0), (2, 50.0), (3, 70.0), (4, None)], "x int, y double")
    row = linear_fit(df, "y", "x").collect()[0]
    assert (round(row.slope, 9), round(row.intercept, 9), row.n) == (20.0, 10.0, 3)
