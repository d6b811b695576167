"""The response-time analyses against their reference SQL, plus checks of the approximate quantiles."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from ridelens.plans import response as r
from ridelens.plans import response_sql as sql
from ridelens.sources.tables import Tables

NAMES = [
    "localized_offers",
    "offer_response_times",
    "response_histogram",
    "response_histogram_by_status",
    "recent_response_histograms",
    "response_histogram_by_provider",
    "response_density_by_status",
    "offers_per_day",
    "daily_mean_response",
    "daily_mean_response_by_status",
    "recent_response_summary",
    "acceptance_tail_quantiles",
    "policy_change_comparison",
    "response_summary_by_provider",
    "daily_response_quantiles",
    "response_time_by_local_hour",
    "offers_by_weekday_hour",
    "offer_status_levels",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert assert_same(getattr(r, name)(Tables(spark, sf001)), getattr(sql, name.upper() + "_SQL"), sf001) > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(r, name)(Tables(spark, odd)), getattr(sql, name.upper() + "_SQL"), odd)


def test_approx_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    approx = {(row.provider_id, row.status): row for row in r.approx_response_quantiles(t).collect()}
    values = (
        r.response_times(t, r.ALL_OFFERS)
        .groupBy("provider_id", "status")
        .agg(F.sort_array(F.collect_list("seconds_to_response")).alias("vs"))
        .collect()
    )
    assert values
    for row in values:
        got = approx[(row.provider_id, row.status)]
        vs = row.vs
        n = len(vs)
        assert got.n == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(got, name)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks, (value, vs)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_sturges_count_is_exact_at_powers_of_two(spark):
    from ridelens.operators.distributions import histogram

    df = spark.range(1, 9).withColumnRenamed("id", "v")
    bins = histogram(df, "v").count()
    # Eight values: ceil(log2(8) + 1) = 4 target bins over 1..8, width 2 -> bins (0,2], (2,4], (4,6], (6,8].
    assert bins == 4
