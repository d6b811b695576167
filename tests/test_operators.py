"""Distribution operators and column expressions: hand-worked values, NumPy cross-checks and properties."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.functions.time import seconds_between, valid_zone_name, weekday_name
from ridelens.operators.distributions import (
    exact_quantiles,
    histogram,
    kernel_density_auto,
    kernel_density_fixed,
    quantile_summary,
)


def _values(spark, values, group=None):
    rows = [(group, None if v is None else float(v)) for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def test_histogram_hand_worked(spark):
    rows = histogram(_values(spark, [0, 10, 10, 11, 20]), "v", 2).orderBy("bin").collect()
    assert [(r.bin_lo, r.bin_hi, r.n) for r in rows] == [(0.0, 10.0, 3), (10.0, 20.0, 2)]


def test_histogram_constant_group_has_one_bin(spark):
    rows = histogram(_values(spark, [7, 7, 7]), "v", 10).collect()
    assert [(r.bin_lo, r.bin_hi, r.n, r.density) for r in rows] == [(7.0, 8.0, 3, 1.0)]


def _numpy_round_histogram(values, k):
    lo, hi = min(values), max(values)
    cell = (hi - lo) / k
    base = 10 ** math.floor(math.log10(cell))
    r = cell / base
    width = base * (1 if r <= 1.4 else 2 if r <= 2.8 else 5 if r <= 7 else 10)
    first = math.floor(lo / width)
    bins = math.ceil(hi / width) - first
    counts = [0] * bins
    for v in values:
        i = max(1, min(bins, math.ceil((v - first * width) / width - 1e-7)))
        counts[i - 1] += 1
    return counts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=400), min_size=2, max_size=60), st.integers(min_value=1, max_value=40))
def test_histogram_matches_brute_force(spark, values, k):
    if min(values) == max(values):
        return
    got = [r.n for r in histogram(_values(spark, values + [None]), "v", k).orderBy("bin").collect()]
    assert got == _numpy_round_histogram(values, k)
    assert sum(got) == len(values)


def test_quantiles_hand_worked(spark):
    row = quantile_summary(_values(spark, [1, 2, 3, 10, None]), "v", {"a": 0.5, "b": 0.75, "c": 0.95}).first()
    assert (row.n, row.a, row.b, round(row.c, 9)) == (4, 2.5, 4.75, 8.95)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-100, max_value=1000), min_size=1, max_size=80))
def test_quantiles_match_numpy_and_are_monotone(spark, values):
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    row = quantile_summary(_values(spark, values), "v", probs).first()
    got = [getattr(row, k) for k in probs]
    expected = np.percentile(values, [p * 100 for p in probs.values()], method="linear")
    assert np.allclose(got, expected)
    assert got == sorted(got)


def test_fixed_density_of_one_value(spark):
    rows = kernel_density_fixed(_values(spark, [0]), "v", 10.0, 0.0, 150.0, 50).orderBy("point").collect()
    assert round(rows[0].density, 6) == 0.039894


def test_silverman_bandwidth(spark):
    row = kernel_density_auto(_values(spark, [1, 2, 3, 10]), "v").first()
    assert round(row.bandwidth, 6) == 1.527028


def test_density_skips_groups_below_two_values(spark):
    assert kernel_density_auto(_values(spark, [5]), "v").count() == 0


def test_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 0, 9, 300000), dt.datetime(2024, 3, 10, 1, 59, 50))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(seconds_between("a", "b").alias("s")).first().s == -19


def test_zone_names(spark):
    # Made-up zone table rows, including a valid link and an invalid name.
    df = spark.createDataFrame([("US/Central",), ("Central Standard",), (None,), ("+05:00",)], "name string")
    assert [r.ok for r in df.select(valid_zone_name("name").alias("ok")).collect()] == [True, False, False, False]


def test_weekday_of_null_is_null(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),), (None,)], "d date")
    assert [r.w for r in df.select(weekday_name("d").alias("w")).collect()] == ["Sunday", None]


def test_left_join_on_nullable_key_equals_plain_left_join(spark):
    from ridelens.operators.joins import left_join_nullable

    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None), (5, 99)], "id int, k int")
    right = spark.createDataFrame([(10, "a"), (30, "c"), (30, "c2")], "k int, v string")
    got = sorted(map(tuple, left_join_nullable(left, right, "k").select("id", "k", "v").collect()), key=str)
    expected = sorted(map(tuple, left.join(right, "k", "left").select("id", "k", "v").collect()), key=str)
    assert got == expected


def test_exact_quantiles_equal_sorted_values(spark):
    rng = np.random.default_rng(1)
    values = [*rng.integers(-(10**12), 10**12, 3_000).tolist(), *[5] * 1_000, *range(2_000), None]
    frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    probs = [0, 0.1, 0.5, 0.51, 0.999, 1]
    expected = np.quantile(np.array(values[:-1], dtype=float), probs)
    for ranges in (2, 1024):
        assert np.allclose([exact_quantiles(frame, "v", probs, ranges)[p] for p in probs], expected, rtol=1e-12)
    assert exact_quantiles(frame.where("v is null"), "v", probs) == {}


def test_densities_of_fractional_values_are_close_to_the_exact_sum(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(40, 9, 3_000), rng.exponential(200, 500), [-3.25]])
    frame = _values(spark, values.tolist())
    rows = kernel_density_auto(frame, "v").orderBy("point").collect()
    h, x = rows[0].bandwidth, np.array([r.x for r in rows])
    peak = 1 / (h * math.sqrt(2 * math.pi))
    exact = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).mean(axis=1) * peak
    assert np.abs(np.array([r.density for r in rows]) - exact).max() < 1e-5 * peak

    fixed = kernel_density_fixed(frame, "v", 300.0, 0.0, 150.0, 50).orderBy("point").collect()
    exact = [np.exp(-0.5 * ((r.x - values) / 300) ** 2).mean() / (300 * math.sqrt(2 * math.pi)) for r in fixed]
    assert np.allclose([r.density for r in fixed], exact, rtol=1e-5)
