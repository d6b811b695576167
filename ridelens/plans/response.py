"""Offer response times: how long offers take to be answered, by outcome and day.

The base frame is a filtered scan of the offers (provider, status and date
filters reach the Parquet reader) with the response time as a column; every
analysis below is one aggregation of it. Provider names and zones are small
lookups joined only by the analyses that show them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.time import ntz, seconds_between, to_local, weekday_name
from ridelens.operators.distributions import (
    approx_quantile_summary,
    day_spine,
    histogram,
    kernel_density_fixed,
    quantile_summary,
)
from ridelens.operators.joins import join_dimension
from ridelens.plans.dimensions import provider_zones
from ridelens.plans.params import CLOSED_OFFER_STATUSES, ResponseCohort
from ridelens.sources.sinks import materialize, write_table
from ridelens.sources.tables import Tables, run_dir

DEFAULT_COHORT = ResponseCohort()
# Every provider and date, closed statuses only.
ALL_OFFERS = ResponseCohort(providers=None, start=None, end=None)

SUMMARY_PROBS = {"median": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


# --------------------------------------------------------------------------
# Base frames
# --------------------------------------------------------------------------


def base_offers(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Offers of the cohort's providers and statuses created inside its closed date range."""
    offers = t.ride_offers.where(F.col("status").isin(list(c.statuses)))
    if c.providers is not None:
        offers = offers.where(F.col("provider_id").isin(list(c.providers)))
    if c.start is not None:
        offers = offers.where(F.col("created_at") >= ntz(c.start))
    if c.end is not None:
        offers = offers.where(F.col("created_at") <= ntz(c.end))
    return offers


def response_times(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Base offers with ``seconds_to_response``, trimmed below ``c.below``; negatives stay."""
    secs = seconds_between("created_at", "updated_at")
    return base_offers(t, c).withColumn("seconds_to_response", secs).where(
        F.col("seconds_to_response").isNotNull() & (F.col("seconds_to_response") < F.lit(c.below))
    )


def localize(offers: DataFrame, t: Tables) -> DataFrame:
    """Adds ``provider_name``, ``time_zone`` and ``created_at_local`` (NULL without a valid zone)."""
    zones = provider_zones(t).select("provider_id", "provider_name", F.col("zone").alias("time_zone"))
    out = join_dimension(offers, zones, "provider_id", "left")
    return out.withColumn("created_at_local", to_local("created_at", F.col("time_zone")))


def localized_offers(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Base offers with provider name, zone name and local creation time."""
    return localize(base_offers(t, c), t).select(
        "id",
        "ride_offer_strategy_id",
        "provider_id",
        "status",
        "created_at",
        "updated_at",
        "provider_name",
        "time_zone",
        "created_at_local",
    )


def offer_response_times(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Localized base offers with their trimmed response time in whole seconds."""
    return localize(response_times(t, c), t).select(
        "id",
        "provider_id",
        "status",
        "created_at",
        "updated_at",
        "provider_name",
        "time_zone",
        "created_at_local",
        "seconds_to_response",
    )


# --------------------------------------------------------------------------
# Statistics over trimmed offers, read from the raw tables or from a stored section
# --------------------------------------------------------------------------


def response_densities(times: DataFrame) -> DataFrame:
    """Gaussian kernel density per status, bandwidth 10 s, on 50 points over 0-150 s."""
    return kernel_density_fixed(times, "seconds_to_response", bandwidth=10.0, lo=0.0, hi=150.0, points=50, by=["status"])


def status_histograms(times: DataFrame) -> DataFrame:
    """Histogram per status except ``failed``, targeting 100 bins each."""
    shown = ["accepted", "rejected", "expired", "accepted_late"]
    return histogram(times.where(F.col("status").isin(shown)), "seconds_to_response", 100, by=["status"])


def answer_histograms(times: DataFrame) -> DataFrame:
    """Accepted and rejected offers at 100 target bins, expired ones at 75."""
    target = F.when(F.col("status") == "expired", F.lit(75)).otherwise(F.lit(100))
    return histogram(times.where(F.col("status").isin("accepted", "rejected", "expired")), "seconds_to_response", target, by=["status"])


def answer_summary(times: DataFrame) -> DataFrame:
    """n, mean, median, p75, p95 and p99 for accepted and rejected offers."""
    rows = times.where(F.col("status").isin("accepted", "rejected"))
    return quantile_summary(rows, "seconds_to_response", SUMMARY_PROBS, by=["status"], with_mean=True)


def acceptance_tail(times: DataFrame) -> DataFrame:
    """p90, p95, p97 and p99 of accepted offers, one row per probability."""
    probs = [0.9, 0.95, 0.97, 0.99]
    rows = times.where(F.col("status") == "accepted")
    q = rows.agg(F.count("seconds_to_response").alias("n"), F.percentile("seconds_to_response", probs).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("q").alias("value"))
    return q.where(F.col("n") > 0).select(F.explode(pairs).alias("p")).select(
        F.col("p.prob").alias("prob"), F.col("p.value").alias("value")
    )


def _every_day(times: DataFrame, *aggregates: Column, levels: Sequence[str] | None = None) -> DataFrame:
    """Aggregates per UTC day of creation, with a row for each day from the first to the last.

    The aggregated days are stored, so that finding the first and the last of them does not read the offers again.
    """
    daily = times.groupBy(F.to_date("created_at").alias("day"))
    stored = materialize((daily.pivot("status", list(levels)) if levels else daily).agg(*aggregates))
    return day_spine(stored).join(stored, "day", "left")


def daily_counts(times: DataFrame) -> DataFrame:
    """Offers per UTC day and their share of all offers, empty days included."""
    days = _every_day(times, F.count(F.lit(1)).alias("n")).select("day", F.coalesce("n", F.lit(0)).alias("n"))
    total = F.broadcast(days.agg(F.sum("n").alias("total")).withColumn("_all", F.lit(0)))
    return days.withColumn("_all", F.lit(0)).join(total, "_all").select("day", "n", (F.col("n") / F.col("total")).alias("share"))


def daily_means(times: DataFrame) -> DataFrame:
    """Offers per UTC day and their mean response time; empty days have n = 0 and no mean."""
    mean = F.avg(F.col("seconds_to_response").cast("double")).alias("mean_seconds")
    return _every_day(times, F.count(F.lit(1)).alias("n"), mean).select("day", F.coalesce("n", F.lit(0)).alias("n"), "mean_seconds")


def daily_means_by_status(times: DataFrame) -> DataFrame:
    """Day by status table of the mean response time, one column per closed status."""
    mean = F.avg(F.col("seconds_to_response").cast("double"))
    return _every_day(times, mean, levels=CLOSED_OFFER_STATUSES).select("day", *CLOSED_OFFER_STATUSES)


# --------------------------------------------------------------------------
# Distributions
# --------------------------------------------------------------------------


def _recent(t: Tables, c: ResponseCohort) -> DataFrame:
    return response_times(t, c).where(F.col("created_at") > ntz(c.since))


def response_histogram(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Histogram of all trimmed response times, bin count by Sturges' rule."""
    return histogram(response_times(t, c), "seconds_to_response")


def response_density_by_status(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Gaussian kernel density per status, bandwidth 10 s, on 50 points over 0-150 s."""
    return response_densities(response_times(t, c))


def response_histogram_by_status(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Response-time histogram per status except ``failed``, targeting 100 bins each."""
    return status_histograms(response_times(t, c))


def recent_response_histograms(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """After the policy date: accepted and rejected at 100 target bins, expired at 75."""
    return answer_histograms(_recent(t, c))


def recent_response_summary(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """After the policy date: n, mean, median, p75, p95 and p99 for accepted and rejected offers."""
    return answer_summary(_recent(t, c))


def acceptance_tail_quantiles(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """After the policy date: p90, p95, p97 and p99 of accepted offers, one row per probability."""
    return acceptance_tail(_recent(t, c))


def policy_change_comparison(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Per status and period (before or after the policy date): n, mean, median and p95."""
    rows = response_times(t, c).where(F.col("status").isin("accepted", "rejected", "expired"))
    rows = rows.withColumn("period", F.when(F.col("created_at") <= ntz(c.since), "before").otherwise("after"))
    return quantile_summary(
        rows, "seconds_to_response", {"median": 0.5, "p95": 0.95}, by=["status", "period"], with_mean=True
    )


# --------------------------------------------------------------------------
# Daily series
# --------------------------------------------------------------------------


def offers_per_day(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Trimmed base offers per UTC day, every day from the first to the last included."""
    return daily_counts(response_times(t, c))


def daily_mean_response(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Mean trimmed response time per UTC day of creation, empty days with n = 0 and NULL mean."""
    return daily_means(response_times(t, c))


def daily_mean_response_by_status(t: Tables, c: ResponseCohort = DEFAULT_COHORT) -> DataFrame:
    """Day by status table of mean trimmed response time, one column per closed status."""
    return daily_means_by_status(response_times(t, c))


def daily_response_quantiles(t: Tables, c: ResponseCohort = ALL_OFFERS) -> DataFrame:
    """Per provider and UTC day with offers: n, median and p90 of the trimmed response time."""
    daily = response_times(t, c).withColumn("day", F.to_date("created_at"))
    return quantile_summary(daily, "seconds_to_response", {"median": 0.5, "p90": 0.9}, by=["provider_id", "day"])


# --------------------------------------------------------------------------
# Every provider
# --------------------------------------------------------------------------


def response_summary_by_provider(t: Tables, c: ResponseCohort = ALL_OFFERS) -> DataFrame:
    """Per provider and status: n, mean, median, p75, p95 and p99 of the trimmed response time."""
    return quantile_summary(
        response_times(t, c), "seconds_to_response", SUMMARY_PROBS, by=["provider_id", "status"], with_mean=True
    )


def approx_response_quantiles(t: Tables, c: ResponseCohort = ALL_OFFERS) -> DataFrame:
    """Per provider and status: exact n and approximate p50, p90 and p99 from sketches."""
    return approx_quantile_summary(
        response_times(t, c), "seconds_to_response", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, by=["provider_id", "status"]
    ).select("provider_id", "status", "n", *[F.col(k).cast("double").alias(k) for k in ("p50", "p90", "p99")])


def response_histogram_by_provider(t: Tables, c: ResponseCohort = ALL_OFFERS) -> DataFrame:
    """A Sturges histogram of trimmed response time for every provider, each on its own edges."""
    return histogram(response_times(t, c), "seconds_to_response", None, by=["provider_id"])


def response_time_by_local_hour(t: Tables, c: ResponseCohort = ALL_OFFERS) -> DataFrame:
    """Per provider and local hour of creation: n, mean and median response time.

    Offers whose provider has no valid zone are left out.
    """
    rows = localize(response_times(t, c), t).where(F.col("created_at_local").isNotNull())
    rows = rows.withColumn("local_hour", F.hour("created_at_local"))
    return quantile_summary(rows, "seconds_to_response", {"median": 0.5}, by=["provider_id", "local_hour"], with_mean=True)


def offers_by_weekday_hour(t: Tables) -> DataFrame:
    """Offers of any status per provider, local weekday and local hour of creation."""
    rows = localize(t.ride_offers, t).where(F.col("created_at_local").isNotNull())
    return rows.groupBy(
        "provider_id",
        weekday_name(F.to_date("created_at_local")).alias("weekday"),
        F.hour("created_at_local").alias("local_hour"),
    ).agg(F.count(F.lit(1)).alias("offers"))


def offer_status_levels(t: Tables) -> DataFrame:
    """The distinct offer statuses in code-point order, with their counts and 1-based position.

    The ranking window runs over the aggregated statuses only, a vocabulary of a
    few values, never over the offers themselves.
    """
    from pyspark.sql import Window

    counts = t.ride_offers.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("offers"))
    return counts.coalesce(1).withColumn("position", F.row_number().over(Window.orderBy("status")))


# --------------------------------------------------------------------------
# The whole analysis
# --------------------------------------------------------------------------


def response_time_report(t: Tables, output: str, c: ResponseCohort = DEFAULT_COHORT) -> dict[str, str]:
    """Runs the whole response-time analysis and writes each section under ``output``.

    The trimmed offers are written first and every section is computed from
    that stored table, so the scan and trim run once. Returns section -> path.
    """
    spark = t.spark
    base_path = os.path.join(output, "offer_response_times")
    write_table(offer_response_times(t, c), base_path)
    stored = spark.read.parquet(base_path)
    recent = stored.where(F.col("created_at") > ntz(c.since))
    sections = {
        "response_histogram": histogram(stored, "seconds_to_response"),
        "response_density_by_status": response_densities(stored),
        "response_histogram_by_status": status_histograms(stored),
        "offers_per_day": daily_counts(stored),
        "daily_mean_response": daily_means(stored),
        "daily_mean_response_by_status": daily_means_by_status(stored),
        "recent_response_histograms": answer_histograms(recent),
        "recent_response_summary": answer_summary(recent),
        "acceptance_tail_quantiles": acceptance_tail(recent),
    }
    paths = {"offer_response_times": base_path}
    for name, df in sections.items():
        path = os.path.join(output, name)
        write_table(df, path)
        paths[name] = path
    return paths


# --------------------------------------------------------------------------
# Entry points of (spark, root)
# --------------------------------------------------------------------------


def localized_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return localized_offers(Tables(spark, root))


def offer_response_times_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_response_times(Tables(spark, root))


def response_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return response_histogram(Tables(spark, root))


def response_density_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return response_density_by_status(Tables(spark, root))


def response_histogram_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return response_histogram_by_status(Tables(spark, root))


def offers_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return offers_per_day(Tables(spark, root))


def daily_mean_response_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mean_response(Tables(spark, root))


def daily_mean_response_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_mean_response_by_status(Tables(spark, root))


def recent_response_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_response_histograms(Tables(spark, root))


def recent_response_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_response_summary(Tables(spark, root))


def acceptance_tail_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_tail_quantiles(Tables(spark, root))


def policy_change_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return policy_change_comparison(Tables(spark, root))


def daily_response_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_response_quantiles(Tables(spark, root))


def response_summary_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return response_summary_by_provider(Tables(spark, root))


def approx_response_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_response_quantiles(Tables(spark, root))


def response_histogram_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return response_histogram_by_provider(Tables(spark, root))


def response_time_by_local_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return response_time_by_local_hour(Tables(spark, root))


def offers_by_weekday_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return offers_by_weekday_hour(Tables(spark, root))


def offer_status_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_status_levels(Tables(spark, root))


def response_time_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole analysis into a fresh folder and lists the written sections with their row counts."""
    paths = response_time_report(Tables(spark, root), run_dir(spark, "response_time_report"))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("section"), "rows")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
