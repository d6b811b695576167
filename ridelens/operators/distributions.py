"""Distributed statistics: exact and approximate quantiles, histograms on round
bin edges, Gaussian kernel densities and least-squares lines.

Each operator takes a DataFrame, a value column and optional group keys and
returns a DataFrame of numbers; nothing is collected to the driver. Per-group
parameters (bin edges, bandwidths, grids) are computed as columns of a small
per-group table, materialized once, counted, and broadcast back to the values,
so any number of groups is served by one plan and a group never lands in a
single task because of a join on its key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import join_dimension
from ridelens.sources.sinks import materialize

# Tolerance that keeps a value lying on a bin's upper edge in that bin, despite
# rounding in (x - lo) / w for widths such as 0.2 that binary cannot hold exactly.
_EDGE_FUZZ = 1e-7
# Kernel densities put values on nodes at most this share of a bandwidth apart.
_NODE_SHARE = 1 / 128


def _keys(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped input a constant key, so per-group tables join by equality."""
    if by:
        return df, by
    return df.withColumn("_all", F.lit(0)), ["_all"]


def quantile_summary(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] | None = None,
    with_mean: bool = False,
    count_name: str = "n",
) -> DataFrame:
    """Exact quantiles (linear interpolation at rank ``(n - 1) p``) per group.

    One aggregation computes the count, the optional mean and all quantiles
    together; NULL values are skipped. With no group keys it returns one row,
    whose quantiles are NULL when there are no values.
    """
    by = _keys(by)
    names = list(probs)
    aggs = [F.count(value).alias(count_name)]
    if with_mean:
        aggs.append(F.avg(F.col(value).cast("double")).alias("mean"))
    aggs.append(F.percentile(F.col(value), [float(probs[k]) for k in names]).alias("_q"))
    out = df.groupBy(*by).agg(*aggs)
    cols = [*by, count_name] + (["mean"] if with_mean else [])
    return out.select(*cols, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_quantile_summary(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] | None = None,
    accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches.

    Spark's ``percentile_approx`` returns values of the group whose rank is
    within ``n / accuracy`` of the requested rank, in bounded memory per group,
    so it suits groups too large for exact quantiles.
    """
    by = _keys(by)
    names = list(probs)
    out = df.groupBy(*by).agg(
        F.count(value).alias(count_name),
        F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy).alias("_q"),
    )
    return out.select(*by, count_name, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def sturges_bins(n: Column) -> Column:
    """Sturges' bin count ``ceil(log2(n) + 1)``, exact in integers.

    ``ceil(log2(n))`` is the bit length of ``n - 1``; floating-point ``log2``
    can overshoot at powers of two and add a bin.
    """
    bits = F.when(n <= 1, F.lit(0)).otherwise(F.length(F.bin(n.cast("long") - 1)))
    return bits + F.lit(1)


def round_bin_width(lo: Column, hi: Column, target_bins: Column) -> Column:
    """A round bin width near ``(hi - lo) / target_bins``: 1, 2, 5 or 10 times a power of ten."""
    cell = (hi - lo) / target_bins.cast("double")
    base = F.pow(F.lit(10.0), F.floor(F.log10(cell)))
    r = cell / base
    mult = F.when(r <= 1.4, 1.0).when(r <= 2.8, 2.0).when(r <= 7.0, 5.0).otherwise(10.0)
    return base * mult


def value_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``by..., v, c``: each distinct non-NULL value of a group and how often it occurs, materialized.

    One pass over the input with map-side partial aggregation; every statistic
    below is then computed from this table, whose size is the number of
    distinct values (whole seconds, counts), not the number of rows.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    return materialize(vals.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c")))


def histogram(
    df: DataFrame,
    value: str,
    target_bins: int | Column | None = None,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Histogram on round edges, one per group, empty bins kept.

    Bins are ``(a, b]`` except the first, which also holds its lower edge; they
    are numbered from 1. ``target_bins`` is a number, a column expression over
    the group keys (one target per group), or None for Sturges' rule on each
    group's size. A constant group gets one bin ``[v, v + 1]``.
    Returns ``by..., bin, bin_lo, bin_hi, n, density`` with
    ``density = n / (total * width)``.
    """
    by_user = _keys(by)
    df2, by = _with_group(df, by_user)
    weighted = value_counts(df2, value, by)

    stats = weighted.groupBy(*by).agg(F.sum("c").alias("total"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    if target_bins is None:
        k = sturges_bins(F.col("total"))
    elif isinstance(target_bins, Column):
        k = target_bins
    else:
        k = F.lit(target_bins)
    constant = F.col("vmax") == F.col("vmin")
    stats = (
        stats.withColumn("width", F.when(constant, F.lit(1.0)).otherwise(round_bin_width(F.col("vmin"), F.col("vmax"), k)))
        .withColumn("lo_idx", F.when(constant, F.lit(0)).otherwise(F.floor(F.col("vmin") / F.col("width"))))
        .withColumn(
            "bins",
            F.when(constant, F.lit(1)).otherwise(F.ceil(F.col("vmax") / F.col("width")) - F.col("lo_idx")).cast("int"),
        )
        .withColumn("origin", F.when(constant, F.col("vmin")).otherwise(F.col("lo_idx") * F.col("width")))
        .withColumn("is_constant", constant)
    )

    edges = stats.select(*by, "width", "origin", "bins")
    binned = join_dimension(weighted, edges, by, "inner").select(
        *by,
        "c",
        F.greatest(
            F.lit(1),
            F.least(
                F.col("bins"),
                F.ceil((F.col("v") - F.col("origin")) / F.col("width") - F.lit(_EDGE_FUZZ)).cast("int"),
            ),
        ).alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.sum("c").alias("n"))

    spine = stats.select(*by, "total", "width", "lo_idx", "origin", "is_constant", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = spine.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        F.when(F.col("is_constant"), F.col("origin"))
        .otherwise((F.col("lo_idx") + F.col("bin") - 1) * F.col("width"))
        .alias("bin_lo"),
        F.when(F.col("is_constant"), F.col("origin") + 1.0)
        .otherwise((F.col("lo_idx") + F.col("bin")) * F.col("width"))
        .alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / (F.col("total") * F.col("width"))).alias("density"),
    )
    return out.select(*by_user, "bin", "bin_lo", "bin_hi", "n", "density")


def _on_nodes(weighted: DataFrame, by: list[str]) -> DataFrame:
    """Moves each value's weight to the two nearest nodes of its group, in proportion to how near they are.

    ``weighted`` has ``by..., v, c, h`` and more columns that the group determines. Nodes are multiples of a power of two
    that is at most 1/128 of the bandwidth ``h``. Their number depends on the spread of the values in bandwidths, not on
    how many distinct values there are. A kernel sum changes by less than 1e-5 of one kernel's peak for each value, and
    values on nodes, such as whole seconds for bandwidths from 1/128 s to 128 s, do not change it at all.
    """
    carried = [name for name in weighted.columns if name not in (*by, "v", "c")]
    placed = weighted.withColumn("step", F.pow(F.lit(2.0), F.floor(F.log2(F.col("h") * F.lit(_NODE_SHARE)))))
    placed = placed.withColumn("below", F.floor(F.col("v") / F.col("step"))).withColumn("part", F.col("v") / F.col("step") - F.col("below"))
    ends = F.array(
        F.struct(F.col("below").alias("k"), (F.col("c") * (1 - F.col("part"))).alias("w")),
        F.struct((F.col("below") + 1).alias("k"), (F.col("c") * F.col("part")).alias("w")),
    )
    nodes = placed.select(*by, *carried, F.explode(ends).alias("node"), "step").where("node.w > 0")
    nodes = nodes.groupBy(*by, *carried, "step", F.col("node.k").alias("k")).agg(F.sum("node.w").alias("c"))
    return nodes.withColumn("v", F.col("k") * F.col("step"))


def _density_on_grid(weighted: DataFrame, params: DataFrame, by: list[str], points: int) -> DataFrame:
    """Sum Gaussian kernels of weighted distinct values at each grid point.

    ``weighted`` has ``by..., v, c`` (a distinct value and its multiplicity);
    ``params`` has ``by..., n, h, grid_lo, grid_hi``. Values are first gathered
    on nodes, and each node is expanded over the grid points of its group, so
    the cost is nodes times points, however many values there are.
    """
    joined = _on_nodes(join_dimension(weighted, params, by, "inner"), by)
    expanded = joined.select(
        *by,
        "v",
        "c",
        "n",
        "h",
        "grid_lo",
        "grid_hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("grid_lo") + (F.col("grid_hi") - F.col("grid_lo")) * F.col("point") / F.lit(points - 1))
    kernel = F.col("c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.col("h"), 2))
    summed = expanded.groupBy(*by, "point").agg(
        F.first("x").alias("x"),
        F.sum(kernel).alias("_k"),
        F.first("n").alias("n"),
        F.first("h").alias("h"),
    )
    return summed.withColumn("density", F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))))


def kernel_density_fixed(
    df: DataFrame,
    value: str,
    bandwidth: float,
    lo: float,
    hi: float,
    points: int,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Gaussian kernel density of each group on one shared grid and bandwidth.

    Each group is normalised by its own size; values outside the grid still
    contribute. Returns ``by..., point, x, density``.
    """
    by_user = _keys(by)
    df2, by_all = _with_group(df, by_user)
    weighted = value_counts(df2, value, by_all)
    params = weighted.groupBy(*by_all).agg(F.sum("c").alias("n")).select(
        *by_all, "n", F.lit(float(bandwidth)).alias("h"), F.lit(float(lo)).alias("grid_lo"), F.lit(float(hi)).alias("grid_hi")
    )
    out = _density_on_grid(weighted, params, by_all, points)
    return out.select(*by_user, F.col("point").cast("int").alias("point"), "x", "density")


def kernel_density_auto(
    df: DataFrame,
    value: str,
    points: int = 512,
    cut: float = 3.0,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Gaussian kernel density with Silverman's rule-of-thumb bandwidth, per group.

    ``h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5)``; when that minimum is 0 the
    first non-zero of ``sd``, ``|v|`` and 1 replaces it. The grid runs from
    ``min - cut * h`` to ``max + cut * h``. Groups with fewer than two values are
    left out. Returns ``by..., point, x, density, bandwidth``.
    """
    by_user = _keys(by)
    df2, by_all = _with_group(df, by_user)
    weighted = value_counts(df2, value, by_all)
    moments = weighted.groupBy(*by_all).agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean"),
        F.percentile("v", [0.25, 0.75], F.col("c")).alias("q"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
    ).where(F.col("n") >= 2)
    # Two passes over the small value table keep the sample variance exact.
    spread = join_dimension(weighted, moments.select(*by_all, "mean"), by_all, "inner").groupBy(*by_all).agg(
        F.sum(F.col("c") * F.pow(F.col("v") - F.col("mean"), 2)).alias("ss")
    )
    stats = moments.join(spread, by_all, "inner").withColumn("sd", F.sqrt(F.col("ss") / (F.col("n") - 1)))
    lo_scale = F.least(F.col("sd"), (F.col("q")[1] - F.col("q")[0]) / F.lit(1.34))
    fallback = (
        F.when(lo_scale != 0, lo_scale)
        .when(F.col("sd") != 0, F.col("sd"))
        .when(F.abs(F.col("vmin")) != 0, F.abs(F.col("vmin")))
        .otherwise(F.lit(1.0))
    )
    params = stats.select(
        *by_all,
        "n",
        (F.lit(0.9) * fallback * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        "vmin",
        "vmax",
    ).select(
        *by_all,
        "n",
        "h",
        (F.col("vmin") - F.lit(cut) * F.col("h")).alias("grid_lo"),
        (F.col("vmax") + F.lit(cut) * F.col("h")).alias("grid_hi"),
    )
    out = _density_on_grid(weighted, params, by_all, points)
    return out.select(*by_user, F.col("point").cast("int").alias("point"), "x", "density", F.col("h").alias("bandwidth"))


def linear_fit(df: DataFrame, y: str, x: str, by: Sequence[str] | None = None) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` on complete pairs.

    ``slope`` and ``intercept`` are NULL for fewer than two pairs or constant ``x``.
    """
    by = _keys(by)
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    return df.groupBy(*by).agg(
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_count(yc, xc).cast("long").alias("n"),
    )


def pair_counts(df: DataFrame, x: str, y: str, by: Sequence[str] | None = None) -> DataFrame:
    """Scatter data with overplotting as a count: one row per distinct ``(x, y)``."""
    by = _keys(by)
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(*by, x, y)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def day_spine(days: DataFrame, day: str = "day") -> DataFrame:
    """Every calendar day from the first to the last day in ``days``, as ``day``."""
    bounds = days.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    return bounds.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias(day))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], ranges: int = 1024) -> dict[float, float]:
    """Quantiles of one column of whole numbers, interpolated linearly, without sorting or gathering its values.

    The span of the values is cut into ``ranges`` equal ranges, and the values in each are counted. Only the ranges that
    hold a wanted rank are read and cut again, until each holds a single number. A pass sends at most ``ranges`` counts
    for each wanted rank, however many values there are, and all tasks share its work. ``df`` is read a few times and
    should be stored. NULLs are left out; without values the result is empty.
    """
    df = df.where(F.col(value).isNotNull()).select(F.col(value).cast("long").alias("v"))
    n, least, most = df.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not n:
        return {}
    places = {p: (n - 1) * p for p in probs}
    # Per wanted rank: first value and width of its range, and how many values lie before it.
    found = {rank: (least, most - least + 1, 0) for place in places.values() for rank in (math.floor(place), math.ceil(place))}
    while wide := sorted({(low, width) for low, width, _ in found.values() if width > 1}):
        # The range of each value and the part of it where the value lies; NULL outside all ranges.
        place_of = F.lit(None).cast("struct<low: bigint, part: bigint>")
        for low, width in wide:
            part = F.floor((F.col("v") - low) / -(-width // ranges)).cast("long")
            here = F.struct(F.lit(low).cast("long").alias("low"), part.alias("part"))
            place_of = F.when(F.col("v").between(low, low + width - 1), here).otherwise(place_of)
        counts: dict[int, list[tuple[int, int]]] = {}
        for place, count in df.groupBy(place_of.alias("place")).count().where("place is not null").collect():
            counts.setdefault(place.low, []).append((place.part, count))
        for rank, (low, width, before) in found.items():
            if width == 1:
                continue
            step = -(-width // ranges)
            for part, count in sorted(counts[low]):
                if rank < before + count:
                    break
                before += count
            found[rank] = (low + part * step, min(step, width - part * step), before)
    out = {}
    for p, place in places.items():
        low, high = found[math.floor(place)][0], found[math.ceil(place)][0]
        out[p] = low + (high - low) * (place - math.floor(place))
    return out
