"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
# How long a size check of the same plan is trusted before it is counted again.
SIZE_CHECK_SECONDS = 600.0

_checked: dict[tuple[str, int, int], tuple[float, bool]] = {}


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    Each task of the count sends one number, so the check moves no rows however
    large the side turns out to be. The answer for the same plan is reused within a
    session for ``SIZE_CHECK_SECONDS``, after which the plan is counted again.
    """
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    now = time.monotonic()
    seen = _checked.get(key)
    if seen is not None and now - seen[0] < SIZE_CHECK_SECONDS:
        return seen[1]
    fits = dim.count() <= max_rows
    _checked[key] = (now, fits)
    return fits


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table onto a fact table.

    The lookup side is broadcast only after its row count is checked against
    ``max_rows``; a larger side falls back to a shuffled join that adaptive
    execution may still re-plan from runtime statistics.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be NULL, without sending every NULL-key row to one task.

    Rows with a NULL key can match nothing; they bypass the join and get NULL
    right-hand columns, so only matchable rows are shuffled by the key.
    """
    extra = [c for c in right.columns if c != key]
    matchable = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull())
    for name in extra:
        unmatched = unmatched.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    return matchable.unionByName(unmatched)


def id_range(df: DataFrame, key: str) -> Column:
    """The condition that ``key`` lies between the least and greatest ``key`` of ``df``.

    Rows outside it cannot join with ``df`` on ``key``. As ids grow with time, the condition keeps the scan of a large
    table to the recent part that a report needs. It computes ``df`` once, so give it a filtered scan or stored rows.
    """
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    return F.lit(False) if lo is None else F.col(key).between(lo, hi)
