"""Aggregate and scalar expressions that render values as report text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_list(value: Column | str, sep: str = ",") -> Column:
    """Aggregate: distinct non-NULL values in ascending order joined by ``sep``; NULL if none.

    Numbers sort numerically and text by code point (Spark compares strings by
    their UTF-8 bytes, which orders them by code point). The values of one
    group are held in memory, so use it on small per-entity groups only.
    """
    values = F.sort_array(F.collect_set(_col(value)))
    return F.when(F.size(values) > 0, F.array_join(values.cast("array<string>"), sep))


def percent_label(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places, as ``'12.50%'``.

    Exact decimal arithmetic on the counts; NULL when ``whole`` is 0 or NULL.
    """
    ratio = F.try_divide(_col(part).cast("decimal(20,0)") * F.lit(100), _col(whole).cast("decimal(20,0)"))
    return F.concat(F.round(ratio, 2).cast("decimal(9,2)").cast("string"), F.lit("%"))


def indicator(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0 (also for NULL), as an int."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", s).lower().split())), na_action="ignore")


def name_key(name: Column | str) -> Column:
    """A name in lower case with composed accents and single spaces; NULL if missing or blank.

    Spark has no function that composes accents, so this runs in Python; apply it to distinct names.
    """
    return F.nullif(_composed(_col(name)), F.lit(""))
