"""Document fingerprints by consistent weighted sampling, in DataFrame functions throughout.

A document's terms are its words, each weighted by a damped count. The weight is cut into slices of at most 1, and a
hash deals every slice of every term to one of a number of bins. Inside a bin, gamma-distributed numbers that depend on
the slice alone give each a rank that fits its weight, and the least rank is the sample. Two documents agree in a bin
as often as the weight they share is to the weight that either has: the generalised Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINS = 128
#: Distinct samples that a bin can show; unequal ones look alike once in so many times.
SAMPLES = 256
SPACE = r"[\x20\x09-\x0D]+"


def _uniform(key: Column, number: int) -> Column:
    """One of many independent numbers between 0 and 1 that depend on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(number)), 11) + 0.5) * 2.0**-53


def _sampled(key: Column, weight: Column) -> tuple[Column, Column]:
    """Logarithm of the rank of a slice with this weight, and the level at which its weight was sampled."""
    r, c = (-F.log(_uniform(key, k) * _uniform(key, k + 1)) for k in (1, 3))
    shift = _uniform(key, 5)
    level = F.floor(F.log(weight) / r + shift)
    return F.log(c) - r * (level - shift) - r, level


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """For each row of ``keys, which, text`` (``which`` is 0 or 1) one row a key with the samples of either text.

    Samples are numbers ``bin * SAMPLES + sample`` in the columns ``first`` and ``second``. A text without words has none.
    """
    words = texts.select(*keys, "which", F.explode_outer(F.split("text", SPACE)).alias("word"))
    term = F.when(F.col("word") != "", F.xxhash64("word")).alias("term")
    counted = words.select(*keys, "which", term).groupBy(*keys, "which", "term").count()
    weight = F.log2(F.col("count") + 1)
    slices = counted.withColumn("weight", weight).select(
        *keys, "which", "term", "weight", F.explode(F.sequence(F.lit(0), F.ceil(weight).cast("int") - 1)).alias("slice")
    )
    slices = slices.select(*keys, "which", F.when(F.col("term").isNotNull(), F.xxhash64("term", "slice")).alias("key"), F.least(F.col("weight") - F.col("slice"), F.lit(1.0)).alias("part"))
    rank, level = _sampled(F.col("key"), F.col("part"))
    order = ((F.greatest(F.least(rank, F.lit(127.0)), F.lit(-127.0)) + 128) * 2.0**46).cast("long")
    dealt = slices.select(*keys, "which", F.pmod("key", F.lit(BINS)).alias("bin"), (order * SAMPLES + F.pmod(F.xxhash64("key", level), F.lit(SAMPLES))).alias("ranked"))
    least = dealt.groupBy(*keys, "which", "bin").agg(F.min("ranked").alias("ranked"))
    sample = F.col("bin") * SAMPLES + F.pmod("ranked", F.lit(SAMPLES))
    return least.groupBy(*keys).agg(*(F.sort_array(F.collect_list(F.when(F.col("which") == k, sample))).alias(name) for k, name in enumerate(("first", "second"))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity (0 to 1) of two lists of samples; two empty ones are alike."""
    bins = lambda x: F.transform(x, lambda s: F.floor(s / SAMPLES))
    either = F.size(a) + F.size(b) - F.size(F.array_intersect(bins(a), bins(b)))
    share = F.size(F.array_intersect(a, b)) / either
    return F.when(either == 0, 1.0).otherwise(F.greatest((share - 1 / SAMPLES) / (1 - 1 / SAMPLES), F.lit(0.0)))


def as_text(samples: Column) -> Column:
    """Samples as hexadecimal text, four digits each."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.cast("long"))), 4, "0")), "")


def compared_versions(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Fingerprints of two versions of every text, and how alike the versions and neighbouring texts are.

    Rows have ``text`` and ``other_text`` (null is empty), and their place as ``row`` in a ``block``. Where the last row
    of a block has a neighbour in another one, a copy of that neighbour follows it, marked ``lent``; such copies are not
    returned. Returns the columns ``keep``, ``fingerprint``, ``other_fingerprint``, ``near_other`` and ``near_next`` (0
    without a next row); other columns are ignored.
    """
    keys = ["block", "row", "lent", *keep]
    both = texts.select(*keys, F.posexplode(F.array("text", "other_text")).alias("which", "text"))
    following = F.lead("first").over(Window.partitionBy("block").orderBy("row"))
    sampled = fingerprints(both, keys).withColumn("next", following).where("not lent")
    return sampled.select(
        *keep,
        as_text(F.col("first")).alias("fingerprint"),
        as_text(F.col("second")).alias("other_fingerprint"),
        likeness(F.col("first"), F.col("second")).alias("near_other"),
        likeness(F.col("first"), F.col("next")).alias("near_next"),
    )
