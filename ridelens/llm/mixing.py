"""Mixing sources to target weights, with a limit on how often a source repeats.

Each source is to give words in proportion to its weight. A source whose target would pass the limit is clamped to it
and the excess goes to the others in proportion, until all fit. A source's documents are then taken as often as goes
in whole; for the fraction that is left, documents follow one another in a seeded order until the target is reached,
and the last of them gives only its first words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.sources.tables import shared_dir

SPACE = r"\x20\x09-\x0D"
MAX_EPOCHS = 2.0
MIX_SHARE = 1.5
SEED = 17
#: Each source's seeded order is cut into so many parts; running sums are formed over parts, and inside one of them.
ORDER_PARTS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: words each source is to give, in all ``share`` times all words.

    ``weights`` has ``source, weight``. A source without a weight above 0 gives nothing. When every source is at its
    limit, less than the share comes together.
    """
    weighted = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(
        sizes["source"], "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("most"), F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    weighted = weighted.checkpoint()
    wanted, level = share * float(weighted.agg(F.sum("source_size")).first()[0] or 0), 0.0
    while True:
        full = F.col("weight") * level >= F.col("most")
        clamped, free = weighted.agg(F.sum(F.when(full & (F.col("weight") > 0), F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (clamped or 0.0)) / free if free else float("inf")
        if raised <= level * (1 + 1e-12):
            break
        level = raised
        if level == float("inf"):
            break
    given = F.when(F.col("weight") > 0, F.col("most") if level == float("inf") else F.least("most", F.col("weight") * level)).otherwise(0.0)
    return weighted.select("source", "source_size", given.alias("target"))


def _content(source: Column, text: Column) -> Column:
    """Tells rows with the same id, or without one, from each other."""
    return F.xxhash64(source, text)


def _row_plan(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``id, content, size, source_size, target, taken`` for every row; see :func:`mixing_plan`."""
    shared_dir(docs.sparkSession)
    # Rows without an id are ordered by their content, so that they spread over the parts like all others.
    order = F.when(F.col("id").isNull(), F.xxhash64(F.lit(seed), F.col("content"))).otherwise(F.xxhash64(F.lit(seed), F.col("id")))
    source, text = F.col(source_col), F.col(text_col)
    sized = docs.select(F.col(id_col).alias("id"), _content(source, text).alias("content"), source.alias("source"), word_count(text).alias("size"))
    sized = sized.withColumn("place", order).withColumn("part", F.pmod(F.shiftright("place", 32), F.lit(ORDER_PARTS)).cast("int")).checkpoint()

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    keyed = before.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.source", "part", "before", "words", "source_size", "target", "whole", "rest").checkpoint()
    rows = sized.alias("d").join(keyed.alias("k"), F.expr("d.source <=> k.source and d.part = k.part")).select("id", "content", "d.source", "place", "size", "before", "words", "source_size", "target", "whole", "rest")

    cut = (F.col("before") < F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    inside = Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    last = rows.where(cut).withColumn("extra", F.greatest(F.least(left, "size"), F.lit(0)))
    others = rows.where(~cut).withColumn("extra", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    taken = (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    return others.unionByName(last).select("id", "content", "size", "source_size", "target", taken)


def mixing_plan(
    docs: DataFrame, weights: DataFrame, *, share: float = MIX_SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """For every row ``id_col``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words that the mix takes of
    it, repeats counted).

    The words taken of a source equal its target, rounded. Null texts have size 0 and a null source is a source of its
    own. The order depends on the seed, ids and sizes alone (without an id, on source and text), so that reruns agree;
    rows equal in these are interchangeable. Other columns are ignored.
    """
    plan = _row_plan(docs, weights, share, max_epochs, seed, id_col, source_col, text_col)
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    repetition_col: str = "repetition",
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, numbered from 1 in ``repetition_col``.

    A last repetition that is taken in part has only its first words, with single spaces between them. Documents of
    no words are not in the mix. Rows equal in id, source and text are each taken as often as the one of them that is
    taken most. Rows may lack an id, and other columns may have any name; one named like ``repetition_col`` is replaced.
    """
    plan = _row_plan(docs, weights, share, max_epochs, seed, id_col, source_col, text_col).where("taken > 0").groupBy("id", "content").agg(F.max("taken").alias("taken"))
    source, text = F.col(source_col), F.col(text_col)
    # Whole rows travel in one column, so that no column of the documents can clash with those added here.
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), _content(source, text).alias("content"), word_count(text).alias("size"))
    planned = rows.alias("d").join(plan.alias("p"), F.expr("d.id <=> p.id and d.content = p.content")).select("doc", "size", "taken")
    repeated = planned.select("*", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("repetition"))

    whole, rest = F.col("doc").getField(text_col), (F.col("taken") - (F.col("repetition") - 1) * F.col("size")).cast("int")
    first_words = F.array_join(F.slice(F.split(F.regexp_replace(whole, f"^[{SPACE}]+", ""), f"[{SPACE}]+"), F.lit(1), rest), " ")
    out = {name: F.col("doc").getField(name) for name in docs.columns}
    out |= {text_col: F.when(rest < F.col("size"), first_words).otherwise(whole), repetition_col: F.col("repetition")}
    return repeated.select(*[value.alias(name) for name, value in out.items()])
