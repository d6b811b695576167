"""Quality rules for documents: length, repetition, and how far a text's characters and words are from its language.

For every language in the corpus, two histograms are taken over all its documents: of characters by class (capitals,
digits, symbols, white space and the rest) and of its common words, with all other words together. A text fails where
its own histograms diverge from those of every language by more than a limit. The divergence is Jensen and Shannon's,
from 0 (alike) to 1. Short texts have uneven histograms and are not judged by them.

Everything is done with built-in functions on a row's own text, so that no text is shuffled. The texts are read once for
the common words and once for their counts, which are stored and then compared with the languages' sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.sources.sinks import store_table

#: Common words of a language.
COMMON_WORDS = 64
#: Places of common words in a histogram. Words whose hashes agree share one.
PLACES = 1024
#: Languages with a smaller share of the documents have no histogram.
MIN_LANGUAGE_SHARE = 0.001
#: Greatest divergence from the nearest language, and fewest words of a text that is judged by it. Histograms of words
#: have more places and need longer texts.
MAX_CHARACTER_DIVERGENCE, CHARACTER_MIN_WORDS = 0.05, 50
MAX_WORD_DIVERGENCE, WORD_MIN_WORDS = 0.13, 150
#: A text fails the base rules with fewer words, or with a greater percentage of words in repeated stretches of three.
MIN_BASE_WORDS = 50
MAX_REPEATED_PERCENT = 50

WHITE = r"\x20\x09-\x0D"
CLASSES = ["n_capitals", "n_digits", "n_symbols", "n_white", "n_other"]

# Hash and place of each stretch of three words as one number, in order of the hashes.
_IN_ORDER = """
sort_array(transform(stretches, (h, i) -> shiftleft(shiftright(h, place_bits), place_bits) | cast(i as bigint)))
"""
# Neighbours in this order with equal hashes, as the place of the second one in it.
_PAIRS = "filter(sequence(1, greatest(size(hashes) - 1, 1)), k -> k < size(hashes) and hashes[k] = hashes[k - 1])"
# Where the stretches begin that occur more than once; their words are compared, too.
_REPEATED = """
sort_array(array_distinct(flatten(transform(
  transform(pairs, k -> array(cast(in_order[k - 1] & place_mask as int), cast(in_order[k] & place_mask as int))),
  p -> if(slice(words, p[0] + 1, 3) = slice(words, p[1] + 1, 3), p, cast(array() as array<int>))))))
"""
_COVERED = "aggregate(transform(repeated, (p, k) -> least(3, coalesce(get(repeated, k + 1) - p, 3))), 0L, (total, n) -> total + n)"
# A document's common words by place, from its sorted ``places``: where each place begins, then place and count.
_BEGINNINGS = "filter(sequence(0, greatest(size(places) - 1, 0)), k -> k < size(places) and (k = 0 or places[k] <> get(places, k - 1)))"
_COUNTED = """
transform(beginnings, (b, k) -> struct(places[b] as place, coalesce(get(beginnings, k + 1), size(places)) - b as n))
"""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def _length_of(text: str, kept: str) -> Column:
    """Characters of a text that are in a class of a regular expression."""
    return F.char_length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def common_words(docs: DataFrame) -> list[str]:
    """The commonest words of every language of ``docs`` (``doc_id, lang, text``), counted in all its documents.

    Each task ranks its part of the counted words first, so that few of them meet in one task.
    """
    sizes = {r.lang: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().where(F.col("count") >= MIN_LANGUAGE_SHARE * docs.count()).collect()}
    if not sizes:
        return []
    counts = docs.where(F.col("lang").isin(list(sizes))).select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.desc("word")))
    return sorted({r.word for r in counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).select("word").distinct().collect()})


def text_counts(docs: DataFrame, common: Sequence[str]) -> DataFrame:
    """Per row of ``docs`` (``doc_id, lang, text``): its words, characters by class, repeats, and ``common`` words by place."""
    place = lambda w: F.pmod(F.xxhash64(w), F.lit(PLACES)).cast("int")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    found = (
        docs.withColumn("words", _words(F.col("text")))
        .withColumn("n_words", F.size("words"))
        .withColumn("place_bits", F.expr("cast(ceil(log2(n_words + 2.0)) as int)"))
        .withColumn("place_mask", F.expr("shiftleft(1L, place_bits) - 1"))
        .withColumn("stretches", F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(n_words - 2, 0))"))
        # Most texts repeat nothing, which is quick to see.
        .withColumn("in_order", F.expr(f"if(size(array_distinct(stretches)) = size(stretches), cast(array() as array<bigint>), {_IN_ORDER})"))
        .withColumn("hashes", F.expr("transform(in_order, s -> shiftright(s, place_bits))"))
        .withColumn("pairs", F.expr(_PAIRS))
        .withColumn("repeated", F.expr(_REPEATED))
        .withColumn("places", F.sort_array(F.transform(F.filter("words", lambda w: w.isin(list(common))), place)))
        .withColumn("beginnings", F.expr(_BEGINNINGS))
        .withColumn("lines", lines)
    )
    return found.select(
        "doc_id",
        "lang",
        F.col("n_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _length_of("text", "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_COVERED).alias("n_repeat_words"),
        F.char_length("text").cast("long").alias("n_chars"),
        _length_of("text", r"\p{Lu}").alias("n_capitals"),
        _length_of("text", r"\p{Nd}").alias("n_digits"),
        F.expr(_COUNTED).alias("common"),
    ).withColumns({"n_white": F.col("n_chars") - F.col("word_chars"), "n_other": F.expr("word_chars - n_symbols - n_capitals - n_digits")})


def _part(a: Column, b: Column) -> Column:
    """What one place adds to the divergence of two histograms with these shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (part(a, b) + part(b, a)) / 2


def with_divergences(counts: DataFrame) -> DataFrame:
    """Adds to :func:`text_counts` how far each text's characters and words are from those of the nearest language.

    Both are null for texts without words and where the corpus names no language.
    """
    named = counts.where("lang is not null")
    totals = named.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ["n_words", "n_chars", *CLASSES]])
    totals = [r for r in totals.collect() if r.n_words and r.n >= MIN_LANGUAGE_SHARE * counts.count()]
    places = named.select("lang", F.explode("common").alias("c")).groupBy("lang", "c.place").agg(F.sum("c.n").alias("n"))
    shares = {r.lang: [0.0] * PLACES for r in totals}
    words = {r.lang: r.n_words for r in totals}
    for r in places.where(F.col("lang").isin(list(shares))).collect():
        shares[r.lang][r.place] = r.n / words[r.lang]
    by_characters, by_words = [], []
    for r in totals:
        by_characters.append(sum((_part(F.col(c) / F.col("n_chars"), F.lit(r[c] / r.n_chars)) for c in CLASSES), F.lit(0.0)))
        reference = F.expr(f"array({','.join(f'{s!r}D' for s in shares[r.lang])})")
        known = sum(shares[r.lang])
        met = F.aggregate("common", F.lit(0.0), lambda total, c: total + reference[c["place"]])
        own = F.aggregate("common", F.lit(0.0), lambda total, c: total + _part(c["n"] / F.col("n_words"), reference[c["place"]]))
        rest = F.lit(1.0) - F.aggregate("common", F.lit(0.0), lambda total, c: total + c["n"] / F.col("n_words"))
        by_words.append(own + (F.lit(known) - met) / 2 + _part(rest, F.lit(1.0 - known)))
    nearest = lambda found: F.when(F.col("n_words") > 0, F.least(*found, F.lit(1.0))) if found else F.lit(None).cast("double")
    return counts.withColumns({"character_divergence": nearest(by_characters), "word_divergence": nearest(by_words)})


def judged_documents(docs: DataFrame) -> DataFrame:
    """The rules' verdict on every row of ``docs`` (``doc_id, lang, text``); others of its columns are ignored.

    ``base_failed`` says whether a text is too short or repeats itself, ``kept`` whether it passes these rules and is near
    enough to a language. ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words`` the words in stretches
    of three that occur more than once. A null text has no words. The rows' languages only tell the histograms apart.
    """
    docs = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = store_table(docs.sparkSession, text_counts(docs, common_words(docs)), "text_counts")
    failed = (F.col("n_words") < MIN_BASE_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = F.lit(False)
    for measure, most, enough in (("character_divergence", MAX_CHARACTER_DIVERGENCE, CHARACTER_MIN_WORDS), ("word_divergence", MAX_WORD_DIVERGENCE, WORD_MIN_WORDS)):
        strange = strange | ((F.col("n_words") >= enough) & (F.coalesce(measure, F.lit(0.0)) > most))
    return with_divergences(counts).withColumns({"base_failed": failed, "kept": ~failed & ~strange}).drop("lang", "common", "n_chars", *[c for c in CLASSES if c != "n_symbols"])
