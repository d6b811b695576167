"""Corpus jobs: each runs one operator over the whole ``documents`` or ``pages`` table under ``root``.

Texts, spans and lists stay with the operators; the jobs return counts and digests of them, which are small to store
and easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.llm import decontamination, html_text, language, mixing, near_duplicates, pii, quality, quality_rules, repeated_text, toxicity
from ridelens.sources.tables import table_path

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def source_weights(docs: DataFrame) -> DataFrame:
    """``source, weight``: sources in code-point order, null last, weigh as in ``SOURCE_WEIGHTS``."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1).cast("double").alias("weight"))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = html_text.extracted_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes that 100-byte repeats of earlier text cover, and a digest of the rest."""
    return repeated_text.repeated_spans(_table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each group to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, similarity=0.85)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of them are held out."""
    docs, held_out = _table(spark, root, "documents"), in_fold(4, 2)
    scores = toxicity.toxicity_scores(docs, toxicity.fit(docs, _table(spark, root, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them is held out."""
    docs, held_out = _table(spark, root, "documents"), in_fold(3, 1)
    return language.predicted_languages(docs, language.fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of a quarter of them are held out."""
    docs, held_out = _table(spark, root, "documents"), in_fold(4, 2)
    scores = quality.quality_scores(docs, quality.fit(docs, _table(spark, root, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark windows, and of how many items."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, counts of personal data that fixed patterns find, their digest, and all spans."""
    docs = _table(spark, root, "documents")
    found = pii.personal_data(docs, pii.fit(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in pii.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != pii.CREDENTIAL)
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words a mix of all sources by weight takes of it."""
    docs = _table(spark, root, "documents")
    return mixing.mixing_plan(docs, source_weights(docs))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    judged = quality_rules.judged_documents(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_divergence", "word_divergence")
