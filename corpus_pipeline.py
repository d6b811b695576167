"""Prepares documents for training: drops toxic ones, near-duplicates and benchmark text, redacts personal data, and
mixes the sources.

Each stage is a function of ``(spark, docs, root)``; ``root`` holds the tables that some stages learn from. Stages are
written as Parquet and read again, so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import decontamination, mixing, near_duplicates, pii, toxicity
from ridelens.llm.jobs import source_weights
from ridelens.sources.tables import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = toxicity.fit(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, and their new lengths."""
    clean = pii.without_personal_data(docs, pii.fit(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's weight asks for, numbered by repetition."""
    return mixing.mixed_documents(docs, source_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``root`` and returns the last one's result."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
