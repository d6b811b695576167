"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The features of a document are its distinct words, pairs of neighbours and pairs with one word between them, hashed
into a fixed number of slots. FTRL-proximal training with an L1 penalty leaves few weights other than zero, and only
those are sent to the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm import ftrl
from ridelens.llm.texts import ALPHANUMERIC, blocks, ngrams, words

FEATURE_BITS = 20
#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 12_000
#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.3


class Model(NamedTuple):
    """Slots with a weight, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_features(texts: pa.Array, keep: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct values of ``document << FEATURE_BITS | slot``; with ``keep``, only slots that it marks."""
    w = words(texts, ALPHANUMERIC)
    found = []
    for hashes, document in (ngrams(w, 1), ngrams(w, 2), ngrams(w, 2, gap=2)):
        slots = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        if keep is not None:
            kept = np.flatnonzero(keep[slots])
            slots, document = slots[kept], document[kept]
        found.append(document << FEATURE_BITS | slots)
    return np.unique(np.concatenate(found))


def fit(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of the 0/1 column ``label_col`` of ``labels``, from at most ``max_rows`` labelled documents.

    Tasks turn the texts into slots; the fit itself runs in the calling process on this bounded sample. Without any
    labelled document every score is 0.5.
    """

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = hashed_features(batch.column("text"))
            cuts = np.searchsorted(found, np.arange(len(batch) + 1) << FEATURE_BITS).astype(np.int32)
            lists = pa.ListArray.from_arrays(cuts, pa.array((found & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("weight"), lists], names=["id", "label", "weight", "slots"])

    sample = ftrl.labelled_sample(docs, labels, label_col, max_rows, id_col=id_col, text_col=text_col).withColumn("label", F.col("label").cast("int"))
    kind = sample.schema["id"].dataType.simpleString()
    table = sample.mapInArrow(slots, f"id {kind}, label int, weight double, slots array<int>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    intercept = 1 << FEATURE_BITS
    examples = [np.append(x.values.to_numpy(), np.int32(intercept)) for x in table.column("slots")]
    ones = np.ones(max(map(len, examples), default=0))
    penalty = 1 + len(examples) / 2000
    labels = table.column("label").to_numpy()
    weights = ftrl.fit([(x, ones[: len(x)]) for x in examples], labels, intercept + 1, alpha=1.0, l1=penalty)[:, 0]
    shift = ftrl.intercept_shift(labels, table.column("weight").to_numpy())
    used = np.flatnonzero(weights[:intercept])
    return Model(used, weights[used], float(weights[intercept]) + shift)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """A score from 0 to 1 for each text; an empty or null one gets that of the intercept."""
    table = np.zeros(1 << FEATURE_BITS)
    table[model.slots] = model.weights
    found = hashed_features(texts, table != 0)
    sums = np.bincount(found >> FEATURE_BITS, table[found & ((1 << FEATURE_BITS) - 1)], len(texts))
    return ftrl.sigmoid(sums + model.intercept)


def toxicity_scores(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row, from its whole text; other columns are ignored."""
    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text" if id_col != "text" else "_text"))
    text = given.columns[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), model))], names=[id_col, "score"])

    return given.mapInArrow(run, f"`{id_col}` {given.schema[0].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: Model, *, toxic_score: float = TOXIC_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_score``, all columns kept."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            yield batch.filter(pa.array(score_texts(batch.column(text_col), model) < toxic_score))

    return docs.mapInArrow(run, docs.schema)
