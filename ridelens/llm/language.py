"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Pairs and triples of characters are hashed into a fixed number of slots; anything but letters counts as one blank. The
inverse document frequencies come from all documents that may be learned from. FTRL-proximal training with an
elastic-net penalty gives sparse weights for each language, and a temperature fitted on held-back documents makes the
winning probability honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm import ftrl
from ridelens.llm.texts import blocks, mix

SLOT_BITS = 16
SIZES = (2, 3)
#: Documents that the weights and the temperature are fitted on, at most.
MAX_TRAINING_ROWS = 6_000
#: Distinct slots of all these documents together, at most; beyond it each language keeps a share of its documents.
MAX_TRAINING_SLOTS = 40_000_000
UNDETERMINED = "und"


class Model(NamedTuple):
    """Languages, and for each used slot its weights times its inverse document frequency, by language.

    ``shifts`` are added to the languages' scores: logarithms of how many documents each one in the sample stands for.
    """

    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray
    temperature: float
    shifts: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its small letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            small = c.lower()
            out[k] = ord(small) if len(small) == 1 else k
    return out


def character_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of every n-gram with a letter, the text of each (ascending within each size), and the letters of each text."""
    texts = pc.fill_null(texts, "")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    letters, document = _letters()[points], np.repeat(np.arange(len(texts)), lengths)
    slots, owners = [], []
    for size in SIZES:
        if len(letters) < size:
            continue
        total, some = np.zeros(len(letters) - size + 1, np.uint64), np.zeros(len(letters) - size + 1, np.uint32)
        for k in range(size):
            part = letters[k : len(letters) - size + 1 + k]
            total = total * np.uint64(0x100000001B3) + part
            some |= part
        kept = np.flatnonzero((some > 0) & (document[: len(total)] == document[size - 1 :]))
        slots.append((mix(total[kept] + np.uint64(size)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
        owners.append(document[kept])
    found = np.bincount(document[letters > 0], minlength=len(texts))
    if not slots:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), found
    return np.concatenate(slots), np.concatenate(owners), found


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the ``text`` rows each slot occurs; every task sends one count for each slot at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in blocks(batches, "text"):
            slots, document, _ = character_slots(batch.column("text"))
            seen += np.bincount(np.unique(document << SLOT_BITS | slots) & ((1 << SLOT_BITS) - 1), minlength=1 << SLOT_BITS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["slot", "n"])

    out = np.zeros(1 << SLOT_BITS)
    table = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return out


def slot_counts(sample: DataFrame) -> DataFrame:
    """``id, label, weight, slots, counts`` of a labelled sample: tasks count the slots, so that no text leaves them."""
    most = F.least(F.char_length("text") * len(SIZES), F.lit(1 << SLOT_BITS))
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.sum(most).alias("n")).collect()}
    if sum(sizes.values()) > MAX_TRAINING_SLOTS:
        shares = [(label, min(1.0, MAX_TRAINING_SLOTS / len(sizes) / max(n, 1))) for label, n in sizes.items()]
        sample = sample.join(F.broadcast(sample.sparkSession.createDataFrame(shares, "label string, share double")), "label")
        sample = sample.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(10_000)) < 10_000 * F.col("share")).withColumn("weight", F.col("weight") / F.col("share"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            slots, document, _ = character_slots(batch.column("text"))
            found, counts = np.unique(document << SLOT_BITS | slots, return_counts=True)
            cuts = np.searchsorted(found, np.arange(len(batch) + 1) << SLOT_BITS).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (found & ((1 << SLOT_BITS) - 1), counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "weight")), *lists], names=["id", "label", "weight", "slots", "counts"])

    kind = sample.schema["id"].dataType.simpleString()
    return sample.mapInArrow(count, f"id {kind}, label string, weight double, slots array<int>, counts array<int>")


def fit(docs: DataFrame, *, lang_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of the languages in ``lang_col``; rows without a language or text are left out.

    Frequencies cover all rows, the weights at most ``max_rows`` of them, of which tasks send slot counts. Without any row every text is undetermined.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    frequencies = document_frequencies(given)
    rows = slot_counts(ftrl.labelled_sample(given, given.select("id", "lang"), "lang", max_rows, id_col="id")).toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    languages = sorted(set(rows.column("label").to_pylist()))
    if not languages:
        return Model([], np.zeros(0, np.int64), np.zeros((0, 0)), 1.0, np.zeros(0))
    stands_for = dict(zip(rows.column("label").to_pylist(), rows.column("weight").to_pylist(), strict=True))
    shifts = np.log([stands_for[name] for name in languages])
    idf = np.log((frequencies.max() + 1) / (frequencies + 1)) + 1
    examples, labels = [], []
    for used, counts, name in zip(rows.column("slots"), rows.column("counts"), rows.column("label").to_pylist(), strict=True):
        if len(used):
            used, counts = used.values.to_numpy(), counts.values.to_numpy()
            examples.append((used, counts / counts.sum() * idf[used]))
            labels.append(languages.index(name))
    held, y = np.arange(len(examples)) % 5 == 0, np.array(labels, int)
    train = np.flatnonzero(~held) if len(examples) >= 50 else np.arange(len(examples))
    weights = ftrl.fit([examples[k] for k in train], y[train], 1 << SLOT_BITS, len(languages), alpha=20.0, l1=0.02, l2=0.001)
    scores = np.array([v @ weights[f] for f, v in examples]).reshape(len(examples), len(languages))
    grid = np.geomspace(0.1, 10, 60)
    loss = [-np.log(ftrl.softmax(scores[held] / t)[np.arange(held.sum()), y[held]] + 1e-12).sum() for t in grid]
    used = np.flatnonzero(weights.any(axis=1))
    return Model(languages, used, weights[used] * idf[used, None], float(grid[np.argmin(loss)]), shifts)


def predicted_languages(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the probability of that language) of every row, from its whole text.

    A text that is null or has no letter is undetermined, with score 0. Other columns are ignored.
    """
    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        table = np.zeros((len(m.languages), 1 << SLOT_BITS))
        table[:, m.slots] = m.weights.T
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in blocks(batches, "_text"):
            slots, document, letters = character_slots(batch.column("_text"))
            grams = np.maximum(np.bincount(document, minlength=len(batch)), 1)
            best, score = np.full(len(batch), len(m.languages)), np.zeros(len(batch))
            if m.languages:
                sums = np.stack([np.bincount(document, row[slots], len(batch)) for row in table], axis=1)
                chances = ftrl.softmax(sums / grams[:, None] / m.temperature + m.shifts)
                some = letters > 0
                best[some], score[some] = chances[some].argmax(axis=1), chances[some].max(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=[id_col, "lang_pred", "score"])

    return given.mapInArrow(run, f"`{id_col}` {given.schema[0].dataType.simpleString()}, lang_pred string, score double")
