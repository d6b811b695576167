"""Quality scores from how well a text compresses with a dictionary of good and with one of bad text.

Each dictionary is built by Zstandard from labelled text of its class. A document is compressed in short pieces with
either dictionary, so that the dictionary and not the document's own repeats decides. The difference of the two sizes
for each byte of text, put through a logistic curve fitted on other labelled documents, is the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.ftrl import intercept_shift, labelled_sample, sigmoid

#: Labelled documents that dictionaries and curve are fitted on, at most, and bytes of text used of them.
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 64 << 20
DICTIONARY_BYTES = 256 << 10
PIECE_BYTES = 1024
LEVEL = 3


class Model(NamedTuple):
    """The dictionaries of bad and good text, and the curve's intercept and slope."""

    dictionaries: tuple[bytes, bytes]
    curve: tuple[float, float]


def _pieces(text: bytes) -> list[bytes]:
    return [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A Zstandard dictionary of the texts; little text serves as it is."""
    pieces = [p for t in texts for p in _pieces(t)]
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for raw in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None
        if dictionary:
            dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return out


def size_difference(text: bytes, pair: list[zstandard.ZstdCompressor]) -> float:
    """Bytes that the dictionary of good text saves over that of bad text, for each byte of the text."""
    bad, good = (sum(len(c.compress(p)) for p in _pieces(text)) for c in pair)
    return (bad - good) / max(len(text), 1)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression on one variable, by Newton's method."""
    rows, weights = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    penalty = np.diag([1e-3, 1e-4])
    for _ in range(50):
        p = sigmoid(rows @ weights)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (p - y) + penalty @ weights)
        weights = weights - np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of the 0/1 column ``label_col`` of ``labels``, from at most ``max_rows`` labelled documents.

    Every other document goes into the dictionaries, the rest into the curve. Of longer texts the sample keeps whole
    texts in order of a hash until ``MAX_TRAINING_BYTES`` are reached. Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows, id_col=id_col, text_col=text_col).where("text is not null")
    share = MAX_TRAINING_BYTES / max(sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0, MAX_TRAINING_BYTES)
    rows = sample.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(10_000)) < 10_000 * share).select("id", F.col("text").cast("binary"), F.col("label").cast("int"), "weight").collect()
    rows.sort(key=lambda r: (r.id, r.label))
    texts, y = [bytes(r.text) for r in rows], np.array([r.label for r in rows], int)
    dictionaries = tuple(build_dictionary([t for t, k in zip(texts[::2], y[::2], strict=True) if k == label]) for label in (0, 1))
    if len(rows) < 2:
        return Model(dictionaries, (0.0, 0.0))
    pair = compressors(dictionaries)
    intercept, slope = fit_curve(np.array([size_difference(t, pair) for t in texts[1::2]]), y[1::2])
    return Model(dictionaries, (intercept + intercept_shift(y, np.array([r.weight for r in rows])), slope))


def quality_scores(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    Null and empty texts get the score of a text on which both dictionaries do equally well. Other columns are ignored.
    """
    given = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = compressors(sent.value.dictionaries)
        intercept, slope = sent.value.curve
        for batch in batches:
            x = np.array([size_difference(t.as_py() or b"", pair) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(intercept + slope * x))], names=[id_col, "score"])

    return given.mapInArrow(run, f"`{id_col}` {given.schema[0].dataType.simpleString()}, score double")
