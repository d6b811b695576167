"""Logistic regression trained with FTRL-proximal: a learning rate for each coordinate, and elastic-net penalties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int, outputs: int | None = None, *, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0, epochs: int = 3
) -> np.ndarray:
    """Weights of shape ``(n_features, outputs)``.

    An example is its distinct feature numbers and their values. Without ``outputs``, labels are 0 or 1 and there is one
    column of weights; else they are class numbers, with a column each. The L1 penalty sets most weights to exactly zero.
    """
    z, n = np.zeros((2, n_features, outputs or 1))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            features, values = examples[k]
            old_z, old_n = z[features], n[features]
            w = weights(old_z, old_n)
            if outputs is None:
                error = sigmoid(values @ w) - labels[k]
            else:
                error = softmax((values @ w)[None])[0]
                error[labels[k]] -= 1
            gradient = values[:, None] * error
            new_n = old_n + gradient**2
            z[features] = old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / alpha * w
            n[features] = new_n
    return weights(z, n)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the classes in each row."""
    exps = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exps / exps.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, label, weight`` of at most ``max_rows`` labelled documents, the same ones on every run.

    Every label gives about as many rows, or all that it has, so that rare ones are learned too; ``weight`` is how many
    labelled documents of its label a row stands for. The rows are chosen by a hash of their id before any text is read,
    so only that many ids are broadcast.
    """
    given = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sizes = given.groupBy("label").agg(F.count("*").alias("n"))
    place_in_label = (F.xxhash64("id") / F.lit(2.0**64) + 0.5) * F.col("n")
    chosen = given.join(F.broadcast(sizes), "label").orderBy(place_in_label, "id", "label").limit(max_rows)
    chosen = chosen.select("id", "label", (F.col("n") / F.count("*").over(Window.partitionBy("label"))).alias("weight"))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")


def intercept_shift(labels: np.ndarray, weights: np.ndarray) -> float:
    """What to add to the intercept of a model of 0/1 labels so that it holds for all labelled documents, not just the sample."""
    ones, zeros = weights[labels == 1], weights[labels == 0]
    return float(np.log(ones[0] / zeros[0])) if len(ones) and len(zeros) else 0.0
