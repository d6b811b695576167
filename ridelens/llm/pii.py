"""Personal data and credentials in texts, from fixed patterns and a span classifier trained without labels.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns whose matches always count. Other long
tokens with digits are candidates for credentials. Several weak labelers vote on each: known key formats, the words in
front, a gazetteer of harmless terms, and how the token is made up. Expectation-maximisation finds from the counts of all
vote patterns in the corpus how far each labeler can be trusted, and so how likely each pattern is a credential. A
logistic span classifier learns these probabilities from the votes and the shape of the token, and decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.ftrl import sigmoid
from ridelens.llm.texts import blocks

#: Kinds of the fixed patterns, in the order in which spans are listed; credentials found by the classifier follow.
KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"

MAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token of key characters, at least 12 long and with a digit.
TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+")

KEY_FORMATS = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9]{20,}|eyJ[A-Za-z0-9_-]{10,}|(?:[0-9a-f]{2}){8,}")
KEY_WORDS = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?|bearer)[\"']?\s{0,3}[:=]?\s{0,3}[\"']?$")
HARMLESS = re.compile(r"(?i)https?|www|html|isbn|issn|doi|utf|iso|rfc|version|license|chapter|section|figure|page")
WORD_PART = re.compile(r"[a-z]{6,}|[A-Z][a-z]{4,}")
LABELERS = 5


class Model(NamedTuple):
    """Weights of the span classifier by feature, the first being the intercept."""

    weights: np.ndarray


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each @ is looked at once, so that long runs of letters cost no more than their length."""
    low = 0
    at = text.find("@")
    while at >= 0:
        local = text[low:at]
        start = low + len(local.rstrip(MAIL_LOCAL))
        domain = MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every match of the fixed patterns, by kind and start, in code points."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        first = text[m.start() : m.start(1) - 1]
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in (first, *m.groups())):
            found.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """``start, end, features`` of each token that no span covers: the labelers' votes (1 for, -1 against, 0 none), then
    classes of its length and make-up."""
    covered = bytearray(len(text)) if taken else b""
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if 1 in covered[start:end]:
            continue
        token, before = m.group(), text[max(start - 24, 0) : start]
        switches = len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", token))
        digits = sum(c.isdigit() for c in token)
        votes = (
            int(bool(KEY_FORMATS.fullmatch(token)) and digits < len(token)),
            int(bool(KEY_WORDS.search(before))),
            -int(bool(HARMLESS.search(token))),
            1 if switches >= 4 else -1 if switches == 0 or digits == len(token) else 0,
            -int(bool(WORD_PART.search(token))),
        )
        yield start, end, (*votes, min(len(token) // 8, 5), 2 * (digits * 2 > len(token)) + token.isalnum())


def _encoded(features: np.ndarray) -> np.ndarray:
    """One column for each labeler and vote, length class and make-up class, after a constant."""
    votes = (features[:, :LABELERS, None] == np.array([-1, 1])).reshape(len(features), -1)
    rest = [features[:, LABELERS, None] == np.arange(6), features[:, LABELERS + 1, None] == np.arange(4)]
    return np.concatenate([np.ones((len(features), 1)), votes, *rest], axis=1).astype(float)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """By expectation-maximisation: the chance that each vote pattern is a credential, and the chance of each vote (-1,
    0, 1) of each labeler given that the token is none or is one."""
    is_vote = votes[:, :, None] == np.array([-1, 0, 1])
    chance = sigmoid(2.0 * votes.sum(axis=1) - 1)
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance], axis=1) * counts[:, None]
        given = np.einsum("pc,plv->clv", weight, is_vote) + np.array([[1.5, 1.0, 0.5], [0.5, 1.0, 1.5]])[:, None]
        given /= given.sum(axis=2, keepdims=True)
        log = np.einsum("plv,clv->pc", is_vote, np.log(given)) + np.log((weight.sum(axis=0) + 1) / (counts.sum() + 2))
        chance = sigmoid(log[:, 1] - log[:, 0])
    return chance, given


def fit(docs: DataFrame, *, text_col: str = "text") -> Model:
    """The span classifier for this corpus, from the votes on every candidate in it.

    Tasks send counts of distinct feature patterns, of which there can be a few thousand at most. Without any candidate
    nothing is found beyond the fixed patterns.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            rows = [list(f) for t in batch.column(0) if (text := t.as_py()) and TOKEN.search(text) for *_, f in candidates(text, pattern_spans(text))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], names=["features"])

    counted = docs.select(F.col(text_col).cast("string").alias(text_col)).mapInArrow(count, "features array<int>").groupBy("features").count().orderBy("features").collect()
    if not counted:
        return Model(np.array([-10.0]))
    features, counts = np.array([r["features"] for r in counted]), np.array([r["count"] for r in counted], float)
    chance, _ = reliabilities(features[:, :LABELERS], counts)
    x, weights = _encoded(features), np.zeros(_encoded(features[:1]).shape[1])
    scale = np.sqrt(counts)
    for _ in range(30):
        p = sigmoid(x @ weights)
        curvature = (x * (scale * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + 0.05 * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, x.T @ (scale * (p - chance)) + 0.05 * weights)
    return Model(weights)


def all_spans(text: str, model: Model) -> list[tuple[str, int, int]]:
    """The fixed patterns' spans, then the credentials that the classifier finds."""
    found = pattern_spans(text)
    tokens = list(candidates(text, found)) if len(model.weights) > 1 else []
    if tokens:
        likely = sigmoid(_encoded(np.array([f for *_, f in tokens])) @ model.weights) > 0.5
        found += [(CREDENTIAL, a, b) for (a, b, _), yes in zip(tokens, likely, strict=True) if yes]
    return found


_SUSPECT = re.compile("[0-9@]")


def personal_data(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (``kind, start, end`` in code points, end exclusive) of every row, from its whole text.

    Spans are ordered by kind, as in ``KINDS`` and then credentials, and by start. Null and empty texts have none.
    Other columns are ignored.
    """
    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "_text"):
            rows = [all_spans(text, model) if (text := t.as_py()) and _SUSPECT.search(text) else [] for t in batch.column(1)]
            spans = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], names=[id_col, "spans"])

    return given.mapInArrow(run, f"`{id_col}` {given.schema[0].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>")


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named after the first."""
    out, reach = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= reach:
            out += [text[reach:start], f"[{kind}]"]
        reach = max(reach, end)
    return "".join([*out, text[reach:]])


def without_personal_data(docs: DataFrame, model: Model, *, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` redacted; all rows and columns stay, and null texts stay null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            texts = [redacted(t, all_spans(t, model)) if t and _SUSPECT.search(t) else t for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
