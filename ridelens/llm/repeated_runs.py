"""Finds stretches of text that repeat with a period: the same words over and over.

A run is a stretch of words that equal the word one period earlier, at least three periods and ``MIN_LENGTH`` words long,
and cannot be extended. Runs of short periods are found by comparing the text with itself, shifted by each of them.

Longer periods come from string synchronising sets. At each scale, a power of two, hashes select positions by the words
that follow them alone, so that equal stretches have their positions at equal places; every stretch of the scale's length
has one. Two following positions with equal surroundings propose their distance as a period. The surroundings are at
least as long as the periods looked for at that step, which rules out distances other than the smallest period. Where the
text has one of the shorter periods found before, selected positions would lie close and propose nothing new; they are
left out. Each proposal is extended to both sides by comparing hashes, and then checked on the words themselves.

All documents of a block are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm import texts

#: Fewest words of a run, and the longest period that is looked for by shifting.
MIN_LENGTH = 24
SHORT_PERIODS = 12

FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _Sequence:
    """Words of some documents as numbers, with a number of its own after each document, and hashes of their stretches."""

    def __init__(self, words: np.ndarray, document: np.ndarray):
        self.words, self.document = words, document
        up, self._down = texts.powers(len(words) + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return texts.mix((self._sums[starts + length] - self._sums[starts]) * self._down[starts])

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words from positions ``a`` and ``b`` on (or before them, for step -1) are equal."""
        room = np.minimum(len(self.words) - a, len(self.words) - b) if step > 0 else np.minimum(a, b)
        reach = np.zeros(len(a), np.int64)
        for bit in range(int(len(self.words)).bit_length(), -1, -1):
            longer = reach + (1 << bit)
            fits = np.flatnonzero(longer <= room)
            back = longer[fits] if step < 0 else 0
            same = self.hashes(a[fits] - back, longer[fits]) == self.hashes(b[fits] - back, longer[fits])
            reach[fits[same]] = longer[fits[same]]
        return reach


def _selected(seq: _Sequence, scale: int) -> np.ndarray:
    """Positions whose following ``scale`` words, or those after them, have the least hash from there to ``scale`` further on."""
    count = len(seq.words) - 2 * scale
    if count <= 0:
        return np.zeros(0, np.int64)
    names = seq.hashes(np.arange(len(seq.words) - scale + 1), scale)
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])[:count]
    return np.flatnonzero((least == names[:count]) | (least == names[scale : scale + count]))


def _proposals(seq: _Sequence, at: np.ndarray, before: int, after: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances to the next position of the document with equal surroundings, from ``shortest`` on."""
    at = at[(at >= before) & (at + after <= len(seq.words))]
    names = texts.mix(seq.hashes(at - before, before + after) + seq.document[at].astype(np.uint64))
    order = np.lexsort((at, names))
    names, at = names[order], at[order]
    distance = at[1:] - at[:-1]
    good = (names[1:] == names[:-1]) & (distance >= shortest) & (distance <= before + after)
    return at[:-1][good], distance[good]


def _is_power(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the first period of a run repeats a shorter stretch."""
    root = words[start : start + period]
    return any(period % f == 0 and np.array_equal(root[period // f :], root[: period - period // f]) for f in range(2, period + 1))


def _short_runs(words: np.ndarray) -> list[Run]:
    runs = []
    for period in range(1, min(SHORT_PERIODS, len(words) // 3) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for k in np.flatnonzero(lengths >= max(MIN_LENGTH, 3 * period)):
            if not _is_power(words, starts[k], period):
                runs.append(Run(int(starts[k]), int(lengths[k]), period))
    return runs


def _within(seq: _Sequence, runs: list[Run], scale: int) -> np.ndarray:
    """Positions whose following two scales of words have a period of at most a third of the scale."""
    depth = np.zeros(len(seq.words) + 1, np.int64)
    for start, length, period in runs:
        if 3 * period <= scale and length >= 2 * scale:
            depth[start] += 1
            depth[start + length - 2 * scale + 1] -= 1
    return np.cumsum(depth[:-1]) > 0


def find_runs(words: np.ndarray, firsts: np.ndarray) -> list[Run]:
    """All runs of several documents, given their words as 64-bit numbers and each one's first word (plus the end)."""
    counts = np.diff(firsts)
    document = np.repeat(np.arange(len(counts)), counts + 1)
    # Ends of documents get numbers of their own, so that nothing equals a stretch across them.
    joined = texts.mix(np.arange(1, len(document) + 1, dtype=np.uint64))
    place = np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)
    joined[place] = words
    runs, seen = _short_runs(joined), set()
    seq, offset, least, scale = _Sequence(joined, document), np.arange(len(joined)), SHORT_PERIODS + 1, 0
    while 3 * least <= counts.max(initial=0):
        most = least * 4 // 3
        if scale != 1 << ((most // 3).bit_length() - 1):
            scale = 1 << ((most // 3).bit_length() - 1)
            # Only documents with room for three periods go on.
            long = np.flatnonzero(counts[document] >= 3 * least)
            seq, offset = _Sequence(joined[long], document[long]), long
            here = np.searchsorted(offset, [r.start for r in runs])
            kept = [Run(int(h), r.length, r.period) for h, r in zip(here, runs, strict=True) if h < len(offset) and offset[h] == r.start]
            at = _selected(seq, scale)
            at = at[~_within(seq, kept, scale)[at]]
        for before in (0, most // 3):
            position, period = _proposals(seq, at, before, most - before, least)
            left = seq.common(position, position + period, -1)
            length = left + seq.common(position, position + period, 1) + period
            starts = offset[position - left]
            for k in np.flatnonzero(length >= np.maximum(MIN_LENGTH, 3 * period)):
                run = Run(int(starts[k]), int(length[k]), int(period[k]))
                if run not in seen:
                    seen.add(run)
                    same = np.array_equal(joined[run.start : run.start + run.length - run.period], joined[run.start + run.period : run.start + run.length])
                    if same and not _is_power(joined, run.start, run.period):
                        runs.append(run)
        least = most + 1
    # Back to numbers of words without the ends of documents.
    return sorted(Run(r.start - int(document[r.start]), r.length, r.period) for r in runs)


def _repeating(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Documents in which some stretch of a third of the least run occurs twice; others have no runs."""
    size = MIN_LENGTH // 3
    names, document = texts.ngrams(texts.Words(words, words, words, firsts), size)
    order = np.lexsort((names, document))
    names, document = names[order], document[order]
    return np.unique(document[1:][(names[1:] == names[:-1]) & (document[1:] == document[:-1])])


def runs_of_texts(column: pa.Array) -> list[tuple[int, list[Run], str]]:
    """Each text's number of words, its runs, and its words without those that a run repeats, joined by single spaces."""
    data, _ = texts.text_bytes(column)
    found = texts.words(column)
    exact = texts.ByteHashes(data).between(found.starts, found.ends)
    chosen = _repeating(exact, found.firsts)
    counts = np.diff(found.firsts)
    runs: dict[int, list[Run]] = {}
    if len(chosen):
        firsts = np.concatenate([[0], np.cumsum(counts[chosen])])
        words = np.concatenate([exact[found.firsts[k] : found.firsts[k + 1]] for k in chosen])
        for run in find_runs(words, firsts):
            k = int(np.searchsorted(firsts, run.start, side="right")) - 1
            runs.setdefault(int(chosen[k]), []).append(run._replace(start=run.start - int(firsts[k])))
    out, raw = [], data.tobytes()
    for k, (a, b) in enumerate(zip(found.firsts, found.firsts[1:], strict=False)):
        words = [raw[s:e] for s, e in zip(found.starts[a:b].tolist(), found.ends[a:b].tolist(), strict=True)]
        mine = runs.get(k, [])
        if mine:
            dropped = np.zeros(len(words) + 1, np.int64)
            for start, length, period in mine:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        out.append((int(b - a), mine, b" ".join(words).decode()))
    return out


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``); others of its columns are ignored.

    ``runs`` lists first word (from 0), length in words and smallest period, by start and period. ``collapsed`` is the
    text with one period left of each run, its words joined by single spaces. Words are separated by white space; a
    null or empty text has none.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, "text"):
            counts, runs, collapsed = zip(*runs_of_texts(block.column("text")), strict=True)
            listed = pa.array([[r._asdict() for r in rs] for rs in runs], pa.list_(run))
            columns = [block.column("doc_id"), pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")
