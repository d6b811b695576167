"""Stretches of text that occur earlier in the corpus, found by prefix-free parsing.

A rolling hash cuts every document into phrases: among the windows inside each stretch of the match length, the one with
the least hash is the trigger, and all starts with the same trigger form one phrase. Equal stretches have equal triggers
wherever they stand, so they meet in phrases with the same trigger. The parse says which phrases a document is made of,
and the dictionary holds each distinct phrase with the first document that has it.

A phrase that occurs earlier as a whole is repeated at all its starts. Only dictionary phrases that share their trigger
with another one can repeat in part. Their suffixes are compared by the match length's first bytes, ranked by the
order of documents in the corpus. Text that never repeats is not shuffled, nor are its positions. The parse is cheap and
is made anew where it is needed, which keeps it off the disks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.llm.key_filter import key_filter, may_hold
from ridelens.llm.texts import ByteHashes, blocks, mix, text_bytes
from ridelens.sources.tables import shared_dir

MATCH_BYTES = 100
#: A run of repeated starts is stored as its first start times this number, plus their count.
MOST_STARTS = 1 << 20


class Phrases(NamedTuple):
    """Phrases of several documents: trigger and phrase hash, document, first start in the document and number of starts."""

    triggers: np.ndarray
    phrases: np.ndarray
    documents: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    hashes: ByteHashes
    offsets: np.ndarray


def parse(texts: pa.Array, size: int) -> Phrases:
    """The phrases of each text; a text shorter than ``size`` bytes has none."""
    data, offsets = text_bytes(texts)
    hashes, window = ByteHashes(data), max(size // 2, 1)
    rolled = hashes.rolled(window)
    reach = size - window + 1
    starts_of = np.maximum(np.diff(offsets) - size + 1, 0)
    none = np.zeros(0, np.int64)
    if not starts_of.any():
        return Phrases(none.view(np.uint64), none.view(np.uint64), none, none, none, hashes, offsets)
    least = (rolled & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolled), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[: span - reach], least[reach - span :])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    changes = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1
    has_start = starts_of > 0
    low = np.unique(np.concatenate([changes, offsets[:-1][has_start], (offsets[:-1] + starts_of)[has_start]]))
    document = np.searchsorted(offsets, low, side="right") - 1
    valid = np.flatnonzero((low < offsets[-1]) & (low < (offsets[:-1] + starts_of)[np.minimum(document, len(starts_of) - 1)]))
    counts = low[np.minimum(valid + 1, len(low) - 1)] - low[valid]
    low, document = low[valid], document[valid]
    anchor = trigger[low].astype(np.int64)
    whole = hashes.between(low, low + counts - 1 + size) + (anchor - low).astype(np.uint64) * np.uint64(2 * size + 1) + counts.astype(np.uint64)
    return Phrases(mix(rolled[anchor]), mix(whole), document, low - offsets[document], counts, hashes, offsets)


def _again(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each key stands earlier in the same document; entries are in order of position."""
    order = np.lexsort((np.arange(len(keys)), keys, documents))
    same = np.zeros(len(keys), bool)
    if len(keys):
        same[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (documents[order[1:]] == documents[order[:-1]])
    return same


def _entry_keys(phrases: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(phrases ^ (ids * np.uint64(0x9E3779B97F4A7C15)))


def repeated_spans(docs: DataFrame, *, match_bytes: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    A byte is removed when a stretch of ``match_bytes`` UTF-8 bytes around it also starts earlier: in a document with a
    smaller id, or further to the front of the same one. Stretches never cross documents and are judged on the whole
    input; they are shorter than ``MOST_STARTS``. Null texts are empty. Ids are integers; rows that share an id are treated alike, and count as one place in
    the corpus order. Rows with a null id are returned whole. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = given.where("id is not null")

    def parsed(make: Callable[[Phrases, np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "text", 1 << 18):
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in make(parse(batch.column("text"), match_bytes), batch.column("id").to_numpy()).items()})

        return known.mapInArrow(run, schema)

    def triggers(p: Phrases, _: np.ndarray) -> dict[str, np.ndarray]:
        distinct, counts = np.unique(p.triggers, return_counts=True)
        return {"trigger": distinct.view(np.int64), "more": counts > 1}

    context = docs.sparkSession.sparkContext
    seen = parsed(triggers, "trigger long, more boolean").groupBy("trigger").agg(F.count("*").alias("n"), F.max("more").alias("more"))
    repeated = context.broadcast(key_filter(seen.where("n > 1 or more").select("trigger")))

    def phrases(p: Phrases, ids: np.ndarray) -> dict[str, np.ndarray]:
        again = _again(p.phrases, p.documents)
        k = np.flatnonzero(may_hold(repeated.value, p.triggers))
        return {"trigger": p.triggers[k].view(np.int64), "phrase": p.phrases[k].view(np.int64), "id": ids[p.documents[k]], "start": p.starts[k], "n": p.counts[k], "again": again[k]}

    parse_table = parsed(phrases, "trigger long, phrase long, id long, start long, n long, again boolean")
    dictionary = parse_table.groupBy("phrase").agg(F.min("id").alias("first_id"), F.min("trigger").alias("trigger"), F.count("*").alias("n")).checkpoint()
    later = parse_table.select("phrase", "id", "start", "n", "again").join(dictionary.where("n > 1").select("phrase", "first_id"), "phrase")
    whole = later.where("again or id > first_id").select("id", "start", "n")

    def entry_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _entry_keys(*(batch.column(k).to_numpy().view(np.uint64) for k in ("phrase", "first_id")))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["entry"])

    shared = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1").select("trigger")
    partly = dictionary.join(shared, "trigger", "left_semi").select("phrase", "first_id")
    entries = context.broadcast(key_filter(partly.mapInArrow(entry_keys, "entry long")))

    def suffixes(p: Phrases, ids: np.ndarray) -> dict[str, np.ndarray]:
        first = ~_again(p.phrases, p.documents)
        k = np.flatnonzero(first & may_hold(entries.value, _entry_keys(p.phrases, ids[p.documents].view(np.uint64))))
        document = np.repeat(p.documents[k], p.counts[k])
        start = np.repeat(p.starts[k] - np.cumsum(p.counts[k]) + p.counts[k], p.counts[k]) + np.arange(len(document))
        at = p.offsets[document] + start
        heads = p.hashes.between(at, at + match_bytes)
        return {"head": heads.view(np.int64), "id": ids[document], "start": start, "again": _again(heads, document)}

    first_id = F.first("id").over(Window.partitionBy("head").orderBy("id"))
    heads = parsed(suffixes, "head long, id long, start long, again boolean").withColumn("first_id", first_id)
    single = heads.where("again or id > first_id").select("id", "start", F.lit(1).cast("long").alias("n"))
    runs = whole.unionByName(single).groupBy("id").agg(F.collect_list(F.col("start") * MOST_STARTS + F.col("n")).alias("runs")).checkpoint()
    with_runs = context.broadcast(key_filter(runs.select("id")))

    def has_runs(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column("id")
        return may_hold(with_runs.value, pc.fill_null(ids, 0).to_numpy().view(np.uint64)) & ids.is_valid().to_numpy(zero_copy_only=False)

    def to_join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has_runs(batch)))

    def unchanged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pa.array(~has_runs(batch)))
            kept = pc.fill_null(rest.column("text"), "").cast(pa.binary())
            zeros = pa.array(np.zeros(len(rest), np.int64))
            yield pa.RecordBatch.from_arrays([rest.column("id"), pc.binary_length(kept).cast(pa.int64()), zeros, zeros, kept], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    start, n = np.divmod(found.values.to_numpy(), MOST_STARTS)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n - 1 + match_bytes, -1)
                gone = np.cumsum(change)[:-1] > 0
                out.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),), strict=True))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    joined = given.mapInArrow(to_join, given.schema).join(runs, "id", "left").mapInArrow(remove, result)
    return given.mapInArrow(unchanged, result).unionByName(joined).withColumnRenamed("id", id_col)
