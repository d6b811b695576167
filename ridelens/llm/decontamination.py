"""Benchmark text inside training documents, found through a positional inverted index.

The index is made of shards. Each holds some documents' words as postings: per distinct word the sorted positions at
which it stands. A search takes the windows of the benchmark items (runs of consecutive words), starts at each window's
rarest word and intersects its position list, shifted by the word's offset, with those of the next rarer ones. What is
left are exact occurrences. The same lists answer which items have a window whose words all stand close together in any
order. Shards are searched where they lie; only benchmark text is sent to them, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.texts import ALPHANUMERIC, blocks, words

WINDOW_WORDS = 13
#: A close match is a stretch of so many words that holds every word of a window.
NEAR_WORDS = 20
#: Benchmark text that is broadcast at once.
BLOCK_BYTES = 4 << 20
#: A document is contaminated when at least this share of its words is hit.
CONTAMINATED_SHARE = 0.05

SHARD_SCHEMA = "ids array<{kind}>, firsts array<long>, terms binary, ends binary, positions binary"


class Windows(NamedTuple):
    """Benchmark windows as rows of word hashes, their lengths (a short item has one short window) and items."""

    terms: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    names: list[str | None]


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every document, in shards of about two megabytes of text. Words are runs of ASCII
    letters, digits and non-ASCII characters; A-Z count as a-z. Keep the result as a table to search it repeatedly."""
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            w = words(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(w.hashes, kind="stable")
            terms, begins = np.unique(w.hashes[order], return_index=True)
            ends = np.append(begins[1:], len(order)) if len(terms) else begins
            one = [[batch.column("id").to_pylist()], [w.firsts.tolist()], [terms.tobytes()], [ends.astype(np.int32).tobytes()], [order.astype(np.int32).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(one, shard_type, strict=True)], schema=shard_type)

    id_type = _arrow_type(given)
    shard_type = pa.schema([("ids", pa.list_(id_type)), ("firsts", pa.list_(pa.int64())), ("terms", pa.binary()), ("ends", pa.binary()), ("positions", pa.binary())])
    return given.mapInArrow(shards, SHARD_SCHEMA.format(kind=given.schema["id"].dataType.simpleString()))


def _arrow_type(given: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(given.schema["id"].dataType)


def windows_of(names: list[str | None], texts: pa.Array, size: int) -> Windows:
    """Every window of ``size`` consecutive words of each text; one shorter window for a text with fewer words."""
    w = words(texts, ALPHANUMERIC)
    counts = np.diff(w.firsts)
    per_item = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    items = np.repeat(np.arange(len(counts)), per_item)
    step = np.arange(len(items)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    sizes = np.minimum(counts[items], size)
    at = w.firsts[:-1][items, None] + step[:, None] + np.minimum(np.arange(size), sizes[:, None] - 1)
    rows = w.hashes[at] if len(items) else np.zeros((0, size), np.uint64)
    return Windows(rows, sizes, items, names)


def search_shard(shard: dict, windows: Windows, near_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact occurrences (columns: document, item, first word, end, counted in the document) and pairs of document and
    item that match closely."""
    firsts = np.array(shard["firsts"], np.int64)
    terms, ends, positions = (np.frombuffer(shard[k], kind) for k, kind in (("terms", np.uint64), ("ends", np.int32), ("positions", np.int32)))
    none = np.zeros((0, 4), np.int64), np.zeros((0, 2), np.int64)
    if not len(terms) or not len(windows.terms):
        return none
    lengths = np.diff(ends, prepend=0).astype(np.int64)
    number = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    known = np.flatnonzero((terms[number] == windows.terms).all(axis=1))
    if not len(known):
        return none
    number, sizes, items = number[known], windows.sizes[known], windows.items[known]
    total = firsts[-1] + 2 * near_words + 2
    postings = np.repeat(np.arange(len(terms)), lengths) * total + positions
    rarity = np.argsort(lengths[number], axis=1, kind="stable")
    rarest = number[np.arange(len(number)), rarity[:, 0]]
    window = np.repeat(np.arange(len(number)), lengths[rarest])
    step = np.arange(len(window)) - np.repeat(np.cumsum(lengths[rarest]) - lengths[rarest], lengths[rarest])
    at = positions[(ends[rarest] - lengths[rarest])[window] + step].astype(np.int64)
    document = np.searchsorted(firsts, at, side="right") - 1

    offset = np.minimum(rarity[:, 0], sizes - 1)
    start, w, d = at - offset[window], window, document
    fits = (start >= firsts[d]) & (start + sizes[w] <= firsts[d + 1])
    start, w, d = start[fits], w[fits], d[fits]
    for k in range(1, number.shape[1]):
        place = np.minimum(rarity[w, k], sizes[w] - 1)
        wanted = number[w, place] * total + start + place
        same = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
        start, w, d = start[same], w[same], d[same]
    exact = np.stack([d, items[w], start - firsts[d], start - firsts[d] + sizes[w]], axis=1)

    for k in range(1, number.shape[1]):
        term = number[window, rarity[window, k]]
        low = np.maximum(at - near_words + 1, firsts[document])
        found = np.minimum(np.searchsorted(postings, term * total + low), len(postings) - 1)
        close = postings[found] < term * total + np.minimum(at + near_words, firsts[document + 1])
        close &= postings[found] >= term * total
        window, at, document = window[close], at[close], document[close]
    word_at = np.zeros(len(positions), np.int64)
    word_at[positions] = np.repeat(np.arange(len(terms)), lengths)
    near = {(int(a), int(b)) for a, b in exact[:, :2]}
    for i, p, d in zip(window.tolist(), at.tolist(), document.tolist(), strict=True):
        if (d, int(items[i])) not in near:
            wanted, low, high = set(number[i].tolist()), max(p - near_words + 1, firsts[d]), min(p + near_words, firsts[d + 1])
            around = word_at[low:high].tolist()
            if any(wanted <= set(around[k : k + near_words]) for k in range(max(len(around) - near_words, 0) + 1)):
                near.add((d, int(items[i])))
    return exact, np.array(sorted(near), np.int64).reshape(-1, 2)


def _runs(exact: np.ndarray) -> np.ndarray:
    """Occurrences of one item in one document that touch or overlap, as one."""
    exact = exact[np.lexsort((exact[:, 2], exact[:, 1], exact[:, 0]))]
    begins = np.ones(len(exact), bool)
    begins[1:] = (exact[1:, :2] != exact[:-1, :2]).any(axis=1) | (exact[1:, 2] > exact[:-1, 3])
    out = exact[begins]
    if len(out):
        out[:, 3] = np.maximum.reduceat(exact[:, 3], np.flatnonzero(begins))
    return out


def search_index(
    index: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, near_words: int = NEAR_WORDS, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """For every indexed document its id, ``n_words``, ``matches`` (``item, start, end``: runs of words covered by
    windows of that item) and ``near_items``.

    Items without words match nothing. An item with a null id is matched, with a null name. Documents that share an id
    are reported as one row with their matches together.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {kind}, n_words long, matches array<struct<item: string, start: long, end: long>>, near_items array<string>"

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        sent = index.sparkSession.sparkContext.broadcast(windows_of([r.name for r in rows], pa.array([r.text for r in rows], pa.string()), window_words))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    exact, near = search_shard(shard, sent.value, near_words)
                    matches: list[list] = [[] for _ in shard["ids"]]
                    close: list[list] = [[] for _ in shard["ids"]]
                    for d, item, start, end in _runs(exact).tolist():
                        matches[d].append({"item": sent.value.names[item], "start": start, "end": end})
                    for d, item in near.tolist():
                        close[d].append(sent.value.names[item])
                    types = [pa.int64(), pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard["ids"], batch.schema.field("ids").type.value_type), *(pa.array(x, t) for x, t in zip((np.diff(shard["firsts"]), matches, close), types, strict=True))],
                        names=["id", "n_words", "matches", "near_items"],
                    )

        return index.mapInArrow(run, schema)

    found = search(0)
    for part in range(1, parts):
        found = found.unionByName(search(part).where("size(matches) + size(near_items) > 0"))
    return found.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"), F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items")
    ).withColumnRenamed("id", id_col)


def contamination(docs: DataFrame, benchmark: DataFrame, *, share: float = CONTAMINATED_SHARE, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """For every document ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted distinct ids of items
    with occurrences), ``near_items`` and ``contaminated``: some word is hit, and at least ``share`` of all."""
    found = search_index(build_index(docs, id_col=id_col, text_col=text_col), benchmark, id_col=id_col, **search)
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], m["end"]))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda done, m: F.struct(
            (done["n"] + F.greatest(m["end"] - F.greatest(m["start"], done["reach"]), F.lit(0).cast("long"))).alias("n"), F.greatest(done["reach"], m["end"]).alias("reach")
        ),
        lambda done: done["n"],
    )
    names = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item"]))))
    return found.select(id_col, "n_words", covered.alias("n_hit"), names.alias("items"), "near_items").withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.round(share * F.col("n_words"), 6)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns kept; rows with a null id stay."""
    hit = contamination(docs, benchmark, id_col=id_col, **options).where("contaminated").select(id_col)
    return docs.join(hit, id_col, "left_anti").select(docs.columns)
