"""Near-duplicate documents by HyperMinHash signatures, confirmed on their full shingle sets.

A signature has a number of registers. The hashes of a document's shingles are dealt over them; each keeps its least
hash, compressed to the count of leading zeros and the ten bits behind them. Bands of registers are the keys under
which similar documents meet. Documents with equal shingle sets are one class and only their least id goes on.

Meeting in a band only puts documents into the same cluster, which is wider than a group of near-duplicates. Inside a
cluster the links are decided: the registers estimate the Jaccard similarity, corrected for compressed registers that
agree by chance, and pairs not clearly below the threshold are compared on their full sets. A search from document to
document visits each once, so that no list of pairs arises. A cluster too large for one task is cut into chunks and
every pair of chunks is one task; nothing is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.texts import blocks, mix, shingle_sets
from ridelens.sources.tables import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
#: Bits kept of each register's hash behind its leading zeros.
MANTISSA_BITS = 10
#: Chance that two documents right at the threshold share no band.
MISS = 1e-5
#: Shingles and documents of one chunk of a cluster, about. Short texts have few shingles, but each has a full signature.
CHUNK_SHINGLES = 2_000_000
CHUNK_DOCUMENTS = 5_000


def band_rows(similarity: float, bands: int = BANDS, miss: float = MISS) -> int:
    """The most registers a band may have so that documents at the threshold are missed with at most this chance."""
    rows = 1
    while (1 - similarity ** (rows + 1)) ** bands <= miss:
        rows += 1
    return rows


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of compressed registers for each set of sorted hashes. A register without a hash borrows from another, in an order that is the same for all sets."""
    out, full = np.zeros((len(sets), count), np.uint16), np.zeros((len(sets), count), bool)
    sizes = np.array([len(s) for s in sets])
    if not sizes.sum():
        return out
    hashes = np.concatenate(sets)
    slot = np.repeat(np.arange(len(sets)) * count, sizes) + (((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.diff(slot, prepend=-1))
    rest = hashes[least] * np.uint64(count) | np.uint64(1 << MANTISSA_BITS)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 53).astype(np.uint64)
    bits = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out.flat[slot[least]] = (zeros << np.uint64(MANTISSA_BITS)) | bits
    full.flat[slot[least]] = True
    rows, columns = np.nonzero(~full & (sizes > 0)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        if attempt <= 4 * count:
            lender = (mix((columns + attempt * count).astype(np.uint64)) % np.uint64(count)).astype(np.int64)
        else:
            lender = (columns + attempt) % count
        lent = full[rows, lender]
        out[rows[lent], columns[lent]] = out[rows[lent], lender[lent]]
        rows, columns = rows[~lent], columns[~lent]
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    factors = mix(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    products = (signatures.astype(np.uint64) + np.uint64(1)) * factors
    return mix(products.reshape(len(signatures), -1, rows).sum(axis=2, dtype=np.uint64)).view(np.int64)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a signature with each of many, without the share of registers that agree by chance."""
    chance = 2.0**-MANTISSA_BITS / 3
    return ((many == one).mean(axis=1) - chance) / (1 - chance)


def linked_groups(sets: list[np.ndarray], similarity: float, signature_size: int) -> np.ndarray:
    """For each set the index of the first set it is connected to by links of at least this similarity."""
    signatures = registers(sets, signature_size)
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    items = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(numbers.max() + 1, bool)
    margin = 6 * np.sqrt(similarity * (1 - similarity) / signature_size)
    group = np.full(len(sets), -1)
    left = np.arange(len(sets))
    queue: list[int] = []
    while len(left) or queue:
        if not queue:
            group[left[0]] = left[0]
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        if not len(left):
            break
        near = np.flatnonzero(estimate(signatures[at], signatures[left]) >= similarity - margin)
        near = near[np.minimum(sizes[left[near]], sizes[at]) >= (similarity - 1e-9) * np.maximum(sizes[left[near]], sizes[at])]
        if not len(near):
            continue
        marked[items[at]] = True
        found = left[near]
        begins = np.cumsum([0, *sizes[found][:-1]])
        both = np.add.reduceat(marked[np.concatenate([items[k] for k in found])], begins, dtype=np.int64)
        marked[items[at]] = False
        linked = near[both >= (similarity - 1e-12) * (sizes[found] + sizes[at] - both)]
        group[left[linked]] = group[at]
        queue.extend(left[linked].tolist())
        left = np.delete(left, linked)
    return group


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row its id, ``n_shingles``, ``component_id`` (the least id reachable over links) and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``similarity``. Words end at white space and A-Z count as a-z. A document with fewer words is one shingle; one
    without words (or with a null text) is linked with nothing. ``kept`` marks one id of each group, the least. Rows
    that repeat an id are all returned; a row with a null id stands alone and is kept. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = band_rows(similarity)
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle_words)
            keys = band_keys(registers(sets, BANDS * rows), rows)
            counts = [len(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(keys.reshape(-1))),
                ],
                names=["id", "n_shingles", "content", "bands"],
            )

    found = given.mapInArrow(features, f"id {kind}, n_shingles long, content binary, bands array<long>").checkpoint()
    classes = found.where("n_shingles > 0 and id is not null").groupBy("content").agg(F.min("id").alias("class_id")).checkpoint()

    keyed = found.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    clusters = connected_components(keyed.join(shared, "band").where("id <> first").select("id", "first").distinct()).checkpoint()

    sized = clusters.join(found.select(F.col("id").alias("node"), "n_shingles").distinct(), "node")
    needed = F.greatest(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES), F.ceil(F.count("*") / CHUNK_DOCUMENTS)).cast("int")
    chunks = sized.groupBy("component").agg(needed.alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = (
        clusters.join(chunks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(F.col("node").alias("id"), "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def confirm(table: pa.Table) -> pa.Table:
        sets = [s for batch in blocks(table.to_batches(), "text") for s in shingle_sets(batch.column("text"), shingle_words)]
        group = linked_groups(sets, similarity, BANDS * rows)
        ids = table.column("id").combine_chunks()
        return pa.table({"id": ids, "first": ids.take(pa.array(group))})

    links = dealt.join(given.dropDuplicates(["id"]), "id").groupBy("component", "i", "j").applyInArrow(confirm, f"id {kind}, first {kind}")
    groups = connected_components(links.where("id <> first"))

    return (
        found.select("id", "n_shingles", "content")
        .join(classes, "content", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id", "id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates, all columns kept."""
    dropped = near_duplicate_groups(docs, id_col=id_col, **options).where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
