import random
import re

import pytest

from ridelens.llm import decontamination as dc

DOCS, ITEMS = "doc_id long, text string, items string", "item_id string, text string, n_words int"


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, size):
    out = {}
    for i, text, _ in docs:
        w = tokens(text)
        hit, found = set(), set()
        for name, item, _ in items:
            q = tokens(item)
            for k in range(max(len(q) - size + 1, 1) if q else 0):
                window = q[k : k + size]
                for s in range(len(w) - len(window) + 1):
                    if w[s : s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add(name)
        out[i] = (len(w), len(hit), sorted(x for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("block", [dc.BLOCK_BYTES, 300])
def test_hits_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["The", "of", "and", "ün", "x1", "ab-cd", "E"]) for _ in range(n))
    items = [(str(k), text(rng.choice([2, 5, 6, 20])), 0) for k in range(12)] + [("n", None, 0), ("e", " .! ", 0), (None, "rare words here", 0), ("3", text(9), 0)]
    docs = [(k, text(rng.choice([1, 4, 30, 200])) + " " + (rng.choice(items)[1] or "").upper() + text(3), "clash") for k in range(60)]
    docs += [(100, None, "c"), (101, "", "c"), (102, "rare. WORDS, here", "c"), (103, "rare words", "c")]
    got = dc.contamination(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), window_words=6).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == brute_force(docs, items, 6)


def test_close_matches_in_any_order(spark):
    docs = [(1, "d x c x b x a", "c"), (2, "a b c " + "x " * 30 + "d", "c"), (3, "a b c d", "c")]
    items = spark.createDataFrame([("q", "a b c d", 4)], ITEMS)
    got = dc.contamination(spark.createDataFrame(docs, DOCS).coalesce(1), items, near_words=7).collect()
    assert {r.doc_id: (r.near_items, r["items"]) for r in got} == {1: (["q"], []), 2: ([], []), 3: (["q"], ["q"])}


def test_contaminated_rows_leave_and_columns_stay(spark):
    docs = [(1, "a b c d", "c"), (2, "other text", "c"), (2, "other text", "c"), (None, "a b c d", "c")]
    items = spark.createDataFrame([("q", "a b c d", 4)], ITEMS)
    kept = dc.without_contaminated(spark.createDataFrame(docs, DOCS), items)
    assert kept.columns == ["doc_id", "text", "items"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(docs[1:], key=str)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "c")], DOCS)
    assert dc.contamination(none, spark.createDataFrame([], ITEMS)).count() == 0
    assert [r.n_hit for r in dc.contamination(some, spark.createDataFrame([], ITEMS)).collect()] == [0]
