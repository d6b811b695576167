import random
import re

import numpy as np
import pytest

from ridelens.llm import near_duplicates as nd
from ridelens.llm.components import connected_components
from ridelens.llm.texts import shingle_sets

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, size, percent):
    """Group ids by comparing every pair of shingle sets."""
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited_copies(seed, bases=6, copies=25, words=120):
    """Made-up texts: copies of a few bases with none to a fifth of their words changed, so that groups form chains."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(bases):
        base = rng.choices(vocabulary, k=rng.choice([3, 9, words, words * 3]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunk", [nd.CHUNK_SHINGLES, 1500])
@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, size, percent, chunk):
    monkeypatch.setattr(nd, "CHUNK_SHINGLES", chunk)
    odd = [None, "", " \t\n ", "one", "ONE", "one two", "One  Two", "é", "É", "a b c", "a b c d", "x " * 5000]
    rows = [(i * 7 - 50, text, "clash") for i, text in enumerate([*edited_copies(size), *odd])]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(7), shingle_words=size, similarity=percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_many_short_texts_of_one_template_are_dealt_over_tasks(spark, monkeypatch):
    compare = nd.linked_groups

    def compare_few(sets, *options):
        assert len(sets) <= 100, "too many texts in one task"
        return compare(sets, *options)

    monkeypatch.setattr(nd, "linked_groups", compare_few)
    monkeypatch.setattr(nd, "CHUNK_DOCUMENTS", 30, raising=False)
    same = "your driver has accepted the offer and will arrive at the main station entrance in about"
    rows = [(k, f"{same} {k} minutes", "") for k in range(300)]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 5, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "the quick brown fox jumps over the lazy dog again"
    rows = [(5, text, "a"), (3, text, "b"), (9, "something else", "c"), (9, "something else", "c"), (None, text, "d")]
    kept = nd.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[2], rows[3], rows[4]], key=str)


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_registers_estimate_similarity():
    import pyarrow as pa

    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(3000)]
    a, b = shingle_sets(pa.array([" ".join(words[:2000]), " ".join(words[500:2500])]), 1)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    signatures = nd.registers([a, b], 2000)
    assert abs(nd.estimate(signatures[0], signatures[1:])[0] - true) < 0.05


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(100)] + [(200, 201), (201, 200), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 0 for k in range(101)}, 200: 200, 201: 200}
    assert len(got) == 103
