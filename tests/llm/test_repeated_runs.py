"""Runs against a plain search of every period. The texts are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest

from ridelens.llm import repeated_runs as rr

SCHEMA = "doc_id long, text string, runs string"


def searched(words):
    """Every maximal stretch of each period, by its smallest period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    kept = set(range(len(words)))
    for (start, length), q in found.items():
        kept -= set(range(start + q, start + length))
    return sorted((s, n, q) for (s, n), q in found.items()), " ".join(words[i] for i in sorted(kept))


def made_up(seed, n=250):
    rng = random.Random(seed)
    out = [None, "", " \n", "a", "a " * 23, "a " * 24, "A a " * 30]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(1, 4)):
            root = rng.choices(["a", "b", "ä", "C,", "c"][: rng.randint(1, 5)], k=rng.choice([1, 2, 5, 12, 13, 16, 17, 22, 40, 90]))
            if rng.random() < 0.3:
                root = ["a"] * rng.randint(5, 60) + ["b"] * rng.randint(1, 3)
            power = rng.choice([1, 2, 3, 3, 4, 7])
            words += (root * (power + 1))[: len(root) * power + rng.choice([-1, 0, 0, 1, 5])]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_plain_search(seed):
    texts = made_up(seed)
    for text, (n, runs, collapsed) in zip(texts, rr.runs_of_texts(pa.array(texts, pa.string())), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (n, [tuple(r) for r in runs], collapsed) == (len(words), *searched(words)), text


def test_a_long_text():
    words = [f"w{k}" for k in range(30_000)]
    words[5_000:20_000] = words[5_000:9_000] * 4
    del words[20_000:]
    (n, runs, _), = rr.runs_of_texts(pa.array([" ".join(words)]))
    assert (n, runs) == (20_000, [(5_000, 15_000, 4_000)])


def test_rows(spark):
    rows = [(1, "x y " * 20, "z"), (1, "x y " * 20, "z"), (None, None, "z")]
    got = rr.repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_words, r.collapsed) for r in got) == [(0, ""), (40, "x y"), (40, "x y")]
    assert rr.repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0
