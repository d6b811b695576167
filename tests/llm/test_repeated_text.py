import random

import pytest

from ridelens.llm.repeated_text import repeated_spans

SCHEMA = "doc_id long, text string, n_bytes string"


def brute_force(rows, size):
    first, out = {}, {}
    for i, text, _ in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - size + 1):
            if data[p : p + size] in first:
                gone[p : p + size] = [True] * size
            first.setdefault(data[p : p + size], (i, p))
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("size", [100, 7])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    text = lambda n: "".join(rng.choice(["ab", "é", " ", "c", "\n", "Wort"]) for _ in range(n))
    passages = [text(rng.choice([30, 60, 200])) for _ in range(6)]
    rows = [(k * 3 - 20, "".join(rng.choice([text(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(6))), "c") for k in range(70)]
    rows += [(500, "a" * 1000, "c"), (501, "a" * 300 + "b", "c"), (502, "xy" * 400, "c"), (503, None, "c"), (504, "", "c"), (505, "b" * (size - 1), "c"), (506, "b" * size, "c")]
    rows += [(507, rows[5][1], "c"), (508, rows[5][1], "c"), (509, "q" + passages[0] + "q" + passages[0][:-3], "c")]
    got = repeated_spans(spark.createDataFrame(rows, SCHEMA).repartition(6), match_bytes=size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute_force(rows, size)


def test_repeated_and_null_ids_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=300))
    rows = [(1, text, "c"), (1, text, "c"), (None, text, "c"), (2, text, "c")]
    got = repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("1", 0), ("2", 300), ("None", 0)]
    assert repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0
