import pytest

from ridelens.llm.mixing import mixed_documents, mixing_plan

SCHEMA = "doc_id long, text string, source string, repetition string"


def water_filled(sizes, weights, share, most):
    """Targets by repeated clamping, in plain Python."""
    wanted, fixed = share * sum(sizes.values()), {s: 0.0 for s in sizes if not weights.get(s) or not sizes[s]}
    while free := [s for s in sizes if s not in fixed]:
        level = (wanted - sum(fixed.values())) / sum(weights[s] for s in free)
        over = [s for s in free if weights[s] * level > most * sizes[s]]
        if not over:
            return fixed | {s: weights[s] * level for s in free}
        fixed |= {s: most * sizes[s] for s in over}
    return fixed


@pytest.mark.parametrize("share", [0.2, 1.5, 5.0])
def test_targets_and_words_taken(spark, share):
    rows = [(k, "w " * (k * 37 % 90), ["a", "a", "a", "b", None, "c", "d"][k % 7], "c") for k in range(400)] + [(900, None, "e", "c"), (901, "x", "f", "c")]
    weights = {"a": 2.0, "b": 5.0, None: 1.0, "c": 5.0, "e": 1.0, "f": 9.0}
    docs = spark.createDataFrame(rows, SCHEMA)
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = {r.doc_id: r for r in mixing_plan(docs.repartition(6), table, share=share).collect()}
    source, size = {r[0]: r[2] for r in rows}, {r[0]: len((r[1] or "").split()) for r in rows}
    sizes = {s: sum(n for i, n in size.items() if source[i] == s) for s in {*source.values()}}
    targets = water_filled(sizes, weights, share, 2.0)
    assert len(got) == len(rows)
    for i, r in got.items():
        assert (r.size, r.source_size) == (size[i], sizes[source[i]]) and r.target == pytest.approx(targets[source[i]])
        assert 0 <= r.taken <= 2 * r.size
    for s in sizes:
        assert sum(r.taken for i, r in got.items() if source[i] == s) == pytest.approx(targets[s], abs=0.51)
    assert {i: r.taken for i, r in got.items()} == {r.doc_id: r.taken for r in mixing_plan(docs.repartition(3), table, share=share).collect()}

    mixed = mixed_documents(docs, table, share=share)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {i: r.taken for i, r in got.items() if r.taken}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    docs = spark.createDataFrame([(1, "x y", "a", "c"), (1, "x y", "a", "c"), (None, "z", "a", "c")], SCHEMA)
    assert sum(r.taken for r in mixing_plan(docs, weights, share=2.0).collect()) == 10
    mixed = mixed_documents(docs, weights, share=2.0).collect()
    assert sorted((r.doc_id or 0, r.text, r.repetition) for r in mixed) == [(0, "z", 1), (0, "z", 2), *[(1, "x y", n) for n in (1, 1, 2, 2)]]
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing_plan(empty, weights).count() == 0 and mixed_documents(empty, weights.limit(0)).count() == 0
    assert [r.taken for r in mixing_plan(docs, weights.limit(0)).collect()] == [0, 0, 0]


def test_rows_without_ids_and_columns_of_any_name(spark):
    rows = [(None, f"{k} b c", "a", k, "kept", k) for k in range(60)] + [(1, "x y", "a", 99, "kept", 7), (1, None, "a", 99, "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, `a.b` string, taken long")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixed = mixed_documents(docs, weights, share=1.5)
    assert mixed.columns == [*docs.columns, "repetition"]
    got = mixed.collect()
    assert sum(len(r.text.split()) for r in got) == 273
    assert all(r["a.b"] == "kept" and (r.size, r.taken) == ((99, 7) if r.doc_id else (int(r.text.split()[0]),) * 2) for r in got)
