import math
import random
from collections import Counter

from ridelens.llm import fingerprints as fp

SCHEMA = "block int, row int, lent boolean, doc_id long, text string, other_text string, n long"


def true_similarity(a, b):
    a, b = ({w: math.log2(n + 1) for w, n in Counter(t.split()).items()} for t in (a, b))
    most = sum(max(a.get(w, 0), b.get(w, 0)) for w in {*a, *b})
    return sum(min(a[w], b[w]) for w in a if w in b) / most if most else 1.0


def made_up(n, seed=4):
    rng = random.Random(seed)
    vocabulary = [f"wörd{k}" for k in range(300)]
    return [" ".join(rng.choices(vocabulary, [1 / (j + 1) for j in range(300)], k=rng.choice([1, 4, 50, 600]))) for _ in range(n)]


def compared(spark, pairs, lent=None):
    rows = [(0, k, k == lent, k, a, b, 7) for k, (a, b) in enumerate(pairs)]
    return {r.doc_id: r for r in fp.compared_versions(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id"]).collect()}


def test_likeness_estimates_similarity(spark):
    texts = [*made_up(80), None, "", " \n"]
    others = [t and t[: len(t) * 2 // 3] + u[: len(t) // 3] for t, u in zip(texts, [*made_up(80, 5), "", "", ""], strict=True)]
    got = compared(spark, [*zip(texts, others, strict=True), (texts[0], None)], lent=len(texts))
    errors = [got[k].near_other - true_similarity(a or "", b or "") for k, (a, b) in enumerate(zip(texts, others, strict=True))]
    errors += [got[k].near_next - true_similarity(a or "", b or "") for k, (a, b) in enumerate(zip(texts, [*texts[1:], texts[0]], strict=True))]
    assert len(got) == len(texts) and max(map(abs, errors)) < 0.25 and abs(sum(errors) / len(errors)) < 0.02


def test_equal_texts_have_equal_fingerprints(spark):
    got = compared(spark, [("a b a", "x"), ("x", "b a a"), ("a b a", None)])
    assert got[0].fingerprint == got[2].fingerprint == got[1].other_fingerprint != got[1].fingerprint == got[0].other_fingerprint
    assert got[2].other_fingerprint == "" and got[2].near_next == 0


def test_empty_table_and_only_built_in_functions(spark):
    result = fp.compared_versions(spark.createDataFrame([], SCHEMA), ["doc_id"])
    assert result.count() == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
