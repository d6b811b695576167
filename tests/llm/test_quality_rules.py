"""Counts against plain Python, and the histograms' verdict on labelled documents. Short texts are made up for the tests."""

import os
import random
import re
from collections import Counter

from ridelens.llm import quality_rules

SCHEMA = "doc_id long, lang string, text string, n_words string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    stretches = list(zip(words, words[1:], words[2:]))
    often = Counter(stretches)
    covered = {i + k for i, s in enumerate(stretches) if often[s] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = re.findall(r"[#*$%&|<>]", text)
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(covered)


def made_up():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "ein Wort 💡 É", "x\n\nx \nx\ny", "||| # <b>", "a b c d " * 5000]
    texts += [" ".join(rng.choices("abcd", k=k)) + "\n" * (k % 3) for k in range(60)]
    return [(k // 2, [None, "xx", "yy"][k % 3], t, "z") for k, t in enumerate(texts)]


def test_counts(spark):
    rows = made_up()
    judged = quality_rules.judged_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((r.doc_id, *[r[c] for c in columns]) for r in judged) == sorted((i, *counted(t or "")) for i, _, t, _ in rows)
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)


def test_verdicts_agree_with_labels(spark, sf001):
    judged = quality_rules.judged_documents(spark.read.parquet(os.path.join(sf001, "documents.parquet"))).where("not base_failed")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = judged.join(labels, "doc_id").where("quality is not null").collect()
    kept = {q: [r.kept for r in rows if r.quality == q] for q in (0, 1)}
    assert sum(kept[1]) > 0.98 * len(kept[1]) and sum(kept[0]) < 0.3 * len(kept[0])


def test_common_words_are_counted_in_every_document(spark):
    # Each of the commonest words stands in one document only.
    often = quality_rules.COMMON_WORDS
    rows = [(k, "xx", f"w{k} " * (3 if k < often else 2), None) for k in range(4000)]
    assert quality_rules.common_words(spark.createDataFrame(rows, SCHEMA)) == sorted(f"w{k}" for k in range(often))


def test_no_rows_no_languages_and_only_built_in_functions(spark):
    assert quality_rules.judged_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{k}" for k in range(200))
    judged = quality_rules.judged_documents(spark.createDataFrame([(1, None, text, "z")], SCHEMA))
    assert [(r.word_divergence, r.kept) for r in judged.collect()] == [(None, True)]
    docs = spark.createDataFrame([(1, None, text, "z")], SCHEMA)
    for df in (judged, quality_rules.text_counts(docs.select("doc_id", "lang", "text"), ["w1"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
