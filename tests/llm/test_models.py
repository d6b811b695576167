"""Made-up corpora with a plain signal; models learn from two thirds and are judged on the rest."""

import random

import pytest

from ridelens.llm import ftrl, language, quality, toxicity
from ridelens.llm.jobs import in_fold

SCHEMA = "doc_id long, text string, lang string, score string"
SOUNDS = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ñe", "ció", "os"]}
ODD = [(10_000, None, "aa", "c"), (10_001, "", "aa", "c"), (10_002, "123 -- 4", "bb", "c"), (10_003, "Ba lo mi " * 30_000, None, "c"), (10_003, "Ba lo mi " * 30_000, None, "c")]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for k in range(600):
        lang = rng.choice(list(SOUNDS))
        words = ["".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 150))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.6)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["nasty", "Nasty!", "awful"]))
        rows.append((k, " ".join(words) if good else "$$ ".join(words), lang, "c"))
        labels.append((k, toxic, good))
    return spark.createDataFrame(rows + ODD, SCHEMA).repartition(4).cache(), spark.createDataFrame(labels, "doc_id long, toxic int, quality int").cache()


@pytest.mark.parametrize("module, scores, label, cut", [(toxicity, toxicity.toxicity_scores, "toxic", 0.3), (quality, quality.quality_scores, "quality", 0.7)])
def test_held_out_labels_are_predicted(corpus, module, scores, label, cut):
    docs, labels = corpus
    got = scores(docs, module.fit(docs, labels.where(~in_fold(3, 1))))
    assert got.columns == ["doc_id", "score"] and got.count() == docs.count() and got.where("score between 0 and 1").count() == docs.count()
    held = got.join(labels.where(in_fold(3, 1)), "doc_id").collect()
    assert len(held) > 100 and sum((r.score >= cut) == r[label] for r in held) >= 0.95 * len(held)
    assert got.where("doc_id = 10003").select("score").distinct().count() == 1


def test_toxic_documents_leave(corpus):
    docs, labels = corpus
    kept = toxicity.without_toxic(docs, toxicity.fit(docs, labels))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(ids & toxic) <= 0.05 * len(toxic) and len(ids) >= 0.97 * (600 - len(toxic))


def test_languages(corpus):
    docs, _ = corpus
    got = {r.doc_id: r for r in language.predicted_languages(docs, language.fit(docs.where(~in_fold(3, 1)))).collect()}
    held = docs.where(in_fold(3, 1) & (docs.doc_id < 10_000)).collect()
    assert sum(got[r.doc_id].lang_pred == r.lang for r in held) >= 0.99 * len(held)
    assert [got[k].lang_pred for k in range(10_000, 10_004)] == ["und", "und", "und", "aa"]


def test_nothing_to_learn_from(corpus):
    docs, labels = corpus
    none = docs.limit(0)
    assert toxicity.toxicity_scores(docs, toxicity.fit(none, labels)).where("score <> 0.5").count() == 0
    assert quality.quality_scores(docs, quality.fit(docs, labels.limit(0))).where("score <> 0.5").count() == 0
    assert language.predicted_languages(docs, language.fit(none)).where("lang_pred <> 'und'").count() == 0
    assert toxicity.toxicity_scores(none, toxicity.fit(docs, labels)).count() == 0


def test_rare_labels_are_in_the_sample(spark):
    labels = spark.range(3000).selectExpr("id as doc_id", "cast(id % 600 = 7 as int) as toxic")
    rows = ftrl.labelled_sample(labels.selectExpr("doc_id", "'a' as text"), labels, "toxic", 100).collect()
    assert len(rows) == 100 and sum(r.label for r in rows) == 5
    assert {r.label: r.weight for r in rows} == {0: 2995 / 95, 1: 1}
    assert sum(r.weight for r in rows) == pytest.approx(3000)


def test_rare_language_is_predicted(spark, corpus):
    rare = [(20_000 + k, " ".join(["quixo", "zyx", "quizy", "xozy"][k % 4 :] * 9), "dd", "c") for k in range(4)]
    docs = corpus[0].where("doc_id < 10000").unionByName(spark.createDataFrame(rare, SCHEMA))
    got = language.predicted_languages(docs, language.fit(docs.where("doc_id <> 20003"), max_rows=45)).where("doc_id >= 20000").collect()
    assert [r.lang_pred for r in got] == ["dd"] * 4


@pytest.mark.parametrize("most", [40_000_000, 1_000_000])
def test_long_texts_stay_in_the_tasks(spark, monkeypatch, most):
    monkeypatch.setattr(language, "MAX_TRAINING_SLOTS", most, raising=False)
    docs = spark.range(40).selectExpr("id as doc_id", "repeat(if(id % 2 = 0, 'balo mi ', 'schung er '), 20000) as text", "if(id % 2 = 0, 'aa', 'bb') as lang")
    sent, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda self: sent.append(to_arrow(self)) or sent[-1])
    model = language.fit(docs)
    assert sum(table.nbytes for table in sent) < 100_000
    assert {(r.doc_id % 2, r.lang_pred) for r in language.predicted_languages(docs, model).collect()} == {(0, "aa"), (1, "bb")}
