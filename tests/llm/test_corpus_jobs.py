import os

import pytest

import corpus_pipeline
from ridelens.llm import jobs

COLUMNS = {
    "page_texts_job": ["page_id", "url", "text", "n_chars"],
    "repeated_text_job": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "near_duplicates_job": ["doc_id", "n_shingles", "component_id", "kept"],
    "toxicity_job": ["doc_id", "held_out", "score", "predicted"],
    "language_job": ["doc_id", "held_out", "lang_pred", "score"],
    "quality_job": ["doc_id", "held_out", "score", "predicted"],
    "contamination_job": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "n_near_items"],
    "personal_data_job": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    "mixing_job": ["doc_id", "size", "source_size", "target", "taken"],
}


@pytest.mark.parametrize("job", COLUMNS)
def test_every_row_gets_a_result(spark, odd, job):
    got = getattr(jobs, job)(spark, odd)
    table = "pages" if job == "page_texts_job" else "documents"
    assert got.columns == COLUMNS[job]
    assert got.count() == spark.read.parquet(os.path.join(odd, f"{table}.parquet")).count()


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).columns == docs.columns
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.count() > 0 and mixed.join(docs, "doc_id", "left_anti").count() == 0
