"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallymill.execution import materialize
from tests.support import assert_rows, collect_rows


def stage_results(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        yield name, docs


def test_each_stage_produces_expected_documents(spark, corpus, prose):
    def make_clean_text(n_words):
        return " ".join(f"the {prose(9)}" for _ in range(n_words // 10))

    long_text = make_clean_text(30_000)
    footer = make_clean_text(60)
    duplicate_text = make_clean_text(80)
    cyrillic_text = "the of and " + prose(80).translate(
        str.maketrans("abcdeéfghij", "абвгдежзикл")
    )
    texts = [
        long_text,
        f"{long_text} tail",
        f"{make_clean_text(200)}\n{footer}",
        f"{duplicate_text}\n{footer}",
        footer,
        None,
        "",
        "### " * 99,
    ]
    rows = [
        *((n, text, "en") for n, text in enumerate(texts)),
        (3, texts[3], "en"),
        (8, cyrillic_text, None),
    ]
    docs = corpus([*rows, (None, make_clean_text(70), None)]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    results = dict(stage_results(spark, docs))
    expected_ids = {
        "quality_rules": [0, 1, 2, 3, 3, 4, 8, None],
        "language_id": [0, 1, 2, 3, 3, 4, None],
        "simhash_near_dedup": [0, 2, 3, 4, None],
        "substring_dedup": [0, 2, 3, None],
    }
    for name, ids in expected_ids.items():
        assert results[name].dtypes == docs.dtypes
        assert_rows(results[name].select("doc_id"), zip(ids))
    deduplicated = (
        results["substring_dedup"].filter("doc_id = 3").select("text", "n_chars")
    )
    assert collect_rows(deduplicated) == [
        (f"{duplicate_text}\n", len(duplicate_text) + 1)
    ]
    assert_rows(
        results["packing"].filter("start = 0").select("doc_id"),
        zip(expected_ids["substring_dedup"]),
    )


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([0, 0, 1, 0, 3])))
def test_stage_handles_null_and_empty_text(spark, corpus, number, n_rows):
    docs = corpus([(None, None), (None, None), (1, "", "en")])
    assert corpus_pipeline.STAGES[number][1](spark, docs, "unused").count() == n_rows


def test_empty_input(spark, corpus):
    assert all(docs.isEmpty() for _, docs in stage_results(spark, corpus([])))


def test_run_packs_most_documents_without_duplicates(spark, small_dir, small_docs):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, small_dir).select("doc_id")
        )
    }
    texts = [text for doc_id, text, _ in small_docs if doc_id in packed_ids]
    assert len(set(texts)) == len(texts) > 0.65 * len(small_docs)


def test_run_keeps_only_requested_languages(spark, small_dir, small_docs):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, small_dir, ["de", "fr"]).select("doc_id")
        )
    }
    assert {lang for doc_id, _, lang in small_docs if doc_id in packed_ids} == {
        "de",
        "fr",
    }
