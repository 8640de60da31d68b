"""Tests for language identification, including accuracy on held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from recordflow.llm import language, queries
from recordflow.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import LANGUAGES, make_documents_df, generate_text, read_rows
from tests.support import assert_rows_equal, collect_sorted_rows

# Synthetic test data: a second script for one language, and a language the model is not trained on.
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnopqrstuvz", "αβγδεφηθιξκλμνοπψρστυωζ")
UNKNOWN_LANGUAGE_TEXT = "wyq xuzzy qwop jyx whyw fuq pyjx zyw quux wymb " * 20

TRAINING_ROWS = [
    *(
        (0, generate_text((lang, n), 20 + 5 * n, lang), lang)
        for lang in LANGUAGES
        for n in range(30)
    ),
    *(
        (0, generate_text(n, 80, "south").translate(LATIN_TO_GREEK), "south")
        for n in range(10)
    ),
    *((0, generate_text(n, 80, "east"), "north") for n in range(3)),
    (0, UNKNOWN_LANGUAGE_TEXT, None),
    (None, None, "north"),
    (0, "123", "digits"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), sample_per_language=35
    )


def test_classifies_held_out_texts_despite_multiple_scripts_and_label_noise(
    spark, model
):
    cases = [
        (generate_text(("new", n), n, lang), lang)
        for lang in LANGUAGES
        for n in (8, 60, 100_000)
    ]
    cases.append((generate_text("new", 50, "south").translate(LATIN_TO_GREEK), "south"))
    docs = make_documents_df(
        spark, [(n, text, "misleading") for n, (text, _) in enumerate(cases)]
    )
    predictions = identify_languages(docs, model).select("doc_id", "lang")
    assert_rows_equal(predictions, [(n, lang) for n, (_, lang) in enumerate(cases)])
    assert set(model.languages) == set(LANGUAGES)
    assert len(model.languages) > len(LANGUAGES)


def test_rejects_outliers_but_reports_nearest_language(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, [(1, UNKNOWN_LANGUAGE_TEXT), (2, "漢字かな" * 9)]),
        model,
    )
    assert_rows_equal(predictions.select("rejected", "lang"), [(True, "und")] * 2)
    assert {row.nearest for row in predictions.collect()} <= set(LANGUAGES)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 + 3² ☃\n")]
    expected = [(doc_id, "und", 0.0, True, "und") for doc_id, _ in rows]
    assert_rows_equal(
        identify_languages(make_documents_df(spark, rows), model), expected
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refitted_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS[::-1], 1), sample_per_language=35
    )
    assert refitted_model.languages == model.languages
    assert np.allclose(refitted_model.centroids, model.centroids)


@pytest.mark.parametrize("size", [1, 40])
def test_samples_distinct_texts_with_lowest_hashes_per_language(spark, size):
    texts = spark.range(3000).selectExpr(
        "if(id % 100 = 0, 'rare', 'hot') AS lang", "concat('text ', id % 2000) AS text"
    )
    hashed_rows = sorted(
        set(collect_sorted_rows(texts.selectExpr("lang", "xxhash64(text)", "text")))
    )
    expected = [
        [row for row in hashed_rows if row[0] == lang][:size]
        for lang in ("hot", "rare")
    ]
    assert_rows_equal(
        language._sample_per_language(texts, size, 2), [*expected[0], *expected[1]]
    )


def test_language_is_undetermined_without_training_data(spark):
    docs = make_documents_df(spark, [(1, "some words", None)])
    assert_rows_equal(
        identify_languages(docs, fit_language_model(docs)),
        [(1, "und", 0.0, True, "und")],
    )


def test_accuracy_on_held_out_sample(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    held_out = collect_sorted_rows(
        queries.language_id(spark, sample_dir).filter("held_out")
    )
    assert (
        np.mean([labels[doc_id] == lang for doc_id, _, lang, _, _ in held_out]) >= 0.98
    )
    assert all(0 <= score <= 1 for _, _, _, score, _ in held_out)
