"""Tests for quality filtering, with distances checked against a reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex

from recordflow.llm import quality, queries
from recordflow.llm.quality import (
    CHARACTER_CLASSES,
    assess_quality,
    drop_low_quality,
    language_profiles,
)
from tests.llm.corpus import (
    LANGUAGES,
    assert_columns_preserved,
    make_documents_df,
    split_plain_words,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, get_final_plan, collect_sorted_rows

CLEAN = [
    *(
        (generate_text(n, 12 + 9 * n, lang), lang)
        for lang in LANGUAGES
        for n in range(30)
    ),
    (generate_text("long", 60_000), "north"),
    (generate_text("unlabelled", 200, "east"), None),
    (generate_text("mislabelled", 200, "south"), "north"),
    # The numbers are synthetic test data.
    (f"{generate_text('numbers', 25)} 4000111122223333 555-0100 2024", "north"),
    (generate_text("misspelt label", 200, "south"), "suoth"),
]
# Synthetic low-quality documents.
JUNK = [
    (generate_text(1, 200).replace(" ", "### "), "north"),
    (generate_text(2, 200).upper(), "north"),
    (
        " ".join(word for word in generate_text(3, 400).split() if len(word) > 4),
        "north",
    ),
    (" ".join(map(str, range(7000, 7300))), None),
    ("a language that is too rare to have any profile " + "#" * 200, "rare"),
    (generate_text(4, 20) * 3, "north"),
    (generate_text(5, 9), "north"),
    (" \n ", "north"),
    (None, None),
]
ROWS = [(doc_id, *row) for doc_id, row in enumerate(CLEAN + JUNK)]


def jensen_shannon(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    prob_pairs = [
        *zip(observed_probs, reference_probs),
        *zip(reference_probs, observed_probs),
    ]
    return math.sqrt(
        sum(p * math.log2(2 * p / (p + q)) for p, q in prob_pairs if p) / 2
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return language_profiles(make_documents_df(spark, ROWS), common_words=6)


def test_profiles_contain_common_words_per_language(profiles):
    expected_words = {
        lang: set(common_words.split()) for lang, (common_words, _) in LANGUAGES.items()
    }
    assert {
        profile.lang: set(profile.words) for profile in profiles.collect()
    } == expected_words
    [east_profile] = [
        profile for profile in profiles.collect() if profile.lang == "east"
    ]
    counts = Counter(
        word for _, text, lang in ROWS if lang == "east" for word in text.split()
    )
    assert east_profile.word_shares[:-1] == pytest.approx(
        [counts[w] / counts.total() for w in east_profile.words]
    )


def test_distances_match_jensen_shannon_reference(spark, profiles):
    assessed_df = assess_quality(make_documents_df(spark, ROWS), profiles).filter(
        "word_distance IS NOT NULL"
    )
    profile_rows = profiles.collect()
    for row in assessed_df.collect():
        [profile] = [
            profile for profile in profile_rows if profile.lang == row.profile_lang
        ]
        text = ROWS[row.doc_id][1]
        char_counts = [
            len(regex.findall(pattern, text)) for pattern in CHARACTER_CLASSES.values()
        ]
        char_counts.append(len(text) - sum(char_counts))
        word_counts = list(map(split_plain_words(text).count, profile.words))
        word_counts.append(row.n_words - sum(word_counts))
        assert row.char_distance == pytest.approx(
            jensen_shannon(char_counts, profile.char_shares)
        )
        assert row.word_distance == pytest.approx(
            jensen_shannon(word_counts, profile.word_shares)
        )


def test_drops_only_low_quality_documents_without_shuffle(spark, profiles):
    null_id_rows = [(None, *CLEAN[9])] * 2
    docs_df = make_documents_df(spark, ROWS + null_id_rows)
    filtered_df = drop_low_quality(docs_df, profiles)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"), ROWS[: len(CLEAN)] + null_id_rows
    )
    assert_columns_preserved(filtered_df, docs_df)
    assert not regex.search("Exchange|Python|Arrow", get_final_plan(filtered_df))


def test_sample_profiles_reject_short_low_quality_documents(spark, sample_dir):
    profiles = language_profiles(queries.read_corpus_table(spark, sample_dir))
    rng = random.Random(1)
    # Synthetic test data: a hex dump, gibberish and a keyword list.
    word_lists = [
        [rng.randbytes(2).hex() for _ in range(300)],
        ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5)) for _ in range(300)],
        [word[:7] for word in generate_text("keywords", 600).split() if len(word) > 4],
    ]
    texts = [
        " ".join(words[:length])
        for words in word_lists
        for length in (50, 100, 200, 300)
    ]
    junk_rows = [
        (n, text, lang)
        for n, text in enumerate(texts)
        for lang in ("en", "fr", "de", "es")
    ]
    assert drop_low_quality(make_documents_df(spark, junk_rows), profiles).count() == 0


def test_drops_numeric_table_despite_common_words(spark, profiles):
    # The numbers are synthetic test data.
    cells = [
        w if len(w) <= 4 else str(10**8 + n)
        for n, w in enumerate(generate_text(6, 200).split())
    ]
    assert (
        drop_low_quality(
            make_documents_df(spark, [(0, " ".join(cells))]), profiles
        ).count()
        == 0
    )


def test_low_common_word_count_is_rejected_only_when_statistically_significant(spark):
    def make_text(num_words, interval):
        rare_words = [
            word
            for word in generate_text(num_words, 2 * num_words).split()
            if len(word) > 4
        ][:num_words]
        return " ".join(
            word if (n + 1) % interval else "ok" for n, word in enumerate(rare_words)
        )

    reference_df = make_documents_df(
        spark, [(n, make_text(200 + 20 * n, 20)) for n in range(5)]
    )
    docs_df = make_documents_df(
        spark, enumerate([make_text(300, 20), make_text(50, 999), make_text(300, 999)])
    )
    filtered_df = drop_low_quality(
        docs_df, language_profiles(reference_df, common_words=1)
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,)])


def test_profiles_cover_all_languages_at_high_cardinality(spark):
    def make_text(lang, seed):
        suffix = chr(97 + lang // 26) + chr(97 + lang % 26)
        return " ".join(word + suffix for word in generate_text(seed, 80).split())

    clean_rows = [
        (5 * lang + n, make_text(lang, n), f"l{lang:03}")
        for lang in range(210)
        for n in range(5)
    ]
    # Add one synthetic low-quality document.
    docs_df = make_documents_df(
        spark, [*clean_rows, (-1, make_text(209, 9).upper(), "l209")]
    )
    assessed_df = assess_quality(
        docs_df, language_profiles(make_documents_df(spark, clean_rows), common_words=6)
    )
    expected = [
        (-1, False, "l209"),
        *((doc_id, True, lang) for doc_id, _, lang in clean_rows),
    ]
    assert_rows_equal(assessed_df.select("doc_id", "kept", "profile_lang"), expected)


def test_joined_and_inline_profiles_give_same_results(spark, profiles, monkeypatch):
    docs_df = make_documents_df(
        spark, ROWS + [(None, *CLEAN[9]), (None, "no common word", "east")] * 2
    )
    inline_rows = collect_sorted_rows(assess_quality(docs_df, profiles))
    monkeypatch.setattr(quality, "MAX_INLINE_PROFILES", 0)
    assert_rows_equal(assess_quality(docs_df, profiles), inline_rows)


def test_uses_pooled_profile_when_all_labels_are_rare(spark):
    texts = [*(generate_text(n, 100) for n in range(6)), JUNK[1][0]]
    docs_df = make_documents_df(
        spark, [(n, text, f"label {n}") for n, text in enumerate(texts)]
    )
    filtered_df = drop_low_quality(docs_df, language_profiles(docs_df))
    assert_rows_equal(filtered_df.select("doc_id"), [(n,) for n in range(6)])


def test_quality_predictions_agree_with_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    predictions = (
        queries.quality_rules(spark, sample_dir).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
