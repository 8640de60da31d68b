"""Tests that top word counts per language are exact even though rare words are not shuffled."""

from __future__ import annotations

from collections import Counter

import pytest

from recordflow.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_plain_words,
    generate_text,
)


def assert_exact_word_counts(spark, rows, top_k, expected_langs):
    profiles = quality.language_profiles(
        make_documents_df(spark, rows), common_words=top_k
    )
    assert profiles.columns == [
        "lang",
        "documents",
        "char_shares",
        "words",
        "word_shares",
    ]
    profile_rows = profiles.collect()
    assert Counter(profile.lang for profile in profile_rows) == Counter(expected_langs)
    for profile in profile_rows:
        texts = (text for _, text, lang in rows if profile.lang in (lang, None))
        word_counts = Counter(
            word for text in texts for word in split_plain_words(text)
        )
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
            :top_k
        ]
        counts = [word_counts[word] for word in top_words]
        counts.append(word_counts.total() - sum(counts))
        assert profile.words == top_words
        assert profile.word_shares == (
            [n / word_counts.total() for n in counts] if word_counts else [1]
        )


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``_rank_words``, recording one entry per pass over the words."""
    calls = []
    original_rank_words = quality._rank_words
    monkeypatch.setattr(
        quality,
        "_rank_words",
        lambda *args: calls.append(1) or original_rank_words(*args),
    )
    return calls


def test_rare_words_are_not_counted_individually(spark, monkeypatch):
    row_counts = []
    original_top_per_group = quality.top_per_group

    def top_per_group_spy(counts, *args):
        row_counts.append(counts.count())
        return original_top_per_group(counts, *args)

    monkeypatch.setattr(quality, "top_per_group", top_per_group_spy)
    rows = [
        (
            n,
            " ".join(
                f"{'abc'[position % 3]} rare{n}x{position}" for position in range(200)
            ),
            "north",
        )
        for n in range(500)
    ]
    assert_exact_word_counts(spark, rows, 2, ["north"])
    assert 0 < sum(row_counts) < 500 * 200 / 10


@pytest.mark.parametrize("pooled", [False, True])
@pytest.mark.parametrize("misled", [False, True])
def test_counts_edge_cases_and_duplicates_regardless_of_sample(
    spark, monkeypatch, passes, pooled, misled
):
    if misled:
        monkeypatch.setattr(
            quality, "_DRAWN_WORD", "elt(1 + n_chars % 3, 'ok', 'x', 'y')"
        )
    rows = [
        *((n % 7, generate_text(n, 30), "north") for n in range(600)),
        *(
            (None, text, lang)
            for text in EDGE_CASE_TEXTS * 2
            for lang in ("north", None)
        ),
        *((n, generate_text(n, 30, "east"), "east") for n in range(6)),
        *[(1, " \n", "blank")] * 50,
    ]
    if pooled:
        assert_exact_word_counts(
            spark, [(doc_id, text, None) for doc_id, text, _ in rows], 3, [None]
        )
    else:
        assert_exact_word_counts(spark, rows, 3, ["north", "east", "blank"])
    assert len(passes) == 1 + misled


def test_unsampled_word_can_win_tiebreak(spark, monkeypatch):
    monkeypatch.setattr(quality, "_DRAWN_WORD", "chr(2)")
    # The control characters are synthetic test data.
    assert_exact_word_counts(
        spark, [(n, "\x02 \x01", "north") for n in range(20)], 1, ["north"]
    )


def test_sampled_words_can_contain_special_characters(spark):
    # These words are synthetic test data.
    text = "it's \\ \\' \"q\" ${env:HOME} /* -- \0 \\u0041 𠁂 ; " + "long" * 20
    assert_exact_word_counts(
        spark, [(n, f"{text} rare{n}", "o'north") for n in range(400)], 3, ["o'north"]
    )
