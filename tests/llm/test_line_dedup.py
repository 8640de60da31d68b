"""Tests for line deduplication against a brute-force comparison with all preceding lines."""

from __future__ import annotations

import random
from functools import partial
from itertools import islice, permutations

from recordflow.llm import frames, line_dedup
from recordflow.llm.frames import to_keyed_texts, materialize
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.workspace import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    split_plain_words,
    generate_text,
)
from tests.support import assert_rows_equal, get_final_plan


def brute_force_line_dedup(rows, threshold_pct):
    seen_word_sets = []

    def is_duplicate(line):
        words = set(split_plain_words(line))
        overlaps = ((len(words & other), len(other)) for other in seen_word_sets)
        has_match = any(
            n and 100 * n >= threshold_pct * (len(words) + size - n)
            for n, size in overlaps
        )
        seen_word_sets.append(words)
        return has_match

    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        removed_indices = [
            index for index, line in enumerate(lines) if is_duplicate(line)
        ]
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, text and deduplicated_text, removed_indices


def make_near_duplicate_lines():
    """Generate short lines from a small vocabulary and long ones on both sides of the threshold."""
    rng = random.Random(3)
    lines = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 14))) for _ in range(300)
    ]
    for size in (9, 45, 63, 72, 180, 900):
        words = [f"w{size}x{n}" for n in range(size)]
        for n in range(12):
            positions = rng.sample(range(size), max(0, size // 9 + rng.randint(-1, 1)))
            lines.append(replace_words(" ".join(words), *positions, tag=n))
            lines.append(
                "\t".join(rng.sample(words, size - size // 5 + rng.randint(-1, 1)))
            )
        lines.append(" ".join(words))
    lines += ["a line that most documents have\r"] * 200
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


def test_removed_lines_match_brute_force(spark):
    # The last text is one large group of exact duplicate lines.
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_lines(),
        *EDGE_CASE_TEXTS,
        "a b c d e f g h\n" * 5000,
    ]
    rows = list(enumerate(texts))

    def assert_matches_brute_force(threshold_pct, early_lines):
        result = remove_repeated_lines(
            make_documents_df(spark, rows[::-1]), threshold_pct, "gone", early_lines
        )
        assert_rows_equal(
            result.select("doc_id", "text", "gone"),
            list(brute_force_line_dedup(rows, threshold_pct)),
        )

    run_concurrently(
        spark,
        *(
            partial(assert_matches_brute_force, *case)
            for case in [(80, 4), (60, 1), (100, 4)]
        ),
    )


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 20)
    third = generate_text(3, 50_000)
    duplicate_row = (1, f"{first}\n\n{second}\n{second}")
    docs = make_documents_df(
        spark,
        [
            duplicate_row,
            duplicate_row,
            (None, first),
            (1, third),
            (2, replace_words(third, 5)),
        ],
    )
    result = remove_repeated_lines(docs)
    expected = [*[(1, f"\n{second}")] * 2, (None, first), (1, third), (2, "")]
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert_columns_preserved(result, docs)


def test_frequency_levels_are_not_projected_into_rows(spark):
    lines = line_dedup._hash_lines(
        to_keyed_texts(make_documents_df(spark, [(1, "a b")]))
    )
    lines = materialize(lines, "lines")
    prefixed = line_dedup._with_prefixes(
        lines, materialize(line_dedup._compute_frequency_levels(lines), "x"), 80
    )
    assert "AS levels" not in get_final_plan(prefixed)


def test_lines_with_high_frequency_words_match_brute_force(spark):
    # The last text has enough distinct lines to make each letter a high-frequency word.
    permuted_lines = "\n".join(map(" ".join, islice(permutations("abcdefgh"), 5000)))
    rows = [(0, "\n".join(make_near_duplicate_lines())), (1, permuted_lines)]
    result = remove_repeated_lines(make_documents_df(spark, rows), report="gone")
    assert_rows_equal(
        result.select("doc_id", "text", "gone"), list(brute_force_line_dedup(rows, 80))
    )


def test_drops_exact_duplicates_before_storing_or_counting_tokens(spark, monkeypatch):
    original_stored, tables = frames._stored, []

    def stored_spy(*args):
        tables.append(original_stored(*args))
        return tables[-1]

    monkeypatch.setattr(frames, "_stored", stored_spy)
    result = remove_repeated_lines(
        make_documents_df(spark, [(1, "a b c d e\n" * 5000)])
    )
    assert_rows_equal(result.select("text"), [("a b c d e\n",)])
    assert not any("tokens" in table.columns for table in tables)
    assert [table.count() for table in tables if "content" in table.columns] == [0]


def test_counting_and_ranking_share_one_shuffle(spark):
    texts = to_keyed_texts(
        materialize(make_documents_df(spark, [(1, "a b\nb c"), (2, "a b")]), "texts")
    )
    plan = get_final_plan(line_dedup._dedup_exact_lines(texts, 80))
    assert "ReusedExchange" in plan
    assert "AS levels" not in plan
