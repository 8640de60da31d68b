"""Tests for benchmark decontamination against a brute-force comparison of all windows and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from recordflow.llm import decontamination, queries
from recordflow.llm.decontamination import (
    SimHash,
    find_benchmark_passages,
    hamming_join,
)
from recordflow.workspace import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

PREAMBLE = (
    "answer the following question with a single letter and give no reasons for it"
)
BENCHMARK_ITEMS = [
    *(f"{PREAMBLE} {generate_text(n, 6)}" for n in range(8)),
    generate_text("long item", 60),
    generate_text("short item", 20) + " Straße",
    "three rare words",
    None,
    "?!",
]
LONG, SHORT = BENCHMARK_ITEMS[8:10]
TEXTS = [
    f"{generate_text(1, 30)} {LONG} {generate_text(2, 30)}",
    f"{generate_text(3, 50_000)}\n{SHORT.upper().replace(' ', ', ')}!!",
    f"{replace_words(LONG, 30)} {generate_text(4, 9)} {BENCHMARK_ITEMS[3]}",
    LONG.rsplit(" ", 3)[0],
    f"{SHORT} {SHORT}",
    "These are three RARE words.",
    f"{generate_text(5, 40)} {replace_words(LONG, 10, 20, 30, 40)}",
    f"{PREAMBLE} {generate_text('own question', 40)}",
    " ".join(reversed(LONG.split())),
    *EDGE_CASE_TEXTS,
]
CONTAMINATED_IDS = range(6)
# This Hamming radius covers every fingerprint, so matches depend only on exact similarity.
EXHAUSTIVE_SIMHASH = SimHash(radius=64, blocks=64)


def brute_force_matches(texts, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").upper())

    def build_shingles(tokens, width):
        return set(zip(*(tokens[offset:] for offset in range(width))))

    shingles_by_item = {
        n: build_shingles(w, min(5, len(w)))
        for n, w in enumerate(map(tokenize, items))
        if w
    }
    doc_freq = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def squared_norm(shingles):
        return sum(
            (len(shingles_by_item) // doc_freq.get(shingle, 1)).bit_length() ** 2
            for shingle in shingles
        )

    for doc_id, tokens in enumerate(map(tokenize, texts)):
        for item_id, item_shingles in shingles_by_item.items():
            length = len(tokenize(items[item_id]))
            if item_shingles.isdisjoint(build_shingles(tokens, min(5, length))):
                continue
            starts = range(max(1, len(tokens) - length + 1))
            windows = [
                build_shingles(tokens[start : start + length], min(5, length))
                for start in starts
            ]
            cosines = [
                squared_norm(w & item_shingles)
                / math.sqrt(squared_norm(w) * squared_norm(item_shingles))
                for w in windows
            ]
            if max(cosines) >= 0.8:
                yield doc_id, item_id, cosines.index(max(cosines)), length, max(cosines)


@pytest.fixture
def items(spark):
    return create_df(
        spark, "item_id bigint, text string", [*enumerate(BENCHMARK_ITEMS), (8, LONG)]
    )


def test_passages_match_brute_force(spark, items):
    docs = make_documents_df(spark, enumerate(TEXTS))
    exhaustive_matches, default_matches = run_concurrently(
        spark,
        lambda: find_benchmark_passages(docs, items, EXHAUSTIVE_SIMHASH),
        lambda: find_benchmark_passages(docs, items),
    )
    expected = list(brute_force_matches(TEXTS, BENCHMARK_ITEMS))
    assert {row[0] for row in expected} == set(CONTAMINATED_IDS)
    assert_rows_equal(exhaustive_matches.drop("distance"), expected)
    assert_rows_equal(default_matches, collect_sorted_rows(exhaustive_matches))
    assert all(
        row.distance == 0 for row in default_matches.filter("similarity = 1").collect()
    )


def test_finds_all_passages_just_above_similarity_threshold(spark):
    texts = [generate_text(f"item {n}", 30) for n in range(400)]
    docs = make_documents_df(
        spark, [(n, replace_words(text, 15)) for n, text in enumerate(texts)]
    )
    items = create_df(spark, "item_id bigint, text string", enumerate(texts))
    matches = find_benchmark_passages(docs, items)
    assert_rows_equal(
        matches.select("doc_id", "item_id"), [(n, n) for n in range(len(texts))]
    )


def test_hamming_join_returns_exactly_the_pairs_within_radius(spark):
    def to_signed(bits):
        return int.from_bytes(bits.to_bytes(8), signed=True)

    rng, simhash = random.Random(2), SimHash()
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    bit_flips = [rng.sample(range(64), count) for count in range(simhash.radius + 5)]
    # The worst case spreads the differing bits evenly over the blocks.
    interleaved_bits = sorted(range(64), key=lambda bit: bit % (64 // simhash.blocks))
    bit_flips += [
        interleaved_bits[:count] for count in (simhash.radius, simhash.radius + 1)
    ]
    probes = {
        bits ^ sum(1 << bit for bit in flipped)
        for bits in fingerprints
        for flipped in bit_flips
    }
    index_rows = [(n, 9, to_signed(bits)) for n, bits in enumerate(fingerprints)]
    pairs = hamming_join(
        create_df(
            spark,
            "length int, fingerprint bigint",
            [(9, to_signed(bits)) for bits in probes],
        ),
        create_df(spark, "item int, length int, fingerprint bigint", index_rows),
        simhash.radius,
        simhash.blocks,
    )
    all_pairs = (
        (9, to_signed(a), n, (a ^ b).bit_count())
        for a in probes
        for n, b in enumerate(fingerprints)
    )
    assert_rows_equal(pairs, [pair for pair in all_pairs if pair[3] <= simhash.radius])


def test_handles_null_and_duplicate_ids_above_broadcast_limit(
    spark, items, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    clean_rows = [(1, generate_text(1, 80)), (None, None), (2, ""), (2, "")]
    docs = make_documents_df(
        spark, [*clean_rows, (1, LONG), (1, LONG), (None, f"{SHORT} {LONG}")]
    )
    decontaminated, flags = run_concurrently(
        spark,
        lambda: decontamination.drop_contaminated(docs, items),
        lambda: decontamination.flag_contaminated(docs, items),
    )
    assert_rows_equal(decontaminated.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(decontaminated, docs)
    unflagged = [(doc_id, False, 0, 0.0, None, None) for doc_id, _ in clean_rows]
    assert_rows_equal(
        flags, [*unflagged, *[(1, True, 1, 1.0, 8, 0)] * 2, (None, True, 2, 1.0, 9, 0)]
    )


def test_saturated_bloom_filter_does_not_change_results(spark, items, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BLOOM_CELLS", 1)
    matches = find_benchmark_passages(
        make_documents_df(spark, enumerate(TEXTS)), items, EXHAUSTIVE_SIMHASH
    )
    assert_rows_equal(
        matches.drop("distance"), list(brute_force_matches(TEXTS, BENCHMARK_ITEMS))
    )


def test_long_line_unique_to_an_item_counts_as_match(spark):
    question = generate_text("question", 12)
    answer = generate_text("answer", 7)
    texts = [
        f"{PREAMBLE}\n{question}\n{answer}",
        f"{PREAMBLE}\n{generate_text('another', 40)}",
    ]
    passages = [texts[0], question, answer, PREAMBLE]
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 30)} {passage}")
            for n, passage in enumerate(passages)
        ],
    )
    items = create_df(spark, "item_id int, text string", enumerate(texts))
    matches = find_benchmark_passages(docs, items)
    assert_rows_equal(
        matches.select("doc_id", "item_id", "length"), [(0, 0, 33), (1, 0, 12)]
    )


def test_finds_all_verbatim_benchmark_items_in_sample(spark, sample_dir):
    item_texts = [row["text"].upper() for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].upper() for row in read_rows(sample_dir, "documents")
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in item_texts)
    }
    flagged = queries.benchmark_decontamination(spark, sample_dir).filter(
        "similarity = 1"
    )
    assert expected_ids and {row.doc_id for row in flagged.collect()} == expected_ids
