"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa

from recordflow.llm.minhash import MinHash, link_tile, sketch
from recordflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from recordflow.workspace import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    split_lowercase_words,
    generate_text,
)
from tests.support import assert_rows_equal


def build_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, minhash):
    shingles_by_doc = {
        doc_id: build_shingles(text, minhash.shingle_words) for doc_id, text in rows
    }
    roots = {doc_id: doc_id for doc_id in shingles_by_doc}
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        if left and 100 * len(left & right) >= minhash.percent * len(left | right):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles_by_doc[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_corpus():
    """Generate (doc_id, text) rows for near-duplicate detection.

    Includes exact duplicates, near duplicates on both sides of the similarity threshold,
    a transitive chain of matches and a passage shared by many documents.
    """
    rng = random.Random(1)
    base = generate_text("base", 100)
    chain = generate_text("chain", 100)
    shared_passage = generate_text("quoted", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 40,
        base.upper().replace(" ", "\t "),
    ]
    texts += [
        replace_words(base, *rng.sample(range(100), 1 + n % 4), tag=n)
        for n in range(60)
    ]
    texts += [replace_words(base, 20, 40, 60, position) for position in (70, 80, 90)]
    texts += [replace_words(chain, *range(5, 5 + 8 * n, 8)) for n in range(12)]
    texts += [f"{shared_passage} {generate_text(n // 2, 4 + n)}" for n in range(40)]
    # These pairs share 17 of 20 three-word shingles (exactly the threshold) and 17 of 21 (below it).
    texts += [
        generate_text("edge", 19),
        generate_text("edge", 22),
        generate_text("over", 19),
        generate_text("over", 23),
    ]
    texts += [
        generate_text("long", 30_000),
        replace_words(generate_text("long", 30_000), 29_000),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def compute_sketches(texts, minhash):
    ids = np.arange(len(texts))
    batch = pa.record_batch({"doc_id": ids, "version": ids, "text": texts})
    return pa.Table.from_batches(sketch(minhash, [batch]))


def test_groups_match_brute_force_regardless_of_block_size(spark):
    rows = make_near_duplicate_corpus()

    def assert_matches_brute_force(minhash, block_shingles):
        groups = near_duplicate_groups(
            make_documents_df(spark, rows), minhash, block_shingles
        )
        assert_rows_equal(groups, brute_force_dedup(rows, minhash))

    cases = [(MinHash(3, 85), 250_000), (MinHash(3, 85), 2000), (MinHash(), 5000)]
    run_concurrently(
        spark, *(partial(assert_matches_brute_force, *case) for case in cases)
    )


def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [(1, text), (1, other_text), (None, text), (4, None), (5, None), (6, "")]
    docs = make_documents_df(
        spark, [*expected, (1, text), (2, replace_words(text, 9)), (3, other_text)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)
    assert_columns_preserved(deduplicated, docs)


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [" ".join(map(str, range(n, n + 90))) for n in range(0, 2000, 10)]
    signatures = np.frombuffer(
        b"".join(compute_sketches(texts, minhash)["signature"].to_pylist()), "u2"
    )
    signatures = signatures.reshape(len(texts), minhash.hashes)
    agreement = (signatures[1:] == signatures[:-1]).sum(axis=1)
    assert abs(agreement.mean() / minhash.hashes - 0.8) < 0.01
    assert agreement.min() >= minhash.min_agreement


def test_link_tile_emits_one_edge_per_near_duplicate():
    minhash = MinHash()
    texts = [replace_words(generate_text(1, 300), position) for position in range(200)]
    columns = {
        "signature": compute_sketches(texts, minhash)["signature"],
        "text": texts,
    }
    edges = link_tile(
        minhash, minhash.min_agreement, pa.table({"component": range(200), **columns})
    )
    assert edges.to_pydict() == {"node": list(range(1, 200)), "other": [0] * 199}
