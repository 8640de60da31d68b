"""Tests for lattice probabilities against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm.lattice import PieceModel, word_log_probs
from recordflow.llm.lm_scoring import score_documents
from recordflow.llm.queries import SCORING_VOCABULARY, vocabulary_path
from recordflow.workspace import run_concurrently
from tests.llm.corpus import make_documents_df, split_lowercase_words, generate_text
from tests.support import assert_rows_equal

WEIGHTS = {
    b" ": 9,
    b"a": 8,
    b"b": 7,
    b"ab": 6,
    b" a": 5,
    b"bab": 4,
    b" abba": 3,
    "é".encode(): 0.5,
}
ALL_WEIGHTS = {b"": 0.5, **{bytes([code]): 0.5 for code in range(256)}, **WEIGHTS}
PRIOR = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}


def enumerate_segmentations(suffix):
    if not suffix:
        yield []
    for end in range(1, len(suffix) + 1):
        if suffix[:end] in PRIOR:
            yield from (
                [suffix[:end], *tail] for tail in enumerate_segmentations(suffix[end:])
            )


def compute_word_probability(word, piece_probs):
    return sum(
        math.prod(map(piece_probs.get, pieces))
        for pieces in enumerate_segmentations(b" " + word)
    )


def adapt_prior(texts, prior_pieces):
    counts = Counter({piece: prior_pieces * prob for piece, prob in PRIOR.items()})
    counts[b""] += len(texts)
    for word in (word for text in texts for word in split_lowercase_words(text)):
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                counts[piece] += math.prod(
                    map(PRIOR.get, pieces)
                ) / compute_word_probability(word, PRIOR)
    return {piece: count / counts.total() for piece, count in counts.items()}


def test_word_probability_sums_over_all_segmentations():
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("abéz", repeat=size)
    ]
    log_probs = word_log_probs(PieceModel.from_weights(WEIGHTS), pa.array(words))
    assert log_probs == pytest.approx(
        [math.log(compute_word_probability(word.encode(), PRIOR)) for word in words]
    )


def test_long_word_does_not_underflow():
    [log_prob] = word_log_probs(
        PieceModel.from_weights(WEIGHTS), pa.array(["z" * 70_000])
    )
    assert log_prob == pytest.approx(
        math.log(PRIOR[b" "]) + 70_000 * math.log(PRIOR[b"z"])
    )


def test_fits_only_on_training_rows_regardless_of_broadcast_limit(spark):
    training_rows = [
        (1, "ab AB abba\nbab"),
        (1, "ab AB abba\nbab"),
        (2, "é a z"),
        (3, None),
    ]
    rows = [*training_rows, (9, " abab  zz ab "), (None, "ba"), (8, "")]
    piece_probs = adapt_prior([text for _, text in training_rows], prior_pieces=20)

    def compute_score(text):
        word_probs = (
            compute_word_probability(word, piece_probs)
            for word in split_lowercase_words(text)
        )
        return math.log10(piece_probs[b""] * math.prod(word_probs))

    def assert_matches_brute_force(broadcast_limit):
        model = PieceModel.from_weights(WEIGHTS)
        docs = make_documents_df(spark, rows)
        is_training = F.expr("doc_id < 5")
        scores = score_documents(docs, model, is_training, 1, 20, broadcast_limit)
        expected = [
            (row[0], row not in training_rows, compute_score(row[1])) for row in rows
        ]
        assert_rows_equal(scores.select("doc_id", "held_out", "score"), expected)

    run_concurrently(
        spark, *(partial(assert_matches_brute_force, limit) for limit in (0, 3, 1000))
    )


def test_held_out_text_scores_higher_than_reversed_text(spark):
    model = PieceModel.from_sentencepiece(vocabulary_path(SCORING_VOCABULARY))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    text = generate_text("held out", 50_000)
    training_rows = [(n, generate_text(n, 300)) for n in range(40)]
    docs = make_documents_df(spark, [(-1, text), (-2, text[::-1]), *training_rows])
    scores = dict(
        score_documents(docs, model, F.expr("doc_id >= 0"))["doc_id", "score"].collect()
    )
    assert scores[-2] < 1.3 * scores[-1] < 0
