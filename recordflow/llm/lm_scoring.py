"""Score documents by their marginal probability under a subword unigram model.

Subword pieces never cross word boundaries, so the probability of a text, summed over all
segmentations, is the product of its word probabilities and the end-of-sequence (EOS) probability.
Each distinct word's lattice is therefore evaluated once. The most frequent words are broadcast to
keep hot keys and most tokens out of the shuffle; the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import literal
from recordflow.llm.batches import lengths_to_offsets, slice_text_batches
from recordflow.llm.frames import materialize
from recordflow.llm.lattice import PieceModel, expected_counts, word_log_probs
from recordflow.operators.joins import skew_safe_join

_SLICE_BYTES = 8 << 20
_MAX_BROADCAST_WORD_LENGTH = 64
_SUM_COLUMNS = ("n_known", "log_counts", "log_prob")


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column,
    adaptation_passes: int = 1,
    prior_weight: float = 10_000,
    max_broadcast_words: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, token counts and two log10 probabilities for each row.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an EOS token; null or
    empty text yields only EOS. Rows where ``is_training`` is false or null are ``held_out``.

    ``score`` is the marginal probability under ``model``. The vocabulary is fixed, but each of the
    ``adaptation_passes`` re-estimates its scores from the expected piece counts in the training
    texts, using the original scores as a prior worth ``prior_weight`` pieces.

    ``base_score`` is a baseline from a whole-token unigram model with add-0.5 smoothing, including
    the unknown token. ``n_known`` is how many of the ``n_tokens`` occur in the training set, whose
    size is ``train_tokens``.

    Duplicate rows are each counted and scored, and ids are passed through.
    ``max_broadcast_words`` limits the broadcast size and does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        (~F.coalesce(is_training, F.lit(False))).alias("held_out"),
        F.expr("coalesce(text, '') AS text"),
    )
    word_counts = (
        texts.mapInArrow(_count_words, "word string, uses bigint, trained bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )
    word_counts = materialize(word_counts, "word-counts")
    eos_count = texts.filter("NOT held_out").count()
    n_train_words, vocab_size = word_counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    log_total = math.log10(
        n_train_words + eos_count + 0.5 * (vocab_size + (eos_count > 0) + 1)
    )

    adapted_model = model
    for _ in range(adaptation_passes):
        adapted_model = model.updated(
            _aggregate_piece_counts(word_counts, adapted_model, eos_count), prior_weight
        )
    lexicon = word_counts.mapInArrow(
        partial(_score_words, spark.sparkContext.broadcast(vars(adapted_model))),
        "word string, uses bigint, n_known double, log_counts double, log_prob double",
    )
    doc_totals = _sum_word_scores(
        texts, materialize(lexicon, "lexicon"), max_broadcast_words
    )
    eos_log_count = math.log10(eos_count + 0.5)
    eos_log_prob = float(adapted_model.log_probs[0]) / math.log(10)
    return doc_totals.selectExpr(
        "doc_id",
        "held_out",
        "n_words + 1 AS n_tokens",
        f"bigint(n_known) + {int(eos_count > 0)} AS n_known",
        f"bigint({n_train_words + eos_count}) AS train_tokens",
        f"log_counts + {literal(eos_log_count)} - (n_words + 1) * {literal(log_total)} AS base_score",
        f"log_prob + {literal(eos_log_prob)} AS score",
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the flattened words with their row indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        word_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, row_indices = _words(batch["text"])
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(codes)
        train_counts = np.bincount(codes[~held_out[row_indices]], minlength=len(counts))
        yield pa.record_batch(
            [encoded.dictionary, counts, train_counts], ["word", "uses", "trained"]
        )


def _aggregate_piece_counts(
    word_counts: DataFrame, model: PieceModel, eos_count: int
) -> np.ndarray:
    """Return expected piece counts over the training texts, with the EOS count at index 0."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(vars(model))
    totals = (
        word_counts.filter("trained > 0")
        .mapInArrow(
            partial(_count_pieces, broadcast_model), "piece bigint, uses double"
        )
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = np.zeros(len(model.log_probs))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    piece_counts[0] = eos_count
    return piece_counts


def _count_pieces(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(**shared.value)
    piece_counts = np.zeros(len(model.log_probs))
    for batch in batches:
        piece_counts += expected_counts(
            model, batch["word"], batch["trained"].to_numpy()
        )
    piece_ids = np.flatnonzero(piece_counts)
    yield pa.record_batch([piece_ids, piece_counts[piece_ids]], ["piece", "uses"])


def _score_words(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each word's per-occurrence contribution to the document totals."""
    model = PieceModel(**shared.value)
    for batch in batches:
        train_counts = batch["trained"].to_numpy()
        log_prob = word_log_probs(model, batch["word"]) / math.log(10)
        terms = [
            (train_counts > 0).astype(float),
            np.log10(train_counts + 0.5),
            log_prob,
        ]
        yield pa.record_batch(
            [batch["word"], batch["uses"], *terms], ["word", "uses", *_SUM_COLUMNS]
        )


def _sum_word_scores(
    texts: DataFrame, lexicon: DataFrame, max_broadcast_words: int
) -> DataFrame:
    is_frequent = _frequent_word_condition(lexicon, max_broadcast_words)
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(
        lexicon.filter(is_frequent).toArrow()
    )
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partial_scores = texts.mapInArrow(
        partial(_sum_frequent_words, broadcast_lexicon),
        f"doc_id bigint, held_out boolean, n_words bigint, {sum_fields}, rare array<string>",
    )
    partial_scores = materialize(
        partial_scores.selectExpr("*", "monotonically_increasing_id() AS row"),
        "partial-scores",
    )
    rare_words = partial_scores.selectExpr("row", "explode(rare) AS word")
    rare_scores = (
        skew_safe_join(rare_words, lexicon.filter(f"NOT ({is_frequent})"), ["word"])
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rest_{name}") for name in _SUM_COLUMNS))
    )
    total_exprs = [
        f"{name} + coalesce(rest_{name}, 0) AS {name}" for name in _SUM_COLUMNS
    ]
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        "doc_id", "held_out", "n_words", *total_exprs
    )


def _frequent_word_condition(lexicon: DataFrame, limit: int) -> str:
    """Build a SQL predicate matching at most ``limit`` top-frequency words, excluding long ones."""
    counts_by_bit_length = (
        lexicon.groupBy(F.expr("length(bin(uses))")).count().collect()
    )
    min_frequency, cumulative_words = 1, 0
    for bit_length, n_words in sorted(counts_by_bit_length, reverse=True):
        cumulative_words += n_words
        if cumulative_words > limit:
            min_frequency = 1 << bit_length
            break
    return f"uses >= {min_frequency} AND octet_length(word) <= {_MAX_BROADCAST_WORD_LENGTH}"


def _sum_frequent_words(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the frequent-word scores of each document and list its remaining words in ``rare``."""
    frequent_words = frequent.value["word"].combine_chunks()
    terms = [np.append(frequent.value[name].to_numpy(), 0.0) for name in _SUM_COLUMNS]
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, row_indices = _words(batch["text"])
        word_indices = (
            pc.index_in(words, frequent_words).fill_null(len(frequent_words)).to_numpy()
        )
        is_rare = word_indices == len(frequent_words)
        sums = [
            np.bincount(row_indices, term[word_indices], len(batch)).astype(float)
            for term in terms
        ]
        rare_offsets = lengths_to_offsets(
            np.bincount(row_indices[is_rare], minlength=len(batch))
        )
        rare_words = pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare))
        n_words = np.bincount(row_indices, minlength=len(batch))
        yield pa.record_batch(
            [batch["doc_id"], batch["held_out"], n_words, *sums, rare_words],
            ["doc_id", "held_out", "n_words", *_SUM_COLUMNS, "rare"],
        )
