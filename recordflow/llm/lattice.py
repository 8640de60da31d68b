"""Segmentation lattices of words over a subword vocabulary.

Pieces and words are UTF-8 bytes, and each word is prefixed with a space. Words of equal length are
batched, so that each dynamic programming step is a single vectorized operation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from recordflow.llm.batches import flatten_to_bytes

_CHUNK_BYTES = 1 << 16
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A unigram model over subword pieces, stored as an array-backed trie.

    The transition from node n on byte b is at ``steps[i] == 256 * n + b`` and leads to node i + 1.
    ``log_probs`` holds each node's natural log probability, or ``-inf`` for prefix-only nodes.
    The root (the empty piece) represents the end-of-text token.
    """

    steps: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing positive piece weights.

        The end-of-text token and single bytes default to the minimum weight if missing.
        """
        min_weight = min(weights.values())
        weights = {
            b"": min_weight,
            **{bytes([code]): min_weight for code in range(256)},
            **weights,
        }
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        transitions = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in nodes[1:]]
        )
        return cls(
            transitions,
            _log_normalize(np.array([weights.get(prefix, 0.0) for prefix in nodes])),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that rank pieces by
        frequency, and are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / (1 + (-scores).argsort(kind="stable").argsort())
        else:
            weights = np.exp(scores)
        pieces = [
            processor.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids
        ]
        return cls.from_weights(dict(zip(pieces, weights.tolist(), strict=True)))

    def updated(self, counts: np.ndarray, prior_strength: float) -> PieceModel:
        """Re-estimate from ``counts``, with this model as a prior of ``prior_strength`` pseudocounts."""
        return replace(
            self,
            log_probs=_log_normalize(counts + prior_strength * np.exp(self.log_probs)),
        )


def word_log_probs(model: PieceModel, words: pa.Array) -> np.ndarray:
    """Return each word's natural log probability, marginalized over all segmentations."""
    log_probs = np.zeros(len(words))
    for chunk_rows, lattice in _build_lattices(model, words):
        log_probs[chunk_rows] = _forward(model, lattice)[-1]
    return log_probs


def expected_counts(
    model: PieceModel, words: pa.Array, word_counts: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
    counts = np.zeros(len(model.log_probs))
    for chunk_rows, lattice in _build_lattices(model, words):
        alpha = _forward(model, lattice)
        beta = _backward(model, lattice)
        length_idx, start, word_idx = edges = lattice.nonzero()
        nodes = lattice[edges]
        log_joint = (
            alpha[start, word_idx]
            + model.log_probs[nodes]
            + beta[start + length_idx + 1, word_idx]
        )
        np.add.at(
            counts,
            nodes,
            np.exp(log_joint - alpha[-1, word_idx]) * word_counts[chunk_rows[word_idx]],
        )
    return counts


def _build_lattices(
    model: PieceModel, words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and lattice for each chunk of equal-length words.

    ``lattice[length - 1, start, word]`` is the substring's trie node, or 0 if there is none.
    """
    data, offsets = flatten_to_bytes(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        chunk_size = max(1, _CHUNK_BYTES // (length + 1))
        for chunk_rows in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            word_bytes = np.full((length + 1, len(chunk_rows)), ord(" "), np.uint8)
            word_bytes[1:] = data[offsets[chunk_rows] + np.arange(length)[:, None]]
            yield chunk_rows, _walk_trie(model, word_bytes)


def _walk_trie(model: PieceModel, word_bytes: np.ndarray) -> np.ndarray:
    """Traverse the trie from every byte offset of every word until no prefix matches."""
    flat_bytes = word_bytes.ravel()
    stride = word_bytes.shape[1]
    positions = np.arange(word_bytes.size)
    nodes = np.zeros(word_bytes.size, np.int64)
    layers = []
    while len(positions):
        keys = 256 * nodes + flat_bytes[positions + len(layers) * stride]
        nodes = np.searchsorted(model.steps, keys, side="right")
        is_match = model.steps[nodes - 1] == keys
        layers.append(np.zeros(word_bytes.size, np.int32))
        layers[-1][positions[is_match]] = nodes[is_match]
        is_active = is_match & (positions + len(layers) * stride < word_bytes.size)
        positions = positions[is_active]
        nodes = nodes[is_active]
    return np.stack(layers).reshape(-1, *word_bytes.shape)


def _forward(model: PieceModel, lattice: np.ndarray) -> np.ndarray:
    """Return the log probability of every word prefix, marginalized over segmentations."""
    max_piece_length, word_length, num_words = lattice.shape
    alpha = np.zeros((word_length + 1, num_words))
    for end in range(1, word_length + 1):
        starts = np.arange(max(0, end - max_piece_length), end)
        alpha[end] = _log_sum_exp(
            model, lattice[end - 1 - starts, starts], alpha[starts]
        )
    return alpha


def _backward(model: PieceModel, lattice: np.ndarray) -> np.ndarray:
    """Return the log probability of every word suffix, marginalized over segmentations."""
    max_piece_length, word_length, num_words = lattice.shape
    beta = np.zeros((word_length + 1, num_words))
    for start in reversed(range(word_length)):
        suffix_log_probs = beta[start + 1 : start + 1 + max_piece_length]
        beta[start] = _log_sum_exp(
            model, lattice[: len(suffix_log_probs), start], suffix_log_probs
        )
    return beta


def _log_sum_exp(
    model: PieceModel, nodes: np.ndarray, remainder_log_probs: np.ndarray
) -> np.ndarray:
    """Sum, in log space, each piece's probability times that of the remainder of the word."""
    terms = np.where(nodes > 0, model.log_probs[nodes] + remainder_log_probs, -np.inf)
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def _log_normalize(weights: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum())
