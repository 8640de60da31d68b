"""MinHash signatures over word shingles, and pairwise comparison within a bounded document tile."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from recordflow.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    slice_text_batches,
    hash_words,
)

_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration: the similarity threshold and the signature size it requires.

    Text is split on ASCII whitespace and ASCII-lowercased. Each document is represented by its set
    of ``shingle_words``-word shingles; a shorter text forms a single shingle. Two documents match
    if their Jaccard similarity is at least ``percent`` percent. For a pair at that threshold, LSH
    banding and the signature comparison each have a false negative rate of at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_hashes: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be in (0, 100] percent"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that keeps the false negative rate within ``miss_chance``."""
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_hashes
        return (
            math.ceil(math.log(self.miss_chance, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_hashes

    @property
    def min_agreement(self) -> int:
        """The number of equal hashes a matching pair reaches with probability >= ``1 - miss_chance``."""
        binomial_pmf = np.ones(1)
        for _ in range(self.hashes):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.percent / 100, self.percent / 100]
            )
        return int((binomial_pmf.cumsum() <= self.miss_chance).sum())


def sketch(
    method: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's size, digest and signature (16 bits per hash)."""
    multipliers, increments = mix64(
        np.arange(1, 2 * method.hashes + 1, dtype=np.uint64)
    ).reshape(2, -1)
    for batch in slice_text_batches(batches):
        shingle_sets = _hash_shingles(batch["text"], method.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys, starts = (
            np.concatenate(shingle_sets) >> 32,
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        # Multiply-add-shift on 32-bit keys is strongly universal (Dietzfelbinger, 1996).
        min_hashes = [
            np.minimum.reduceat(keys * a + b, starts)
            for a, b in zip(multipliers, increments)
        ]
        signatures = np.zeros((len(batch), method.hashes), np.uint16)
        signatures[sizes > 0] = (np.stack(min_hashes, axis=1) >> 32).astype(np.uint16)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        packed_signatures = to_binary_array(
            signatures.ravel(), np.arange(len(batch) + 1) * method.hashes
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["version"],
                sizes,
                pa.array(digests),
                packed_signatures,
            ],
            ["doc_id", "version", "n_shingles", "digest", "signature"],
        )


def list_shingles(
    method: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a ``shingles`` column of its distinct shingle hashes."""
    for batch in slice_text_batches(batches):
        shingle_sets = _hash_shingles(batch["text"], method.shingle_words)
        shingle_lists = pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )
        yield batch.drop_columns("text").append_column("shingles", shingle_lists)


def link_tile(method: MinHash, min_agreement: int, tile: pa.Table) -> pa.Table:
    """Merge the ``component`` labels of matching documents and return one edge per replaced label.

    Candidate pairs must share a band and at least ``min_agreement`` hashes, and are then verified
    by exact Jaccard similarity. Already connected pairs are skipped, so a cluster of near-duplicates
    needs only a linear number of comparisons.
    """
    signatures = flatten_to_bytes(tile["signature"].combine_chunks())[0].view(np.uint16)
    signatures = signatures.reshape(len(tile), -1, method.band_hashes)
    labels = tile["component"].to_numpy()
    merged_labels = labels.copy()
    shingle_ids: dict[tuple[bytes, ...], int] = {}

    @cache
    def get_shingle_bitset(row: int) -> int:
        """Return the row's shingles as a bitset, with one bit per distinct shingle in the tile."""
        words = tile["text"][row].as_buffer().to_pybytes().lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(method.shingle_words, len(words))))
        )
        is_present = (
            np.bincount(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
            > 0
        )
        return int.from_bytes(np.packbits(is_present, bitorder="little"), "little")

    def meets_jaccard_threshold(left: int, right: int) -> bool:
        return (
            100 * (left & right).bit_count()
            >= method.percent * (left | right).bit_count()
        )

    for row in range(len(tile) - 1):
        remaining_rows = np.flatnonzero(merged_labels[row:] != merged_labels[row]) + row
        hash_matches = signatures[remaining_rows] == signatures[row]
        is_candidate = hash_matches.all(axis=2).any(axis=1) & (
            hash_matches.sum(axis=(1, 2)) >= min_agreement
        )
        for candidate in remaining_rows[is_candidate].tolist():
            low, high = sorted((merged_labels[row], merged_labels[candidate]))
            if low != high and meets_jaccard_threshold(
                get_shingle_bitset(row), get_shingle_bitset(candidate)
            ):
                merged_labels[merged_labels == high] = low
    edges = {
        label: root
        for label, root in zip(labels.tolist(), merged_labels.tolist())
        if label != root
    }
    return pa.table(
        {
            "node": pa.array(edges.keys(), pa.int64()),
            "other": pa.array(edges.values(), pa.int64()),
        }
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts, _WHITESPACE)
    ngram_hashes = hash_ngrams(word_hashes, offsets, shingle_words)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        hashes = np.sort(
            ngram_hashes[start:end][: max(1, end - start - shingle_words + 1)]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets
