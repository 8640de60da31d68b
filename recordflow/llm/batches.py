"""Vectorized steps on Arrow batches of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``slice_bytes`` of ``text`` each.

    This bounds a task's working memory by the slice or its longest text, not by the batch.
    """
    row_overhead = 64
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_overhead
        )
        starts = np.flatnonzero(np.diff(sizes.cumsum() // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run of ``data`` between neighbouring offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, with A to Z in lower case, and each text's offsets in them.

    A word is a run of bytes that are no separators.
    """
    data, offsets = flatten_to_bytes(texts)
    data = _LOWERCASE_TABLE[data]
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = in_word[data]
    follows_word = np.concatenate([[False], inside])
    follows_word[offsets] = False
    opens = inside & ~follows_word[:-1]
    letters = data[inside]
    starts = np.flatnonzero(opens[inside])
    places = np.arange(1, len(letters) + 1) - starts.repeat(
        np.diff(starts, append=len(letters))
    )
    hashes = np.add.reduceat(mix64(places.view(np.uint64) << 8 | letters), starts)
    return hashes, np.searchsorted(np.flatnonzero(opens), offsets)


def hash_ngrams(words: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """For every word, a hash of the ``width`` words from it on, or as many as its text has left."""
    words_left = offsets[1:].repeat(np.diff(offsets)) - np.arange(len(words))
    grams = np.zeros(len(words), np.uint64)
    for step in range(width):
        grams = mix64(grams + np.roll(words, -step) * (words_left > step))
    return grams
