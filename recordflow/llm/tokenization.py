"""Token ids of many texts at once, with a given tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordflow.llm.batches import to_binary_array, flatten_to_bytes, lengths_to_offsets

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_BPE_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)

# The bytes with which white space can start in UTF-8.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class TextEncoder:
    """Gives exactly the tokenizer's ids, without added special tokens.

    A plain byte-level tokenizer never joins anything across the space before a word. Texts are
    then cut at those spaces and each distinct word is encoded once, which is several times faster.
    Any other tokenizer gets the texts whole.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts end to end, and each text's offsets in them."""
        if not self._by_words:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*encoded), np.uint32), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = flatten_to_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, encoding only those that are not remembered."""
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = places < 0
        if new.any():
            places[new] = len(self._words) + np.arange(new.sum())
            fresh = words.filter(new)
            self._words = pa.concat_arrays([self._words, fresh])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(fresh)]
            )
        return self._word_ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per call, and part their ids again by counting bytes."""
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        second = data[np.minimum(starts + 1, offsets[1:] - 1)]
        opens_call = (data[starts] != ord(" ")) | _MAY_BE_SPACE[second]
        opens_call[::_WORDS_PER_CALL] = True
        calls = pairwise([*starts[opens_call].tolist(), len(data)])
        encoded = (
            self._ids(data[start:end].tobytes().decode()) for start, end in calls
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(bounds, ids)


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether words are encoded on their own, and a token has one character for each byte."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and definition["model"].get("type") == "BPE"
        and not any(map(definition["model"].get, _BPE_OPTIONS))
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )
