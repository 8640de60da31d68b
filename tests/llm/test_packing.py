"""Tests for sequence packing, verified by an exact round trip to the reference token IDs."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordflow.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from recordflow.llm.queries import PACKING_TOKENIZER, vocabulary_path
from recordflow.llm.tokenization import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

END, PAD, LENGTH = 1, 70_000, 64
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 7 * n + 1, "east") for n in range(20)),
            generate_text(0, 30_000),
        ]
    ),
    (None, "no id"),
    *[(99, "the same row twice")] * 2,
]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000a1.'é€語𠁂\0",
    *("  ", " the", "'s", "'ll", " 12", " —", "<|endoftext|>", "<|"),
]


@cache
def tokenizers_of(name):
    path = vocabulary_path(name)
    return Tokenizer.from_file(path), TextEncoder(
        Path(path).read_text(encoding="utf-8")
    )


def encode_token_ids(text, name=PACKING_TOKENIZER):
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        make_documents_df(spark, ROWS), vocabulary_path(PACKING_TOKENIZER), END, LENGTH
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizers_of(name)[1].encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_token_ids(text, name) for text in texts]


def test_pieces_form_contiguous_stream_of_all_documents(pieces):
    reconstructed, position = [], 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, LENGTH)
        assert 0 < piece.length <= LENGTH - piece.offset
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, ID_TYPE).tolist())
        position += piece.length
    expected = [
        (doc_id, len(encode_token_ids(text)) + 1, [*encode_token_ids(text), END])
        for doc_id, text in ROWS
    ]
    assert reconstructed == expected


def test_only_last_sequence_is_padded(pieces):
    sequences = sorted(assemble_sequences(pieces, PAD, LENGTH).collect())
    token_stream = [
        token for _, text in ROWS for token in [*encode_token_ids(text), END]
    ]
    packed_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), ID_TYPE
    )
    assert packed_ids.tolist() == token_stream + [PAD] * (-len(token_stream) % LENGTH)
    assert sum(sequence.n_tokens for sequence in sequences) == len(token_stream)
    assert sequences[0].boundaries[:2] == [(0, 0, 0, 1), (1, 1, 0, 1)]
