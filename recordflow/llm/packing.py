"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition and computes partition-local token offsets. Prefix sums
over the partition totals turn these into offsets in one global stream, which the second pass splits
into sequences. Text and tokens are never shuffled, and only the last sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.batches import to_binary_array, slice_text_batches
from recordflow.llm.frames import materialize
from recordflow.llm.tokenization import TextEncoder

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 6 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment in each sequence.

    A segment has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32.
    Each document is encoded with the given ``tokenizers`` file and terminated with ``end_id``.

    Documents are packed in partition and row order; sort or shuffle them first to change it. Null
    or empty text yields only ``end_id``. Every row is packed, including duplicates, and document
    ids are passed through.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold a token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = partial(
        _encode_batches,
        docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end_id,
    )
    encoded = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    ).mapInArrow(encode, "doc_id bigint, before bigint, doc_tokens bigint, ids binary")
    encoded = materialize(
        encoded.selectExpr("*", "spark_partition_id() AS part"), "tokens"
    )

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    partition_offsets = partition_totals.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS base"
    )
    seq_len_sql = f"{sequence_length}L"
    bytes_per_id = ID_TYPE.itemsize
    sequence_ids = (
        f"sequence(first div {seq_len_sql}, (first + doc_tokens - 1) div {seq_len_sql})"
    )
    return (
        encoded.join(F.broadcast(partition_offsets), "part")
        .selectExpr("*", "base + before AS first")
        .selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
        .selectExpr(
            "doc_id",
            f"greatest(0, sequence_id * {seq_len_sql} - first) AS start",
            f"least(doc_tokens, (sequence_id + 1) * {seq_len_sql} - first) - start AS length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len_sql} AS offset",
            f"substring(ids, int({bytes_per_id} * start + 1), int({bytes_per_id} * length)) AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return padded ``ids``, ``n_tokens`` and segment ``boundaries`` for each ``sequence_id``."""
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    concatenated_ids = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) pieces"
            )
        )
        .select(
            "sequence_id",
            F.expr(
                f"rpad({concatenated_ids}, {ID_TYPE.itemsize * sequence_length}, X'{pad_hex}') AS ids"
            ),
            F.expr(
                "aggregate(pieces, 0L, (total, piece) -> total + piece.length) AS n_tokens"
            ),
            F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _encode_batches(
    definition: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and record its partition-local token offset in ``before``."""
    encoder, batch_offset = None, 0
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        encoder = encoder or TextEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch_offset + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ],
            ["doc_id", "before", "doc_tokens", "ids"],
        )
        batch_offset += len(ids)
