"""Detect licence names and notices in documents using n-gram matching and diagonal voting.

Word n-grams are hashed and joined to an index of template n-grams. Each match votes for a
diagonal: its document position minus its template position. A verbatim notice puts all votes on
one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Neighbouring
diagonals are therefore merged into bands, and within a band the document is aligned with the
template to verify the span.

Only n-gram matches are shuffled, never document text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from recordflow.llm.batches import hash_ngrams, slice_text_batches, hash_words
from recordflow.llm.frames import DOCUMENT_KEY, build_literal_table, to_keyed_texts
from recordflow.llm.license_texts import DEFAULT_TEMPLATES, LicenseTemplate

MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPANS_TYPE = "array<struct<start bigint, end bigint, template string, label string, similarity double>>"


class _CompiledTemplate(NamedTuple):
    """A template's n-gram hashes and its allowed word insertions or deletions (``slack``)."""

    name: str
    label: str
    length: int
    width: int
    slack: int
    grams: list[int]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` matching a template, per document.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each span has ``start`` and exclusive ``end`` word offsets, the ``template``, its ``label`` and
    a ``similarity``: the number of words aligned through n-grams of ``ngram_size`` words, divided
    by the span or template length, whichever is greater. A template shorter than ``ngram_size`` is
    treated as a single n-gram.

    A null or empty text has no words and no spans. Rows are deduplicated by id and text, and a null
    id is treated like any other. The templates are broadcast, so exceeding ``MAX_TEMPLATE_WORDS``
    words in total raises ``ValueError``.
    """
    patterns = [
        _compile_template(template, ngram_size, min_similarity)
        for template in templates
    ]
    if not 0 < sum(pattern.length for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    span_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))
    return _find_candidate_bands(_match_ngrams(docs_df, patterns)).mapInArrow(
        partial(_verify_bands, patterns, min_similarity, span_type),
        f"doc_id bigint, n_words bigint, spans {_SPANS_TYPE}",
    )


def _compile_template(
    template: LicenseTemplate, ngram_size: int, min_similarity: float
) -> _CompiledTemplate:
    word_hashes, offsets = hash_words(pa.array([template.text]), _SEPARATORS)
    length = len(word_hashes)
    if not length:
        raise ValueError(f"template {template.name!r} has no words")
    width = min(ngram_size, length)
    ngrams = hash_ngrams(word_hashes, offsets, width)[: length - width + 1].view(
        np.int64
    )
    max_edits = math.floor(length / min_similarity) - length if length > width else 0
    return _CompiledTemplate(
        template.name, template.label, length, width, max_edits, ngrams.tolist()
    )


def _match_ngrams(docs_df: DataFrame, patterns: list[_CompiledTemplate]) -> DataFrame:
    """Return all n-gram matches, plus each document's first row so that no document is dropped."""
    widths = sorted({pattern.width for pattern in patterns})
    index_rows = [
        {
            "gram": ngram,
            "pattern": pattern_idx,
            "place": position,
            "slack": pattern.slack,
        }
        | {"min_votes": math.ceil((pattern.length - pattern.slack) / pattern.width)}
        for pattern_idx, pattern in enumerate(patterns)
        for position, ngram in enumerate(pattern.grams)
    ]
    index_schema = "gram bigint, pattern int, place int, slack int, min_votes int"
    return (
        to_keyed_texts(docs_df)
        .mapInArrow(
            partial(_hash_document_ngrams, widths),
            "doc_id bigint, version bigint, n_words bigint, grams array<bigint>",
        )
        .selectExpr(*DOCUMENT_KEY, "n_words", "posexplode_outer(grams) AS (run, gram)")
        .join(
            build_literal_table(docs_df.sparkSession, index_rows, index_schema),
            "gram",
            "left",
        )
        .where("pattern IS NOT NULL OR coalesce(run, 0) = 0")
        .selectExpr(
            "* EXCEPT (run, gram)", f"run div {len(widths)} - place AS diagonal"
        )
    )


def _hash_document_ngrams(
    widths: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's n-gram hashes, ordered by start position and then by width."""
    for batch in slice_text_batches(batches):
        word_hashes, offsets = hash_words(batch["text"], _SEPARATORS)
        ngrams = np.stack(
            [hash_ngrams(word_hashes, offsets, width) for width in widths], axis=1
        )
        ngram_lists = pa.ListArray.from_arrays(
            offsets * len(widths), ngrams.ravel().view(np.int64)
        )
        columns = [batch["doc_id"], batch["version"], np.diff(offsets), ngram_lists]
        yield pa.record_batch(columns, ["doc_id", "version", "n_words", "grams"])


def _find_candidate_bands(matches_df: DataFrame) -> DataFrame:
    """Group each document's neighbouring diagonals into bands and keep those with enough votes."""
    doc_columns = (*DOCUMENT_KEY, "n_words")
    window_clause = "OVER (PARTITION BY doc_id, version, pattern ORDER BY diagonal)"
    return (
        matches_df.repartition(*DOCUMENT_KEY)
        .groupBy(*doc_columns, "pattern", "slack", "min_votes", "diagonal")
        .agg(F.expr("collect_set(place) AS places"))
        .selectExpr(
            "*", f"diagonal - lag(diagonal) {window_clause} > slack AS opens_band"
        )
        .selectExpr("*", f"count_if(opens_band) {window_clause} AS band")
        .groupBy(*doc_columns, "pattern", "min_votes", "band")
        .agg(
            F.expr("sum(size(places)) >= min_votes AS promising"),
            F.expr("collect_list(struct(diagonal, places)) AS diagonals"),
        )
        .groupBy(*doc_columns)
        .agg(
            F.expr(
                "collect_list(struct(pattern, diagonals)) FILTER (WHERE promising) AS bands"
            )
        )
    )


def _verify_bands(
    patterns: list[_CompiledTemplate],
    min_similarity: float,
    span_type: pa.DataType,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def find_spans(bands: list[dict]) -> Iterator[tuple]:
        for band in bands:
            votes = {entry["diagonal"]: entry["places"] for entry in band["diagonals"]}
            yield from _find_spans_in_band(
                patterns[band["pattern"]], votes, min_similarity
            )

    for batch in batches:
        spans = pa.array(
            [sorted(find_spans(bands)) for bands in batch["bands"].to_pylist()],
            span_type,
        )
        yield batch.select(["doc_id", "n_words"]).append_column("spans", spans)


def _find_spans_in_band(
    pattern: _CompiledTemplate, votes: dict[int, list[int]], min_similarity: float
) -> Iterator[tuple]:
    """Align around each diagonal by descending vote count, since a band may hold several matches."""
    covered: set[int] = set()
    for centre in sorted(votes, key=lambda diagonal: (-len(votes[diagonal]), diagonal)):
        if all(centre + ngram_start in covered for ngram_start in votes[centre]):
            continue
        pairs = {
            (diagonal + template_pos, template_pos)
            for diagonal in range(centre - pattern.slack, centre + pattern.slack + 1)
            for ngram_start in votes.get(diagonal, ())
            for template_pos in range(ngram_start, ngram_start + pattern.width)
            if diagonal + template_pos not in covered
        }
        num_aligned, start, end = _find_longest_alignment(pairs)
        similarity = num_aligned / max(pattern.length, end - start)
        if similarity >= min_similarity:
            covered.update(range(start, end))
            yield start, end, pattern.name, pattern.label, similarity


def _find_longest_alignment(pairs: set[tuple[int, int]]) -> tuple[int, int, int]:
    """Find the longest increasing subsequence of (document position, template position) pairs.

    Return its length and its start and exclusive end offsets in the document.
    """
    tails: list[int] = []
    starts: list[int] = []
    best = (0, 0, 0)
    for doc_pos, template_pos in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        prefix_length = bisect_left(tails, template_pos)
        start = starts[prefix_length - 1] if prefix_length else doc_pos
        if prefix_length == len(tails):
            best = (prefix_length + 1, start, doc_pos + 1)
        tails[prefix_length : prefix_length + 1] = [template_pos]
        starts[prefix_length : prefix_length + 1] = [start]
    return best
