"""Table-level queries that run each corpus operator with its production settings.

Each query takes a SparkSession and a directory containing ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet``. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.sql import is_in
from recordflow.llm.decontamination import flag_contaminated
from recordflow.llm.language import fit_language_model, identify_languages
from recordflow.llm.lattice import PieceModel
from recordflow.llm.license_texts import COMMON_NAMES
from recordflow.llm.licenses import scan_licenses
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.llm.lm_scoring import score_documents
from recordflow.llm.minhash import MinHash
from recordflow.llm.near_duplicates import near_duplicate_groups
from recordflow.llm.packing import pack_documents
from recordflow.llm.quality import assess_quality, language_profiles
from recordflow.llm.sharding import assign_shards
from recordflow.llm.warc import read_warc, resolve_revisits, write_warc
from recordflow.workspace import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
SHARDS = 24


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and where it mentions the three most common."""
    is_common_name = is_in(
        "span.template", [template.name for template in COMMON_NAMES]
    )
    return (
        scan_licenses(read_corpus_table(spark, data_dir))
        .selectExpr("*", f"filter(spans, span -> {is_common_name}) AS base")
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
            "coalesce(array_max(spans.similarity), 0) AS score",
        )
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    minhash = MinHash(shingle_words=3, percent=85)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), minhash)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = "crc32(string(doc_id)) % 4 <=> 2"
    model = fit_language_model(docs.filter(f"NOT ({is_held_out})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "nearest AS lang_pred",
        "score",
        "rejected",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report their best-matching passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 80% of the corpus."""
    model = PieceModel.from_sentencepiece(vocabulary_path(SCORING_VOCABULARY))
    is_training = F.expr("crc32(string(doc_id)) % 5 <> 1")
    return score_documents(read_corpus_table(spark, data_dir), model, is_training)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = new_scratch_path(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return resolve_revisits(read_warc(spark, archive_path, payloads=False)).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original_id AS refers_to",
    )


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir)
    hashed_docs = docs.withColumn("text_hash", F.expr("xxhash64(coalesce(text, ''))"))
    return assign_shards(
        hashed_docs, "text_hash", SHARDS, tie_break=["doc_id"]
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and count the removed lines per document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(docs, report="removed").selectExpr(
        "doc_id", "text", "bigint(size(removed)) AS n_removed_lines"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with a token ID checksum."""
    docs = read_corpus_table(spark, data_dir)
    chunks = pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and verdict using the corpus's language profiles."""
    docs = read_corpus_table(spark, data_dir)
    return assess_quality(docs, language_profiles(docs))
