"""File readers for full loads. A missing file or an unexpected format raises an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from recordflow.functions.csv_text import split_csv_fields, has_unclosed_quote
from recordflow.functions.json_values import parse_object, parse_record_array
from recordflow.functions.sql import literal, literals, quote
from recordflow.operators.shape import evaluate_once
from recordflow.sources.filesystem import list_input_files
from recordflow.workspace import scratch_table

ROWS_PER_CHUNK = 256

# Normalize URIs without a host, which file listings and scans format differently.
_SOURCE_FILE_TEMPLATE = "replace({}, ':///', ':/') AS source_file"
_WHOLE_FILE_EXPRS = (
    _SOURCE_FILE_TEMPLATE.format("_metadata.file_path"),
    "modificationTime AS modified",
    "string(content) AS text",
)
# Per-split state is safe to broadcast: it has at most one row per split that Spark already lists.
_SPLIT_KEYS = ["source_file", "split"]
_IS_NON_EMPTY_LINE = r"value NOT IN ('', '\r')"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class SourceError(ValueError):
    """Raised when a source is missing or is not in its declared format."""


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as one row of ``source_file, modified, text``.

    Spark's scans skip zero-byte files, so those are added from the listing with a null timestamp.
    """
    files = _load_source(spark, path, "binaryFile")
    return files.selectExpr(*_WHOLE_FILE_EXPRS).union(_find_empty_files(files))


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of :func:`read_whole_files` for zero-byte files."""
    return _find_empty_files(_load_source(spark, path, "binaryFile"))


def stream_whole_files(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`read_whole_files`, excluding zero-byte files."""
    files = build_stream_reader(spark, files_per_batch).load(
        path, "binaryFile", _BINARY_FILE_SCHEMA
    )
    return files.selectExpr(*_WHOLE_FILE_EXPRS)


def build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a stream reader that discovers new files recursively under a directory.

    ``maxFileAge`` is raised because by default Spark skips files a week older than the newest seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def explode_file_rows(
    files: DataFrame, keep_cols: Sequence[str], array_expr: str, output_col: str
) -> DataFrame:
    """Explode ``array_expr`` for each file into rows with a zero-based ``number``.

    A single task has to explode each file. To parallelize the downstream work, chunks of rows are
    rebalanced by ``keep_cols`` into adaptively sized partitions. Streams do not support this.
    """
    exploded = files.selectExpr(
        *keep_cols, f"posexplode({array_expr}) AS (number, _row)"
    )
    if not files.isStreaming:
        chunked = exploded.selectExpr("*", f"number div {ROWS_PER_CHUNK} AS _run")
        exploded = chunked.hint("rebalance", *keep_cols, "_run").drop("_run")
    # Prevent row filters from being pushed down into the task that explodes the file.
    return evaluate_once(exploded, output_col, "_row").drop("_row")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array of objects, as ``source_file, pos, attrs``.

    Any other file fails the read. A JSON array is not splittable, so parallelism is per file; use
    :func:`read_record_lines` for files too large for one task.
    """
    message = "concat('not a JSON array of objects: ', source_file)"
    records_expr = f"coalesce({parse_record_array('text')}, raise_error({message}))"
    files = _require_input_files(read_whole_files(spark, path), path)
    return files.selectExpr(
        "source_file", f"posexplode({records_expr}) AS (pos, attrs)"
    )


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of any size, as ``source_file, pos, attrs``.

    ``pos`` orders records within a file: the byte offset of the split, then a monotonically
    increasing ID. Blank lines are skipped. A file with no records is rejected eagerly, and any
    line that is not a JSON object fails the read.
    """
    lines = _require_input_files(_load_source(spark, path, "text"), path).filter(
        r"value RLIKE r'\S'"
    )
    blank_file = _find_empty_files(lines).first()
    if blank_file:
        raise SourceError(f"{blank_file.source_file} holds no JSON object")
    indexed_lines = lines.selectExpr(
        _WHOLE_FILE_EXPRS[0],
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS pos",
        "value",
    )
    message = "concat('a line is no JSON object in ', source_file)"
    record_expr = f"coalesce({parse_object('value')}, raise_error({message}))"
    return evaluate_once(indexed_lines, "attrs", record_expr).drop("value")


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header; without a schema, every column is a string.

    Each file's header must match the schema: the first is validated eagerly, the others as they
    are read. A malformed row fails the read. ``multiline`` allows line breaks inside quotes,
    using :func:`read_csv_records`. Files may be of any size and are split across tasks.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    read_schema = (
        reader.csv(path).schema if schema is None else StructType.fromDDL(schema)
    )
    if multiline:
        raw_df = read_csv_records(spark, path, read_schema.names)
        return raw_df.select(
            *(raw_df[quote(c.name)].cast(c.dataType) for c in read_schema)
        )
    if schema is not None:
        _check_first_header(spark, path, read_schema.names)
    return reader.schema(read_schema).csv(path)


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str], ragged: bool = False
) -> DataFrame:
    """Read CSV files with the given columns as strings, adding each row's position as ``csv_pos``.

    Unlike Spark's built-in reader, this preserves every character inside quotes and supports mixed
    LF and CRLF line endings within a file. Files are split across tasks, and their lines are
    materialized in the shared directory. ``ragged`` pads short rows and truncates long ones;
    otherwise they fail the read.
    """
    _check_first_header(spark, path, columns)
    has_header = f"{split_csv_fields('record')} <=> array({literals(columns)})"
    is_data_row = f"""CASE WHEN number > 0 THEN TRUE WHEN {has_header} THEN FALSE
        ELSE raise_error(concat('wrong header in ', source_file)) END"""
    has_valid_width = f"{ragged} OR size(fields) = {len(columns)}"
    fields_expr = f"if({has_valid_width}, fields, raise_error(concat('a ragged row in ', source_file)))"
    return (
        _assemble_csv_records(_read_csv_lines(spark, path))
        .filter(is_data_row)
        .transform(evaluate_once, "fields", split_csv_fields("record"))
        .transform(evaluate_once, "cells", fields_expr)
        .selectExpr(
            "struct(source_file, number) AS csv_pos",
            *(
                f"get(cells, {index}) AS {quote(name)}"
                for index, name in enumerate(columns)
            ),
        )
    )


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``value`` without its LF, and flag whether it ``continues`` a quoted field.

    ``base`` is the number of records before the split in which the line's record starts.
    """
    quote_prefixed_line = "'\"' || value"
    raw_lines = _load_source(spark, path, "text", lineSep="\n").selectExpr(
        _WHOLE_FILE_EXPRS[0],
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        f"{has_unclosed_quote('value')} AS opens",
        f"{has_unclosed_quote(quote_prefixed_line)} AS stays",
    )
    split_window = "PARTITION BY source_file, split ORDER BY line"
    full_split_window = (
        f"{split_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    lines_with_state = _propagate_quote_state(raw_lines, split_window).selectExpr(
        "*",
        f"lag(opens, 1, FALSE) OVER ({split_window}) AS opened",
        f"lag(stays, 1, TRUE) OVER ({split_window}) AS stayed",
        f"""line <= max(if(contains(value, '"'), line, -1)) OVER ({full_split_window}) AS quote_ahead""",
    )
    lines = scratch_table(lines_with_state, "csv-lines")
    # A quote that is never closed does not escape line breaks. An unterminated last line gets an
    # extra CR, which is stripped later.
    return lines.join(
        F.broadcast(_compute_split_states(lines)), _SPLIT_KEYS
    ).selectExpr(
        "source_file",
        "split",
        "line",
        r"if(struct(split, line) = unended_line, value || '\r', value) AS value",
        "if(inside, stayed, opened) AND (quote_ahead OR quote_follows) AS continues",
        "if(line >= first_start, own, previous) AS base",
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's quote state and record offsets in its file, in one pass over the lines.

    Record boundaries depend on whether the split begins ``inside`` quotes, and on whether a
    ``quote_follows`` in a later split. All four cases are aggregated, then one is selected.
    """

    def aggregate_record_starts(is_continuation: str) -> Column:
        start_line = f"if({_IS_NON_EMPTY_LINE} AND NOT ({is_continuation}), line, NULL)"
        return F.expr(
            f"struct(count({start_line}) AS records, min({start_line}) AS first_start)"
        )

    splits = lines.groupBy("source_file", "file_size", "split").agg(
        F.expr("max_by(opens, line) AS opens"),
        F.expr("max_by(stays, line) AS stays"),
        F.expr("max(struct(split, line)) AS last_line"),
        F.expr("bool_or(quote_ahead) AS has_quote"),
        F.expr("sum(octet_length(value) + 1L) AS bytes"),
        aggregate_record_starts("stayed").alias("inside_followed"),
        aggregate_record_starts("stayed AND quote_ahead").alias("inside_last"),
        aggregate_record_starts("opened").alias("outside_followed"),
        aggregate_record_starts("opened AND quote_ahead").alias("outside_last"),
    )
    file_window = "PARTITION BY source_file"
    ordered_window = f"{file_window} ORDER BY split"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # The scan hides a missing trailing LF and a three-byte BOM; infer both from the file size.
    is_unterminated = f"sum(bytes) OVER ({file_window}) - file_size IN (1, -2)"
    selected_starts = """if(inside, if(quote_follows, inside_followed, inside_last),
        if(quote_follows, outside_followed, outside_last))"""
    return (
        _propagate_quote_state(splits, ordered_window)
        .selectExpr(
            "*",
            f"lag(opens, 1, FALSE) OVER ({ordered_window}) AS inside",
            f"split < max(if(has_quote, split, -1)) OVER ({file_window}) AS quote_follows",
            f"if({is_unterminated}, max(last_line) OVER ({file_window}), NULL) AS unended_line",
        )
        .selectExpr("*", f"{selected_starts} AS starts")
        .select(*_SPLIT_KEYS, "inside", "quote_follows", "unended_line", "starts.*")
        .selectExpr("*", f"coalesce(sum(records) OVER ({preceding_window}), 0) AS own")
        .selectExpr(
            "*",
            f"coalesce(max(if(records > 0, own, NULL)) OVER ({preceding_window}), 0) previous",
        )
    )


def _propagate_quote_state(segments: DataFrame, window: str) -> DataFrame:
    """Convert per-segment ``opens`` and ``stays`` flags to cumulative flags over the window.

    They indicate whether the text ends inside quotes when it starts outside (``opens``) or inside
    (``stays``) them. A segment with equal flags resets the state; the others preserve or flip it.
    """
    flipped_expr = f"count_if(opens AND NOT stays) OVER ({window}) % 2 = 1 AS flipped"
    known_state_expr = f"last(if(opens = stays, opens <> flipped, NULL), TRUE) OVER ({window}) AS known"
    return (
        segments.selectExpr("*", flipped_expr)
        .selectExpr("*", known_state_expr)
        .selectExpr(
            "* EXCEPT (opens, stays, flipped, known)",
            "coalesce(known, FALSE) <> flipped AS opens",
            "coalesce(known, TRUE) <> flipped AS stays",
        )
    )


def _assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble each file's lines into non-empty records, numbered from 0.

    A blank file yields one empty ``record``.
    """
    flagged = lines.selectExpr("*", f"NOT continues AND {_IS_NON_EMPTY_LINE} AS starts")
    running_count = """count_if(starts) OVER (PARTITION BY source_file, base ORDER BY split, line
        ROWS UNBOUNDED PRECEDING)"""
    numbered = flagged.selectExpr(
        "*", f"greatest(base + {running_count} - 1, 0) AS number"
    )
    record_lines_expr = (
        "collect_list(if(starts OR continues, struct(split, line, value), NULL))"
    )
    record_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    )
    return (
        numbered.groupBy("source_file", "base", "number")
        .agg(
            F.expr(rf"array_join(sort_array({record_lines_expr}).value, '\n') AS text")
        )
        .selectExpr("source_file", "number", record_expr)
    )


def _require_input_files(source_df: DataFrame, path: str) -> DataFrame:
    if list_input_files(source_df).isEmpty():
        raise SourceError(f"{path} holds no files")
    return source_df


def _find_empty_files(source_df: DataFrame) -> DataFrame:
    """Return the input files that yield no rows, with the schema of :func:`read_whole_files`."""
    input_files = list_input_files(source_df).selectExpr(
        _SOURCE_FILE_TEMPLATE.format("uri"), "timestamp(NULL) AS modified", "'' AS text"
    )
    return input_files.join(
        source_df.selectExpr(_WHOLE_FILE_EXPRS[0]).distinct(), "source_file", "anti"
    )


def _check_first_header(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    header = ",".join(columns)
    first_line = _load_source(spark, path, "text").first()
    if first_line is None or first_line.value.replace('"', "") != header.replace(
        '"', ""
    ):
        raise SourceError(f"{path} does not start with the header {literal(header)}")


def _load_source(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    try:
        return spark.read.load(path, file_format, **options)
    except AnalysisException as error:
        raise SourceError(f"cannot read {path}") from error
