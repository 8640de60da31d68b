"""Readers and parsers for delivered files, any of which may be malformed.

A delivery is a row of ``file_id, file_name, arrived_at, file_text``. The scan functions accept
deliveries from a table, a directory or a stream. They never fail on bad input: unreadable data is
returned separately so it can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.csv_text import (
    count_csv_records,
    split_csv_fields,
    split_csv_records,
)
from recordflow.functions.epoch import utc_timestamp
from recordflow.functions.json_values import parse_record_array
from recordflow.functions.sql import literal
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.shape import evaluate_once
from recordflow.sources.files import (
    explode_file_rows,
    read_empty_files,
    read_whole_files,
    stream_whole_files,
)
from recordflow.sources.schemas import CATALOG_COLUMNS, RATINGS_HEADER
from recordflow.sources.tables import MergeRule

FILE_DEDUP_RULE = MergeRule(["file_id"], "arrived_at")

_RECORD_ARRAY_EXPR = parse_record_array("file_text")

_INTEGER_PATTERN = r"-?\d{1,18}+"
_RATING_LINE_PATTERN = literal(
    rf"^(?:{_INTEGER_PATTERN})?,(?:{_INTEGER_PATTERN})?,(?:{_INTEGER_PATTERN}(?:\.\d++)?)?,(?:{_INTEGER_PATTERN})?\z"
)

# Splitting on LF is ten times faster than on a regex, so each line's CR is stripped afterwards.
# A CR at the very end of a file is not a line ending; it is doubled so that stripping preserves it.
_SPLIT_LINES_EXPR = r"""split(CASE
    WHEN endswith(file_text, '\n') THEN left(file_text, length(file_text) - 1)
    WHEN endswith(file_text, '\r') THEN file_text || '\r'
    ELSE file_text END, '\n')"""
_STRIP_CR_EXPR = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"


@dataclass(frozen=True)
class Feed:
    """A delivery format, defined by two SQL expressions over ``file_text``.

    ``row_count`` evaluates to null for an unreadable file.
    """

    name: str
    is_readable: str
    row_count: str


def _make_csv_feed(name: str, header: Sequence[str], row_count_expr: str) -> Feed:
    header_pattern = literal("^" + ",".join(header) + r"(?:\r?\n|\z)")
    has_header = f"coalesce(file_text RLIKE {header_pattern}, FALSE)"
    return Feed(name, has_header, f"if({has_header}, {row_count_expr}, NULL)")


RECORD_FEED = Feed(
    "records", f"{_RECORD_ARRAY_EXPR} IS NOT NULL", f"array_size({_RECORD_ARRAY_EXPR})"
)
CATALOG_FEED = _make_csv_feed(
    "catalog", CATALOG_COLUMNS, f"{count_csv_records('file_text')} - 1"
)
RATING_FEED = _make_csv_feed(
    "ratings",
    RATINGS_HEADER,
    f"array_size(filter({_SPLIT_LINES_EXPR}, line -> {_STRIP_CR_EXPR} RLIKE {_RATING_LINE_PATTERN}))",
)


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of UTF-8 files whose names start with the sender's sequence number.

    The modification time is used as the arrival time.
    """
    return _as_deliveries(read_whole_files(spark, input_dir))


def read_empty_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return only the zero-byte deliveries, which have no arrival time. No file is opened."""
    return _as_deliveries(read_empty_files(spark, input_dir))


def stream_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Streaming version of :func:`read_deliveries`, excluding :func:`read_empty_deliveries`."""
    return _as_deliveries(stream_whole_files(spark, input_dir, files_per_batch))


def find_unreadable_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the full delivery rows for files that do not match the feed's format."""
    return files.filter(f"NOT ({feed.is_readable})")


def scan_records(files: DataFrame) -> DataFrame:
    """Explode each valid JSON array to one row per object: ``file_id, arrived_at, pos, attrs``."""
    objects = _explode_deliveries(
        files.filter("file_text <> ''"), _RECORD_ARRAY_EXPR, "attrs"
    )
    return objects.selectExpr("file_id", "arrived_at", "bigint(number) AS pos", "attrs")


def scan_catalog(files: DataFrame) -> DataFrame:
    """Parse each CSV record into ``file_id, arrived_at, pos`` and the catalog columns as strings.

    Empty and missing fields are null, and extra fields are ignored.
    """
    return (
        _explode_deliveries(
            files.filter(CATALOG_FEED.is_readable),
            split_csv_records("file_text"),
            "record",
        )
        .filter("number > 0")
        .transform(evaluate_once, "fields", split_csv_fields("record"))
        .selectExpr(
            "file_id",
            "arrived_at",
            "number - 1L AS pos",
            *(
                f"get(fields, {index}) AS {name}"
                for index, name in enumerate(CATALOG_COLUMNS)
            ),
        )
    )


def scan_ratings(files: DataFrame) -> DataFrame:
    """Parse lines of four plain numeric or empty fields into typed rows, with file and line IDs."""
    return _parse_rating_lines(_explode_rating_lines(files))


def scan_distinct_ratings(files: DataFrame) -> DataFrame:
    """Return the four value columns of :func:`scan_ratings`, deduplicating lines per file."""
    lines = _explode_deliveries(
        files.filter(RATING_FEED.is_readable),
        f"array_distinct({_SPLIT_LINES_EXPR})",
        "line",
    )
    return _parse_rating_lines(lines.selectExpr(f"{_STRIP_CR_EXPR} AS line"))


def find_malformed_rating_lines(files: DataFrame) -> DataFrame:
    """Return the lines :func:`scan_ratings` skips in readable files: ``file_id, line_no, line``.

    The filter runs in the task that splits each file, so well-formed lines are not shuffled.
    """
    return (
        files.filter(RATING_FEED.is_readable)
        .selectExpr("file_id", f"posexplode({_SPLIT_LINES_EXPR}) AS (number, line)")
        .selectExpr("file_id", "number + 1L AS line_no", f"{_STRIP_CR_EXPR} AS line")
        .filter(f"line_no > 1 AND line NOT RLIKE {_RATING_LINE_PATTERN}")
    )


def validate_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's ``status``, ``row_count`` and ``copy_of`` (the first file it duplicates).

    Duplicates have the same name and content. They are matched by hash, so no content is shuffled.
    """
    hashed = files.selectExpr("*", "sha2(file_text, 256) AS digest")
    originals = hashed.groupBy("file_name", "digest").agg(
        F.expr("min(file_id) AS original")
    )
    validated = evaluate_once(hashed, "found", feed.row_count).selectExpr(
        "file_id",
        "file_name",
        "digest",
        """CASE WHEN file_text IS NULL THEN 'missing' WHEN file_text = '' THEN 'empty'
            WHEN found IS NULL THEN 'wrong_format' ELSE 'ok' END AS status""",
        "coalesce(found, 0L) AS row_count",
    )
    return skew_safe_join(
        validated, originals, ["file_name", "digest"], "left"
    ).selectExpr(
        f"{literal(feed.name)} AS feed",
        "file_id",
        "status",
        "row_count",
        "nullif(original, file_id) AS copy_of",
    )


def _as_deliveries(whole_files: DataFrame) -> DataFrame:
    file_name_expr = "substring_index(source_file, '/', -1)"
    file_id_expr = f"try_cast(regexp_substr({file_name_expr}, '^-?[0-9]+') AS bigint)"
    message = (
        "concat('the name of a delivery must start with its number: ', source_file)"
    )
    return whole_files.selectExpr(
        f"coalesce({file_id_expr}, raise_error({message})) AS file_id",
        f"{file_name_expr} AS file_name",
        f"{utc_timestamp('unix_seconds(modified)')} AS arrived_at",
        "text AS file_text",
    )


def _explode_deliveries(
    files: DataFrame, array_expr: str, output_col: str
) -> DataFrame:
    return explode_file_rows(files, ["file_id", "arrived_at"], array_expr, output_col)


def _explode_rating_lines(files: DataFrame) -> DataFrame:
    return (
        _explode_deliveries(
            files.filter(RATING_FEED.is_readable), _SPLIT_LINES_EXPR, "line"
        )
        .filter("number > 0")
        .selectExpr(
            "file_id",
            "arrived_at",
            "number + 1L AS line_no",
            f"{_STRIP_CR_EXPR} AS line",
        )
    )


def _parse_rating_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(f"line RLIKE {_RATING_LINE_PATTERN}")
        .selectExpr("*", "split(line, ',') AS fields")
        .selectExpr(
            "* EXCEPT (line, fields)",
            "try_cast(fields[0] AS bigint) AS user_id",
            "try_cast(fields[1] AS bigint) AS movie_id",
            "try_cast(fields[2] AS double) AS rating",
            "try_cast(fields[3] AS bigint) AS epoch_s",
        )
    )
