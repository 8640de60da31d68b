"""File ingestion that returns readable rows and quarantines the rest for inspection.

The ``ingest_*`` functions overwrite their quarantine tables, which then reflect only the latest run.
The ``quarantine_*`` functions merge into the same tables, deduplicating by file or line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.functions.json_values import value_to_array, json_type_of
from recordflow.operators.records import explode_record_entries
from recordflow.sources.deliveries import (
    CATALOG_FEED,
    FILE_DEDUP_RULE,
    RATING_FEED,
    RECORD_FEED,
    Feed,
    find_malformed_rating_lines,
    scan_catalog,
    scan_ratings,
    scan_records,
    find_unreadable_files,
)
from recordflow.sources.tables import MergeRule, Target, Warehouse
from recordflow.workspace import run_concurrently


def ingest_records(files: DataFrame, quarantine: Target) -> DataFrame:
    """Return the records from well-formed files as ``file_id, pos, attrs``."""
    _overwrite_file_quarantine(files, RECORD_FEED, quarantine)
    return scan_records(files).drop("arrived_at")


def ingest_catalog(files: DataFrame, quarantine: Target) -> DataFrame:
    """Return the raw rows from catalog files with the expected header."""
    _overwrite_file_quarantine(files, CATALOG_FEED, quarantine)
    return scan_catalog(files).drop("arrived_at")


def ingest_ratings(files: DataFrame, quarantine: Target) -> DataFrame:
    """Return typed rows for the well-formed lines in rating files with the expected header."""
    malformed_lines_table = quarantine.table("malformed_rating_lines")
    run_concurrently(
        files.sparkSession,
        lambda: _overwrite_file_quarantine(files, RATING_FEED, quarantine),
        lambda: malformed_lines_table.write(
            find_malformed_rating_lines(files), "overwrite"
        ),
    )
    return scan_ratings(files).drop("arrived_at")


def quarantine_unreadable_files(
    files: DataFrame, feed: Feed, quarantine: Warehouse
) -> None:
    """Merge files that do not match the feed's format into the quarantine table."""
    table = quarantine.table(f"unreadable_{feed.name}_files")
    table.merge(find_unreadable_files(files, feed), FILE_DEDUP_RULE)


def quarantine_malformed_lines(rating_files: DataFrame, quarantine: Warehouse) -> None:
    """Merge malformed lines from readable rating files into the quarantine table."""
    table = quarantine.table("malformed_rating_lines")
    table.merge(
        find_malformed_rating_lines(rating_files),
        MergeRule(["file_id", "line_no"], "line"),
    )


def assign_record_positions(records: DataFrame) -> DataFrame:
    """Add a ``record_pos`` that orders records by source file ID, then by position in the file."""
    return records.selectExpr("*", "struct(file_id, pos) AS record_pos")


def explode_delivered_fields(records: DataFrame) -> DataFrame:
    """Explode ingested records into one row per key, with the value's ``kind`` and ``items``."""
    return explode_record_entries(records, ["file_id", "pos"]).selectExpr(
        "file_id",
        "pos",
        "field",
        f"{json_type_of('value')} AS kind",
        f"{value_to_array('value')} AS items",
    )


def _overwrite_file_quarantine(
    files: DataFrame, feed: Feed, quarantine: Target
) -> None:
    table = quarantine.table(f"unreadable_{feed.name}_files")
    table.write(find_unreadable_files(files, feed), "overwrite")
