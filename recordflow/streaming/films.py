"""Streaming jobs that upsert incoming records and catalog rows into the film tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.operators.joins import skew_safe_join
from recordflow.operators.records import parse_records
from recordflow.plans.catalog import clean_catalog
from recordflow.plans.records import (
    EARLIEST_RECORD_RULE,
    RECORD_COLUMNS,
    identify_films,
    parse_film_pages,
)
from recordflow.sources.deliveries import scan_catalog, scan_records
from recordflow.sources.tables import MergeRule, ParquetTable, Warehouse
from recordflow.streaming.batches import apply_each_batch

_EARLIEST_RECORD_RULE = MergeRule(["imdb_id"], "record")
_EARLIEST_PAIR_RULE = MergeRule(["imdb_id", "catalog"], "record NULLS LAST")


def run_records_stream(
    raw_records: DataFrame, table: ParquetTable, state_dir: str
) -> None:
    """Clean incoming records and upsert the earliest for each film, regardless of arrival order."""
    films = parse_film_pages(parse_records(raw_records)).selectExpr(*RECORD_COLUMNS)
    table.create_if_missing(films.schema)
    apply_each_batch(
        films,
        state_dir,
        lambda batch_df, batch_id: table.merge(
            batch_df, EARLIEST_RECORD_RULE, batch_id
        ),
    )


def run_pairs_stream(
    record_files: DataFrame,
    catalog_files: DataFrame,
    warehouse: Warehouse,
    state_dir: str,
) -> None:
    """Join each delivered catalog row to its film's earliest delivered record.

    A stream-stream join cannot retract a match when an earlier record arrives late. Instead, the
    ``first_records`` table stores each film's earliest record, and ``catalog_pairs`` stores every
    catalog row with that record, or null until one arrives.
    """
    lineage_expr = "struct(file_id, pos, arrived_at)"
    records = identify_films(scan_records(record_files)).selectExpr(
        "imdb_id", f"{lineage_expr} AS record"
    )
    catalog = clean_catalog(scan_catalog(catalog_files)).selectExpr(
        "imdb_id", "id AS kaggle_id", f"{lineage_expr} AS catalog"
    )
    stream_df = catalog.unionByName(records, allowMissingColumns=True).filter(
        "imdb_id IS NOT NULL"
    )
    tables = warehouse.table("catalog_pairs"), warehouse.table("first_records")
    pairs_table, first_records_table = tables
    first_records_table.create_if_missing(records.schema)
    pairs_table.create_if_missing(stream_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_records = batch_df.filter("record IS NOT NULL").select(records.columns)
        first_records_table.merge(new_records, _EARLIEST_RECORD_RULE, batch_id)
        affected_ids = batch_df.select("imdb_id").distinct()
        existing_pairs, first_records = (
            table.read().join(affected_ids, "imdb_id", "semi") for table in tables
        )
        catalog_rows = existing_pairs.unionByName(
            batch_df.filter("catalog IS NOT NULL")
        ).drop("record")
        pairs_table.merge(
            skew_safe_join(catalog_rows, first_records, ["imdb_id"], "left"),
            _EARLIEST_PAIR_RULE,
            batch_id,
        )

    apply_each_batch(stream_df, state_dir, upsert_batch)


def read_matched_pairs(warehouse: Warehouse) -> DataFrame:
    """Return the catalog rows that :func:`run_pairs_stream` has matched to a record."""
    return (
        warehouse.table("catalog_pairs")
        .read()
        .filter("record IS NOT NULL")
        .selectExpr(
            "catalog.file_id AS catalog_file",
            "catalog.pos AS catalog_place",
            "record.file_id AS record_file",
            "record.pos AS record_place",
            "imdb_id",
            "kaggle_id",
            "greatest(catalog.arrived_at, record.arrived_at) AS paired_at",
        )
    )
