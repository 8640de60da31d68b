"""Upsert delivered files into warehouse tables.

Every merge resolves conflicts using the row values, never the processing time. Merges are
therefore idempotent and order-independent, and an interrupted update is safe to retry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import is_finite, literal
from recordflow.operators.counts import group_count
from recordflow.operators.filters import drop_nulls
from recordflow.operators.joins import (
    bitmap_semi_join,
    bitmap_anti_join,
    skew_safe_join,
)
from recordflow.operators.ordering import dedup_keep_first
from recordflow.operators.shape import with_expressions
from recordflow.plans.catalog import clean_catalog, find_rejected_rows
from recordflow.plans.intake import assign_record_positions, quarantine_unreadable_files
from recordflow.plans.movies import reconcile_movies
from recordflow.plans.records import EARLIEST_RECORD_RULE, clean_records
from recordflow.sources.deliveries import (
    CATALOG_FEED,
    FILE_DEDUP_RULE,
    RECORD_FEED,
    Feed,
    scan_catalog,
    scan_records,
)
from recordflow.sources.filesystem import Folder
from recordflow.sources.schemas import RATING_COLUMNS
from recordflow.sources.tables import (
    LoadReport,
    MergeRule,
    ParquetTable,
    Warehouse,
    write_table,
)
from recordflow.workspace import run_concurrently, scratch_table

LATEST_RATING_RULE = MergeRule(["user_id", "movie_id"], "epoch_s DESC, rating DESC")
LATEST_REVISION_RULE = MergeRule(["id"], "file_id DESC NULLS LAST, pos DESC")

_ROW_DEDUP_RULE = MergeRule(["file_id", "pos"], "pos")
# A null file_id marks the initial load, which precedes all deliveries.
_INITIAL_LOAD_EXPRS = ("bigint(NULL) AS file_id", "bigint(NULL) AS pos")


class NoFullLoadError(RuntimeError):
    """Raised when an update targets a movies table that has no completed full load."""


def upsert_latest_ratings(ratings: DataFrame, table: ParquetTable) -> None:
    """Upsert ratings, keeping the latest per user and film and dropping rows with nulls.

    Ties on the timestamp (in seconds) are broken by the higher rating.
    """
    table.merge(
        drop_nulls(ratings.selectExpr(*RATING_COLUMNS), RATING_COLUMNS),
        LATEST_RATING_RULE,
    )


def get_initial_revisions(
    cleaned_catalog: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the initial load's last row per id in file order, with null ``file_id, pos``.

    Pass precomputed ``counts`` (``copies`` per ``id``) to avoid an extra scan of the catalog.
    """
    rows = drop_nulls(cleaned_catalog, ["id"])
    counts = _count_copies_per_id(rows) if counts is None else counts
    duplicate_ids = scratch_table(
        counts.filter("copies > 1").select("id"), "repeated-ids"
    )
    last_rows = dedup_keep_first(
        bitmap_semi_join(rows, duplicate_ids, "id"), ["id"], [F.desc("catalog_pos")]
    )
    deduplicated = bitmap_anti_join(rows, duplicate_ids, "id").union(last_rows)
    return deduplicated.selectExpr("* EXCEPT (catalog_pos)", *_INITIAL_LOAD_EXPRS)


def parse_catalog_revisions(catalog_files: DataFrame) -> DataFrame:
    """Return the cleaned delivered rows that have a non-null id, with their ``file_id, pos``."""
    return drop_nulls(
        clean_catalog(scan_catalog(catalog_files).drop("arrived_at")), ["id"]
    )


def init_catalog(cleaned_catalog: DataFrame, warehouse: Warehouse) -> None:
    """Write the initial load to ``catalog`` and its row count per id to ``first_load_ids``."""
    counts_table = warehouse.table("first_load_ids")
    counts_table.write(_count_copies_per_id(cleaned_catalog), "overwrite")
    warehouse.table("catalog").write(
        get_initial_revisions(cleaned_catalog, counts_table.read()), "overwrite"
    )


def upsert_catalog(catalog_files: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest valid revision of each film into the ``catalog`` table.

    Rows that fail type casting are added to ``rejected_catalog_revisions``. If the warehouse has
    published movies, the files are also queued for the next refresh.
    """
    with suppress(NoFullLoadError):
        _get_pending_table(warehouse, CATALOG_FEED).merge(
            catalog_files, FILE_DEDUP_RULE
        )
    _merge_revisions(catalog_files, parse_catalog_revisions(catalog_files), warehouse)


def get_catalog_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the ``catalog`` table with an ``outcome`` column: 'kept', 'updated' or 'inserted'."""
    catalog, initial_ids = (
        warehouse.table(name).read() for name in ("catalog", "first_load_ids")
    )
    return catalog.join(initial_ids, "id", "left").selectExpr(
        "* EXCEPT (copies)",
        "if(file_id IS NULL, 'kept', if(copies IS NULL, 'inserted', 'updated')) AS outcome",
    )


def init_movies(
    records: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> LoadReport:
    """Clean the parsed records and raw catalog rows, then call :func:`publish_movies`."""
    cleaned_records = scratch_table(clean_records(records), "records")
    return publish_movies(cleaned_records, clean_catalog(catalog), warehouse)


def publish_movies(
    records: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> LoadReport:
    """Write a full load of ``movies``, plus the cleaned ``records`` and ``catalog`` for refreshes.

    The load is marked complete, and can be refreshed, only after all writes succeed.
    """
    load_log = _get_full_load_log(warehouse)
    load_id = uuid.uuid4().hex
    movies = reconcile_movies(records, catalog)
    initial_records = with_expressions(
        records, {"record_pos": f"struct({', '.join(_INITIAL_LOAD_EXPRS)})"}
    )
    load_log.append("")
    report, *_ = run_concurrently(
        warehouse.spark,
        lambda: write_table(movies, warehouse.table("movies"), "overwrite", load_id),
        lambda: warehouse.table("records").write(initial_records, "overwrite"),
        lambda: init_catalog(catalog, warehouse),
    )
    load_log.append(load_id)
    return report


def get_state_dir(warehouse: Warehouse) -> str:
    """Return the directory that stores incremental update state for the current full load."""
    return f"{warehouse.path}/_updates/{_get_current_load_id(warehouse)}"


@contextmanager
def pending_files(
    warehouse: Warehouse, new_files: Mapping[Feed, DataFrame]
) -> Iterator[list[DataFrame]]:
    """Yield each feed's new files plus any from incomplete runs, clearing them only on success."""
    tables = [_get_pending_table(warehouse, feed) for feed in new_files]
    pairs = zip(tables, new_files.values(), strict=True)
    run_concurrently(
        warehouse.spark, *(partial(t.merge, df, FILE_DEDUP_RULE) for t, df in pairs)
    )
    yield [table.read() for table in tables]
    for table in tables:
        table.clear()


def refresh_movies(
    record_files: DataFrame, catalog_files: DataFrame, warehouse: Warehouse
) -> LoadReport:
    """Incrementally apply deliveries to a full load's tables, reconciling only affected films.

    Raises :class:`NoFullLoadError` before any write if there is no completed full load. An
    interrupted refresh is completed by the next one, regardless of which files that one receives.
    """
    new_files = {RECORD_FEED: record_files, CATALOG_FEED: catalog_files}
    with pending_files(warehouse, new_files) as files:
        return apply_film_files(*files, warehouse)


def apply_film_files(
    record_files: DataFrame, catalog_files: DataFrame, warehouse: Warehouse
) -> LoadReport:
    """Run the writes for :func:`refresh_movies`, each of which is idempotent."""
    records, revisions = _parse_changes(record_files, catalog_files)
    affected_ids, rebuilt = _rebuild_affected_movies(records, revisions, warehouse)
    movies = warehouse.table("movies")
    batch_id = f"{_get_current_load_id(warehouse)}-{uuid.uuid4().hex}"
    unaffected = bitmap_anti_join(movies.read(), affected_ids, "kaggle_id")
    report, *_ = run_concurrently(
        warehouse.spark,
        lambda: write_table(
            unaffected.unionByName(rebuilt), movies, "truncate", batch_id
        ),
        lambda: warehouse.table("records").merge(records, EARLIEST_RECORD_RULE),
        lambda: _merge_revisions(catalog_files, revisions, warehouse),
        lambda: quarantine_unreadable_files(record_files, RECORD_FEED, warehouse),
        lambda: quarantine_unreadable_files(catalog_files, CATALOG_FEED, warehouse),
    )
    return report


def preview_movie_changes(
    record_files: DataFrame, catalog_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Dry-run a refresh, returning one row per ``kaggle_id`` that these files would change.

    ``change`` is 'added', 'removed', 'updated' (see ``changed_columns``), or 'deduplicated' if
    only duplicates would be dropped (``old_rows`` > 1). No warehouse table is written.
    """
    _get_current_load_id(warehouse)
    affected_ids, new = _rebuild_affected_movies(
        *_parse_changes(record_files, catalog_files), warehouse
    )
    new = scratch_table(new, "new-movies")
    published = warehouse.table("movies").read()
    old = skew_safe_join(
        published, affected_ids, ["kaggle_id"], "semi", match_nulls=True
    )
    diff_exprs = (
        f"max(if({_is_unchanged_expr(*column)}, NULL, {literal(column[0])}))"
        for column in new.dtypes
    )
    join_inputs = (
        old.selectExpr("kaggle_id", "struct(*) AS old"),
        new.selectExpr("kaggle_id", "struct(*) AS new"),
    )
    changes = (
        skew_safe_join(*join_inputs, ["kaggle_id"], "left")
        .groupBy("kaggle_id", F.expr("new IS NULL AS removed"))
        .agg(
            F.expr("count(*) AS old_rows"),
            F.expr(f"array_compact(array({', '.join(diff_exprs)})) AS differing"),
        )
        .selectExpr(
            "kaggle_id",
            """CASE WHEN removed THEN 'removed' WHEN size(differing) > 0 THEN 'updated'
                WHEN old_rows > 1 THEN 'deduplicated' END AS change""",
            "old_rows",
            "if(removed, array(), differing) AS changed_columns",
        )
    )
    added = skew_safe_join(
        new, old.select("kaggle_id").distinct(), ["kaggle_id"], "anti"
    )
    added = added.selectExpr("kaggle_id", "'added'", "0L", "array()")
    return changes.filter("change IS NOT NULL").union(added)


def _count_copies_per_id(cleaned_catalog: DataFrame) -> DataFrame:
    return group_count(cleaned_catalog, ["id"], "id", into="copies")


def _is_unchanged_expr(column: str, dtype: str) -> str:
    old, new = f"old.{column}", f"new.{column}"
    if dtype != "double":
        return f"{old} <=> {new}"
    within_tolerance = f"abs({old} - {new}) <= 1e-9 * greatest(abs({old}), abs({new}))"
    return f"{old} <=> {new} OR {is_finite(f'{old} - {new}')} AND {within_tolerance}"


def _get_full_load_log(warehouse: Warehouse) -> Folder:
    """Return the log to which each full load adds an empty entry on start and its id on success."""
    return Folder(warehouse.spark, f"{warehouse.path}/_full_loads")


def _get_current_load_id(warehouse: Warehouse) -> str:
    load_id = _get_full_load_log(warehouse).latest()
    if not load_id or not (warehouse.table("movies").last_batch() or "").startswith(
        load_id
    ):
        raise NoFullLoadError(f"{warehouse.path} holds no finished full load")
    return load_id


def _get_pending_table(warehouse: Warehouse, feed: Feed) -> ParquetTable:
    return ParquetTable(
        warehouse.spark, f"{get_state_dir(warehouse)}/pending_{feed.name}"
    )


def _merge_revisions(
    catalog_files: DataFrame, revisions: DataFrame, warehouse: Warehouse
) -> None:
    rejected = find_rejected_rows(scan_catalog(catalog_files).drop("arrived_at"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("catalog").merge(revisions, LATEST_REVISION_RULE),
        lambda: warehouse.table("rejected_catalog_revisions").merge(
            rejected, _ROW_DEDUP_RULE
        ),
    )


def _parse_changes(
    record_files: DataFrame, catalog_files: DataFrame
) -> list[DataFrame]:
    """Materialize the earliest delivered record per film and the latest revision per id."""
    records = clean_records(assign_record_positions(scan_records(record_files)))
    revisions = LATEST_REVISION_RULE.reduce(parse_catalog_revisions(catalog_files))
    write_tasks = (partial(scratch_table, df, "changes") for df in (records, revisions))
    return run_concurrently(record_files.sparkSession, *write_tasks)


def _rebuild_affected_movies(
    records: DataFrame, revisions: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Return the ids that the changes may affect and the recomputed movie rows for them.

    This covers films with a revision or a delivered record, plus those that the initial load
    published from a catalog row with a null or duplicate id.
    """
    catalog = warehouse.table("catalog")
    id_sources = (
        skew_safe_join(catalog.read(), records.select("imdb_id"), ["imdb_id"], "semi"),
        revisions,
        warehouse.table("first_load_ids").read().filter("copies > 1"),
        warehouse.spark.sql("SELECT bigint(NULL) AS id"),
    )
    ids = reduce(DataFrame.union, (df.select("id") for df in id_sources)).distinct()
    ids = scratch_table(ids, "affected-ids")
    catalog_rows = LATEST_REVISION_RULE.reduce(
        catalog.lookup(ids, "id").unionByName(revisions)
    )
    catalog_rows = scratch_table(catalog_rows, "affected-rows")
    imdb_ids = catalog_rows.select("imdb_id").distinct()
    candidate_records = (
        warehouse.table("records").lookup(imdb_ids, "imdb_id").unionByName(records)
    )
    return ids.toDF("kaggle_id"), reconcile_movies(
        EARLIEST_RECORD_RULE.reduce(candidate_records), catalog_rows
    )
