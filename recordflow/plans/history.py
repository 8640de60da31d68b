"""SCD Type 2 history of the film catalog, supporting point-in-time reads.

``catalog_revisions`` stores each film's last row from every file, even if unchanged, because a
late-arriving file can turn that row into a change. ``catalog_history`` stores the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.plans.updates import parse_catalog_revisions, get_initial_revisions
from recordflow.sources.tables import MergeRule, Warehouse
from recordflow.workspace import scratch_table

_LAST_IN_FILE_RULE = MergeRule(["id", "file_id"], "pos DESC")


def init_history(cleaned_catalog: DataFrame, warehouse: Warehouse) -> None:
    """Write the initial load as version 1 of each ID."""
    revisions = warehouse.table("catalog_revisions")
    revisions.write(get_initial_revisions(cleaned_catalog), "overwrite")
    warehouse.table("catalog_history").write(_versions(revisions.read()), "overwrite")


def update_history(catalog_files: DataFrame, warehouse: Warehouse) -> None:
    """Upsert revisions and rebuild affected films' versions. Files may be out of order or replayed."""
    revisions = warehouse.table("catalog_revisions")
    history = warehouse.table("catalog_history")
    existing_history = history.read()
    incoming_revisions = scratch_table(
        parse_catalog_revisions(catalog_files), "revisions"
    )
    revisions.merge(incoming_revisions, _LAST_IN_FILE_RULE)
    affected_ids = incoming_revisions.select("id").distinct()
    rebuilt_history = _versions(revisions.read().join(affected_ids, "id", "semi"))
    history.write(
        existing_history.join(affected_ids, "id", "anti").unionByName(rebuilt_history),
        "truncate",
    )


def read_catalog_as_of(warehouse: Warehouse, file_id: int) -> DataFrame:
    """Return the version of each film in effect after applying all files through ``file_id``."""
    is_effective = f"coalesce(from_file <= {file_id}, TRUE) AND coalesce(to_file > {file_id}, TRUE)"
    return warehouse.table("catalog_history").read().filter(is_effective)


def _versions(revisions: DataFrame) -> DataFrame:
    """Build a version for each changed revision. Assumes at most one revision per ID and file."""
    tracked_values = f"struct({', '.join(revisions.drop('file_id', 'pos').columns)})"
    window = "OVER (PARTITION BY id ORDER BY file_id NULLS FIRST)"
    return (
        revisions.selectExpr(
            "*", f"NOT ({tracked_values} <=> lag({tracked_values}) {window}) AS opens"
        )
        .filter("opens")
        .selectExpr(
            "id",
            f"row_number() {window} AS version",
            "file_id AS from_file",
            f"lead(file_id) {window} AS to_file",
            "* EXCEPT (id, file_id, pos, opens)",
        )
    )
