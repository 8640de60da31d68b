"""Tests that merge results do not depend on how deliveries are batched, ordered or replayed."""

from __future__ import annotations

import pytest

from recordflow.plans import updates
from recordflow.queries.catalog import clean_catalog
from recordflow.queries.records import parsed_records
from recordflow.sources.schemas import TABLE_SCHEMAS, read_table
from tests.support import assert_rows_equal, create_df

OUT_OF_ORDER_REPLAY_FILTERS = ("file_id >= 2", "file_id < 2", "file_id < 2")


def test_sparse_upsert_does_not_rewrite_existing_rating_files(spark, warehouse):
    table = warehouse.table("latest")
    initial_df = spark.range(50_000).selectExpr(
        "id user_id", "id movie_id", "1D rating", "1L epoch_s"
    )
    updates.upsert_latest_ratings(initial_df, table)
    old_files = set(table.read().inputFiles())
    changes_df = create_df(
        spark,
        TABLE_SCHEMAS["film_ratings"],
        [(n, n, 5.0, 2) for n in range(0, 50_000, 1000)],
    )
    updates.upsert_latest_ratings(changes_df, table)
    assert len(set(table.read().inputFiles()) ^ old_files) == 1
    assert_rows_equal(table.read().groupBy("rating").count(), [(1, 49_950), (5, 50)])


@pytest.fixture
def deliveries(spark, awkward_dir, warehouse):
    """Publish the initial load and return the incremental record and catalog files."""
    catalog_df = read_table(spark, awkward_dir, "film_catalog")
    updates.init_movies(parsed_records(spark, awkward_dir), catalog_df, warehouse)
    return [
        read_table(spark, awkward_dir, table_name)
        for table_name in ("record_files", "catalog_files")
    ]


def test_refresh_raises_if_another_job_overwrote_movies(warehouse, deliveries):
    movies_table = warehouse.table("movies")
    movies_table.write(movies_table.read().limit(1), "overwrite")
    with pytest.raises(updates.NoFullLoadError):
        updates.refresh_movies(*deliveries, warehouse)
    assert movies_table.count() == 1
