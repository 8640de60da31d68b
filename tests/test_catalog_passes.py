"""Tests that a full load avoids redundant catalog scans."""

from __future__ import annotations

import pytest

from recordflow.operators import joins
from recordflow.plans.updates import get_initial_revisions, init_catalog
from recordflow.sources.files import read_csv_records
from tests.support import assert_rows_equal, get_final_plan, create_df, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("split_bytes", [3, 10, 19, 1000])
def test_csv_record_numbers_are_stable_across_splits_without_extra_scans(
    spark, tmp_path, split_bytes
):
    # The unclosed quote and stray CR are deliberately malformed test data.
    (tmp_path / "1.csv").write_bytes(
        b'x,y\n\na,"1\n\n2\n3"\r\n\r\nb,"cut\nc,3\n\nd,4\nd,4\n,\n\r'
    )
    (tmp_path / "2.csv").write_bytes(b"x,y\ne,5\n")
    with settings(spark, {MAX_PARTITION_BYTES_KEY: str(split_bytes)}):
        records_df = read_csv_records(spark, str(tmp_path), ["x", "y"], ragged=True)
    result_df = records_df.select("csv_pos.number", "x")
    assert_rows_equal(
        result_df, [*enumerate(["a", "b", "c", "d", "d", None, "\r"], 1), (1, "e")]
    )
    assert get_final_plan(result_df).count("FileScan") == 2


@pytest.mark.parametrize(("limit", "passes"), [("10m", 2), ("-1", 3)])
def test_deduplicates_catalog_ids_without_extra_scans(spark, warehouse, limit, passes):
    catalog_df = spark.range(7).selectExpr(
        "id AS catalog_pos",
        "get(array(1L, NULL, 2, 1, NULL, 1, 3), int(id)) AS id",
        "id AS title",
    )
    latest_rows = [(1, 5, None, None), (2, 2, None, None), (3, 6, None, None)]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        init_catalog(catalog_df, warehouse)
        assert_rows_equal(warehouse.table("catalog").read(), latest_rows)
        assert_rows_equal(
            warehouse.table("first_load_ids").read(), [(1, 3), (2, 1), (3, 1)]
        )
        assert_rows_equal(
            get_initial_revisions(catalog_df.union(catalog_df)), latest_rows
        )
        assert_rows_equal(get_initial_revisions(catalog_df.limit(0)), [])
        assert (
            get_final_plan(get_initial_revisions(catalog_df)).count("Range (") <= passes
        )


@pytest.mark.parametrize(("limit", "passes"), [("10m", 1), ("-1", 2)])
def test_bitmap_prefilter_applies_only_when_keys_cannot_be_broadcast(
    spark, monkeypatch, limit, passes
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    source_keys = [None, *range(1, 200)] * 2
    lookup_keys = [None, -1, 20, *range(20, 200, 20)]
    source_df = spark.range(400).selectExpr("nullif(id % 200, 0) AS k")
    keys_df = create_df(spark, "k int", zip(lookup_keys))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        matched_df = joins.bitmap_semi_join(source_df, keys_df, "k")
        unmatched_df = joins.bitmap_anti_join(source_df, keys_df, "k")
        assert_rows_equal(
            matched_df,
            [(k,) for k in source_keys if k is not None and k in lookup_keys],
        )
        assert_rows_equal(
            unmatched_df, [(k,) for k in source_keys if k not in lookup_keys]
        )
        assert get_final_plan(unmatched_df).count("Range (") == passes
