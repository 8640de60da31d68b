"""Tests that loads and updates avoid shuffling rows unnecessarily."""

from __future__ import annotations

from recordflow.operators import joins
from recordflow.sources.deliveries import find_malformed_rating_lines
from recordflow.sources.files import read_csv_records
from recordflow.sources.schemas import DELIVERY_SCHEMA
from recordflow.sources.tables import MergeRule
from tests.support import assert_rows_equal, get_final_plan, create_df, settings


def test_bitmap_joins_are_exact_despite_bit_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    values = [None, -1, *range(200)] * 2
    lookup_keys = [None, -1, 0, *range(0, 200, 20)]
    df = create_df(spark, "k bigint", zip(values))
    keys_df = create_df(spark, "k int", zip(lookup_keys))
    expected_matches = [(k,) for k in values if k is not None and k in lookup_keys]
    assert_rows_equal(joins.bitmap_semi_join(df, keys_df, "k"), expected_matches)
    assert_rows_equal(
        joins.bitmap_anti_join(df, keys_df, "k"),
        [(k,) for k in values if k not in lookup_keys],
    )
    assert (
        len(expected_matches) + 2
        < joins._bitmap_prefilter(df, keys_df, "k", "semi").count()
        < len(values) / 3
    )


def test_lookup_filters_keys_before_deduplicating(spark, warehouse):
    table = warehouse.table("latest")
    for version in (2, 1):
        df = spark.range(100).selectExpr("id", f"{version}L AS version")
        table.merge(df, MergeRule(["id"], "version DESC"))
    matched_df = table.lookup(spark.range(99, 101), "id")
    plan = get_final_plan(matched_df)
    assert plan.rindex("Window") < plan.index("LeftSemi")
    assert_rows_equal(matched_df, [(99, 2)])
    assert_rows_equal(table.lookup(spark.range(2).toDF("version"), "version"), [])


def test_multiline_csv_parsing_avoids_sort_merge_join(spark, tmp_path):
    multiline_text = "line\n" * 30
    (tmp_path / "rows.csv").write_text(f'a,b\n1,"{multiline_text}"\n\n2,x\n')
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "40"}
    with settings(
        spark, small_partition_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        records_df = read_csv_records(spark, str(tmp_path / "rows.csv"), ["a", "b"])
        result_df = records_df.select("csv_pos.number", "a", "b")
        assert "SortMergeJoin" not in get_final_plan(result_df)
        assert_rows_equal(result_df, [(1, "1", multiline_text), (2, "2", "x")])


def test_finds_malformed_lines_without_a_shuffle(spark):
    # The malformed line is synthetic test data.
    csv_text = "userId,movieId,rating,timestamp\r\n1,2,3.5,4\r\nbroken\r\n"
    malformed_df = find_malformed_rating_lines(
        create_df(spark, DELIVERY_SCHEMA, [(7, "7.csv", None, csv_text)])
    )
    assert "Exchange" not in get_final_plan(malformed_df)
    assert_rows_equal(malformed_df, [(7, 3, "broken")])
