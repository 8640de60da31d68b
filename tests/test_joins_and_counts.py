"""Tests for joins, ordering, counts and distributions."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from recordflow.operators import counts, distributions, joins, ordering, profile
from recordflow.queries import audit, ratings
from recordflow.queries.equivalent_sql import load_named_sql
from recordflow.sources.tables import WideTable
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def test_join_suffixes_shared_columns_and_is_optionally_null_safe(spark):
    left_df = create_df(spark, "k string, v int", [("x", 1), (None, 2)])
    right_df = create_df(spark, "k string, v int", [("x", 3), ("x", 4), (None, 5)])
    joined_df = joins.join_sources(left_df, right_df, "k", ("_l", "_r"))
    assert joined_df.columns == ["k", "v_l", "v_r"]
    assert_rows_equal(joined_df, [("x", 1, 3), ("x", 1, 4)])
    null_safe_df = joins.join_sources(
        left_df, right_df, "k", ("_l", "_r"), match_nulls=True
    )
    assert_rows_equal(null_safe_df, [("x", 1, 3), ("x", 1, 4), (None, 2, 5)])


def test_left_enrich_keeps_all_left_rows_with_mismatched_key_types(spark):
    left_df = create_df(spark, "film int", [(1,), (2,), (None,)])
    right_df = create_df(spark, "movie bigint, n int", [(1, 7), (2**40, 8), (None, 9)])
    assert_rows_equal(
        joins.left_enrich(left_df, right_df, "film", "movie"),
        [(1, 7), (2, None), (None, None)],
    )


def test_fallback_replaces_only_zeros(spark):
    df = create_df(
        spark, "ours int, theirs int", [(0, 7), (5, 7), (None, 7), (0, None)]
    )
    assert_rows_equal(
        joins.fill_from_fallback(df, {"ours": "theirs"}), [(7,), (5,), (None,), (None,)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_first_row_regardless_of_partitioning(spark, partitions):
    df = create_df(
        spark, "k string, pos int", [(None, 3), ("x", 2), (None, 1), ("x", 0)]
    )
    deduped_df = ordering.dedup_keep_first(df.repartition(partitions), ["k"], ["pos"])
    assert_rows_equal(deduped_df, [("x", 0), (None, 1)])


@pytest.fixture
def many_ranges(spark):
    """Disable AQE coalescing so that small range partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.usefixtures("many_ranges")
def test_running_totals_span_range_partitions(spark):
    groups = {"hot": range(400), None: range(30), "one": [5]}
    df = create_df(
        spark,
        "k string, v int",
        [(k, v) for k, values in groups.items() for v in values],
    )
    expected = [
        (k, v, total - v, sum(values))
        for k, values in groups.items()
        for v, total in zip(values, accumulate(values), strict=True)
    ]
    assert_rows_equal(ordering.running_totals(df, ["k"], ["v"], {"sum": "v"}), expected)


@pytest.mark.usefixtures("many_ranges")
def test_summary_statistics_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(1e9, 1e3) for _ in range(1000)],
        "ties": [float(rng.randrange(3)) for _ in range(101)],
        "four": [0.5, 1.0, 5.0, 5.0],
    }
    rows = [
        (k, v)
        for k, values in groups.items()
        for v in [*values, None, math.nan, math.inf]
    ]
    df = create_df(spark, "k string, v double", [*rows, ("one", 2.0)])
    summary_df = distributions.summarize(df, ["k"], "v", distributions.QUARTILES)
    expected = [
        (
            k,
            len(v),
            sum(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for k, v in groups.items()
    ]
    assert_rows_equal(summary_df, [*expected, ("one", 1, 2, 2, None, 2, 2, 2, 2, 2)])


def test_histogram_bin_edges(spark):
    def build_histogram(values):
        return distributions.histogram(
            create_df(spark, "v double", [(v,) for v in values]), "v", 2
        )

    assert_rows_equal(
        build_histogram([0.0, 1.0, 2.0, None]), [(0, 0, 1, 1), (1, 1, 2, 2)]
    )
    assert_rows_equal(build_histogram([3.0, 3.0]), [(0, 2.5, 3, 0), (1, 3, 3.5, 2)])
    assert_rows_equal(build_histogram([math.nan]), [])


def test_pivot_sorts_columns_and_distinguishes_missing_rows_from_null_users(spark):
    rows = [
        (1, 10.0, 7),
        (1, 10.0, 7),
        (1, 0.5, None),
        (2, 2.0, 7),
        (None, 3.0, 7),
        (3, None, 7),
    ]
    ratings_df = create_df(spark, "film int, rating double, user int", rows)
    pivoted_df = counts.pivot_counts(ratings_df, "film", "rating", "user")
    assert pivoted_df.columns == ["film", "rating_0.5", "rating_2.0", "rating_10.0"]
    assert_rows_equal(pivoted_df, [(1, 0, None, 2), (2, None, 1, None)])


def test_wide_pivot_supports_over_ten_thousand_columns(spark, tmp_path):
    ratings_df = spark.range(10_001).selectExpr(
        "id % 2 AS film", "id / 4 AS rating", "1 AS user"
    )
    table = WideTable(spark, str(tmp_path))
    table.write(counts.pivot_column_groups(ratings_df, "film", "rating", "user"))
    column_groups = table.read_groups()
    column_names = [name for group_df in column_groups for name in group_df.columns[1:]]
    assert column_names == [f"rating_{index / 4}" for index in range(10_001)]
    assert_rows_equal(column_groups[-1], [(0, 1), (1, None)])


def test_value_counts_assigns_same_rank_to_ties(spark):
    df = create_df(spark, "v string", [(v,) for v in [*"aabbc", None, None, None]])
    assert_rows_equal(
        counts.value_counts(df, "v"), [("a", 2, 1), ("b", 2, 1), ("c", 1, 3)]
    )
    assert (
        counts.value_counts(df, "v", dropna=False).filter("place = 1").first().v is None
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(audit.approx_distinct_profile(spark, data_dir))
    assert len(estimates) == 29
    for table, column, estimate in estimates:
        [(exact,)] = collect_sorted_rows(
            run_sql(f"SELECT count(DISTINCT {column}) FROM {table}", data_dir)
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "id", "id % 1700 AS a", "id % 9 AS b"
    )
    duplicated_df = df.union(df).repartition(7)
    assert_rows_equal(
        profile.distinct_estimates(duplicated_df),
        collect_sorted_rows(profile.distinct_estimates(df)),
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    tables = run_sql("FROM film_ratings", data_dir), run_sql(
        load_named_sql("clean_catalog"), data_dir
    )
    values_by_column = tables[0].to_pydict() | tables[1].to_pydict()
    estimates = collect_sorted_rows(audit.approx_quantiles(spark, data_dir))
    assert len(estimates) == 30
    for column, percentile, estimate in estimates:
        values = np.array(values_by_column[column], dtype=float)
        values = values[np.isfinite(values)]
        if not len(values):
            assert estimate is None
            continue
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * len(
            values
        ) - 1


def test_approx_genre_audience_is_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(ratings.approx_genre_audience(spark, data_dir))
    exact_rows = collect_sorted_rows(
        run_sql(load_named_sql("exact_genre_audience"), data_dir)
    )
    for (*actual, estimate), (*expected, user_count) in zip(
        estimates, exact_rows, strict=True
    ):
        assert actual == expected
        assert abs(estimate - user_count) <= 0.05 * user_count
