"""Tests for casting, filtering and reshaping columns."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from recordflow.functions.sql import literal, quote
from recordflow.operators import filters, normalize, profile, shape
from recordflow.plans.catalog import clean_catalog, find_rejected_rows
from recordflow.sources.schemas import TABLE_SCHEMAS
from tests.made_up import make_catalog_row
from tests.support import assert_rows_equal, create_df


def create_single_column_df(spark, data_type, values):
    return create_df(spark, f"`a.b` {data_type}", [(value,) for value in values])


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ \\u0041 \\% \n--",
        "${spark.master}",
        1e-7,
        -math.inf,
        -3,
        True,
        date(1, 1, 1),
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert_rows_equal(
        spark.sql(f"SELECT {literal(value)} AS {quote('a.`b')}"), [(value,)]
    )


def test_lenient_cast_accepts_only_plain_numeric_formats(spark):
    df = create_single_column_df(
        spark, "string", [" -5. ", ".5", "4e-06", "5d", "NaN", "1e999", "\t5", "", None]
    )
    typed_df = normalize.cast_lenient(df, {"a.b": "double"})
    assert_rows_equal(typed_df, [(-5.0,), (0.5,), (4e-6,), *[(None,)] * 6])


def test_strict_cast_reports_invalid_value(spark):
    df = create_single_column_df(spark, "string", ["7", None, ""])
    assert_rows_equal(
        normalize.cast_strict(df, {"a.b": "bigint"}), [(7,), (None,), (None,)]
    )
    with pytest.raises(ValueError, match="a.b holds"):
        normalize.cast_strict(df, {"a.b": "bigint"}, not_null=["a.b"])
    with pytest.raises(ValueError, match="'7.0', which is no bigint"):
        normalize.cast_strict(
            create_single_column_df(spark, "string", ["7.0"]), {"a.b": "bigint"}
        )


def test_date_cast_preserves_nulls_and_raises_on_invalid_input(spark):
    df = create_single_column_df(spark, "string", ["14.07.1996", None])
    assert_rows_equal(
        normalize.cast_dates(df, ["a.b"], "dd.MM.yyyy"), [(date(1996, 7, 14),), (None,)]
    )
    with pytest.raises(ValueError, match="no date"):
        normalize.cast_dates(df, ["a.b"])
    with pytest.raises(PySparkException, match="14.07.1996"):
        normalize.cast_dates(df, ["a.b"], "MM/dd/yyyy").collect()


def test_invalid_catalog_row_is_rejected_or_raises_in_strict_mode(spark):
    rows = [
        make_catalog_row(1),
        make_catalog_row(2, adult="junk", budget="junk"),
        make_catalog_row(3, budget="", runtime="95 min"),
    ]
    catalog_df = create_df(
        spark, TABLE_SCHEMAS["film_catalog"], [(r["id"], *r.values()) for r in rows]
    )
    assert_rows_equal(clean_catalog(catalog_df).select("id"), [(1,)])
    assert_rows_equal(
        find_rejected_rows(catalog_df).select("id", "runtime", "failed_columns"),
        [(3, "95 min", ["budget", "runtime"])],
    )
    assert clean_catalog(catalog_df.filter("id < 3"), strict=True).count() == 1
    with pytest.raises(ValueError, match="budget"):
        clean_catalog(catalog_df, strict=True)


def test_flags_use_exact_string_matching(spark):
    flags_df = create_single_column_df(spark, "string", ["True", "False", "yes", None])
    assert_rows_equal(
        normalize.flag_to_boolean(flags_df, "a.b"), [(True,), *[(False,)] * 3]
    )
    assert_rows_equal(
        filters.find_domain_violations(flags_df, "a.b", ["True", "False"]),
        [("yes",), (None,)],
    )
    filtered_df = filters.filter_by_flag(flags_df, "a.b", "False")
    assert (filtered_df.columns, filtered_df.count()) == ([], 1)


def test_epoch_to_timestamp_uses_utc_and_returns_null_on_overflow(spark):
    timestamps_df = normalize.epoch_to_timestamp(
        create_single_column_df(spark, "bigint", [0, -1, 2**63 - 1]), "a.b"
    )
    assert_rows_equal(
        timestamps_df,
        [(datetime(1970, 1, 1),), (datetime(1969, 12, 31, 23, 59, 59),), (None,)],
    )


def test_nan_counts_as_null(spark):
    df = create_single_column_df(spark, "double", [1.0, None, math.nan])
    assert_rows_equal(normalize.fill_nulls(df, ["a.b"]), [(1.0,), (0.0,), (0.0,)])
    assert_rows_equal(filters.drop_nulls(df, ["a.b"]), [(1.0,)])
    assert_rows_equal(profile.column_profile(df), [("a.b", "double", 1, 2)])


def test_empty_string_counts_as_missing_unless_blank_is_false(spark):
    df = create_single_column_df(spark, "string", ["", " ", None])
    assert_rows_equal(
        filters.find_missing_values(df, ["a.b"]), [("", "a.b"), (None, "a.b")]
    )
    assert_rows_equal(
        filters.find_missing_values(df, ["a.b"], blank=False), [(None, "a.b")]
    )


def test_nulls_count_as_mismatches_but_not_conflicts(spark):
    df = create_df(
        spark, "a int, b int", [(9, 1), (5, 1), (None, 1), (None, None), (1, 1)]
    )
    assert_rows_equal(filters.find_conflicts(df, "a", 5, "b", 2), [(9, 1)])
    assert filters.drop_conflicts(df, "a", 5, "b", 2).count() == 4
    assert filters.find_column_mismatches(df, "a", "b").count() == 4


def test_prunes_column_with_exactly_90_percent_nulls(spark):
    df = create_df(
        spark, "eight int, nine int", [(1, 1), (1, None), *[(None, None)] * 8]
    )
    assert shape.prune_sparse_columns(df).columns == ["eight"]
    assert shape.prune_sparse_columns(df, protect=["nine"]).columns == ["eight", "nine"]


def test_constant_column_check_treats_null_as_distinct_value(spark):
    df = create_df(spark, "a int, b int, c int", [(1, None, 1), (1, None, None)])
    flags_df = profile.constant_columns(df.selectExpr("*", "map('k', a) AS d"))
    assert_rows_equal(flags_df, [("a", True), ("b", True), ("c", False), ("d", True)])


def test_rename_select_and_drop_resolve_column_names(spark):
    df = create_df(spark, "id int, `0.5` int, x int", [])
    renamed_df = shape.rename_columns(df, {"x": "y"}, prefix="rating_", keep=["id"])
    assert renamed_df.columns == ["id", "rating_0.5", "y"]
    assert shape.select_columns(df, ["x", "0.5"]).columns == ["x", "0.5"]
    assert shape.drop_columns(df, ["0.5"]).columns == ["id", "x"]
    with pytest.raises(ValueError, match="typo"):
        shape.drop_columns(df, ["typo"])
