"""Tests that tables and loads report row counts without rescanning the data."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from recordflow.sources.tables import MergeRule, write_table
from tests.support import create_df

SCHEMA = "k bigint, v bigint"
DUPLICATE_AND_NULL_ROWS = [(1, 1), (1, 1), (None, 2), (None, None)]


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


@pytest.fixture
def no_counting(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("rows were counted")
    )


def test_writes_report_row_counts_without_a_scan(spark, table, no_counting):
    df = create_df(spark, SCHEMA, DUPLICATE_AND_NULL_ROWS)
    table.create_if_missing(df.schema)
    assert table.count() == 0
    assert [write_table(df, table, "append", batch_id).rows for batch_id in "aab"] == [
        4,
        4,
        8,
    ]
    with pytest.raises(Exception, match="broken"):
        table.write(
            df.selectExpr("k", "if(v = 2, raise_error('broken'), v) AS v"), "append"
        )
    assert table.count() == 8
    table.compact()
    assert table.count() == 8
    assert write_table(df, table, "truncate").rows == 4
    table.clear()
    assert table.count() == 0


def test_empty_writes_report_zero_rows(spark, table, no_counting):
    numbers_df = spark.range(9)
    empty_keys_df = (
        numbers_df.groupBy("id").agg({"*": "count"}).filter("`count(1)` > 1")
    )
    for empty_df in (
        numbers_df.limit(0),
        numbers_df.filter("id < 0"),
        numbers_df.join(empty_keys_df, "id", "semi"),
    ):
        assert write_table(empty_df, table, "overwrite").rows == 0


def test_upserted_rows_are_counted_once(spark, table):
    df = create_df(spark, SCHEMA, DUPLICATE_AND_NULL_ROWS)
    merge_rule = MergeRule(["k"], "v")
    table.write(df, "overwrite")
    for changes_df in (df.limit(0), df):
        table.merge(changes_df, merge_rule)
        assert table.count() == 2
    table.compact()
    assert table.count() == 2


def test_count_falls_back_to_scan_when_version_has_no_row_count(spark, table):
    df = create_df(spark, SCHEMA, DUPLICATE_AND_NULL_ROWS)
    table.write(df, "overwrite")
    [version_file] = Path(table.path, "_versions").glob("*.json")
    version_metadata = json.loads(version_file.read_text()) | {"number": 2}
    del version_metadata["rows"]
    version_file.with_stem(f"{2:012d}").write_text(json.dumps(version_metadata))
    assert table.count() == 4
    assert write_table(df, table, "append").rows == 8
