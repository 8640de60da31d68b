"""Tests for Parquet and database tables."""

from __future__ import annotations

import logging
import math
import sys
from urllib.parse import unquote

import pytest
from recordflow.sources.tables import MergeRule, write_table
from tests.support import assert_rows_equal, get_final_plan, create_df

SCHEMA = "k bigint, v bigint"
SUM_MERGE_RULE = MergeRule(["k"])
COPY_STATEMENTS = ("INSERT INTO movies SELECT * FROM staged", "DROP TABLE staged")


@pytest.fixture(params=["warehouse", "database"])
def table(request):
    return request.getfixturevalue(request.param).table("numbers")


def test_merge_writes_only_deltas_until_compaction(spark, warehouse):
    table = warehouse.table("numbers")
    table.write(
        create_df(spark, SCHEMA, [(1, 10), (2, 20), (3, 30), (None, 40)]), "append"
    )
    pre_merge_df = table.read()

    table.merge(
        create_df(spark, SCHEMA, [(2, 1), (None, 2), (4, 3), (4, 4)]), SUM_MERGE_RULE
    )
    expected = [(1, 10), (2, 21), (3, 30), (None, 42), (4, 7)]
    assert_rows_equal(warehouse.table("numbers").read(), expected)
    new_files = set(table.read().inputFiles()) - set(pre_merge_df.inputFiles())
    assert_rows_equal(
        spark.read.parquet(*map(unquote, new_files)), [(2, 1), (None, 2), (4, 7)]
    )
    assert get_final_plan(table.read()).count("Exchange") == 1

    table.compact()
    assert_rows_equal(table.read(), expected)
    assert "Exchange" not in get_final_plan(table.read())
    assert pre_merge_df.count() == 4


def test_overwrite_clears_merge_rule(spark, warehouse):
    table = warehouse.table("numbers")
    df = create_df(spark, SCHEMA, [(1, 1), (1, 2)])
    table.merge(df, MergeRule(["k"], "v DESC"))
    table.write(df, "append")
    assert_rows_equal(table.read(), [(1, 2)])
    for mode in ("overwrite", "append"):
        table.write(df, mode)
    assert table.count() == 4
