"""Tests for the physical plan properties needed to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from recordflow import workspace
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import dedup_keep_first, top_per_group
from recordflow.queries import movies, records
from recordflow.sources.deliveries import scan_ratings
from recordflow.sources.schemas import DELIVERY_SCHEMA
from tests.made_up import RATINGS_HEADER, make_delivery_rows
from tests.support import get_final_plan, create_df, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def hot_rows(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS k", "xxhash64(id) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_when_joining_an_aggregate(spark, hot_rows, how):
    with settings(spark, SKEW_JOIN_CONF):
        counts_df = hot_rows.groupBy("k").count()
        assert "skew=true" not in get_final_plan(hot_rows.join(counts_df, "k", how))
        assert "skew=true" in get_final_plan(
            skew_safe_join(hot_rows, counts_df, ["k"], how)
        )


def test_window_group_limit_is_applied_before_shuffle(hot_rows):
    args = hot_rows, ["k"], ["v"]
    for result_df in (dedup_keep_first(*args), top_per_group(*args, n=9)):
        assert re.search(
            r"(?s)Exchange hash.*WindowGroupLimit.*Partial", get_final_plan(result_df)
        )


def test_large_delivery_is_balanced_across_partitions(spark):
    deliveries_df = create_df(
        spark,
        DELIVERY_SCHEMA,
        make_delivery_rows([RATINGS_HEADER + "\n1,2,3,4" * 50_000]),
    )
    partition_ids_df = scan_ratings(deliveries_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes_df = partition_ids_df.groupBy("task").count()
    target_size = 50_000 / spark.sparkContext.defaultParallelism
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        assert (
            max(row_count for _, row_count in partition_sizes_df.collect())
            <= 2 * target_size + 2000
        )


@pytest.mark.parametrize("query", [records.clean_records, movies.rating_distribution])
def test_each_record_is_parsed_once_in_the_jvm(spark, sample_dir, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plan = get_final_plan(query(spark, sample_dir)) + "".join(plans)
    assert plan.count("from_json(StructField(content") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(movies.rating_distribution(spark, sample_dir))
    assert "EqualTo(adult,False)" in plan
    assert not re.search("overview|epoch_s|Starring", plan)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file
        for file in workspace.scratch_table(spark.range(3), "x").inputFiles()
    )
