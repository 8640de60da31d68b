"""Tests comparing consistent-hash sharding with a row-by-row reference implementation."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from functools import partial

from recordflow.llm import queries
from recordflow.llm.sharding import assign_shards, build_hash_ring
from recordflow.workspace import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    read_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def assign_shards_by_probing(hashed_rows, num_shards):
    """Advance pending rows one ring point per round until each reaches a shard with capacity."""
    points, owners = zip(*build_hash_ring(num_shards, 128))
    capacities = Counter(index % num_shards for index in range(len(hashed_rows)))
    pending = [
        (row_id, bisect_right(points, key_hash))
        for key_hash, row_id in sorted(hashed_rows)
    ]
    loads = Counter()
    for row_id, point_index in pending:
        shard = owners[point_index % len(owners)]
        if loads[shard] == capacities[shard]:
            pending.append((row_id, point_index + 1))
        else:
            yield row_id, shard, loads[shard]
            loads[shard] += 1


def test_shard_assignments_match_reference_with_skewed_keys(spark):
    df = spark.range(3001, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    sharded_df = assign_shards(df, "key", 7, ["id"]).select("id", "shard", "slot")
    expected = list(
        assign_shards_by_probing(
            collect_sorted_rows(df.selectExpr("xxhash64(key)", "id")), 7
        )
    )
    assert_rows_equal(sharded_df, expected)
    assert set(Counter(shard for _, shard, _ in expected).values()) == {428, 429}


def test_adding_shard_moves_few_rows_and_slack_bounds_load(spark):
    def get_assignments(num_shards, slack):
        sharded_df = assign_shards(spark.range(20_000), "id", num_shards, slack=slack)
        return [shard for _, shard, _ in collect_sorted_rows(sharded_df)]

    cases = [(num_shards, slack) for slack in (0, 0.05, 10) for num_shards in (24, 25)]
    results = dict(
        zip(
            cases,
            run_concurrently(
                spark, *(partial(get_assignments, *case) for case in cases)
            ),
        )
    )

    def get_reassignments(slack):
        return [
            new
            for old, new in zip(results[24, slack], results[25, slack])
            if old != new
        ]

    assert set(get_reassignments(10)) == {24}
    assert len(get_reassignments(0.05)) <= len(get_reassignments(0)) < 2 * 20_000 / 25
    assert max(Counter(results[25, 0.05]).values()) <= 840


def test_query_reports_size_and_checksum_of_sharded_texts(
    spark, odd_corpus, monkeypatch
):
    sharded_dfs = []

    def spy_assign_shards(*args, **kwargs):
        sharded_dfs.append(assign_shards(*args, **kwargs))
        return sharded_dfs[-1]

    monkeypatch.setattr(queries, "assign_shards", spy_assign_shards)
    result_df = queries.ring_sharding(spark, odd_corpus).select(
        "doc_id", "size", "text_crc32"
    )
    texts = [(row["doc_id"], row["text"]) for row in read_rows(odd_corpus, "documents")]
    assert_rows_equal(sharded_dfs[0].select("doc_id", "text"), texts)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    assert_rows_equal(
        result_df, [(doc_id, len(raw) + 8, zlib.crc32(raw)) for doc_id, raw in encoded]
    )


def test_edge_case_and_duplicate_rows_each_get_a_slot(spark):
    docs_df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    sharded_df = assign_shards(
        docs_df.selectExpr("*", "'old' AS shard"), "text", 24, ["doc_id"]
    )
    assert_rows_equal(
        sharded_df.select("shard", "slot"),
        [(n, 0) for n in range(2 * len(EDGE_CASE_TEXTS))],
    )
    assert_columns_preserved(sharded_df.drop("shard", "slot"), docs_df)
