"""Tests for record linkage and similarity against brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from recordflow.operators import linking
from recordflow.operators.linking import (
    cluster_by_keys,
    connected_components,
    join_within_one_edit,
)
from recordflow.operators.overlap import find_nearest_neighbors
from tests.support import assert_rows_equal, create_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_join_matches_all_names_within_one_edit(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("aéè𠁂", k=rng.randint(0, 4))) for _ in range(120)]
    long_name = "".join(rng.choices("abé", k=200))
    for edit_pos in (0, 99, 100, 199):
        for replacement in ("", "x", "x" + long_name[edit_pos], "xy"):
            names.append(long_name[:edit_pos] + replacement + long_name[edit_pos + 1 :])
    rows = [(pos, name, 0) for pos, name in enumerate([*names, long_name])]
    left_df = create_df(
        spark, "a int, name string, block int", [*rows, (-1, None, 0), (-2, "a", 1)]
    )
    right_df = create_df(spark, "b int, name string, block int", rows)
    distances = ((a, b, edit_distance(x, y)) for a, x, _ in rows for b, y, _ in rows)
    matches_df = join_within_one_edit(left_df, right_df, "name", "block").select(
        "a", "b", "edits"
    )
    assert_rows_equal(matches_df, [pair for pair in distances if pair[2] <= 1])


def test_long_common_prefix_does_not_generate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        linking, "evaluate_once", lambda df, name, _: df.selectExpr("*", "0 edits")
    )
    left_df, right_df = (
        spark.range(200).selectExpr(
            f"repeat('same ', 50) || md5('{side}' || id) name", "0 block"
        )
        for side in "lr"
    )
    assert join_within_one_edit(left_df, right_df, "name", "block").isEmpty()


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(5).sample(range(300), 300)
    roots_df = connected_components(
        create_df(spark, "node int, other int", pairwise(nodes))
    )
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 300)])


def test_clusters_link_transitively_on_either_key(spark):
    rng = random.Random(6)
    keys = [None] * 20 + list(range(120))
    rows = [(member, rng.choice(keys), rng.choice(keys)) for member in range(150)]
    cluster_ids = list(range(150))
    for i, *left_keys in rows:
        for j, *right_keys in rows:
            if any(
                a is not None and a == b
                for a, b in zip(left_keys, right_keys, strict=True)
            ):
                ids_to_merge = cluster_ids[i], cluster_ids[j]
                cluster_ids = [
                    min(ids_to_merge) if c in ids_to_merge else c for c in cluster_ids
                ]
    clustered_df = cluster_by_keys(
        create_df(spark, "m int, a int, b int", rows), "m", "a", "b"
    )
    assert_rows_equal(clustered_df.select("m", "cluster"), enumerate(cluster_ids))


@pytest.mark.parametrize("entries_per_task", [10**6, 100])
@pytest.mark.parametrize("min_shared", [1, 3])
def test_nearest_neighbors_are_exact_with_skewed_items_and_users(
    spark, entries_per_task, min_shared
):
    rng = random.Random(7)
    pairs = [(rng.randrange(60), rng.randrange(-5, 45)) for _ in range(400)]
    pairs += [(user, item) for user in range(300) for item in (0, 2**62)]
    pairs += [(user, item) for user in (-1, -2, -3) for item in range(50)]
    users_by_item = defaultdict(set)
    for user, item in pairs:
        users_by_item[item].add(user)

    expected = []
    for item, users in users_by_item.items():
        overlaps = {
            neighbor: len(users & users_by_item[neighbor])
            for neighbor in users_by_item
            if neighbor != item
        }
        ranked = sorted(
            (
                -Fraction(count**2, len(users) * len(users_by_item[neighbor])),
                neighbor,
                count,
            )
            for neighbor, count in overlaps.items()
            if count >= min_shared
        )
        expected += [
            (item, rank, neighbor, count, math.sqrt(-neg_squared_cosine))
            for rank, (neg_squared_cosine, neighbor, count) in enumerate(ranked[:4], 1)
        ]
    pairs_df = create_df(spark, "user bigint, item bigint", pairs)
    assert_rows_equal(
        find_nearest_neighbors(pairs_df, 4, min_shared, entries_per_task), expected
    )


def test_neighbors_are_ranked_among_candidate_items_only(spark):
    pairs = [(user, item) for item in range(12) for user in range(10)] + [
        (0, 50),
        (1, 50),
        (2, 50),
    ]
    pairs_df = create_df(spark, "user bigint, item bigint", pairs)
    candidates_df = spark.sql("SELECT 50L item")
    neighbors_df = find_nearest_neighbors(pairs_df, 2, 3, among=candidates_df).select(
        "item", "place", "other"
    )
    assert_rows_equal(neighbors_df, [(item, 1, 50) for item in range(12)])
