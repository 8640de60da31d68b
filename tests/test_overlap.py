"""Tests that audience overlap counts stay exact when item lists are partitioned and packed."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordflow import workspace
from recordflow.operators import overlap
from tests.support import assert_rows_equal, get_final_plan, settings


def test_item_lists_are_built_in_one_shuffle_sized_by_row_count(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(overlap, "POPULAR_ITEMS", 2, raising=False)
    pairs_df = spark.range(100 * num_tasks).selectExpr(
        "id div 2 user", "id % 2 * (id % 10) item"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        neighbors_df = overlap.find_nearest_neighbors(pairs_df, 1, 3)
        plan = get_final_plan(neighbors_df)
    assert re.findall(r"Exchange hashpartitioning\(user.*, (\d+)\), [A-Z]", plan) == [
        str(num_tasks)
    ]
    expected_pairs = [(0, 1), *((item, 0) for item in range(1, 10, 2))]
    assert_rows_equal(
        neighbors_df,
        [
            (item, 1, neighbor, 10 * num_tasks, 0.2**0.5)
            for item, neighbor in expected_pairs
        ],
    )


def test_packed_lists_preserve_item_codes_of_every_bit_width(monkeypatch):
    monkeypatch.setattr(overlap, "BYTES_AT_ONCE", 50)
    rng = random.Random(2)
    codes = [2**bits - 1 for bits in range(1, 32)]
    code_lists = [sorted(rng.sample(codes, rng.randint(1, 12))) for _ in range(80)]
    members = [
        [{"code": c, "is_split": False, "block": c % 7} for c in user_codes]
        for user_codes in code_lists
    ]
    batch = pa.record_batch(
        {"members": members, "slice": [0] * len(code_lists), "codes": code_lists}
    )
    packed = pa.Table.from_batches(
        overlap._make_tile_packer(1, 2**31)([batch[:30], batch[30:]])
    )
    count_overlaps = overlap._make_overlap_counter(
        len(codes), 3, np.array([[1, 0]]), 2**31
    )
    tiles = (
        packed.filter(pc.field("tile") == tile) for tile in packed["tile"].unique()
    )
    actual = pa.concat_tables(
        count_overlaps((pa.scalar(False),), tile) for tile in tiles
    )
    overlaps = Counter(
        pair for user_codes in code_lists for pair in permutations(user_codes, 2)
    )
    assert_rows_equal(
        actual,
        [
            (*pair, user_count)
            for pair, user_count in overlaps.items()
            if user_count >= 3
        ],
    )
