"""Tests for fitting user and item biases when skewed keys are salted across tasks."""

from __future__ import annotations

import numpy as np
import pytest

from recordflow.operators import offsets
from tests.support import get_final_plan, create_df, collect_sorted_rows, settings


def test_bias_fit_with_salted_keys_is_exact_and_avoids_sort_merge_join(
    spark, monkeypatch
):
    plans = {}
    original_scratch_table = offsets.scratch_table

    def capture_plan_and_write(df, label):
        if label == "offsets":
            plans[label] = get_final_plan(df)
        return original_scratch_table(df, label)

    monkeypatch.setattr(offsets, "scratch_table", capture_plan_and_write)
    monkeypatch.setattr(offsets, "CELLS_PER_SALT", 2)
    num_users, num_items = 6, 3
    rows = [
        (u, i, (u + 3 * i) % 5 + 0.5)
        for u in range(num_users)
        for i in range(u % num_items + 1)
    ]
    rows += rows[:4]
    ratings_df = create_df(spark, "user bigint, item bigint, rating double", rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = offsets.fit_bias_model(ratings_df, 10, 1e-9, max_steps=num_items)
    assert "SortMergeJoin" not in plans["offsets"]

    ratings = np.array(rows)[:, 2]
    design_matrix = np.zeros((len(rows), num_users + num_items))
    for row_index, (user, item, _) in enumerate(rows):
        design_matrix[row_index, [user, num_users + item]] = 1
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(num_users + num_items)
    exact_biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings - ratings.mean())
    )
    fitted_biases = [
        row[-1]
        for bias_df in (model.users, model.items)
        for row in collect_sorted_rows(bias_df)
    ]
    assert fitted_biases == pytest.approx(exact_biases, abs=1e-8)
