"""Tests that recommendations are ranked within each user's partition, for any history length."""

from __future__ import annotations

import random

from recordflow.plans import taste
from recordflow.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_rows_equal, get_final_plan, create_df, settings


def test_candidates_are_shuffled_once_and_not_dropped_for_long_histories(
    spark, monkeypatch
):
    rng, films = random.Random(5), range(12)
    likes_by_user = {user: rng.sample(films, user % 12 + 1) for user in range(30)}
    rows = [
        (user, film, 4.0, 1) for user, likes in likes_by_user.items() for film in likes
    ]
    ratings_df = create_df(
        spark, TABLE_SCHEMAS["film_ratings"], [*rows, *rows[:9], (0, None, 4.0, 1)]
    )
    movies_df = spark.range(len(films)).toDF("kaggle_id")
    neighbors_df = spark.range(11).selectExpr(
        "id AS item", "id + 1 AS other", "0.5D AS similarity"
    )
    monkeypatch.setattr(taste, "_neighbours", lambda *_: neighbors_df)

    expected = []
    popularity = [
        sum(film in likes for likes in likes_by_user.values()) / len(likes_by_user)
        for film in films
    ]
    for user, likes in likes_by_user.items():
        affinity = {
            film: 0.25 * (film - 1 in likes) for film in films if film not in likes
        }
        ranked = sorted(
            affinity, key=lambda film: (-popularity[film] - affinity[film], film)
        )
        for rank, film in enumerate(ranked[:3], 1):
            expected.append(
                (user, rank, film, popularity[film] + affinity[film], affinity[film])
            )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recs_df = taste.recommend_films(movies_df, ratings_df, n=3)
        plan = get_final_plan(recs_df)
    assert plan.count("Exchange hashpartitioning(user") == 1
    assert "Exchange hashpartitioning(rank" not in plan
    assert_rows_equal(recs_df, expected)
    monkeypatch.setattr(taste, "CHART_HEAD", 7)
    assert_rows_equal(taste.recommend_films(movies_df, ratings_df, n=3), expected)
