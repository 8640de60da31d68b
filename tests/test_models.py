"""Tests for the models against exact solutions and held-out data."""

from __future__ import annotations

import math
import random
import re
from itertools import islice

import numpy as np
import pytest

from recordflow.operators import offsets
from recordflow.operators.shape import with_expressions
from recordflow.plans import revenue, taste
from recordflow.plans.movies import fill_measures, sound_pairs
from recordflow.plans.ratings import filter_valid_ratings
from recordflow.plans.synonyms import suggest_synonyms
from recordflow.queries import models
from recordflow.queries.movies import film_pairs
from recordflow.sources.schemas import TABLE_SCHEMAS, read_table
from tests.made_up import make_film_page
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    create_records_df,
    collect_sorted_rows,
    settings,
)

INVALID_RATINGS = [
    (None, 1, 3.0, 5),
    (1, None, 3.0, 5),
    (1, 900, math.nan, 5),
    (1, 901, 0.0, 5),
]


def create_ratings_df(spark, rows):
    return create_df(spark, TABLE_SCHEMAS["film_ratings"], rows + INVALID_RATINGS)


def test_debiased_scores_match_closed_form_solution(spark):
    rng = random.Random(8)
    num_users, num_films = 40, 25
    rows = [
        (
            rng.randrange(num_users),
            rng.randrange(num_films),
            rng.randint(1, 10) / 2,
            None,
        )
        for _ in range(2000)
    ]
    rows += [(0, 0, 0.5, 1)] * 1000
    ratings = np.array([row[2] for row in rows])
    design_matrix = np.zeros((len(rows), num_users + num_films))
    for row_index, (user, film, _, _) in enumerate(rows):
        design_matrix[row_index, [user, num_users + film]] = 1
    normal_matrix = (
        design_matrix.T @ design_matrix
        + taste.BIAS_REGULARIZATION * np.eye(num_users + num_films)
    )
    exact_biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings - ratings.mean())
    )

    scores = np.array(
        collect_sorted_rows(
            taste.compute_debiased_scores(create_ratings_df(spark, rows))
        )
    )
    assert scores[:, 1].tolist() == design_matrix[:, num_users:].sum(axis=0).tolist()
    assert scores[:, 2] == pytest.approx(
        ratings.mean() + exact_biases[num_users:], rel=1e-4
    )


def test_predictions_beat_mean_baseline_on_held_out_ratings(spark, sample_dir):
    ratings_df = filter_valid_ratings(read_table(spark, sample_dir, "film_ratings"))
    train_df = ratings_df.filter(f"epoch_s BETWEEN 1 AND {taste.START_OF_2023 - 1}")
    mean = train_df.selectExpr("avg(rating)").first()[0]
    _, _, actual, predicted = np.array(
        collect_sorted_rows(models.predict_ratings(spark, sample_dir))
    ).T
    assert 0.5 <= predicted.min() and predicted.max() <= 5
    assert np.linalg.norm(actual - predicted) < 0.9 * np.linalg.norm(actual - mean)


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    def predict(held_out_rating):
        rows = [(1, 1, 5.0, 1), (2, 2, 2.0, taste.START_OF_2023 - 1), (2, 2, 0.5, 0)]
        rows += [
            (user, user, held_out_rating, taste.START_OF_2023) for user in (1, 1, 3)
        ]
        return taste.predict_ratings(create_ratings_df(spark, rows)).drop("actual")

    high_rating_predictions = collect_sorted_rows(predict(5.0))
    assert_rows_equal(predict(0.5), high_rating_predictions)
    assert high_rating_predictions[1] == (3, 3, 3.5)


def test_predicts_ratings_with_empty_training_set(spark):
    predictions_df = taste.predict_ratings(
        create_ratings_df(spark, [(1, 1, 4.0, taste.START_OF_2023)])
    )
    assert_rows_equal(predictions_df, [(1, 1, 4.0, 2.75)])


def test_imputed_revenue_beats_median_baseline_without_leakage(spark, sample_dir):
    pairs_df = film_pairs(spark, sample_dir)
    is_held_out = "coalesce(release_date_kaggle >= DATE'2013-01-01', FALSE)"
    train_df = fill_measures(sound_pairs(pairs_df)).filter(
        f"revenue > 0 AND NOT {is_held_out}"
    )
    median = train_df.selectExpr("median(revenue)").first()[0]
    estimates_df = revenue.impute_revenue(pairs_df)
    actual, predicted = np.log(
        collect_sorted_rows(
            estimates_df.filter("split = 'test'")["actual", "predicted"]
        )
    ).T
    assert abs(actual - predicted).mean() < 0.7 * abs(actual - math.log(median)).mean()

    inflated_df = with_expressions(
        pairs_df, {"revenue": f"revenue * if({is_held_out}, 1000, 1)"}
    )
    refit_estimates_df = revenue.impute_revenue(inflated_df).selectExpr(
        "catalog_pos", "ln(predicted)"
    )
    assert_rows_equal(
        refit_estimates_df,
        collect_sorted_rows(estimates_df.selectExpr("catalog_pos", "ln(predicted)")),
    )


@pytest.mark.parametrize("chosen", ["TRUE", "revenue IS NULL", "id IN (4, 5)"])
def test_imputed_revenue_is_positive_with_little_or_no_training_data(
    spark, awkward_dir, chosen
):
    estimates = revenue.impute_revenue(
        film_pairs(spark, awkward_dir).filter(chosen)
    ).collect()
    assert estimates and all(0 < row.predicted < math.inf for row in estimates)


def test_recommendations_rank_held_out_film_first(spark):
    """Each user likes every film in one cluster except for a single held-out film."""
    held_out = {user: user % 18 for user in range(100, 190)}
    rows = [
        (user, film, 4.5, 1)
        for user, held_out_film in held_out.items()
        for film in [*range(18), 99]
        if film != held_out_film and (film == 99 or film // 6 == held_out_film // 6)
    ]
    rows += [(2, film, 1.0, 1) for film in range(19)]
    movies_df = create_df(
        spark, "kaggle_id bigint", [(film,) for film in [*range(21), 0, None]]
    )
    recs_df = taste.recommend_films(movies_df, create_ratings_df(spark, rows), n=4)
    recs_by_user = {}
    for user, _, film, _, _ in collect_sorted_rows(recs_df):
        recs_by_user.setdefault(user, []).append(film)

    assert {user: recs_by_user[user][0] for user in held_out} == held_out
    assert recs_by_user.pop(2) == [19, 20]
    assert set(recs_by_user) == {1, *held_out}
    assert all(
        len(set(films)) == 4 and 99 not in films for films in recs_by_user.values()
    )
    assert not any(film in recs_by_user.get(user, []) for user, film, _, _ in rows)


def test_recommendation_hit_rate_matches_popularity_baseline(spark, sample_dir):
    """Sample users choose films by popularity alone, so noise must not displace popular films."""
    ratings_df = filter_valid_ratings(read_table(spark, sample_dir, "film_ratings"))
    is_held_out = "pmod(hash(user_id, movie_id), 5) = 0"
    train_df = ratings_df.filter(f"NOT {is_held_out}")
    held_out_likes = set(
        collect_sorted_rows(
            ratings_df.filter(f"{is_held_out} AND rating >= 3.5")["user_id", "movie_id"]
        )
    )
    rated_pairs = set(collect_sorted_rows(train_df["user_id", "movie_id"]))
    popular_films = (
        train_df.filter("rating >= 3.5")
        .groupBy("movie_id")
        .count()
        .orderBy("count")
        .tail(200)
    )
    baseline_recs = set()
    for user in {user for user, _ in rated_pairs}:
        unrated_pairs = (
            (user, film)
            for film, _ in reversed(popular_films)
            if (user, film) not in rated_pairs
        )
        baseline_recs.update(islice(unrated_pairs, 10))

    recs_df = taste.recommend_films(
        ratings_df.selectExpr("movie_id AS kaggle_id"), train_df
    )
    hits = held_out_likes & set(collect_sorted_rows(recs_df["user_id", "movie_id"]))
    # Equally valid popularity metrics differ by up to 0.5% on a single train/test split.
    assert len(hits) >= 0.995 * len(held_out_likes & baseline_recs)


def test_suggests_synonyms_for_renamed_fields_but_not_similar_new_fields(spark):
    def make_page(film_id):
        cast = [f"Actor {'abcde'[film_id % 5]}", "Lead Actor"]
        fields = {
            "Cast" if film_id % 4 == 0 else "Starring": cast,
            "Country": "Losania",
        }
        fields["Takings" if film_id % 5 == 0 else "Box office"] = (
            f"${film_id}.5 million"
        )
        if film_id % 3 == 0:
            fields |= {
                "Narrated by": cast,
                "Marketing": f"${film_id}.5 million",
                "Notes": None,
            }
            fields["COUNTRY "] = "Losania"
        return make_film_page(film_id, fields | {"Language": ["Losanese"]})

    person_pages = [{"title": "Lead Actor", "Net worth": "$1.5 million"}] * 20
    pages_df = create_records_df(spark, [*map(make_page, range(60)), *person_pages, {}])
    suggestions_df = suggest_synonyms(pages_df).select(
        "field", "suggested_key", "records"
    )
    assert_rows_equal(
        suggestions_df,
        [
            ("Cast", "Starring", 15),
            ("COUNTRY ", "Country", 20),
            ("Takings", "Box office", 12),
        ],
    )


def test_suggests_all_synonyms_when_most_fields_are_renamed(spark):
    old_keys = ("Starring", "Box office", "Running time", "Release date")
    new_keys = ("Cast", "Takings", "Duration", "Opened")

    def make_page(n):
        values = (
            ["Lead Actor", "Co Star"],
            f"${n}.5 million",
            f"{n} minutes",
            f"May 12, {1600 + n}",
        )
        return make_film_page(
            n, dict(zip(new_keys if n % 2 else old_keys, values, strict=True))
        )

    suggestions_df = suggest_synonyms(
        create_records_df(spark, map(make_page, range(400)))
    )
    assert_rows_equal(
        suggestions_df.select("field", "suggested_key"),
        zip(new_keys, old_keys, strict=True),
    )


def test_sample_data_synonyms_include_renamed_cast_but_not_new_field(spark, sample_dir):
    suggestions_df = models.suggest_key_synonyms(spark, sample_dir)
    synonyms = dict(suggestions_df.select("field", "suggested_key").collect())
    assert synonyms["Cast"] == "Starring" and "Streaming since" not in synonyms


def test_bias_model_iteration_does_not_shuffle_cached_ratings(spark, monkeypatch):
    plans = []
    original_scratch_table = offsets.scratch_table

    def capture_plan_and_write(df, label):
        plans.extend([get_final_plan(df)] if label == "step" else [])
        return original_scratch_table(df, label)

    monkeypatch.setattr(offsets, "scratch_table", capture_plan_and_write)
    monkeypatch.setattr(offsets, "CELLS_PER_SALT", 3)
    ratings_df = spark.range(60).selectExpr(
        "id % 7 AS user", "id % 10 AS item", "id % 4 + 1D rating"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with pytest.raises(RuntimeError, match="1 steps"):
            offsets.fit_bias_model(ratings_df, 10, 1e-12, max_steps=1)
    assert plans[0].count("TableCacheQueryStage") == 2
    assert not re.search(
        r"Exchange.*\n(.*(Filter|Project).*\n)*.*TableCacheQueryStage", plans[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        models.debiased_film_scores,
        models.predict_ratings,
        models.impute_revenue,
        models.recommend_films,
        models.suggest_key_synonyms,
    ],
    ids=lambda query: query.__name__,
)
def test_models_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, query):
    assert query(spark, empty_dir).isEmpty()
    assert all(row[0] is not None for row in query(spark, awkward_dir).collect())
