"""Collaborative filtering on ratings: film scores, rating predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import literal
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.offsets import fit_bias_model
from recordflow.operators.ordering import running_totals, top_per_group
from recordflow.operators.overlap import find_nearest_neighbors
from recordflow.plans import rules
from recordflow.plans.ratings import HAS_PLAUSIBLE_TIME, IS_VALID, filter_valid_ratings
from recordflow.workspace import (
    run_concurrently,
    scratch_table,
    estimate_num_partitions,
)

# Shrink each user and film bias as if it had this many additional ratings with an offset of 0.
BIAS_REGULARIZATION = 10
START_OF_2023 = 1_672_531_200
MIN_LIKED_RATING = 3.5
MIN_SHARED_USERS = 3
# Number of most popular films to broadcast. Users who may need more are joined to the full ranking.
CHART_HEAD = 20_000


def compute_debiased_scores(ratings: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """Compute each film's score, corrected for user bias and regularized for low rating counts.

    Every score is within the relative ``tolerance`` of the exact solution.
    """
    model = fit_bias_model(
        _to_user_item_ratings(ratings), BIAS_REGULARIZATION, tolerance
    )
    return model.items.selectExpr(
        "item AS movie_id", "ratings", f"{literal(model.mean)} + offset AS score"
    )


def predict_ratings(
    ratings: DataFrame, holdout_start: int = START_OF_2023, tolerance: float = 0.02
) -> DataFrame:
    """Fit biases on ratings before ``holdout_start`` and predict each held-out user-film pair.

    Users and films unseen in training have zero bias. Without any training rows, the
    prediction is the midpoint of the scale. The fit stops once every film's score is within the
    relative ``tolerance`` of the exact solution. The default is far below the prediction error.
    """
    dated_ratings = ratings.filter(HAS_PLAUSIBLE_TIME)
    training = _to_user_item_ratings(dated_ratings.filter(f"epoch_s < {holdout_start}"))
    model = fit_bias_model(training, BIAS_REGULARIZATION, tolerance)
    holdout = (
        _to_user_item_ratings(dated_ratings.filter(f"epoch_s >= {holdout_start}"))
        .groupBy("user", "item")
        .agg(F.expr("avg(rating) AS actual"))
    )
    for join_key, biases in (("user", model.users), ("item", model.items)):
        bias_lookup = biases.selectExpr(join_key, f"offset AS {join_key}_offset")
        holdout = skew_safe_join(holdout, bias_lookup, [join_key], "left")
    min_rating = rules.RATING_SCALE[0]
    max_rating = rules.RATING_SCALE[-1]
    global_mean = (min_rating + max_rating) / 2 if model.mean is None else model.mean
    prediction_expr = (
        f"{literal(global_mean)} + coalesce(user_offset, 0) + coalesce(item_offset, 0)"
    )
    return holdout.selectExpr(
        "user AS user_id",
        "item AS movie_id",
        "actual",
        f"least(greatest({prediction_expr}, {min_rating}), {max_rating}) AS predicted",
    )


def find_similar_films(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Find each film's ``n`` nearest neighbors by audience overlap."""
    neighbors = find_nearest_neighbors(
        _to_user_item_ratings(ratings), n, MIN_SHARED_USERS
    )
    return neighbors.withColumnsRenamed({"item": "movie_id", "other": "other_id"})


def recommend_films(
    movies: DataFrame, ratings: DataFrame, n: int = 10, num_neighbors: int = 10
) -> DataFrame:
    """Return each user's top ``n`` published films by ``score``, excluding those already rated.

    A film's score is the fraction of all users who like it, plus its ``affinity``: the sum of its
    squared similarities, by shared likes, to the user's liked films that have it as a neighbor.
    A film's neighbors are the ``num_neighbors`` most similar published films, kept only if they
    share significantly more likes than expected by chance. Popularity is thus overridden by real
    preferences but not by noise. Per-user cost scales with the user's ratings, not the film count.
    """
    spark = ratings.sparkSession
    num_partitions = estimate_num_partitions(spark, ratings.count())
    interactions = scratch_table(
        ratings.filter("user_id IS NOT NULL")
        .selectExpr(
            "user_id AS user",
            "movie_id AS item",
            f"if({IS_VALID}, rating, NULL) AS stars",
        )
        .repartition(num_partitions, "user", "item")
        .groupBy("user", "item")
        .agg(F.expr(f"avg(stars) >= {MIN_LIKED_RATING} AS liked")),
        "opinions",
    )
    likes = interactions.filter("liked")
    users = scratch_table(interactions.groupBy("user").count(), "users")
    user_count = users.count()
    published_items = (
        movies.selectExpr("kaggle_id AS item").filter("item IS NOT NULL").distinct()
    )
    published_items = scratch_table(published_items, "published")
    popularity, neighbors = run_concurrently(
        spark,
        lambda: scratch_table(
            _rank_by_popularity(published_items, likes, user_count), "chart"
        ),
        lambda: scratch_table(
            _neighbours(likes, published_items, num_neighbors), "neighbours"
        ),
    )
    neighbors = skew_safe_join(
        neighbors, popularity.withColumnRenamed("item", "other"), ["other"]
    )
    # The top n + (number of films the user rated) popular films always include n unrated ones.
    heavy_users = users.selectExpr("user", f"{n} + `count` AS depth").filter(
        f"depth > {CHART_HEAD}"
    )

    def build_segment_candidates(join_type: str) -> DataFrame:
        return _build_candidates(
            interactions.join(F.broadcast(heavy_users), "user", join_type), neighbors
        )

    candidates = build_segment_candidates("anti").repartition(
        num_partitions + estimate_num_partitions(spark, n * user_count), "user"
    )
    recommendations = _select_top_unrated(
        _add_popular_candidates(candidates, popularity, n), n
    )
    if heavy_users.isEmpty():
        return recommendations
    return recommendations.union(
        _select_top_unrated(
            build_segment_candidates("semi").union(
                _get_top_popular_per_user(heavy_users, popularity)
            ),
            n,
        )
    )


def _build_candidates(interactions: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the neighbors of each user's liked films, plus the films they already ``rated``."""
    similar_items = skew_safe_join(
        interactions.filter("liked"), neighbors.hint("shuffle_hash"), ["item"]
    )
    return similar_items.selectExpr(
        "user",
        "other AS item",
        "similarity * similarity AS affinity",
        "share",
        "FALSE AS rated",
    ).union(interactions.selectExpr("user", "item", "0D", "NULL", "TRUE"))


def _add_popular_candidates(
    candidates: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Add the top ``n`` popular films plus one per rated film, preserving partitioning by user."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY user ORDER BY rated DESC) AS number"
    )
    # Rank 0 is a sentinel for the original candidate row.
    ranks_expr = f"""CASE WHEN number = 1 THEN sequence(0, {n} + 1)
        WHEN rated THEN array(0, {n} + number) ELSE array(0) END"""
    top_items = popularity.filter(f"rank <= {CHART_HEAD}").toDF(
        "listed", "listed_share", "rank"
    )
    return (
        candidates.selectExpr("*", row_number_expr)
        .selectExpr("*", f"explode({ranks_expr}) AS rank")
        .join(F.broadcast(top_items), "rank", "left")
        .filter("rank = 0 OR listed IS NOT NULL")
        .selectExpr(
            "user",
            "if(rank = 0, item, listed) AS item",
            "if(rank = 0, affinity, 0D) AS affinity",
            "if(rank = 0, share, listed_share) AS share",
            "rank = 0 AND rated AS rated",
        )
    )


def _get_top_popular_per_user(users: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the top ``depth`` popular films per user, in :func:`_build_candidates` column order."""
    # Generate ranks in batches of 1,000 so that array size does not grow with a user's history.
    batch_starts = users.selectExpr("*", "explode(sequence(1, depth, 1000)) AS top")
    user_ranks = batch_starts.selectExpr(
        "user", "explode(sequence(top, least(top + 999, depth))) AS rank"
    )
    popular_items = skew_safe_join(user_ranks, popularity, ["rank"])
    return popular_items.selectExpr("user", "item", "0D", "share", "FALSE")


def _select_top_unrated(candidates: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated films. Input partitioned by user needs no shuffle."""
    scored = candidates.groupBy("user", "item").agg(
        F.expr("max(share) + sum(affinity) AS score"),
        F.expr("sum(affinity) AS affinity"),
        F.expr("max(rated) AS rated"),
    )
    top_items = top_per_group(
        scored.filter("NOT rated"), ["user"], [F.desc("score"), "item"], n
    )
    return top_items.selectExpr(
        "user AS user_id", "place", "item AS movie_id", "score", "affinity"
    )


def _neighbours(likes: DataFrame, published_items: DataFrame, n: int) -> DataFrame:
    """Find each film's nearest published neighbors with overlap at least 4 sigma above chance.

    The expected overlap of two films is the product of their like counts times the fraction of
    all pairs of likes that come from the same user.
    """
    likes_per_user = likes.groupBy("user").agg(F.expr("double(count(*)) AS films"))
    same_user_probability = likes_per_user.selectExpr(
        "sum(films * (films - 1)) / pow(sum(films), 2)"
    ).first()[0]
    expected_overlap_expr = (
        f"pow(shared / similarity, 2) * {literal(same_user_probability)}"
    )
    neighbors = find_nearest_neighbors(
        likes, n, MIN_SHARED_USERS, among=published_items
    )
    return neighbors.filter(f"2 * (sqrt(shared) - sqrt({expected_overlap_expr})) >= 4")


def _rank_by_popularity(
    published_items: DataFrame, likes: DataFrame, user_count: int
) -> DataFrame:
    """Rank every published film (``item``) by the ``share`` of users who like it."""
    like_counts = published_items.join(likes.groupBy("item").count(), "item", "left")
    return running_totals(
        like_counts, [], [F.desc("count"), "item"], {"films": "1"}
    ).selectExpr(
        "item",
        f"coalesce(try_divide(`count`, {user_count}), 0) AS share",
        "films_before + 1 AS rank",
    )


def _to_user_item_ratings(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(ratings).selectExpr(
        "user_id AS user", "movie_id AS item", "rating"
    )
