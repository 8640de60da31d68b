"""Rating aggregations. All of them pre-aggregate a film's or user's rows before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.epoch import unix_seconds, utc_date, whole_days
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.profile import SKETCH_BITS
from recordflow.plans import rules
from recordflow.plans.catalog import explode_film_genres

IS_VALID = f"""(user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating BETWEEN {rules.RATING_SCALE[0]} AND {rules.RATING_SCALE[-1]})"""
HAS_PLAUSIBLE_TIME = f"(epoch_s BETWEEN 1 AND {rules.MAX_PLAUSIBLE_EPOCH_SECONDS})"


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user ID, a movie ID and an in-range rating, not necessarily a half step."""
    return ratings.filter(IS_VALID)


def compute_film_totals(ratings: DataFrame) -> DataFrame:
    """Compute the count (``ratings``) and sum (``stars``) of valid ratings per ``movie_id``."""
    by_film = filter_valid_ratings(ratings).groupBy("movie_id")
    return by_film.agg(F.expr("count(*) AS ratings"), F.expr("sum(rating) AS stars"))


def compute_film_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each film's valid rating count, distinct users, mean, stddev and exact median.

    A single scan groups each rating both by value and by user. The windows then process only one
    row per film and distinct value, plus a null-valued row that holds the film's user count.
    """
    film_partition = "PARTITION BY movie_id"
    median_bounds = [
        f"max(if(2 * earlier <= total - {offset}, value, NULL))" for offset in (0, 1)
    ]
    return (
        filter_valid_ratings(ratings)
        .selectExpr(
            "movie_id", "stack(2, rating, NULL, NULL, user_id) AS (value, rater)"
        )
        .groupBy("movie_id", "value", "rater")
        .agg(F.expr("count(value) AS times"))
        .groupBy("movie_id", "value")
        .agg(F.expr("sum(times) AS times"), F.expr("count(rater) AS users"))
        .selectExpr(
            "*",
            f"sum(times) OVER ({film_partition} ORDER BY value) - times AS earlier",
            f"sum(times) OVER ({film_partition}) AS total",
            f"sum(times * value) OVER ({film_partition}) AS stars",
        )
        .groupBy("movie_id", "total", "stars")
        .agg(
            F.expr("sum(users) AS raters"),
            F.expr("sum(times * pow(value - stars / total, 2)) AS squares"),
            F.expr(f"({' + '.join(median_bounds)}) / 2 AS median_rating"),
        )
        .selectExpr(
            "movie_id",
            "total AS ratings",
            "raters",
            "stars / total AS mean_rating",
            "sqrt(try_divide(squares, total - 1)) AS std_rating",
            "median_rating",
        )
    )


def compute_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Count ratings, active users, first-time users and cumulative ratings per UTC month.

    Both windows run over monthly rows, and the plausible timestamp range spans at most 1,560 months.
    """
    return (
        filter_valid_ratings(ratings)
        .filter(HAS_PLAUSIBLE_TIME)
        .groupBy(
            "user_id", F.expr(f"trunc({utc_date('epoch_s')}, 'month') AS month_start")
        )
        .agg(F.expr("count(*) AS ratings"), F.expr("sum(rating) AS stars"))
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY user_id) AS is_first",
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(ratings) AS ratings"),
            F.expr("count(*) AS raters"),
            F.expr("count_if(is_first) AS new_raters"),
            F.expr("sum(stars) AS stars"),
        )
        .selectExpr(
            "* EXCEPT (stars)",
            "sum(ratings) OVER (ORDER BY month_start) AS running_ratings",
            "stars / ratings AS mean_rating",
        )
    )


def compute_delivery_lag(delivered_ratings: DataFrame) -> DataFrame:
    """Count ratings by the lag between event time and arrival time, in whole days.

    The unpartitioned windows run over distinct lags, so the date range bounds their size.
    """
    lag_expr = whole_days(f"{unix_seconds('arrived_at')} - epoch_s")
    return (
        delivered_ratings.filter(HAS_PLAUSIBLE_TIME)
        .groupBy(F.expr(f"{lag_expr} AS lag_days"))
        .agg(F.expr("count(*) AS ratings"))
        .selectExpr(
            "*",
            "sum(ratings) OVER (ORDER BY lag_days) / sum(ratings) OVER () AS share_within",
        )
    )


def estimate_genre_audiences(
    cleaned_catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count ratings exactly and distinct users approximately per genre, by UTC year and for 'all'.

    The yearly HLL sketches are merged into the all-time sketch, so the ratings are read only once.
    """
    dated_ratings = filter_valid_ratings(ratings).filter(HAS_PLAUSIBLE_TIME)
    return (
        skew_safe_join(
            dated_ratings, explode_film_genres(cleaned_catalog, "id"), ["movie_id"]
        )
        .groupBy("genre", F.expr(f"year({utc_date('epoch_s')}) AS year"))
        .agg(
            F.expr("count(*) AS ratings"),
            F.expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS raters"),
        )
        .selectExpr("*", "explode(array(string(year), 'all')) AS period")
        .groupBy("genre", "period")
        .agg(
            F.expr("sum(ratings) AS ratings"),
            F.expr("hll_sketch_estimate(hll_union_agg(raters)) AS raters_estimate"),
        )
    )
