"""Queries on the ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.sql import is_finite
from recordflow.operators import counts, distributions, filters, normalize
from recordflow.plans import ratings
from recordflow.queries.catalog import clean_catalog
from recordflow.sources.deliveries import scan_ratings
from recordflow.sources.schemas import RATING_COLUMNS, read_table
from recordflow.sources.tables import WideTable
from recordflow.workspace import new_scratch_path


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ratings with a null user, film, value or timestamp."""
    return filters.drop_nulls(_read_ratings(spark, data_dir), RATING_COLUMNS)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating's epoch seconds to a timezone-naive UTC timestamp."""
    return normalize.epoch_to_timestamp(
        _read_ratings(spark, data_dir), "epoch_s", "rated_at"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with a non-null user, grouped by film and rating value."""
    keys = ["movie_id", "rating"]
    return counts.group_count(
        _read_ratings(spark, data_dir), keys, "user_id", into="ratings"
    )


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film-by-rating pivot table, then read it back and unpivot it."""
    finite_ratings = _read_ratings(spark, data_dir).filter(is_finite("rating"))
    table = WideTable(spark, new_scratch_path(spark, "rating-counts"))
    table.write(
        counts.pivot_column_groups(finite_ratings, "movie_id", "rating", "user_id")
    )
    unpivoted = (
        counts.unpivot_counts(group, "movie_id", "rating")
        for group in table.read_groups()
    )
    return reduce(DataFrame.union, unpivoted).selectExpr(
        "movie_id", "double(rating) AS rating", "`count` AS ratings"
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all ratings with ten equal-width bins."""
    return distributions.histogram(
        _read_ratings(spark, data_dir), "rating", into="ratings"
    )


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating count, user count, and rating mean, spread and median."""
    return ratings.compute_film_rating_stats(_read_ratings(spark, data_dir))


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating volume, active users and new users per month."""
    return ratings.compute_monthly_activity(_read_ratings(spark, data_dir))


def heavy_hitter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that account for at least 0.1% of all ratings."""
    ratings_df = _read_ratings(spark, data_dir)
    return counts.heavy_hitters(
        ratings_df, "movie_id", one_in=1000, into="ratings_estimate"
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return ratings.estimate_genre_audiences(
        clean_catalog(spark, data_dir), _read_ratings(spark, data_dir)
    )


def rating_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating delivery lag in days, with the cumulative share."""
    return ratings.compute_delivery_lag(
        scan_ratings(read_table(spark, data_dir, "rating_files"))
    )


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")
