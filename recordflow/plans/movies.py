"""Build the movies table by merging cleaned records with the cleaned catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import literals, quote
from recordflow.operators.filters import (
    find_conflicts,
    drop_conflicts,
    drop_nulls,
    is_conflict,
)
from recordflow.operators.joins import fill_from_fallback, join_sources, left_enrich
from recordflow.operators.normalize import fill_nulls
from recordflow.operators.shape import rename_columns, select_columns
from recordflow.plans import rules

_MISLINK_ARGS = (
    "release_date_wiki",
    rules.RECENT_RECORD_CUTOFF,
    "release_date_kaggle",
    rules.OLD_CATALOG_FILM_CUTOFF,
)
IS_MISLINKED = is_conflict(*_MISLINK_ARGS)

_OUTPUT_COLUMN_RENAMES = {
    "id": "kaggle_id",
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
}


def join_records_to_catalog(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join cleaned records to the cleaned catalog on ``imdb_id``, keeping every match."""
    return join_sources(records, catalog, "imdb_id", rules.SUFFIXES)


def find_mislinked_pairs(pairs: DataFrame) -> DataFrame:
    """Return the joined pairs in which a recent film's page links to an old catalog film."""
    return find_conflicts(pairs, *_MISLINK_ARGS)


def sound_pairs(pairs: DataFrame) -> DataFrame:
    """Drop mislinked record-catalog pairs."""
    return drop_conflicts(pairs, *_MISLINK_ARGS)


def fill_measures(pairs: DataFrame) -> DataFrame:
    """Fall back to the record's runtime, budget and revenue where the catalog value is 0."""
    return fill_from_fallback(
        pairs,
        {
            catalog_col: record_col
            for record_col, catalog_col in rules.MEASURES.values()
        },
    )


def reconcile_movies(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the movies table from catalog metadata and record credits for films in both sources."""
    return (
        join_records_to_catalog(records, catalog)
        .transform(sound_pairs)
        .transform(fill_measures)
        .transform(rename_columns, _OUTPUT_COLUMN_RENAMES)
        .transform(select_columns, rules.MOVIE_COLUMNS)
    )


def get_star_columns(rating_scale: Sequence[float] = rules.RATING_SCALE) -> list[str]:
    """Return the count column names: one per scale value, e.g. 'rating_0_5', then 'rating_other'."""
    return [f"rating_{bucket}".replace(".", "_") for bucket in (*rating_scale, "other")]


def bucket_ratings(
    ratings: DataFrame, rating_scale: Sequence[float] = rules.RATING_SCALE
) -> DataFrame:
    """Map each complete rating to its ``movie_id`` and ``star``, an index into the star columns."""
    complete_ratings = drop_nulls(ratings, ["user_id", "movie_id", "rating"])
    return complete_ratings.selectExpr("movie_id", _star_index_expr(rating_scale))


def pivot_star_counts(
    bucketed_ratings: DataFrame,
    rating_scale: Sequence[float] = rules.RATING_SCALE,
    weight_expr: str = "1",
) -> DataFrame:
    """Pivot bucketed ratings into one row per film, with a count in each star column.

    Conditional sums need a single shuffle, and partial aggregation reduces each film to one row
    per task regardless of how many ratings it has.
    """
    return bucketed_ratings.groupBy("movie_id").agg(
        *(
            F.expr(f"sum(if(star = {index}, {weight_expr}, 0)) AS {quote(name)}")
            for index, name in enumerate(get_star_columns(rating_scale))
        )
    )


def with_rating_distribution(
    movies: DataFrame,
    ratings: DataFrame,
    rating_scale: Sequence[float] = rules.RATING_SCALE,
) -> DataFrame:
    """Add a rating count per star value to every row of ``movies``, defaulting to 0."""
    return _join_counts(
        movies,
        pivot_star_counts(bucket_ratings(ratings, rating_scale), rating_scale),
        rating_scale,
    )


def with_star_counts(
    movies: DataFrame,
    counts: DataFrame,
    rating_scale: Sequence[float] = rules.RATING_SCALE,
) -> DataFrame:
    """Like :func:`with_rating_distribution`, but from a ``count`` per ``movie_id`` and ``rating``."""
    bucketed_counts = counts.selectExpr(
        "movie_id", _star_index_expr(rating_scale), "`count`"
    )
    return _join_counts(
        movies,
        pivot_star_counts(bucketed_counts, rating_scale, "`count`"),
        rating_scale,
    )


def _star_index_expr(rating_scale: Sequence[float]) -> str:
    position_expr = f"array_position(array({literals(rating_scale)}), rating)"
    return f"int(pmod({position_expr} - 1, {len(rating_scale) + 1})) AS star"


def _join_counts(
    movies: DataFrame, counts: DataFrame, rating_scale: Sequence[float]
) -> DataFrame:
    return fill_nulls(
        left_enrich(movies, counts, "kaggle_id", "movie_id"),
        get_star_columns(rating_scale),
    )
