"""Reports on the published movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.distributions import summarize
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import top_per_group
from recordflow.operators.shape import stack
from recordflow.plans import rules
from recordflow.plans.catalog import explode_film_genres
from recordflow.plans.ratings import compute_film_totals


def rank_films_by_genre(
    movies: DataFrame, ratings: DataFrame, n: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return each genre's top ``n`` films by mean rating, requiring at least ``min_ratings``."""
    mean_ratings = (
        compute_film_totals(ratings)
        .filter(f"ratings >= {min_ratings}")
        .selectExpr("movie_id", "ratings", "stars / ratings AS mean_rating")
    )
    candidates = explode_film_genres(movies, "kaggle_id").join(mean_ratings, "movie_id")
    order_by = [F.desc("mean_rating"), F.desc("ratings"), "movie_id"]
    return top_per_group(candidates, ["genre"], order_by, n).selectExpr(
        "genre", "place", "movie_id AS kaggle_id", "ratings", "mean_rating"
    )


def summarize_credits(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize distinct films, first and last release dates, and ratings per role and person.

    Ratings are aggregated per film before the join to credits, so a large cast does not
    fan out the rating rows.
    """
    credit_lists = stack(
        movies.filter("kaggle_id IS NOT NULL"),
        {credit: [credit] for credit in rules.CREDIT_COLUMNS},
        ["credit", "names"],
        ["kaggle_id", "release_date"],
    )
    credits = (
        credit_lists.selectExpr("*", "explode(names) AS name")
        .selectExpr(
            "credit", "trim(name) AS person", "kaggle_id AS movie_id", "release_date"
        )
        .filter("person <> ''")
        .groupBy("credit", "person", "movie_id")
        .agg(
            F.expr("min(release_date) AS earliest"),
            F.expr("max(release_date) AS latest"),
        )
    )
    return (
        skew_safe_join(credits, compute_film_totals(ratings), ["movie_id"], "left")
        .groupBy("credit", "person")
        .agg(
            F.expr("count(*) AS films"),
            F.expr("min(earliest) AS first_release"),
            F.expr("max(latest) AS last_release"),
            F.expr("coalesce(sum(ratings), 0) AS ratings"),
            F.expr("sum(stars) / sum(ratings) AS mean_rating"),
        )
    )


def summarize_release_years(movies: DataFrame) -> DataFrame:
    """Compute distinct rows, budget and revenue totals, and median runtime and return by year.

    Measure values of 0 or less are treated as missing.
    """
    films = (
        movies.filter("release_date IS NOT NULL")
        .distinct()
        .selectExpr(
            "year(release_date) AS release_year",
            *(
                f"if({measure} > 0, {measure}, NULL) AS {measure}"
                for measure in rules.MEASURES
            ),
        )
    )
    measure_exprs = {measure: [measure] for measure in rules.MEASURES}
    measure_exprs |= {"return": ["revenue / budget"], "film": ["1D"]}
    measures = stack(films, measure_exprs, ["measure", "value"], ["release_year"])
    return (
        summarize(measures, ["release_year", "measure"], "value", {"median": 0.5})
        .groupBy("release_year")
        .agg(
            F.expr("max(n) FILTER (WHERE measure = 'film') AS films"),
            F.expr("max(total) FILTER (WHERE measure = 'budget') AS total_budget"),
            F.expr("max(total) FILTER (WHERE measure = 'revenue') AS total_revenue"),
            F.expr("max(median) FILTER (WHERE measure = 'runtime') AS median_runtime"),
            F.expr("max(median) FILTER (WHERE measure = 'return') AS median_return"),
        )
    )
