"""Queries that join and reconcile the records with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import joins, normalize
from recordflow.plans import agreement, lineage, movies, summaries
from recordflow.plans.ratings import compute_film_totals
from recordflow.plans.records import clean_records
from recordflow.queries.catalog import clean_catalog
from recordflow.queries.records import parsed_records
from recordflow.sources.schemas import read_table

_COMPETING_COLUMNS = (
    "catalog_pos",
    "record_pos",
    "imdb_id",
    "title_wiki",
    "title_kaggle",
    "running_time",
    "runtime",
    "budget_wiki",
    "budget_kaggle",
    "box_office",
    "revenue",
    "release_date_wiki",
    "release_date_kaggle",
    "languages",
    "original_language",
    "video",
)


def film_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned records to the cleaned catalog, keeping all columns from both."""
    return movies.join_records_to_catalog(*_load_cleaned_sources(spark, data_dir))


def reconcile_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31-column movies table."""
    return movies.reconcile_movies(*_load_cleaned_sources(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled film with its rating count per star value."""
    films = reconcile_movies(spark, data_dir).select("imdb_id", "kaggle_id", "title")
    return movies.with_rating_distribution(
        films, read_table(spark, data_dir, "film_ratings")
    )


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled film with the count and sum of its valid ratings (null if none)."""
    films = reconcile_movies(spark, data_dir).select("imdb_id", "kaggle_id", "title")
    totals = compute_film_totals(read_table(spark, data_dir, "film_ratings"))
    return joins.left_enrich(films, totals, "kaggle_id", "movie_id")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled film with the count and sum of its valid ratings (0 if none)."""
    return normalize.fill_nulls(left_enrich(spark, data_dir), ["ratings", "stars"])


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's overlapping record and catalog columns side by side."""
    return film_pairs(spark, data_dir).selectExpr(*_COMPETING_COLUMNS)


def conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records of recent films that are incorrectly matched to an old catalog film."""
    return agreement.find_date_conflicts(film_pairs(spark, data_dir))


def drop_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping record and catalog columns, excluding incorrectly matched pairs."""
    return movies.sound_pairs(join_sources(spark, data_dir))


def fill_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each joined film's reconciled runtime, budget and revenue, and the source of each."""
    return agreement.measure_provenance(film_pairs(spark, data_dir))


def column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films whose titles differ between the two sources."""
    return agreement.find_title_mismatches(film_pairs(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find joined films with a missing title or release date in either source."""
    return agreement.find_missing_titles_and_dates(film_pairs(spark, data_dir))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of record vs. catalog runtime, budget, revenue and release date."""
    return agreement.measure_histograms(film_pairs(spark, data_dir))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage and agreement of the two sources for runtime, budget and revenue."""
    return agreement.measure_agreement(film_pairs(spark, data_dir))


def company_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in production companies between the two sources for each film."""
    return agreement.company_agreement(film_pairs(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the joined films' languages and video flags by frequency."""
    return agreement.language_and_video_counts(film_pairs(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the columns of the joined films that have a single distinct value."""
    return agreement.flag_constant_source_columns(film_pairs(spark, data_dir))


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned films that the join drops because they have no match in the other source."""
    return lineage.find_unmatched_films(*_load_cleaned_sources(spark, data_dir))


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw record to the movies table or to the stage that dropped it."""
    return lineage.trace_record_outcomes(
        parsed_records(spark, data_dir), clean_catalog(spark, data_dir)
    )


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated published films per genre."""
    ratings = read_table(spark, data_dir, "film_ratings")
    return summaries.rank_films_by_genre(reconcile_movies(spark, data_dir), ratings)


def credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published films and their ratings by credited person and job."""
    ratings = read_table(spark, data_dir, "film_ratings")
    return summaries.summarize_credits(reconcile_movies(spark, data_dir), ratings)


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize budgets, revenues and typical runtime and return by release year."""
    return summaries.summarize_release_years(reconcile_movies(spark, data_dir))


def _load_cleaned_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_records(parsed_records(spark, data_dir)), clean_catalog(
        spark, data_dir
    )
