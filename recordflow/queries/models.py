"""Queries for record linkage, scoring and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import identity, revenue, synonyms, taste
from recordflow.queries.catalog import clean_catalog
from recordflow.queries.movies import film_pairs, reconcile_movies
from recordflow.queries.records import parsed_records
from recordflow.sources.deliveries import scan_records
from recordflow.sources.schemas import read_for_parsing, read_table


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match records without a usable link to catalog films by title and year."""
    return identity.link_by_title(
        parsed_records(spark, data_dir), clean_catalog(spark, data_dir)
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records and catalog rows into connected components by shared IMDb id, page or id."""
    records = parsed_records(spark, data_dir)
    return identity.build_identity_clusters(records, clean_catalog(spark, data_dir))


def suggest_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unmapped keys in the initial load or deliveries as synonyms of known fields."""
    delivered = scan_records(read_for_parsing(spark, data_dir, "record_files")).select(
        "attrs"
    )
    initial_load = parsed_records(spark, data_dir).select("attrs")
    return synonyms.suggest_synonyms(initial_load.union(delivered))


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenues, and predict those of recent films as a test set."""
    return revenue.impute_revenue(film_pairs(spark, data_dir))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar films for each film, by audience overlap."""
    return taste.find_similar_films(read_table(spark, data_dir, "film_ratings"))


def debiased_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film scores adjusted for user bias and low rating counts."""
    return taste.compute_debiased_scores(read_table(spark, data_dir, "film_ratings"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings from 2023 onward, training on the earlier ratings."""
    return taste.predict_ratings(read_table(spark, data_dir, "film_ratings"))


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten published films that they have not rated."""
    ratings = read_table(spark, data_dir, "film_ratings")
    return taste.recommend_films(reconcile_movies(spark, data_dir), ratings)
