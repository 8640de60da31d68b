"""Queries on the film catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import normalize, profile, shape
from recordflow.plans import catalog, rules
from recordflow.sources.schemas import read_table


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strictly typed catalog with adult and corrupt rows removed."""
    return catalog.clean_catalog(_read_raw_catalog(spark, data_dir))


def filter_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw catalog to rows flagged as non-adult and drop the flag column."""
    return catalog.exclude_adult_films(_read_raw_catalog(spark, data_dir))


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw catalog's video flag to a boolean."""
    return normalize.flag_to_boolean(
        _read_raw_catalog(spark, data_dir), "video"
    ).select("catalog_pos", "video")


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw catalog's numeric and date columns, setting malformed values to null."""
    typed = normalize.cast_lenient(
        _read_raw_catalog(spark, data_dir), rules.CATALOG_TYPES
    )
    return typed.select("catalog_pos", *rules.CATALOG_TYPES)


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a strict cast of each numeric column in the non-adult rows and report failures."""
    numeric_types = {
        name: dtype for name, dtype in rules.CATALOG_TYPES.items() if dtype != "date"
    }
    return normalize.validate_casts(
        filter_by_flag(spark, data_dir), numeric_types, rules.CATALOG_REQUIRED
    )


def cast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a strict cast of the release dates in the non-adult rows and report failures."""
    return normalize.validate_casts(
        filter_by_flag(spark, data_dir), {"release_date": "date"}
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the identifier columns of the cleaned catalog."""
    id_columns = ["catalog_pos", "id", "imdb_id", "title", "release_date"]
    return shape.select_columns(clean_catalog(spark, data_dir), id_columns)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the identifier columns to avoid name collisions with record columns."""
    return shape.rename_columns(
        select_columns(spark, data_dir),
        {"id": "kaggle_id"},
        prefix="catalog_",
        keep=["catalog_pos", "imdb_id"],
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unpublished columns from the cleaned catalog."""
    unpublished_columns = ["homepage", "poster_path", "status", "video"]
    return shape.drop_columns(clean_catalog(spark, data_dir), unpublished_columns)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flag values other than 'True' or 'False'."""
    return catalog.find_invalid_flags(_read_raw_catalog(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value that fails a strict cast, so that all can be fixed at once."""
    return catalog.refused_values(_read_raw_catalog(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each string column and count the values that match each type."""
    return profile.infer_column_types(_read_raw_catalog(spark, data_dir))


def repeated_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and IMDb ids in the cleaned catalog."""
    return catalog.find_duplicate_ids(clean_catalog(spark, data_dir))


def catalog_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned catalog's genres, companies, countries and languages into rows."""
    return catalog.explode_list_columns(clean_catalog(spark, data_dir))


def _read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_catalog")
