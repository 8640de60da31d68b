"""Data quality and profiling queries that span multiple sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import distributions, profile
from recordflow.plans import audit, lineage
from recordflow.queries.catalog import clean_catalog
from recordflow.queries.records import parsed_records
from recordflow.sources import deliveries
from recordflow.sources.schemas import read_for_parsing, read_table
from recordflow.workspace import new_scratch_path


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles and flagged rows, and return the number of findings per check."""
    return audit.audit_sources(
        *_sources(spark, data_dir), new_scratch_path(spark, "audit")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return lineage.count_rows_per_stage(*_sources(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated films that are missing from the movies table, with the reason for each."""
    return lineage.find_orphan_ratings(*_sources(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and the populated and missing counts of each catalog and ratings column."""
    return audit.profile_tables(
        profile.column_profile, *_read_catalog_and_ratings(spark, data_dir)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each catalog and ratings column."""
    return audit.profile_tables(
        profile.distinct_estimates, *_read_catalog_and_ratings(spark, data_dir)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of ratings and catalog numbers."""
    return audit.describe_sources(*_read_catalog_and_ratings(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ratings, rating timestamps and catalog amounts."""
    return audit.estimate_percentiles(*_read_catalog_and_ratings(spark, data_dir))


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the catalog's ``vote_average`` with ten equal-width bins."""
    return distributions.histogram(
        clean_catalog(spark, data_dir), "vote_average", into="films"
    )


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its feed's format, count rows and flag duplicates."""
    feeds = {
        "record_files": deliveries.RECORD_FEED,
        "catalog_files": deliveries.CATALOG_FEED,
        "rating_files": deliveries.RATING_FEED,
    }
    reports = (
        deliveries.validate_files(read_for_parsing(spark, data_dir, table), feed)
        for table, feed in feeds.items()
    )
    return reduce(DataFrame.union, reports)


def _read_catalog_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "film_catalog"), read_table(
        spark, data_dir, "film_ratings"
    )


def _sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return parsed_records(spark, data_dir), *_read_catalog_and_ratings(spark, data_dir)
