"""Pre-load data quality checks and profiles for all three sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from recordflow.operators.counts import stage_counts
from recordflow.operators.distributions import (
    approx_quantiles,
    describe_numeric,
    histogram,
)
from recordflow.operators.profile import column_profile
from recordflow.plans import agreement, record_checks
from recordflow.plans.catalog import clean_catalog, find_invalid_flags, refused_values
from recordflow.plans.lineage import count_rows_per_stage
from recordflow.plans.movies import join_records_to_catalog
from recordflow.plans.records import clean_records
from recordflow.sources.tables import Warehouse
from recordflow.workspace import checkpoint, run_concurrently, scratch_table

_CATALOG_AMOUNTS = ("budget", "revenue", "runtime", "popularity")
_PERCENTS = (1, 25, 50, 75, 99)


def profile_tables(
    profile_fn: Callable[[DataFrame], DataFrame], catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Profile the raw catalog and ratings columns, labeling each result with ``table_name``."""
    catalog_profile = profile_fn(catalog).selectExpr(
        "'film_catalog' AS table_name", "*"
    )
    return catalog_profile.union(profile_fn(ratings).selectExpr("'film_ratings'", "*"))


def describe_sources(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute exact summary statistics for ratings and the cleaned catalog's numeric columns."""
    catalog_measures = clean_catalog(catalog).select(
        *_CATALOG_AMOUNTS, "vote_average", "vote_count"
    )
    return describe_numeric(ratings.select("rating"), catalog_measures)


def estimate_percentiles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate percentiles for ratings, rating timestamps and the cleaned catalog's measures."""
    rating_percentiles = approx_quantiles(ratings, ["rating", "epoch_s"], _PERCENTS)
    return rating_percentiles.union(
        approx_quantiles(clean_catalog(catalog), _CATALOG_AMOUNTS, _PERCENTS)
    )


def audit_sources(
    records: DataFrame, catalog: DataFrame, ratings: DataFrame, report_dir: str
) -> DataFrame:
    """Write each check and profile to a table in ``report_dir``, overwriting previous results.

    Returns the number of ``findings`` in each check's report.
    """
    spark = records.sparkSession
    reports = Warehouse(spark, report_dir)
    joined = join_records_to_catalog(clean_records(records), clean_catalog(catalog))
    values, pairs = run_concurrently(
        spark,
        lambda: checkpoint(record_checks.get_values_to_parse(records)),
        lambda: scratch_table(joined, "pairs"),
    )
    checks = {
        "domain_violations": lambda: find_invalid_flags(catalog),
        "cast_failures": lambda: refused_values(catalog),
        "non_string_values": lambda: record_checks.find_non_text_values(values),
        "unmatched_values": lambda: record_checks.find_unrecognized_values(values),
        "column_mismatches": lambda: agreement.find_title_mismatches(pairs),
        "missing_rows": lambda: agreement.find_missing_titles_and_dates(pairs),
        "conflict_rows": lambda: agreement.find_date_conflicts(pairs),
    }
    profiles = {
        "stage_counts": lambda: count_rows_per_stage(records, catalog, ratings),
        "describe_numeric": lambda: describe_sources(catalog, ratings),
        "column_profile": lambda: profile_tables(column_profile, catalog, ratings),
        "rating_histogram": lambda: histogram(ratings, "rating", into="ratings"),
        "pattern_coverage": lambda: record_checks.compute_format_coverage(values),
        "value_counts": lambda: agreement.language_and_video_counts(pairs),
        "constant_columns": lambda: agreement.flag_constant_source_columns(pairs),
        "compare_sources": lambda: agreement.measure_histograms(pairs),
    }

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
        reports.table(name).write(build_report(), "overwrite")

    run_concurrently(
        spark,
        *(partial(write_report, *report) for report in (profiles | checks).items()),
    )
    check_results = {name: reports.table(name).read() for name in checks}
    return stage_counts(check_results).toDF("check_name", "findings")
