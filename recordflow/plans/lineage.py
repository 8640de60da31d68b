"""Lineage reports showing where rows are dropped between the sources and the movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json_values import has_key
from recordflow.functions.sql import any_true
from recordflow.operators.counts import group_count, stage_counts
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.normalize import normalize_dates
from recordflow.plans import rules
from recordflow.plans.catalog import clean_catalog, exclude_adult_films
from recordflow.plans.movies import IS_MISLINKED, join_records_to_catalog, sound_pairs
from recordflow.plans.records import (
    clean_records,
    deduplicate_films,
    parse_film_pages,
    with_film_code,
    with_texts,
)
from recordflow.workspace import checkpoint


def count_rows_per_stage(
    records: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    films = checkpoint(
        parse_film_pages(records).select("record_pos", "imdb_id", "release_date")
    )
    deduplicated = deduplicate_films(films)
    cleaned_catalog = clean_catalog(catalog)
    pairs = join_records_to_catalog(deduplicated, cleaned_catalog)
    return stage_counts(
        {
            "records_raw": records,
            "records_filtered": films,
            "records_deduplicated": deduplicated,
            "catalog_raw": catalog,
            "catalog_not_adult": exclude_adult_films(catalog),
            "catalog_typed": cleaned_catalog,
            "joined": pairs,
            "reconciled": sound_pairs(pairs),
            "ratings_raw": ratings,
        }
    )


def find_unmatched_films(
    cleaned_records: DataFrame, cleaned_catalog: DataFrame
) -> DataFrame:
    """Return the cleaned rows from each source whose IMDb ID has no match in the other."""
    records = checkpoint(
        cleaned_records.selectExpr("record_pos AS pos", "imdb_id", "title")
    )
    catalog = cleaned_catalog.selectExpr("catalog_pos AS pos", "imdb_id", "title")

    def find_unmatched(side: str, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        unmatched = skew_safe_join(
            left_df, right_df.select("imdb_id").distinct(), ["imdb_id"], "left_anti"
        )
        return unmatched.selectExpr(f"'{side}' AS side", "*")

    return find_unmatched("record", records, catalog).union(
        find_unmatched("catalog", catalog, records)
    )


def trace_record_outcomes(records: DataFrame, cleaned_catalog: DataFrame) -> DataFrame:
    """Return each record's outcome in ``fate``: 'published', or the first stage that dropped it."""
    filter_reason = f"""CASE
        WHEN NOT {any_true(has_key("attrs", key) for key in rules.DIRECTOR_KEYS)} THEN 'no_director'
        WHEN NOT {has_key("attrs", rules.LINK_KEY)} THEN 'no_link'
        WHEN {has_key("attrs", rules.SERIES_KEY)} THEN 'series'
        WHEN imdb_id IS NULL THEN 'no_id' END"""
    pages = checkpoint(
        with_film_code(records)
        .transform(with_texts, {"release_date": rules.PARSED_FIELDS["release_date"]})
        .transform(normalize_dates, "release_date", "release_date")
        .selectExpr(
            "record_pos", "imdb_id", "release_date", f"{filter_reason} AS early_fate"
        )
    )
    deduplicated = deduplicate_films(pages.filter("early_fate IS NULL"))
    matches = join_records_to_catalog(deduplicated, cleaned_catalog).selectExpr(
        "record_pos", "TRUE AS paired", f"NOT {IS_MISLINKED} AS published"
    )
    outcomes = (
        matches.union(deduplicated.selectExpr("record_pos", "FALSE", "FALSE"))
        .groupBy("record_pos")
        .agg(
            F.expr("max(paired) AS paired"), F.expr("count_if(published) AS movie_rows")
        )
    )
    return pages.join(outcomes, "record_pos", "left").selectExpr(
        "record_pos",
        """coalesce(early_fate, CASE
            WHEN paired IS NULL THEN 'duplicate'
            WHEN NOT paired THEN 'no_catalog_row'
            WHEN movie_rows = 0 THEN 'date_conflict'
            ELSE 'published' END) AS fate""",
        "coalesce(movie_rows, 0) AS movie_rows",
    )


def find_orphan_ratings(
    records: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the rated films that are missing from the movies table, with the ``reason``."""
    cleaned_catalog = clean_catalog(catalog)
    pairs = join_records_to_catalog(clean_records(records), cleaned_catalog)
    reasons = (
        "array('not_in_catalog', 'removed_by_cleaning', 'no_record', 'date_conflict')"
    )
    stages_passed = (
        catalog.selectExpr("id AS movie_id", "1 AS stages")
        .union(cleaned_catalog.selectExpr("id", "2"))
        .union(pairs.selectExpr("id", f"if({IS_MISLINKED}, 3, 4)"))
        .groupBy("movie_id")
        .agg(F.expr("max(stages) AS stages_passed"))
    )
    rating_counts = group_count(ratings, ["movie_id"], "movie_id", into="ratings")
    return (
        rating_counts.join(stages_passed, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "ratings",
            f"get({reasons}, coalesce(stages_passed, 0)) AS reason",
        )
        .filter("reason IS NOT NULL")
    )
