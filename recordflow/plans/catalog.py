"""Cleaning and validation for the film catalog, whose raw columns are all strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from recordflow.functions.sql import literal, quote
from recordflow.operators.counts import find_duplicate_keys
from recordflow.operators.filters import find_domain_violations, filter_by_flag
from recordflow.operators.normalize import (
    cast_failures,
    cast_strict,
    empty_to_null,
    flag_to_boolean,
    cast_or_quarantine,
)
from recordflow.operators.shape import stack
from recordflow.plans import rules

# Catalog lists look like [{'id': 7, 'name': 'Drama'}]; names that contain an apostrophe
# are double-quoted instead.
_LIST_NAME_PATTERN = r"""(?s)'name': (['"])(.*?)\1"""


def exclude_adult_films(catalog: DataFrame) -> DataFrame:
    """Keep non-adult rows. Also drops rows with shifted fields, which have free text in ``adult``."""
    return filter_by_flag(catalog, "adult", "False")


def clean_catalog(catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Exclude adult films, cast columns to their target types and convert empty strings to null.

    Rows with any malformed value are dropped; see :func:`find_rejected_rows`. With ``strict``,
    they raise ``ValueError`` instead.
    """
    non_adult = exclude_adult_films(catalog)
    if strict:
        typed = cast_strict(non_adult, rules.CATALOG_TYPES, rules.CATALOG_REQUIRED)
    else:
        typed = cast_or_quarantine(
            non_adult, rules.CATALOG_TYPES, rules.CATALOG_REQUIRED
        ).accepted
    return empty_to_null(flag_to_boolean(typed, "video"))


def find_rejected_rows(catalog: DataFrame) -> DataFrame:
    """Return the raw non-adult rows that fail casting, with their ``failed_columns``."""
    non_adult = exclude_adult_films(catalog)
    return cast_or_quarantine(
        non_adult, rules.CATALOG_TYPES, rules.CATALOG_REQUIRED
    ).rejected


def refused_values(catalog: DataFrame) -> DataFrame:
    """Return values that fail casting, flagged ``blocking`` if the row passes the adult filter."""
    flagged = catalog.selectExpr("*", "adult <=> 'False' AS blocking")
    failures = cast_failures(
        flagged,
        rules.CATALOG_TYPES,
        ["catalog_pos", "blocking"],
        rules.CATALOG_REQUIRED,
    )
    return failures.select("catalog_pos", "column_name", "raw_value", "blocking")


def find_invalid_flags(catalog: DataFrame) -> DataFrame:
    """Return flag values other than 'True' or 'False', which indicate a corrupt row."""
    flag_exprs = {flag: [flag] for flag in rules.CATALOG_FLAGS}
    flags = stack(catalog, flag_exprs, ["column_name", "raw_value"], ["catalog_pos"])
    return find_domain_violations(flags, "raw_value", rules.FLAG_VALUES)


def find_duplicate_ids(cleaned_catalog: DataFrame) -> DataFrame:
    """Return duplicate catalog IDs and IMDb IDs in the cleaned rows, which cause join fan-out."""
    reports = (
        find_duplicate_keys(cleaned_catalog, key, "catalog_pos").selectExpr(
            f"'{key}' AS key_name",
            f"string({key}) AS key_value",
            "copies",
            "variants",
            "first_pos",
        )
        for key in ("id", "imdb_id")
    )
    return reduce(DataFrame.union, reports)


def extract_list_names(col: str) -> str:
    """Return a SQL expression that extracts the names from a catalog list column, in order."""
    return f"regexp_extract_all({quote(col)}, {literal(_LIST_NAME_PATTERN)}, 2)"


def explode_list_columns(
    cleaned_catalog: DataFrame, cols: Sequence[str] = rules.CATALOG_LISTS
) -> DataFrame:
    """Explode the list columns into one row per name, with its 1-based position in ``place``."""
    lists = stack(
        cleaned_catalog,
        {col: [quote(col)] for col in cols},
        ["column_name", "text"],
        ["catalog_pos"],
    )
    return lists.selectExpr(
        "*", f"posexplode({extract_list_names('text')}) AS (place, item)"
    ).selectExpr("catalog_pos", "column_name", "place + 1 AS place", "item")


def explode_film_genres(films: DataFrame, id_col: str) -> DataFrame:
    """Explode the ``genres`` list into distinct ``movie_id`` and ``genre`` pairs."""
    film_genres = films.selectExpr(
        f"{id_col} AS movie_id", f"explode({extract_list_names('genres')}) AS genre"
    )
    return film_genres.filter("movie_id IS NOT NULL").distinct()
