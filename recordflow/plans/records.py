"""Parse and deduplicate scraped pages into one typed row per film.

The input has an ``attrs`` column and a ``record_pos`` ordering column of any sortable type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json_values import (
    record_to_array_map,
    value_to_array,
    encode_string_value,
)
from recordflow.operators.normalize import (
    collapse_ranges,
    extract_id,
    flatten_text,
    normalize_dates,
    normalize_durations,
    normalize_money,
    strip_citations,
)
from recordflow.operators.records import (
    Synonyms,
    drop_keys,
    filter_by_keys,
    fold_keys,
    key_sparsity,
    merge_synonym_keys,
    merged_value,
    prune_sparse_keys,
)
from recordflow.operators.shape import with_expressions
from recordflow.plans import rules
from recordflow.sources.tables import MergeRule, Table
from recordflow.workspace import scratch_table

RECORD_COLUMNS = ("record_pos", "imdb_id", *rules.RECORD_FIELDS)
EARLIEST_RECORD_RULE = MergeRule(["imdb_id"], "record_pos")

# Keys that map to a dedicated column in a cleaned record, including their synonyms.
_MAPPED_KEYS = (
    "imdb_id",
    "alt_titles",
    *rules.RECORD_FIELDS.values(),
    *(key for synonyms in rules.SYNONYMS.values() for key in synonyms),
)


def filter_film_pages(records: DataFrame) -> DataFrame:
    """Keep the records whose keys identify them as film pages."""
    return filter_by_keys(
        records, rules.DIRECTOR_KEYS, [rules.LINK_KEY], [rules.SERIES_KEY]
    )


def with_film_code(records: DataFrame) -> DataFrame:
    """Add ``imdb_id``, extracted from the record's IMDb link, or null if there is no match."""
    records_with_link = with_texts(records, {"imdb_id": rules.LINK_KEY})
    return extract_id(records_with_link, "imdb_id", rules.IMDB_ID_PATTERN, "imdb_id")


def identify_films(records: DataFrame) -> DataFrame:
    """Return the film pages with their ``imdb_id``, including duplicates."""
    return with_film_code(filter_film_pages(records))


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``record_pos`` per ``imdb_id``, treating null as one key."""
    return EARLIEST_RECORD_RULE.reduce(films)


def count_copies_per_film(records: DataFrame) -> DataFrame:
    """Return each film's earliest ``record_pos`` and its page count as ``copies``."""
    by_film = identify_films(records).groupBy("imdb_id")
    copy_counts = by_film.agg(
        F.expr("min(record_pos) AS record_pos"), F.expr("count(*) AS copies")
    )
    return copy_counts.select("record_pos", "imdb_id", "copies")


def with_field_columns(
    records: DataFrame, fields: Mapping[str, str], synonyms: Synonyms = rules.SYNONYMS
) -> DataFrame:
    """Add a column for each ``column: key`` entry, read from that key or its synonyms."""
    column_exprs = {
        column: merged_value(key, synonyms) for column, key in fields.items()
    }
    return with_expressions(records, column_exprs)


def with_texts(
    records: DataFrame, fields: Mapping[str, str], synonyms: Synonyms = rules.SYNONYMS
) -> DataFrame:
    """Like :func:`with_field_columns`, with each value flattened to text."""
    return flatten_text(with_field_columns(records, fields, synonyms), fields)


def parse_amounts(texts: DataFrame) -> DataFrame:
    """Parse ``box_office`` and ``budget`` into dollars, stripping citations from budgets only."""
    return (
        texts.transform(collapse_ranges, "box_office")
        .transform(normalize_money, "box_office", "box_office")
        .transform(collapse_ranges, "budget")
        .transform(strip_citations, "budget")
        .transform(normalize_money, "budget", "budget")
    )


def parse_film_pages(records: DataFrame) -> DataFrame:
    """Return film pages with the typed RECORD_COLUMNS added. Row-wise, so it supports streaming."""
    array_exprs = {
        column: value_to_array(merged_value(key, rules.SYNONYMS))
        for column, key in rules.LIST_FIELDS.items()
    }
    return (
        identify_films(records)
        .transform(with_texts, rules.TEXT_FIELDS | rules.PARSED_FIELDS)
        .transform(with_expressions, array_exprs)
        .transform(parse_amounts)
        .transform(normalize_dates, "release_date", "release_date")
        .transform(normalize_durations, "running_time", "running_time")
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Return one typed row per film, using only its earliest page.

    Parsing runs before deduplication so that each page is parsed only once and only the columns
    used downstream are shuffled.
    """
    return deduplicate_films(parse_film_pages(records).selectExpr(*RECORD_COLUMNS))


def clean_records_with_extras(records: DataFrame) -> DataFrame:
    """Like :func:`clean_records`, with added ``alt_titles`` and ``other_fields`` map columns.

    Extra fields that are null for at least 90% of films are dropped. Pages are parsed and
    deduplicated once into a scratch table, from which field sparsity is then computed.
    """
    pages = (
        parse_film_pages(records)
        .selectExpr(*RECORD_COLUMNS, "attrs")
        .transform(fold_keys, rules.ALT_TITLE_KEYS, "alt_titles")
        .transform(drop_keys, _MAPPED_KEYS)
    )
    films = scratch_table(deduplicate_films(pages), "films")
    return prune_sparse_keys(films, key_sparsity(films)).selectExpr(
        *RECORD_COLUMNS,
        f"{record_to_array_map('alt_titles')} AS alt_titles",
        f"{record_to_array_map('attrs')} AS other_fields",
    )


def publish_records(records: DataFrame, table: Table) -> None:
    """Overwrite the table with the output of :func:`clean_records_with_extras`."""
    table.write(clean_records_with_extras(records), "overwrite")


def explode_published_extras(published_records: DataFrame) -> DataFrame:
    """Explode published records into one row per alternate title and per non-null extra field."""
    other_fields, alt_titles = (
        published_records.selectExpr(
            "record_pos",
            "imdb_id",
            f"'{kind}' AS kind",
            f"explode({map_column}) AS (field, items)",
        )
        for kind, map_column in (("field", "other_fields"), ("alt_title", "alt_titles"))
    )
    return other_fields.filter("items IS NOT NULL").union(alt_titles)


def canonicalize_records(records: DataFrame) -> DataFrame:
    """Return each film's earliest page, untyped, with merged keys, ``alt_titles`` and ``imdb_id``."""
    derived_attrs_expr = f"""map_filter(
        map('alt_titles', to_json({record_to_array_map("alt_titles")}), 'imdb_id', {encode_string_value("imdb_id")}),
        (key, value) -> value IS NOT NULL OR key = 'imdb_id')"""
    source_attrs_expr = (
        "map_filter(attrs, (key, value) -> NOT map_contains_key(derived, key))"
    )
    return (
        deduplicate_films(identify_films(records))
        .transform(fold_keys, rules.ALT_TITLE_KEYS, "alt_titles")
        .transform(merge_synonym_keys, rules.SYNONYMS)
        .selectExpr("record_pos", "attrs", f"{derived_attrs_expr} AS derived")
        .selectExpr("record_pos", f"map_concat({source_attrs_expr}, derived) AS attrs")
    )
