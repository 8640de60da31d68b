"""Data quality checks on scraped records: what the cleaning rules match, miss and discard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import free_text
from recordflow.functions.json_values import json_type_of, value_to_text
from recordflow.functions.sql import literals, quote
from recordflow.operators.filters import find_non_string_values, find_unmatched_values
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.normalize import flatten_text
from recordflow.operators.ordering import top_n_rows
from recordflow.operators.profile import pattern_coverage
from recordflow.operators.records import (
    key_sparsity,
    merge_synonym_keys,
    map_columns_to_keys,
    parse_records,
    explode_record_entries,
    records_to_table,
)
from recordflow.operators.shape import select_columns, stack
from recordflow.plans import rules
from recordflow.plans.records import (
    canonicalize_records,
    count_copies_per_film,
    deduplicate_films,
    filter_film_pages,
    identify_films,
    with_field_columns,
)
from recordflow.sources.tables import Table
from recordflow.workspace import checkpoint

_PARSED_KEYS = tuple(rules.PARSED_FIELDS.values())
_MONEY_FORMATS = {
    "worded": free_text.MONEY_WITH_SCALE_WORD,
    "grouped": free_text.MONEY_WITH_SEPARATORS,
}
_EXPECTED_FORMATS = {
    "Box office": _MONEY_FORMATS,
    "Budget": _MONEY_FORMATS,
    "Running time": {"minutes": free_text.LEADING_MINUTES},
}
_NON_LATIN_LETTER = r"[\x{0370}-\x{10FFFF}&&\p{L}]"


def get_values_to_parse(records: DataFrame) -> DataFrame:
    """Return the raw money, date and duration values of each film's earliest page, named by key."""
    films = with_field_columns(
        identify_films(records), {key: key for key in _PARSED_KEYS}
    )
    return select_columns(deduplicate_films(films), ["record_pos", *_PARSED_KEYS])


def find_non_text_values(raw_values: DataFrame) -> DataFrame:
    """Return the lists and numbers from :func:`get_values_to_parse`, with their flattened text."""
    unpivoted = stack(
        raw_values,
        {key: [quote(key)] for key in _PARSED_KEYS},
        ["field", "value"],
        ["record_pos"],
    )
    return find_non_string_values(unpivoted, "value").selectExpr(
        "record_pos",
        "field",
        f"{json_type_of('value')} AS kind",
        f"{value_to_text('value')} AS flat_text",
    )


def compute_format_coverage(raw_values: DataFrame) -> DataFrame:
    """Count the values from :func:`get_values_to_parse` that match each expected format."""
    return pattern_coverage(
        flatten_text(raw_values, _EXPECTED_FORMATS), _EXPECTED_FORMATS
    )


def find_unrecognized_values(raw_values: DataFrame) -> DataFrame:
    """Return the values from :func:`get_values_to_parse` that match no expected format."""
    patterns = {key: formats.values() for key, formats in _EXPECTED_FORMATS.items()}
    return find_unmatched_values(
        flatten_text(raw_values, patterns), patterns, ["record_pos"]
    )


def find_unparsed_fields(records: DataFrame) -> DataFrame:
    """Find fields that contain money, dates or non-Latin text but are not parsed during cleaning."""
    handled_keys = [
        "Box office",
        "Budget",
        "Release date",
        "url",
        rules.LINK_KEY,
        *rules.ALT_TITLE_KEYS,
    ]
    date_patterns = [
        pattern for pattern in free_text.DATE_PATTERNS if pattern != free_text.YEAR
    ]
    predicates = {
        "money_texts": free_text.matches_any(
            "text", free_text.MONEY_PATTERNS, ignore_case=True
        ),
        "date_texts": free_text.matches_any("text", date_patterns),
        "foreign_texts": free_text.matches_any("text", [_NON_LATIN_LETTER]),
    }
    return (
        _explode_field_texts(filter_film_pages(records))
        .filter(f"field NOT IN ({literals(handled_keys)})")
        .groupBy("field")
        .agg(
            F.expr("count(*) AS filled"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ),
        )
        .filter(" + ".join(predicates) + " > 0")
    )


def find_discarded_values(records: DataFrame) -> DataFrame:
    """Report, per film and field, the values on duplicate pages that differ from the retained page.

    Only films with duplicates are exploded, and identical values are aggregated before the
    shuffle, so heavily duplicated films stay cheap to process.
    """
    duplicated_films = count_copies_per_film(records).filter("copies > 1")
    retained_positions = duplicated_films.selectExpr(
        "imdb_id", "record_pos AS kept_pos"
    )
    pages = skew_safe_join(identify_films(records), retained_positions, ["imdb_id"])
    return (
        _explode_field_texts(pages, "imdb_id", "kept_pos", "record_pos")
        .groupBy("imdb_id", "kept_pos", "field", "text")
        .agg(F.expr("min(record_pos) AS first_pos"))
        .groupBy("imdb_id", "field")
        .agg(
            F.expr("max(if(first_pos = kept_pos, text, NULL)) AS kept_text"),
            F.expr("count_if(first_pos > kept_pos) AS other_texts"),
            F.expr("min(if(first_pos > kept_pos, first_pos, NULL)) AS first_other_pos"),
        )
        .filter("other_texts > 0")
    )


def preview_records(raw_records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw records and first ``n`` deduplicated films, in scrape order."""
    earliest_positions = count_copies_per_film(parse_records(raw_records)).select(
        "record_pos"
    )
    stages = {
        "raw": top_n_rows(raw_records, ["record_pos"], n),
        "deduplicated": top_n_rows(earliest_positions, ["record_pos"], n).join(
            raw_records, "record_pos"
        ),
    }
    raw, deduplicated = (
        df.selectExpr(f"'{stage}' AS stage", "place", "record_pos", "record_json")
        for stage, df in stages.items()
    )
    return raw.union(deduplicated)


def write_dense_fields(records: DataFrame, table: Table) -> DataFrame:
    """Write each film's earliest page with a column per field that is less than 90% null.

    Returns the sparsity report for all fields, including whether each was kept.
    """
    films = checkpoint(canonicalize_records(records))
    sparsity_report = checkpoint(key_sparsity(films))
    # Safe to collect: at most ten times the mean number of fields per page can qualify.
    dense_fields = sorted(row.field for row in sparsity_report.filter("kept").collect())
    table.write(
        records_to_table(
            films, map_columns_to_keys(dense_fields, taken=["record_pos"])
        ),
        "overwrite",
    )
    return sparsity_report


def _explode_field_texts(records: DataFrame, *id_columns: str) -> DataFrame:
    entries = explode_record_entries(
        merge_synonym_keys(records, rules.SYNONYMS), id_columns
    )
    return entries.filter("value IS NOT NULL").selectExpr(
        *id_columns, "field", f"{value_to_text('value')} AS text"
    )
