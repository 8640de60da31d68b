"""Queries on the scraped records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recordflow.functions.json_values import value_to_array
from recordflow.operators import normalize
from recordflow.operators import records as operators
from recordflow.plans import record_checks, records, rules
from recordflow.sources.deliveries import scan_records
from recordflow.sources.schemas import read_for_parsing, read_table
from recordflow.sources.tables import ParquetTable, WideTable
from recordflow.workspace import new_scratch_path

_ITEMS_EXPR = f"{value_to_array('value')} AS items"


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's keys and values into the ``attrs`` map column."""
    return operators.parse_records(read_for_parsing(spark, data_dir, "film_records"))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film, with money, dates and durations parsed from free text."""
    return _materialize_records(spark, data_dir).selectExpr(*records.RECORD_COLUMNS)


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full cleaned records, then explode their alternate titles and extra fields."""
    return records.explode_published_extras(_materialize_records(spark, data_dir))


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the records that describe films, based on which keys are present."""
    return records.filter_film_pages(parsed_records(spark, data_dir)).drop("attrs")


def fold_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each record's alternate titles into a map and explode it to one row per entry."""
    with_titles = operators.fold_keys(
        parsed_records(spark, data_dir), rules.ALT_TITLE_KEYS, "titles"
    )
    entries = operators.explode_record_entries(with_titles, ["record_pos"], "titles")
    return entries.selectExpr("record_pos", "field", _ITEMS_EXPR)


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's fields to their canonical keys, keeping the source key of each."""
    merged = operators.merge_synonym_keys(
        parsed_records(spark, data_dir), rules.SYNONYMS, sources_into="sources"
    )
    entries = operators.explode_record_entries(merged, ["record_pos", "sources"])
    return entries.selectExpr(
        "record_pos", "field", "sources[field] AS source_key", _ITEMS_EXPR
    )


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IMDb id from each record's link, or null if there is none."""
    return records.with_film_code(parsed_records(spark, data_dir)).select(
        "record_pos", "imdb_id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the earliest record per film, with the film's original record count."""
    return records.count_copies_per_film(parsed_records(spark, data_dir))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with one column per key, then read back and unpivot the populated cells."""
    table = WideTable(spark, new_scratch_path(spark, "wide-records"))
    records_df = parsed_records(spark, data_dir).drop("record_json")
    table.write(operators.records_to_column_groups(records_df))
    return reduce(DataFrame.union, map(operators.table_to_entries, table.read_groups()))


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films without fields that are at least 90% null, and report on every field."""
    table = ParquetTable(spark, new_scratch_path(spark, "dense-records"))
    return record_checks.write_dense_fields(parsed_records(spark, data_dir), table)


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten money, date and duration values to strings, joining list items with spaces."""
    texts = records.with_texts(
        parsed_records(spark, data_dir), rules.PARSED_FIELDS, synonyms={}
    )
    return texts.select("record_pos", *rules.PARSED_FIELDS)


def collapse_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ranges in each record's box office and budget text with their upper bound."""
    texts = flatten_text(spark, data_dir).select("record_pos", "box_office", "budget")
    return normalize.collapse_ranges(
        normalize.collapse_ranges(texts, "box_office"), "budget"
    )


def strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip citation markers from each record's budget text."""
    texts = flatten_text(spark, data_dir).select("record_pos", "budget")
    return normalize.strip_citations(texts, "budget")


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's box office and budget into dollar amounts."""
    amounts = records.parse_amounts(flatten_text(spark, data_dir))
    return amounts.select("record_pos", "box_office", "budget")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first date in each record's release date text."""
    texts = flatten_text(spark, data_dir).select("record_pos", "release_date")
    return normalize.normalize_dates(texts, "release_date", "release_date")


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's running time into minutes."""
    texts = flatten_text(spark, data_dir).select("record_pos", "running_time")
    return normalize.normalize_durations(texts, "running_time", "running_time")


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in scrape order, before and after deduplication."""
    return record_checks.preview_records(read_table(spark, data_dir, "film_records"))


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of each raw key."""
    return operators.key_profile(parsed_records(spark, data_dir), "record_pos")


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's relative frequency between the initial load and delivered records."""
    delivered = scan_records(read_for_parsing(spark, data_dir, "record_files"))
    return operators.key_drift(parsed_records(spark, data_dir), delivered)


def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money, date and duration values that are lists or numbers instead of strings."""
    return record_checks.find_non_text_values(_load_values_to_parse(spark, data_dir))


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money and running time strings that match each parsing pattern."""
    return record_checks.compute_format_coverage(_load_values_to_parse(spark, data_dir))


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money and running time strings that match no parsing pattern."""
    return record_checks.find_unrecognized_values(
        _load_values_to_parse(spark, data_dir)
    )


def unparsed_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that contain money, dates or foreign script but are not cleaned as such."""
    return record_checks.find_unparsed_fields(parsed_records(spark, data_dir))


def discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields where a film's later records differ from its first record."""
    return record_checks.find_discarded_values(parsed_records(spark, data_dir))


def _load_values_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_checks.get_values_to_parse(parsed_records(spark, data_dir))


def _materialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    table = ParquetTable(spark, new_scratch_path(spark, "clean-records"))
    records.publish_records(parsed_records(spark, data_dir), table)
    return table.read()
