"""Consistency checks between records and the catalog, run on ``join_records_to_catalog`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.operators.counts import value_counts
from recordflow.operators.distributions import Comparison, compare_sources
from recordflow.operators.filters import find_column_mismatches, find_missing_values
from recordflow.operators.profile import constant_columns
from recordflow.operators.shape import stack, with_expressions
from recordflow.plans import rules
from recordflow.plans.catalog import extract_list_names
from recordflow.plans.movies import fill_measures, find_mislinked_pairs, sound_pairs
from recordflow.plans.records import RECORD_COLUMNS

AGREEMENT_TOLERANCE = 0.25

# Exclude revenues of a billion or more, which would push all other films into the first x-axis bin.
_COMPARISONS = {
    "runtime": Comparison(*rules.MEASURES["runtime"], fill=0),
    "budget": Comparison(*rules.MEASURES["budget"], fill=0),
    "revenue": Comparison(*rules.MEASURES["revenue"], fill=0, x_below=1e9),
    "release_date": Comparison("release_date_wiki", "release_date_kaggle"),
}
_TITLE_COLUMNS = ["title_wiki", "title_kaggle"]
_DATE_COLUMNS = ["release_date_wiki", "release_date_kaggle"]


def find_title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose record and catalog titles differ."""
    return find_column_mismatches(pairs, *_TITLE_COLUMNS).select(
        "catalog_pos", "imdb_id", *_TITLE_COLUMNS
    )


def find_missing_titles_and_dates(pairs: DataFrame) -> DataFrame:
    """Return one row per missing title or release date on either side of a pair."""
    return find_missing_values(pairs, _TITLE_COLUMNS + _DATE_COLUMNS).select(
        "catalog_pos", "column_name", "imdb_id"
    )


def find_date_conflicts(pairs: DataFrame) -> DataFrame:
    """Return the titles and release dates of mislinked pairs."""
    return find_mislinked_pairs(pairs).select(
        "catalog_pos", "record_pos", "imdb_id", *_TITLE_COLUMNS, *_DATE_COLUMNS
    )


def measure_provenance(pairs: DataFrame) -> DataFrame:
    """Return the reconciled ``amount`` and its source for each pair and measure."""
    origin_exprs = {
        f"{measure}_origin": f"if({catalog_col} = 0, 'record', 'catalog')"
        for measure, (_, catalog_col) in rules.MEASURES.items()
    }
    measure_exprs = {
        measure: [catalog_col, f"{measure}_origin"]
        for measure, (_, catalog_col) in rules.MEASURES.items()
    }
    reconciled = fill_measures(with_expressions(pairs, origin_exprs))
    return stack(
        reconciled, measure_exprs, ["measure", "amount", "origin"], ["catalog_pos"]
    )


def measure_histograms(pairs: DataFrame) -> DataFrame:
    """Compute a 10x10 histogram of record values against catalog values for each measure."""
    return compare_sources(pairs, _COMPARISONS, into="films")


def measure_agreement(pairs: DataFrame) -> DataFrame:
    """Compute each measure's coverage by source, and agreement metrics where both have a value."""

    def build_metric_exprs(record_col: str, catalog_col: str) -> dict[str, str]:
        in_record, in_catalog = (
            f"(coalesce({col}, 0) <> 0)" for col in (record_col, catalog_col)
        )
        in_both = f"{in_record} AND {in_catalog}"
        x, y = (
            f"if({in_both}, double({col}), NULL)" for col in (record_col, catalog_col)
        )
        stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
        return {
            "both_known": f"count_if({in_both})",
            "record_only": f"count_if({in_record} AND NOT {in_catalog})",
            "catalog_only": f"count_if({in_catalog} AND NOT {in_record})",
            "neither": f"count_if(NOT {in_record} AND NOT {in_catalog})",
            "agreeing": f"count_if(abs({x} - {y}) < {AGREEMENT_TOLERANCE})",
            "mean_abs_diff": f"avg(abs({x} - {y}))",
            # corr() would fail on a constant column instead of returning null.
            "correlation": f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
                THEN try_divide(covar_pop({x}, {y}), {stddev_product}) END""",
        }

    metrics_by_measure = {
        measure: build_metric_exprs(*columns)
        for measure, columns in rules.MEASURES.items()
    }
    measure_exprs = {
        measure: list(metrics.values())
        for measure, metrics in metrics_by_measure.items()
    }
    return stack(pairs, measure_exprs, ["measure", *metrics_by_measure["runtime"]])


def company_agreement(pairs: DataFrame) -> DataFrame:
    """Count each pair's production companies that appear in both sources or in only one."""

    def normalize_names(names: str) -> str:
        trimmed = f"transform(coalesce({names}, array()), name -> trim(name))"
        return f"array_except({trimmed}, array(''))"

    return pairs.selectExpr(
        "catalog_pos",
        "imdb_id",
        f"{normalize_names('companies')} AS in_record",
        f"{normalize_names(extract_list_names('production_companies'))} AS in_catalog",
    ).selectExpr(
        "catalog_pos",
        "imdb_id",
        "bigint(size(array_intersect(in_record, in_catalog))) AS in_both",
        "bigint(size(array_except(in_record, in_catalog))) AS record_only",
        "bigint(size(array_except(in_catalog, in_record))) AS catalog_only",
    )


def language_and_video_counts(pairs: DataFrame) -> DataFrame:
    """Return value counts for both sources' languages and the video flag across valid pairs."""
    columns = {
        "languages": ["languages"],
        "original_language": [
            "if(original_language IS NULL, NULL, array(original_language))"
        ],
        "video": ["array(string(video))"],
    }
    values = stack(sound_pairs(pairs), columns, ["column_name", "items"])
    return value_counts(values, "items", dropna=False, by=["column_name"], into="films")


def flag_constant_source_columns(pairs: DataFrame) -> DataFrame:
    """Flag whether each source column is constant across all valid pairs."""
    record_suffix, catalog_suffix = rules.SUFFIXES
    aliased_cols = ["imdb_id AS `catalog imdb_id`"]
    for column in pairs.columns:
        name = column.removesuffix(record_suffix).removesuffix(catalog_suffix)
        is_record_col = name in RECORD_COLUMNS and not column.endswith(catalog_suffix)
        aliased_cols.append(
            f"{column} AS `{'record' if is_record_col else 'catalog'} {name}`"
        )
    return constant_columns(sound_pairs(pairs).selectExpr(*aliased_cols)).selectExpr(
        "split_part(column_name, ' ', 1) AS side",
        "split_part(column_name, ' ', 2) AS column_name",
        "is_constant",
    )
