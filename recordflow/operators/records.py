"""Operators for semi-structured records stored in the map column ``attrs``."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from recordflow.functions.json_values import (
    record_to_array_map,
    get_first_present,
    has_key,
    json_type_of,
    parse_record,
)
from recordflow.functions.sql import all_true, any_true, is_in, literal, literals, quote
from recordflow.operators.shape import (
    COLUMN_GROUP_WIDTH,
    SPARSITY_THRESHOLD,
    evaluate_once,
    is_dense,
    with_expressions,
)
from recordflow.workspace import checkpoint

VALUE_KINDS = ("string", "list", "number", "null", "other")

Synonyms = Mapping[str, Sequence[str]]


def parse_records(df: DataFrame, col: str = "record_json") -> DataFrame:
    """Parse a JSON string column into ``attrs``; anything but a JSON object yields no keys."""
    return evaluate_once(df, "attrs", parse_record(quote(col)))


def filter_by_keys(
    df: DataFrame,
    any_of: Collection[str] = (),
    all_of: Collection[str] = (),
    none_of: Collection[str] = (),
) -> DataFrame:
    """Filter records by key presence; a key set to JSON null counts as present."""
    conditions = [has_key("attrs", key) for key in all_of]
    conditions += [f"NOT {has_key('attrs', key)}" for key in none_of]
    if any_of:
        conditions.append(any_true(has_key("attrs", key) for key in any_of))
    return df.filter(all_true(conditions))


def drop_keys(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Remove the given keys from every record."""
    remaining_attrs = f"map_filter(attrs, (key, value) -> NOT {is_in('key', keys)})"
    return with_expressions(df, {"attrs": remaining_attrs})


def fold_keys(df: DataFrame, keys: Collection[str], into: str) -> DataFrame:
    """Move the given keys from each record to the map column ``into`` (null if none is present)."""
    extracted = f"map_filter(attrs, (key, value) -> {is_in('key', keys)})"
    return drop_keys(
        with_expressions(df, {into: f"if(size({extracted}) > 0, {extracted}, NULL)"}),
        keys,
    )


def merged_value(key: str, rules: Synonyms) -> str:
    """Return SQL that resolves ``key`` like :func:`merge_synonym_keys`, without rebuilding the map."""
    return get_first_present("attrs", (*rules.get(key, ()), key))


def merge_synonym_keys(
    df: DataFrame, rules: Synonyms, sources_into: str | None = None
) -> DataFrame:
    """Merge each field's synonyms into one canonical key.

    ``rules`` lists each target key's synonyms in order of precedence. The first one present is
    used, even if its value is JSON null; the target key itself has the lowest precedence.
    ``sources_into`` names an optional column that maps each output key to its source key.
    """
    superseded_conditions = [
        f"key = {literal(key)} AND {any_true(has_key('attrs', k) for k in synonyms[:rank])}"
        for target, synonyms in rules.items()
        for rank, key in enumerate((*synonyms[1:], target), 1)
    ]
    targets = {key: target for target, synonyms in rules.items() for key in synonyms}
    target_lookup = (
        f"map({literals(chain.from_iterable(targets.items()))})::map<string, string>"
    )
    renamed_attrs = (
        f"transform_keys(attrs, (key, value) -> coalesce(({target_lookup})[key], key))"
    )
    deduplicated_attrs = (
        f"map_filter(attrs, (key, value) -> NOT {any_true(superseded_conditions)})"
    )
    df = with_expressions(df, {"attrs": deduplicated_attrs})
    df = with_expressions(df, {"_sources": "map_keys(attrs)", "attrs": renamed_attrs})
    if sources_into:
        df = with_expressions(
            df, {sources_into: "map_from_arrays(map_keys(attrs), _sources)"}
        )
    return df.drop("_sources")


def explode_record_entries(
    df: DataFrame, keep: Iterable[str] = (), col: str = "attrs"
) -> DataFrame:
    """Explode records into one row per key, with the ``keep`` columns, ``field`` and ``value``."""
    # With a plain explode, Catalyst would evaluate the map again to check whether it is empty.
    entries = df.selectExpr(
        *map(quote, keep), f"explode_outer({quote(col)}) AS (field, value)"
    )
    return entries.filter("field IS NOT NULL")


def key_profile(df: DataFrame, position: str) -> DataFrame:
    """Return each key's record count, counts by JSON value type, and first position."""
    typed_entries = with_expressions(
        explode_record_entries(df, [position]), {"kind": json_type_of("value")}
    )
    counts = typed_entries.groupBy("field", "kind").agg(
        F.expr("count(*) AS records"), F.expr(f"min({quote(position)}) AS first_pos")
    )
    return counts.groupBy("field").agg(
        F.expr("sum(records) AS records"),
        *(
            F.expr(f"sum(if(kind = '{kind}', records, 0)) AS as_{kind}")
            for kind in VALUE_KINDS
        ),
        F.expr("min(first_pos) AS first_pos"),
    )


def key_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Report schema drift as the count and fraction of old and new records that have each key."""
    combined = old_df.selectExpr("attrs", "TRUE AS is_old").union(
        new_df.selectExpr("attrs", "FALSE")
    )
    # Append a null key to every record so that the null group holds the total record counts.
    keys = combined.selectExpr(
        "is_old", "explode(array_append(map_keys(attrs), NULL)) AS field"
    )
    counts = checkpoint(
        keys.groupBy("field").agg(
            F.expr("count_if(is_old) AS old_records"),
            F.expr("count_if(NOT is_old) AS new_records"),
        )
    )
    totals = (
        counts.filter("field IS NULL")
        .selectExpr("struct(old_records, new_records)")
        .scalar()
    )
    return (
        counts.filter("field IS NOT NULL")
        .withColumn("totals", totals)
        .selectExpr(
            "field",
            "old_records",
            "new_records",
            "try_divide(old_records, totals.old_records) AS old_share",
            "try_divide(new_records, totals.new_records) AS new_share",
            """CASE WHEN old_records = 0 THEN 'added' WHEN new_records = 0 THEN 'gone'
                ELSE 'both' END AS status""",
        )
    )


def key_sparsity(df: DataFrame, threshold: float = SPARSITY_THRESHOLD) -> DataFrame:
    """Return each key's ``null_count`` (absent or JSON null), ``row_count`` and ``kept`` flag."""
    non_null_counts = (
        explode_record_entries(df)
        .groupBy("field")
        .agg(F.expr("count(value) AS filled"))
    )
    return non_null_counts.withColumn(
        "row_count", df.selectExpr("count(*)").scalar()
    ).selectExpr(
        "field",
        "row_count - filled AS null_count",
        "row_count",
        f"{is_dense('row_count - filled', 'row_count', threshold)} AS kept",
    )


def prune_sparse_keys(df: DataFrame, sparsity: DataFrame) -> DataFrame:
    """Lazily drop the keys that are not flagged as ``kept`` in a :func:`key_sparsity` result.

    The list of retained keys is sent to every task. Its length is bounded by the mean number of
    keys per record divided by ``1 - threshold``, regardless of key cardinality.
    """
    dense_keys = sparsity.filter("kept").selectExpr("collect_list(field)").scalar()
    pruned_attrs = "map_filter(attrs, (key, value) -> array_contains(_kept, key))"
    return with_expressions(
        df.withColumn("_kept", dense_keys), {"attrs": pruned_attrs}
    ).drop("_kept")


def discover_keys(df: DataFrame) -> list[str]:
    """Collect the distinct keys across all records into a sorted list."""
    return sorted(
        row.field
        for row in explode_record_entries(df).select("field").distinct().collect()
    )


def map_columns_to_keys(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map sanitized column names to keys, adding a numeric suffix to resolve collisions."""
    used_names = {name.lower() for name in taken}
    columns, suffix_counters = {}, {}
    for key in keys:
        base_name = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        name = base_name
        while name in used_names:
            suffix_counters[base_name] = suffix_counters.get(base_name, 1) + 1
            name = f"{base_name}_{suffix_counters[base_name]}"
        used_names.add(name)
        columns[name] = key
    return columns


def records_to_table(df: DataFrame, keys: Mapping[str, str] | None = None) -> DataFrame:
    """Flatten ``attrs`` into one ``array<string>`` column per key, with null for missing values.

    ``keys`` maps column names to keys and defaults to every key in the data. Each column's
    original key is stored in the schema metadata, which Parquet preserves.
    """
    passthrough_cols = [name for name in df.columns if name != "attrs"]
    if keys is None:
        keys = map_columns_to_keys(discover_keys(df), taken=passthrough_cols)
    value_exprs = (
        f"attrs[{literal(key)}] AS {quote(name)}" for name, key in keys.items()
    )
    table = with_expressions(df, {"attrs": record_to_array_map("attrs")})
    table = table.selectExpr(*map(quote, passthrough_cols), *value_exprs)
    annotated_fields = [
        StructField(field.name, field.dataType, metadata={"key": keys[field.name]})
        for field in table.schema[len(passthrough_cols) :]
    ]
    return table.to(
        StructType([*table.schema[: len(passthrough_cols)], *annotated_fields])
    )


def records_to_column_groups(
    df: DataFrame, width: int = COLUMN_GROUP_WIDTH
) -> Iterator[DataFrame]:
    """Apply :func:`records_to_table` to any number of keys, in groups of at most ``width``.

    Each group includes all rows and all input columns except ``attrs``.
    """
    records = checkpoint(df)
    columns = map_columns_to_keys(
        discover_keys(records), taken=records.drop("attrs").columns
    )
    for group in batched(columns.items(), width) if columns else [()]:
        yield records_to_table(records, dict(group))


def table_to_entries(table: DataFrame) -> DataFrame:
    """Unpivot :func:`records_to_table` output into one ``field, items`` row per non-null value."""
    keys = {f.name: f.metadata["key"] for f in table.schema if "key" in f.metadata}
    passthrough_cols = [quote(name) for name in table.columns if name not in keys]
    values_expr = f"CAST(array({', '.join(map(quote, keys))}) AS array<array<string>>)"
    fields_expr = f"CAST(array({literals(keys.values())}) AS array<string>)"
    return (
        table.selectExpr(
            *passthrough_cols, f"posexplode({values_expr}) AS (_place, items)"
        )
        .filter("items IS NOT NULL")
        .selectExpr(*passthrough_cols, f"{fields_expr}[_place] AS field", "items")
    )
