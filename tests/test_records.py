"""Tests for operators on semi-structured records."""

from __future__ import annotations

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.functions.json_values import (
    record_to_array_map,
    value_to_array,
    json_type_of,
    parse_object,
    parse_record_array,
    value_to_text,
)
from recordflow.operators import records as operators
from recordflow.plans import rules
from recordflow.plans.record_checks import write_dense_fields
from recordflow.plans.records import filter_film_pages, publish_records
from recordflow.sources.tables import WideTable
from tests.made_up import make_film_page
from tests.support import assert_rows_equal, create_df, create_records_df


def collect_maps(
    df, expression=f"transform_values(attrs, (key, value) -> {value_to_text('value')})"
):
    return [row[0] for row in df.orderBy("record_pos").selectExpr(expression).collect()]


def test_malformed_or_null_json_parses_to_empty_map(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": [tru], "b": 1}',
        '{"a": "x\ty"}',
    ]
    json_df = create_df(
        spark, "record_json string", [(text,) for text in [*malformed, None]]
    )
    assert_rows_equal(
        operators.parse_records(json_df).selectExpr("size(attrs)"), [(0,)] * 6
    )


def test_rejects_trailing_content_that_escapes_json_wrapper(spark):
    # Synthetic, deliberately malformed JSON.
    suffixes = [
        '],"x":[1',
        '],"closed":true} x',
        ',{}],"x":[1',
        ',[]],"x":[1',
        "]}",
        ",{}",
        ",[]",
    ]
    suffixes_df = create_df(
        spark, "ending string", [(suffix,) for suffix in [*suffixes, " "]]
    )
    parsed_df = suffixes_df.selectExpr(
        parse_object("""'{"a":1}' || ending""") + " IS NOT NULL",
        parse_record_array("""'[{"a":1}]' || ending""") + " IS NOT NULL",
    )
    assert_rows_equal(parsed_df, [(False, False)] * len(suffixes) + [(True, True)])


def test_decimals_render_without_scientific_notation(spark):
    numbers = [
        "25000000.0",
        "19960714.0",
        "-12345678.25",
        "0.00025",
        "-0.0001",
        "1.0",
        "123456789",
    ]
    values = [
        *numbers,
        f'["2.5E7", {", ".join(numbers)}]',
        '{"x":[25000000.0,"1.0E7"]}',
    ]
    record_json = (
        "{" + ", ".join(f'"{key}": {value}' for key, value in enumerate(values)) + "}"
    )
    parsed_df = operators.parse_records(
        create_df(spark, "record_json string", [(record_json,)])
    )
    expected = [
        *(("number", number) for number in numbers),
        ("list", " ".join(["2.5E7", *numbers])),
        ("other", values[-1]),
    ]
    entries_df = operators.explode_record_entries(parsed_df)
    assert_rows_equal(
        entries_df.selectExpr(json_type_of("value"), value_to_text("value")), expected
    )


def test_decimals_nested_in_arrays_render_without_scientific_notation(spark):
    nested = [
        "[25000000.0,[0.00025],{}]",
        r'{"a":"say \":\" \\ ]","b":{"c":-19960714.0}}',
    ]
    record_json = f'{{"key": [{nested[0]}, "ends:", {nested[1]}, null, 2.5e7]}}'
    parsed_df = operators.parse_records(
        create_df(spark, "record_json string", [(record_json,)])
    )
    items_df = operators.explode_record_entries(parsed_df).selectExpr(
        value_to_array("value")
    )
    assert items_df.first()[0] == [nested[0], "ends:", nested[1], "null", "25000000.0"]


def test_duplicate_json_key_keeps_last_value(spark):
    json_df = create_df(
        spark,
        "record_pos int, record_json string",
        [(0, '{"a": 1, "b": 2, "a": null}')],
    )
    assert collect_maps(operators.parse_records(json_df)) == [{"b": "2", "a": None}]


SPECIAL_CHAR_TEXT = st.text('": \\[]{},1tn\né')
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([1.0, -2.5])
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children) | st.dictionaries(SPECIAL_CHAR_TEXT, children),
    max_leaves=6,
)
JSON_TYPE_NAMES = {
    str: "string",
    list: "list",
    int: "number",
    float: "number",
    type(None): "null",
}


@settings(max_examples=15)
@given(st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, min_size=30))
def test_type_detection_and_array_conversion_ignore_json_formatting(spark, record):
    to_compact_json = partial(json.dumps, separators=(",", ":"), ensure_ascii=False)

    def to_string_list(value):
        elements = value if isinstance(value, list) else [value]
        return [
            element if isinstance(element, str) else to_compact_json(element)
            for element in elements
        ]

    json_strings = [
        to_compact_json(record),
        json.dumps(record),
        json.dumps(record, separators=(" ,", " :\t\r\n")),
    ]
    parsed_df = operators.parse_records(
        create_df(spark, "record_json string", [(t,) for t in json_strings])
    )
    expected = [
        (
            key,
            JSON_TYPE_NAMES.get(type(value), "other"),
            None if value is None else to_string_list(value),
        )
        for key, value in record.items()
    ]
    entries_df = operators.explode_record_entries(parsed_df)
    assert_rows_equal(
        entries_df.selectExpr("field", json_type_of("value"), value_to_array("value")),
        expected * 3,
    )


def test_filters_film_pages_by_key_presence(spark):
    pages = [
        make_film_page(0, {"Director": None}),
        make_film_page(1, {"No. of episodes": None}),
        {"Director": "x"},
    ]
    assert_rows_equal(
        filter_film_pages(create_records_df(spark, pages)).select("record_pos"), [(0,)]
    )


def test_fold_keys_moves_matching_keys_and_returns_null_if_none_match(spark):
    pages_df = create_records_df(
        spark, [{"French": None, "Polish": "x", "title": "t"}, {"french": "y"}]
    )
    folded_df = operators.fold_keys(pages_df, rules.ALT_TITLE_KEYS, "titles")
    assert collect_maps(folded_df) == [{"title": "t"}, {"french": "y"}]
    assert collect_maps(folded_df, record_to_array_map("titles")) == [
        {"French": None, "Polish": ["x"]},
        None,
    ]


def test_first_present_synonym_takes_precedence_even_if_null(spark):
    pages = [
        {"Writer(s)": "a", "Screenplay by": "b", "Story by": "c"},
        {"Director": "a", "Directed by": None, "Other": 1},
        {"Released": "a", "Release Date": "b", "Release date": "c"},
    ]
    merged_df = operators.merge_synonym_keys(
        create_records_df(spark, pages), rules.SYNONYMS, "sources"
    )
    assert collect_maps(merged_df) == [
        {"Writer(s)": "c"},
        {"Director": None, "Other": "1"},
        {"Release date": "a"},
    ]
    assert collect_maps(merged_df, "sources")[1] == {
        "Director": "Directed by",
        "Other": "Other",
    }


def test_empty_rules_leave_records_unchanged(spark):
    pages_df = operators.filter_by_keys(create_records_df(spark, [{"a": "x"}]))
    pages_df = operators.fold_keys(
        operators.merge_synonym_keys(pages_df, {}), [], "titles"
    )
    assert collect_maps(operators.merge_synonym_keys(pages_df, {"a": []})) == [
        {"a": "x"}
    ]


@pytest.fixture
def ten_films(spark):
    extra_fields = [
        {"Twice": 1, "Once": 1, "French": "Un"},
        {"Twice": [], "Once": None},
        *[{}] * 8,
    ]
    pages = [
        make_film_page(film_id, fields) for film_id, fields in enumerate(extra_fields)
    ]
    return create_records_df(spark, [*pages, make_film_page(0, {"Once": 2})])


def test_cleaning_retains_fields_below_90_percent_null(ten_films, warehouse):
    publish_records(ten_films, warehouse.table("records"))
    cleaned_df = warehouse.table("records").read()
    assert collect_maps(cleaned_df, "other_fields") == [
        {"Twice": ["1"]},
        {"Twice": []},
        *[{}] * 8,
    ]
    assert collect_maps(cleaned_df, "alt_titles") == [{"French": ["Un"]}, *[None] * 9]


def test_write_dense_fields_drops_sparse_columns(ten_films, warehouse):
    write_dense_fields(ten_films, warehouse.table("dense"))
    dense_df = warehouse.table("dense").read()
    expected_columns = [
        "record_pos",
        "director",
        "twice",
        "imdb_id",
        "imdb_link",
        "title",
        "url",
    ]
    assert (dense_df.columns, dense_df.count()) == (expected_columns, 10)


@settings(max_examples=5)
@given(
    st.lists(
        st.dictionaries(st.text("aA .`'\\${}é\n", max_size=4), st.lists(st.text()))
    )
)
def test_arbitrary_keys_round_trip_through_wide_table(spark, pages):
    wide_df = operators.records_to_table(create_records_df(spark, pages))
    expected = [
        (pos, key, items)
        for pos, record in enumerate(pages)
        for key, items in record.items()
    ]
    assert_rows_equal(operators.table_to_entries(wide_df), expected)


def test_colliding_keys_get_distinct_columns():
    column_to_key = operators.map_columns_to_keys(
        ["A b", "a b ", "a_b_2", "pos", "…"], taken=["POS"]
    )
    assert list(column_to_key) == ["a_b", "a_b_2", "a_b_2_2", "pos_2", "field"]


def test_column_groups_preserve_all_keys_at_high_cardinality(spark, tmp_path):
    pages = [
        {f"key {n}": [str(n)] for n in range(page_index, 10_001, 50)}
        for page_index in range(50)
    ]
    table = WideTable(spark, str(tmp_path))
    table.write(
        operators.records_to_column_groups(create_records_df(spark, pages).coalesce(1))
    )
    stored_pages = [{} for _ in pages]
    for group_df in table.read_groups():
        column_to_key = {
            column.name: column.metadata["key"] for column in group_df.schema[1:]
        }
        for row in (
            row
            for file in group_df.inputFiles()
            for row in pq.read_table(file).to_pylist()
        ):
            stored_pages[row["record_pos"]] |= {
                key: row[name] for name, key in column_to_key.items() if row[name]
            }
    assert stored_pages == pages
