"""File-based ETL tests, with hand-computed expected results for a few films."""

from __future__ import annotations

import csv
import gzip
import io
import json
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from recordflow.plans.audit import audit_sources
from recordflow.plans.updates import NoFullLoadError
from recordflow.queries.records import parsed_records
from recordflow.sources.deliveries import scan_catalog
from recordflow.sources.files import read_csv, read_csv_records
from recordflow.sources.schemas import CATALOG_COLUMNS, DELIVERY_SCHEMA, read_table
from tests import made_up
from tests.made_up import (
    RATINGS_HEADER,
    make_catalog_csv,
    make_catalog_row,
    make_film_page,
)
from tests.support import assert_rows_equal, create_df

OVERVIEW = ' "Ünï", she said\nand left '
FIRST_PAGE = {
    "Directed by": "A",
    "Budget": "$10–12 million",
    "Box office": ["US$", "30 million"],
    "Release date": "July 14, 1996",
    "Running time": "1 hour 30 minutes",
}
PAGES = [
    make_film_page(1, FIRST_PAGE),
    make_film_page(1, {"Director": "B"}),
    make_film_page(2, {"No. of episodes": 12}),
    {"imdb_link": made_up.make_imdb_id(3)},
    make_film_page(4, {"Release date": "2001"}),
    make_film_page(
        5, {"Director": "E", "Box office": "$1,500,000", "Running time": "unknown"}
    ),
    make_film_page(6),
    make_film_page(7),
]
CATALOG = [
    make_catalog_row(1, budget="0", revenue="0", runtime="95", overview=OVERVIEW),
    make_catalog_row(4, release_date="1953-08-28"),
    make_catalog_row(
        5, budget="0", revenue=None, runtime="0", release_date="1960-01-01"
    ),
    make_catalog_row(6, adult="True"),
    make_catalog_row(7, budget="many"),
    make_catalog_row(8, adult="junk", id="junk", budget="junk"),
]
RATINGS = f"{RATINGS_HEADER}\n1,1,4.0,10\n2,1,4.0,\n3,1,0.5,30\n1,99,5.0,40\n"
CHECKED_COLUMNS = (
    "kaggle_id",
    "director",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "overview",
    "rating_0_5",
    "rating_4_0",
    "rating_5_0",
)
EXPECTED_ROWS = [
    (1, ["A"], 95, 12e6, 30e6, date(2000, 5, 5), OVERVIEW, 1, 2, 0),
    (5, ["E"], 0, None, None, date(1960, 1, 1), None, 0, 0, 0),
]


@pytest.fixture
def folders(tmp_path):
    """Create a directory for each of the three sources, splitting the records across two files."""
    contents_by_source = {
        "records": [json.dumps(PAGES[:1]), json.dumps(PAGES[1:], indent=2)],
        "catalog": [make_catalog_csv(CATALOG)],
        "ratings": [RATINGS],
    }
    for source, contents in contents_by_source.items():
        (tmp_path / source).mkdir()
        for index, content in enumerate(contents, 1):
            (tmp_path / source / f"{index}.txt").write_bytes(content.encode())
    return {source: tmp_path / source for source in contents_by_source}


def get_folder_paths(folders):
    return [str(folder) for folder in folders.values()]


def test_read_csv_preserves_quoted_newlines_with_mixed_line_endings(spark, tmp_path):
    file = tmp_path / "mixed.csv"
    file.write_bytes(b'\xef\xbb\xbfx,y\r\n"a\r\nb",1\r\nc,2\n"d\r","3"\r\n')
    parsed_df = read_csv(spark, str(file), "x string, y int", multiline=True)
    assert_rows_equal(parsed_df, [("a\r\nb", 1), ("c", 2), ("d\r", 3)])


def test_multiline_records_are_reassembled_across_input_splits(spark, tmp_path):
    long_field = "many\n\n" * 20
    block = (
        f'"a\r\n\r\n""b"",\n",1\r\n5" disk,"\n"\n\n"{long_field}",","\n"p\n","\nq"\n'
    )
    rows = [
        ('a\r\n\r\n"b",\n', "1"),
        ('5" disk', "\n"),
        (long_field, ","),
        ("p\n", "\nq"),
    ]
    file = tmp_path / "split.csv"
    file.write_bytes(f"\ufeffx,y\n{block * 5}last,z\r".encode())
    # Limit read sizes so that no single task can read the entire file.
    size_limits = {
        "spark.sql.files.maxPartitionBytes": 37,
        "spark.sql.sources.binaryFile.maxLength": 37,
    }
    for key, value in size_limits.items():
        spark.conf.set(key, value)
    try:
        parsed_df = read_csv_records(spark, str(file), ["x", "y"]).select(
            "csv_pos.number", "x", "y"
        )
        assert_rows_equal(
            parsed_df,
            [(n, *row) for n, row in enumerate([*rows * 5, ("last", "z\r")], 1)],
        )
    finally:
        for key in size_limits:
            spark.conf.unset(key)


def test_unclosed_quote_does_not_drop_subsequent_rows(spark, tmp_path):
    file = tmp_path / "unclosed.csv"
    file.write_bytes(b'x,y\na,"cut\nb,2\nc,3\n')
    parsed_df = read_csv_records(spark, str(file), ["x", "y"])
    assert_rows_equal(parsed_df.select("x"), [("a",), ("b",), ("c",)])


def test_read_csv_without_schema_returns_string_columns(spark, folders):
    assert {dtype for _, dtype in read_csv(spark, str(folders["ratings"])).dtypes} == {
        "string"
    }


@settings(max_examples=10)
@given(
    st.lists(
        st.lists(st.text('",\r\n\\ #a𠁂\0\uffff'), min_size=2, max_size=26), min_size=5
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_rows_round_trip_through_both_csv_readers(
    spark, tmp_path_factory, rows, line_ending
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    delivery_rows = made_up.make_delivery_rows(
        [made_up.CATALOG_HEADER + line_ending + buffer.getvalue()]
    )
    expected = [
        (pos, *(field or None for field in (row + [""] * 24)[:24]))
        for pos, row in enumerate(rows)
    ]
    scanned_df = scan_catalog(create_df(spark, DELIVERY_SCHEMA, delivery_rows))
    assert_rows_equal(scanned_df.drop("file_id", "arrived_at"), expected)
    file = tmp_path_factory.mktemp("csv") / "catalog.csv"
    file.write_bytes(delivery_rows[0][-1].encode())
    parsed_df = read_csv_records(spark, str(file), CATALOG_COLUMNS, ragged=True)
    assert_rows_equal(
        parsed_df.selectExpr("csv_pos.number - 1", *CATALOG_COLUMNS), expected
    )


def test_audit_overwrites_all_reports(spark, awkward_dir, empty_dir, warehouse):
    row_counts = []
    for data_dir in (awkward_dir, empty_dir):
        tables = (
            read_table(spark, data_dir, name)
            for name in ("film_catalog", "film_ratings")
        )
        audit_sources(parsed_records(spark, data_dir), *tables, warehouse.path)
        reports = (
            "cast_failures",
            "value_counts",
            "rating_histogram",
            "compare_sources",
        )
        row_counts.append([warehouse.table(name).count() for name in reports])
    assert all(row_counts[0]) and not any(row_counts[1])
    fixed_row_counts = {
        "stage_counts": 9,
        "column_profile": 29,
        "constant_columns": 45,
        "describe_numeric": 7,
        "pattern_coverage": 5,
    }
    assert {
        name: warehouse.table(name).count() for name in fixed_row_counts
    } == fixed_row_counts
