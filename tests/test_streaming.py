"""Tests for streaming restarts, crash recovery and late-arriving data."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from itertools import count

import pytest
from recordflow.sources.filesystem import Folder
from recordflow.streaming import films, ratings
from recordflow.streaming.batches import apply_each_batch, read_stream
from tests.made_up import (
    RATINGS_HEADER,
    make_catalog_csv,
    make_catalog_row,
    make_imdb_id,
    make_film_page,
    write_table,
)
from tests.support import assert_rows_equal, create_df

SECONDS_PER_DAY = 86_400


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes one file per row list to a table's input directory and streams it."""
    file_numbers = count()

    def write_and_stream_files(table_name, *row_batches):
        (tmp_path / table_name).mkdir(exist_ok=True)
        for rows in row_batches:
            write_table(
                tmp_path / table_name / f"{next(file_numbers)}.parquet",
                table_name,
                rows,
            )
        return read_stream(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return write_and_stream_files


def make_delivery(file_id, day, text):
    return [(file_id, "export", datetime(2024, 1, day), text)]


def make_rating_delivery(file_id, day, *lines):
    return make_delivery(file_id, day, "\n".join([RATINGS_HEADER, *lines]))


def test_file_ledger_orders_by_arrival_time_not_batch(
    spark, arrive, tmp_path, state_dir
):
    table = ratings.IncrementalRatings(spark, str(tmp_path / "ratings"))
    table.load(
        arrive("rating_files", make_rating_delivery(1, 9, "1,1,4,1", "1,1,4,1", "bad")),
        state_dir,
    )
    late_deliveries = [make_rating_delivery(2, 1, "2,2,3,2"), make_delivery(3, 5, None)]
    table.load(arrive("rating_files", *late_deliveries), state_dir)
    table.load(arrive("rating_files"), state_dir)

    assert_rows_equal(table.read(), [(1, 1, 4, 1), (1, 1, 4, 1), (2, 2, 3, 2)])
    assert_rows_equal(table.file_ledger(), [(2, 1, 0, 1), (3, 0, 1, 1), (1, 2, 1, 3)])
    batches = table.batch_ledger().orderBy("batch_started").collect()
    assert len(batches) == 3
    assert (batches[0].row_from, batches[0].row_to, batches[-1].row_to) == (0, 2, 3)
    assert all(0 <= batch.seconds < 60 for batch in batches)


def test_follow_ingests_old_and_empty_csv_files(spark, tmp_path, state_dir):
    table = ratings.IncrementalRatings(spark, str(tmp_path / "ratings"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "0-empty.csv").touch()
    for file_number, mtime in (
        (1, 900 * SECONDS_PER_DAY),
        (2, 901 * SECONDS_PER_DAY),
        (3, SECONDS_PER_DAY),
    ):
        csv_path = input_dir / f"{file_number}-export.csv"
        csv_path.write_text(f"{RATINGS_HEADER}\n" + "1,1,4,1\n" * file_number)
        os.utime(csv_path, (mtime, mtime))
        table.follow(str(input_dir), state_dir)
    assert_rows_equal(
        table.file_ledger(), [(0, 0, 0, 0), (3, 3, 0, 3), (1, 1, 3, 4), (2, 2, 4, 6)]
    )


def test_each_batch_reads_only_its_own_files_regardless_of_log_length(
    arrive, state_dir
):
    batch_files = []
    stream = arrive("film_ratings", *([(user_id, 1, 1.0, 1)] for user_id in range(12)))
    apply_each_batch(
        stream, state_dir, lambda batch_df, _: batch_files.append(batch_df.inputFiles())
    )
    assert [len(files) for files in batch_files] == [1] * 12
    assert len({file for (file,) in batch_files}) == 12


def test_deduplicates_across_restarts(spark, arrive, tmp_path, state_dir):
    output_path = str(tmp_path / "ratings")
    first_stream = arrive("rating_files", make_rating_delivery(1, 1, "1,1,4,1", ",,,"))
    ratings.load_distinct_ratings(first_stream, output_path, state_dir)
    second_stream = arrive(
        "rating_files", make_rating_delivery(2, 2, "1,1,4.0,1", ",,,", "1,1,4,2")
    )
    stored_df = ratings.load_distinct_ratings(second_stream, output_path, state_dir)
    assert_rows_equal(stored_df, [(1, 1, 4, 1), (1, 1, 4, 2), (None,) * 4])
    assert list(
        (tmp_path / "state").rglob("*.changelog")
    ), "the state should be in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("failing_folder", ["_versions", "applied"])
def test_counts_rows_exactly_once_despite_crash_before_or_after_merge(
    spark, arrive, warehouse, state_dir, monkeypatch, failing_folder
):
    table = warehouse.table("counts")
    original_add = Folder.add
    ratings.run_star_counts_stream(
        arrive("film_ratings", [(1, 7, 4.0, 1)]), table, state_dir
    )

    def failing_add(folder, *args):
        if folder.path.endswith(failing_folder):
            raise InterruptedError
        original_add(folder, *args)

    stream = arrive(
        "film_ratings", [(2, 7, 4.0, 1)], [(3, 7, 2.75, None), (None, 8, 1.0, 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add", failing_add)
        ratings.run_star_counts_stream(stream, table, state_dir)
    ratings.run_star_counts_stream(stream, table, state_dir)

    report_df = ratings.build_star_counts_report(
        table, create_df(spark, "id bigint", [(7,), (7,)])
    )
    result_df = report_df.select("movie_id", "in_catalog", "rating_4_0", "rating_other")
    assert_rows_equal(result_df, [(7, True, 2, 1)])


def test_far_future_timestamp_does_not_drop_other_ratings_as_late(
    arrive, warehouse, state_dir
):
    table = warehouse.table("days")
    for rows in (
        [(1, 1, 4.0, SECONDS_PER_DAY), (1, 1, 9.0, 4_102_444_799)],
        [(1, 1, 3.0, 2 * SECONDS_PER_DAY - 1)],
    ):
        ratings.run_daily_totals_stream(arrive("film_ratings", rows), table, state_dir)
    expected = [(date(1970, 1, 2), 2, 2, 3.5), (date(2099, 12, 31), 1, 0, None)]
    assert_rows_equal(ratings.build_daily_report(table), expected)


def test_late_record_with_lower_position_replaces_existing_row(
    arrive, warehouse, state_dir
):
    table = warehouse.table("records")
    incoming_records = [
        (5, {"Budget": "$1 million"}),
        (2, {"title": "First"}),
        (3, {"title": "Second"}),
    ]
    for pos, fields in incoming_records:
        rows = [(pos, json.dumps(make_film_page(1, fields))), (pos + 10, "not JSON")]
        films.run_records_stream(arrive("film_records", rows), table, state_dir)
    assert_rows_equal(
        table.read().select("record_pos", "title", "budget"), [(2, "First", None)]
    )


def test_catalog_row_matches_late_record_and_rematches_to_lower_file_id(
    arrive, warehouse, state_dir
):
    def ingest_and_read_pairs(record_files, catalog_files):
        streams = arrive("record_files", *record_files), arrive(
            "catalog_files", *catalog_files
        )
        films.run_pairs_stream(*streams, warehouse, state_dir)
        return films.read_matched_pairs(warehouse)

    assert_rows_equal(
        ingest_and_read_pairs(
            [], [make_delivery(1, 5, make_catalog_csv([make_catalog_row(1)]))]
        ),
        [],
    )
    assert_rows_equal(
        ingest_and_read_pairs(
            [make_delivery(9, 2, json.dumps([make_film_page(1)]))], []
        ),
        [(1, 0, 9, 0, make_imdb_id(1), 1, datetime(2024, 1, 5))],
    )
    assert_rows_equal(
        ingest_and_read_pairs(
            [make_delivery(8, 7, json.dumps([{}, make_film_page(1)]))], []
        ),
        [(1, 0, 8, 1, make_imdb_id(1), 1, datetime(2024, 1, 7))],
    )
