"""Tests for WARC archives: exact round trips, determinism and failure handling."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from functools import partial
from itertools import pairwise

import pytest

from recordflow.llm import warc
from recordflow.llm.warc_format import (
    CorruptArchiveError,
    Page,
    build_page_record,
    parse_records,
)
from recordflow.sources.filesystem import Folder
from recordflow.workspace import run_concurrently
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, create_df

SCHEMA = "page_id bigint, url string, html string"
LAYOUT = warc.ArchiveLayout(min_shards=8, file_bytes=4000, min_revisit_bytes=2)
DUPLICATE_HTML = "<p>Ünï</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *(
        (n, f"http://a.example/{n}", generate_text(n, 300) if n % 3 else DUPLICATE_HTML)
        for n in range(60)
    ),
    (None, None, DUPLICATE_HTML),
    # A synthetic URL that attempts header injection.
    (70, "http://a.example/é\r\nWARC-Type: revisit", "x"),
    (71, None, "x"),
    (71, None, "y"),
    (72, "", None),
    (73, "http://a.example/long", generate_text("long", 20_000)),
]


def make_pages_df(spark, rows):
    return create_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS shard", "2 AS payload", "3 AS content"
    )


def read_archive_files(archive_dir):
    return {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """Write the same pages to two archives, varying row order, partitioning and duplication."""
    input_dfs = make_pages_df(spark, PAGES).coalesce(1), make_pages_df(
        spark, PAGES[::-1] * 2
    )
    archive_dirs = [tmp_path_factory.mktemp("warc") / "an archive" for _ in input_dfs]
    write_tasks = (
        partial(warc.write_warc, df, str(path), LAYOUT)
        for df, path in zip(input_dfs, archive_dirs)
    )
    run_concurrently(spark, *write_tasks)
    return archive_dirs


def test_payloads_round_trip_and_duplicates_are_stored_once(spark, archives):
    records_df = warc.resolve_revisits(warc.read_warc(spark, str(archives[0])))
    expected = [
        (
            page_id,
            (html or "").encode(),
            57 if html == DUPLICATE_HTML and page_id != 57 else None,
        )
        for page_id, _, html in PAGES
    ]
    assert_rows_equal(records_df.select("page_id", "payload", "original_id"), expected)
    decompressed = b"".join(
        map(gzip.decompress, read_archive_files(archives[0]).values())
    )
    assert decompressed.count(DUPLICATE_HTML.encode()) == 1


def test_archive_bytes_are_deterministic(archives):
    assert read_archive_files(archives[0]) == read_archive_files(archives[1])


def test_manifest_lists_ordered_files_rolled_by_compressed_size(spark, archives):
    manifest = sorted(warc.read_manifest(spark, str(archives[0])).collect())
    files = read_archive_files(archives[0])
    file_metadata = {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert {
        entry.file: (entry.bytes, entry.sha256) for entry in manifest
    } == file_metadata
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1
    assert all(
        entry.bytes <= LAYOUT.file_bytes or entry.pages == 1 for entry in manifest
    )
    assert all(
        entry.last_page_id <= next_entry.first_page_id
        for entry, next_entry in pairwise(manifest)
    )
    assert not list(archives[0].glob(".*.open"))
    for data in files.values():
        first_member = zlib.decompressobj(wbits=31).decompress(data)
        assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert first_member.count(b"WARC-Type") == 1


def test_archive_is_visible_only_after_commit_and_never_overwritten(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    path = str(tmp_path)
    pages_df = make_pages_df(spark, PAGES[:4])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add", simulate_crash)
        warc.write_warc(pages_df, path)
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, path)
    assert warc.write_warc(pages_df, path).count() == len(read_archive_files(tmp_path))
    assert warc.read_warc(spark, path).count() == 4
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, path)


def test_corrupt_records_are_rejected():
    record = build_page_record(Page(1, "http://a.example/"), b"payload", LAYOUT.date)
    [(headers, payload)] = parse_records(io.BytesIO(record))
    assert (headers["warc-type"], payload) == ("response", b"payload")
    for corrupt_record in (
        record[:-6],
        record.replace(b"payload", b"pay1oad"),
        b"<html>" + record,
    ):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupt_record)))
