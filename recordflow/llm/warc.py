"""Read and write web pages as sharded WARC archives.

The same pages always produce byte-identical files regardless of input partitioning: shards are ID
ranges split on exact cumulative sizes, and nothing depends on the system clock.

Each task writes to a temporary file and renames it to include a content hash, so task retries
cannot conflict. The manifest lists only files from attempts that Spark committed, and the archive
is committed once the ``MANIFEST`` file points to that manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.frames import bisect_right_sql, materialize
from recordflow.llm.warc_format import (
    PAGE_ID_FIELD,
    CorruptArchiveError,
    Page,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import running_totals
from recordflow.sources.filesystem import Folder

_COMMIT_FILE = "MANIFEST"
_HEADER_BYTES = 512
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_BATCH_ROWS = 256
_PAGE_KEY = ("page_id", "url", "content")

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "uri": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding and file settings for a WARC archive.

    Each shard is written by one task. There are about ``min_shards`` shards, or more if a shard
    would exceed ``shard_bytes`` of page data. Files roll over before their compressed size exceeds
    ``file_bytes``, so only a single-page file can be larger. Payloads smaller than
    ``min_revisit_bytes`` are never deduplicated. ``date`` is the capture timestamp on each record.
    """

    min_shards: int = 32
    shard_bytes: int = 8 << 30
    file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in ID order and return the manifest.

    Among pages with identical payloads, the one with the highest (ID, URL) is written as a response
    and the rest as revisit records. Each record is a separate gzip member. Executors must be able
    to access ``path`` through an Arrow filesystem. Writing to a committed archive raises
    ``FileExistsError``; an uncommitted one is rewritten.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null IDs sort first.
    Rows are deduplicated on all three columns. Empty input produces no WARC files.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.has(_COMMIT_FILE):
        raise FileExistsError(f"{path} already holds an archive")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    index = materialize(
        pages.selectExpr(*_PAGE_KEY, "octet_length(payload) AS bytes"), "page-index"
    )
    shard_bounds = _compute_shard_bounds(index, layout)

    # Union revisit markers with the pages instead of joining, so payloads are shuffled only once.
    manifest = (
        pages.unionByName(_find_revisits(index, layout), allowMissingColumns=True)
        .selectExpr("*", f"{bisect_right_sql(shard_bounds, 'page_id')} AS shard")
        .repartitionById(len(shard_bounds) + 1, "shard")
        .sortWithinPartitions("shard", *_PAGE_KEY, F.expr("original IS NULL"))
        .mapInArrow(
            partial(_write_shards, _resolve_uri(spark, path), layout),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    manifest_name = f"manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{path}/{manifest_name}")
    folder.add(_COMMIT_FILE, manifest_name)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file in a committed archive, with its ID range, size and SHA-256."""
    folder = Folder(spark, path)
    if not folder.has(_COMMIT_FILE):
        raise FileNotFoundError(f"{path} holds no finished archive")
    manifest_path = f"{path}/{folder.read(_COMMIT_FILE)}"
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(manifest_path)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records, validating them against their digests and the manifest.

    A revisit has no payload, and its ``refers_to`` is the ``record_id`` of the original response.
    If ``payloads`` is false, payloads are still validated and measured but are not returned.
    """
    manifest = read_manifest(spark, path)
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        partial(_read_files, _resolve_uri(spark, path), payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's payload, size and page ID (as ``original_id``)."""
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", "payload_bytes", "payload"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload")
    resolved = skew_safe_join(revisits, originals, ["refers_to"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Qualify the path using Spark's Hadoop configuration and return an Arrow-compatible URI."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    qualified = fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        fs_path
    )
    scheme, _, rest = qualified.toUri().toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _compute_shard_bounds(index: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Return the starting page ID of every shard except the first."""
    size_expr = f"sum(bytes + {_HEADER_BYTES})"
    total_bytes = index.selectExpr(size_expr).first()[0] or 1
    shard_bytes = min(layout.shard_bytes, math.ceil(total_bytes / layout.min_shards))
    page_sizes = index.groupBy("page_id").agg(F.expr(f"{size_expr} AS size"))
    shard_starts = (
        running_totals(page_sizes, [], ["page_id"], {"size": "size"})
        .where(f"size_before >= {shard_bytes}")
        .groupBy(F.expr(f"size_before div {shard_bytes}"))
        .agg(F.min("page_id").alias("page_id"))
    )
    return sorted(row.page_id for row in shard_starts.collect())


def _find_revisits(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return pages with a duplicate payload, each with the ``original`` page that stores it."""
    eligible = index.where(f"bytes >= {layout.min_revisit_bytes}")
    originals = eligible.groupBy("content").agg(
        F.expr("max(struct(page_id, url)) AS original"),
        F.expr("count(*) > 1 AS repeated"),
    )
    return (
        skew_safe_join(eligible, originals.where("repeated"), ["content"])
        .where("NOT (original.page_id <=> page_id AND original.url <=> url)")
        .select(*_PAGE_KEY, "original")
    )


def _write_shards(
    uri: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for row in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        filesystem.create_dir(folder)
        members = _roll_files(shard, _build_gzip_members(shard_rows, layout), layout)
        for stem, file_members in groupby(members, itemgetter(0)):
            entry = _write_file(filesystem, folder, stem, file_members)
            yield pa.RecordBatch.from_pylist(
                [entry | {"shard": shard}], _MANIFEST_SCHEMA
            )


def _compress(record: bytes, layout: ArchiveLayout) -> bytes:
    return zlib.compress(record, layout.compression_level, wbits=16 + zlib.MAX_WBITS)


def _build_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[Page, bytes]]:
    """Yield one gzip member per distinct page. Revisit markers must directly precede their page."""
    for (page_id, url, _), page_rows in groupby(rows, itemgetter(*_PAGE_KEY)):
        row = first_row = next(page_rows)
        while row["payload"] is None:
            row = next(page_rows)
        page = Page(page_id, url)
        original = first_row["original"] and Page(**first_row["original"])
        yield page, _compress(
            build_page_record(page, row["payload"], layout.date, original), layout
        )


def _roll_files(
    shard: int, members: Iterable[tuple[Page, bytes]], layout: ArchiveLayout
) -> Iterator[tuple[str, Page | None, bytes]]:
    """Assign records to size-limited files, starting each file with a warcinfo record."""
    file_index, file_size = 0, math.inf
    for page, member in members:
        if file_size + len(member) > layout.file_bytes:
            stem = f"part-{shard:05d}-{file_index:05d}"
            warcinfo = _compress(
                build_warcinfo_record(f"{stem} {page.uri}", layout.date), layout
            )
            file_index = file_index + 1
            file_size = len(warcinfo)
            yield stem, None, warcinfo
        file_size += len(member)
        yield stem, page, member


def _write_file(
    filesystem: FileSystem, folder: str, stem: str, members: Iterable[tuple]
) -> dict:
    """Write a temporary file, rename it to its final name and return its manifest entry."""
    temp_path = f"{folder}/.{stem}-{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    entry = {"pages": 0, "bytes": 0}
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for _, page, member in members:
            stream.write(member)
            checksum.update(member)
            entry["bytes"] += len(member)
            if page is not None:
                entry.setdefault("first_page_id", page.page_id)
                entry.update(last_page_id=page.page_id, pages=entry["pages"] + 1)
    filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{folder}/{filename}")
    return entry | {"file": filename, "sha256": checksum.hexdigest()}


def _read_files(
    uri: str, payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row, payload in _read_file(filesystem, folder, entry):
            rows.append(row | {"payload": payload} if payloads else row)
            buffered_bytes += _HEADER_BYTES + len(payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(
    filesystem: FileSystem, folder: str, entry: dict
) -> Iterator[tuple[dict, bytes]]:
    page_count = 0
    source = filesystem.open_input_stream(
        f"{folder}/{entry['file']}", None, _BUFFER_BYTES
    )
    with source, io.BufferedReader(gzip.GzipFile(fileobj=source, mode="rb")) as stream:
        for headers, payload in parse_records(stream):
            if headers["warc-type"] == "warcinfo":
                continue
            page_count += 1
            page_id = headers.get(PAGE_ID_FIELD.lower())
            row = {
                "file": entry["file"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "page_id": None if page_id is None else int(page_id),
                "uri": headers["warc-target-uri"],
                "payload_digest": headers["warc-payload-digest"],
                "refers_to": headers.get("warc-refers-to"),
                "payload_bytes": None if payload is None else len(payload),
            }
            yield row, payload
    if page_count != entry["pages"]:
        raise CorruptArchiveError(
            f"{entry['file']} has {page_count} pages, not {entry['pages']}"
        )
