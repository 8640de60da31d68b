"""Exact item-item nearest neighbors based on user co-occurrence.

A self-join on user would shuffle one row per item pair per user. Instead, items are assigned
32-bit codes in order of user count and distributed round-robin across blocks. Each pair is counted
once, in the block of its less popular item. For each of its users, a block's task receives the
codes greater than its own, and emits only the top neighbors it finds for each item.

Task size stays bounded as the data grows. An item with more users than fit in a block is split,
and Spark sums its partial co-occurrence counts with the few items that are even more popular.
Oversized item lists are divided into slices, and each (block, slice) tile runs as a separate task.
The preceding stages scale their partition count with the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import running_totals, top_per_group
from recordflow.workspace import (
    run_concurrently,
    scratch_table,
    estimate_num_partitions,
)

ENTRIES_PER_TASK = 4_000_000
PAIRS_PER_CHUNK = 1_000_000
BYTES_AT_ONCE = 4_000_000
# Number of most popular items whose codes are broadcast; the rest use a regular join.
POPULAR_ITEMS = 10_000

# Sort keys that rank an item's neighbors exactly by similarity. For user counts below 10^12,
# distinct fractions differ within the 25 decimals of the fractional part; floats could lose that.
_OVERLAP_SQUARED = "CAST(shared AS decimal(12, 0)) * CAST(shared AS decimal(12, 0))"
_EXACT_ORDER = (
    f"{_OVERLAP_SQUARED} div other_size",
    f"CAST({_OVERLAP_SQUARED} % other_size AS decimal(24, 12)) / CAST(other_size AS decimal(12, 0))",
)


@dataclass(frozen=True)
class _TileLayout:
    blocks: int
    slices: int
    users_per_part: int
    tasks: int


def find_nearest_neighbors(
    pairs: DataFrame,
    n: int,
    min_shared: int,
    entries_per_task: int = ENTRIES_PER_TASK,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each item's ``n`` nearest neighbors by cosine similarity, breaking ties by lowest ID.

    ``pairs`` has the bigint columns user and item. The result has the columns item, place, other,
    shared and similarity. Neighbors must share at least ``min_shared`` users and, if ``among`` is
    given, appear in its item column.
    """
    num_partitions = estimate_num_partitions(pairs.sparkSession, pairs.count())
    partitioned = pairs.select("user", "item").repartition(
        num_partitions, "user", "item"
    )
    pairs = scratch_table(partitioned.distinct(), "audiences")
    layout, items = run_concurrently(
        pairs.sparkSession,
        lambda: _plan_layout(pairs, entries_per_task, num_partitions),
        lambda: scratch_table(_encode_items(pairs, min_shared, among), "item-codes"),
    )
    # Safe to collect: m pairs yield at most sqrt(2m) distinct user counts.
    code_ranges = sorted(
        items.groupBy("size").agg(F.min("code"), F.max("code")).collect()
    )
    size_lookup = np.array(code_ranges, np.int64).reshape(-1, 3)[:, :2]
    end_code = code_ranges[-1][2] + 1 if code_ranges else 0
    overlaps = (
        _build_user_item_lists(
            _with_item_codes(pairs, items, end_code, num_partitions), layout
        )
        .mapInArrow(
            _make_tile_packer(layout.slices, end_code),
            "tile int, own array<int>, later binary",
        )
        .selectExpr(
            "tile < 0 AS is_split", "if(tile < 0, ~tile, tile) AS tile", "own", "later"
        )
        .repartitionById(layout.blocks * layout.slices, "tile")
        .groupBy("is_split", "tile")
        .applyInArrow(
            _make_overlap_counter(n, min_shared, size_lookup, end_code),
            "code bigint, other_code bigint, shared bigint",
        )
        .groupBy("code", "other_code")
        .agg(F.expr("sum(shared) AS shared"))
        .filter(f"shared >= {min_shared}")
    )
    other_items = items.toDF("other", "other_size", "other_code")
    candidates = skew_safe_join(overlaps, other_items, ["other_code"])
    order = [*(F.expr(key).desc() for key in _EXACT_ORDER), "other"]
    nearest = top_per_group(candidates, ["code"], order, n).join(items, "code")
    similarity = "shared / sqrt(double(size) * other_size) AS similarity"
    return nearest.selectExpr("item", "place", "other", "shared", similarity)


def _encode_items(
    pairs: DataFrame, min_shared: int, among: DataFrame | None
) -> DataFrame:
    """Assign each item a ``code`` in order of user count (``size``), odd for eligible neighbors."""
    sizes = (
        pairs.groupBy("item")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size >= {min_shared}")
    )
    if among is None:
        flagged = sizes.selectExpr("*", "1 AS odd")
    else:
        flagged = sizes.join(
            among.selectExpr("item", "1 AS odd").distinct(), "item", "left"
        )
    ranked = running_totals(flagged, [], ["size", "item"], {"items": "1"})
    return ranked.selectExpr(
        "item", "size", "2 * items_before + coalesce(odd, 0) AS code"
    )


def _with_item_codes(
    pairs: DataFrame, items: DataFrame, end_code: int, num_partitions: int
) -> DataFrame:
    """Add each item's size and code, broadcasting the most popular items to avoid join skew."""
    popular = F.broadcast(items.filter(f"code >= {end_code - 2 * POPULAR_ITEMS}"))
    long_tail = pairs.join(popular, "item", "anti").repartition(num_partitions, "item")
    return pairs.join(popular, "item").union(
        long_tail.join(items.repartition(num_partitions, "item"), "item")
    )


def _build_user_item_lists(pairs: DataFrame, layout: _TileLayout) -> DataFrame:
    """Build sorted item lists, with one row per user and pair of slices.

    ``members`` holds one slice's items and their blocks; ``codes`` holds the other slice's codes.
    """
    salt = f"pmod(xxhash64(user), ceil(size / {layout.users_per_part}))"
    salted = pairs.selectExpr(
        "user",
        "int(code) AS code",
        f"if(size > {layout.users_per_part}, {salt}, NULL) AS part",
    )
    member = f"""struct(code, part IS NOT NULL AS is_split,
        pmod(code div 2 + coalesce(part, 0), {layout.blocks}) AS block)"""
    item_lists = (
        salted.selectExpr("*", f"pmod(hash(code), {layout.slices}) AS slice")
        .repartition(layout.tasks, "user", "slice")
        .groupBy("user", "slice")
        .agg(F.expr(f"sort_array(collect_list({member})) AS members"))
    )
    if layout.slices == 1:
        return item_lists.selectExpr("members", "slice", "members.code AS codes")
    codes = item_lists.selectExpr("user", "slice", "members.code AS codes")
    return skew_safe_join(item_lists.drop("slice"), codes, ["user"]).drop("user")


def _make_tile_packer(num_slices: int, end_code: int) -> Callable:
    """Build the ``mapInArrow`` function that packs a batch of item lists into rows by tile.

    The tile ID is bitwise inverted for split items. ``own`` holds each user's codes in the tile's
    block, with the lowest bitwise inverted. ``later`` holds the user's codes above that lowest
    one, delta-encoded as twice the gap to the next code or, for the last, twice the gap to
    ``end_code`` plus 1. Deltas are stored as varints with seven data bits per byte; the high bit
    marks the first byte of each value.
    """

    def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
            lengths.sum()
        )

    def encode(users: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the lists as varint deltas, returning the bytes and each code's byte offsets."""
        is_last = np.diff(users, append=-1) != 0
        deltas = 2 * (np.where(is_last, end_code, np.roll(codes, -1)) - codes) + is_last
        widths = 1 + sum(deltas >> bits > 0 for bits in (7, 14, 21, 28))
        byte_idx = concat_ranges(np.zeros_like(widths), widths)
        encoded = deltas.repeat(widths) >> 7 * byte_idx & 127 | 128 * (byte_idx == 0)
        return encoded.astype(np.uint8), np.append(0, widths.cumsum())

    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        list_ids = batch["codes"].value_parent_indices().to_numpy()
        codes = batch["codes"].flatten().to_numpy().astype(np.int64)
        (encoded, byte_offsets), entries = (
            encode(list_ids, codes),
            list_ids << 32 | codes,
        )
        users = batch["members"].value_parent_indices().to_numpy()
        fields = map(batch["members"].flatten().field, ("code", "is_split", "block"))
        items, is_split, blocks = map(np.asarray, fields)
        tiles = blocks * num_slices + batch["slice"].to_numpy()[users]
        tiles = np.where(is_split, ~tiles, tiles)
        starts = byte_offsets[
            np.searchsorted(entries, users << 32 | items, side="right")
        ]
        lengths = byte_offsets[np.searchsorted(entries, (users + 1) << 32)] - starts
        members = np.stack([tiles, users, items, starts, lengths])[:, lengths > 0]
        if not members.size:
            return
        tiles, users, items, starts, lengths = members[
            :, np.argsort(members[0], kind="stable")
        ]
        is_lowest = np.append(True, np.diff(tiles << 32 | users) != 0)
        own = np.where(is_lowest, ~items, items).astype(np.int32)
        lengths = lengths * is_lowest
        split_points = np.flatnonzero(np.diff(lengths.cumsum() // BYTES_AT_ONCE)) + 1
        for rows in np.split(np.arange(len(own)), split_points):
            tile_ids, tile_starts = np.unique(
                tiles[rows].astype(np.int32), return_index=True
            )
            tile_starts = np.append(tile_starts, len(rows)).astype(np.int32)
            offsets = np.append(0, lengths[rows].cumsum())[tile_starts].astype(np.int32)
            buffers = map(
                pa.py_buffer,
                (offsets, encoded[concat_ranges(starts[rows], lengths[rows])]),
            )
            later = pa.Array.from_buffers(pa.binary(), len(tile_ids), [None, *buffers])
            columns = [
                pa.array(tile_ids),
                pa.ListArray.from_arrays(tile_starts, own[rows]),
                later,
            ]
            yield pa.record_batch(columns, ["tile", "own", "later"])

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_batch(batch)

    return pack_tiles


def _plan_layout(
    pairs: DataFrame, entries_per_task: int, num_partitions: int
) -> _TileLayout:
    """Size the tiles from a histogram of item list lengths, bucketed by powers of two."""
    histogram = (
        pairs.groupBy("user")
        .agg(F.expr("count(*) AS length"))
        .groupBy(F.expr("floor(log2(length))"))
        .agg(
            F.expr("sum(length) AS entries"),
            F.expr("sum(pow(length, 2)) AS squares"),
            F.expr("max(length) AS longest"),
        )
        .collect()
    )
    max_length = max((row.longest for row in histogram), default=1)
    num_slices = math.ceil(4 * max_length / entries_per_task)

    def estimate_shuffled_entries(num_blocks: int) -> float:
        # Each list is sent once to every block that contains one of its items.
        return sum(min(row.squares, num_blocks * row.entries) for row in histogram)

    num_blocks = pairs.sparkSession.sparkContext.defaultParallelism
    while (
        estimate_shuffled_entries(num_blocks)
        > num_blocks * num_slices * entries_per_task
    ):
        num_blocks *= 2
    return _TileLayout(
        num_blocks,
        num_slices,
        1 + sum(row.entries for row in histogram) // num_blocks,
        num_partitions,
    )


def _make_overlap_counter(
    n: int, min_shared: int, size_lookup: np.ndarray, end_code: int
) -> Callable:
    """Build the ``applyInArrow`` function that counts co-occurrences within a tile.

    It is a closure so that executors do not need to import this module.
    """
    sizes, first_codes = size_lookup.T
    code_mask = (1 << 32) - 1

    def select_top_neighbors(candidates: np.ndarray) -> np.ndarray:
        """Keep each item's top n candidates, plus near ties with the nth for Spark to rank."""
        items, neighbors, shared = candidates
        scores = shared / np.sqrt(
            sizes[np.searchsorted(first_codes, neighbors, side="right") - 1]
        )
        order = np.lexsort((-scores, items))
        group_starts = np.flatnonzero(np.diff(items[order], prepend=-1))
        counts = np.diff(group_starts, append=len(order))
        cutoffs = scores[order[group_starts + np.minimum(counts, n) - 1]]
        return candidates[
            :, order[scores[order] >= cutoffs.repeat(counts) * (1 - 1e-12)]
        ]

    def decode(later: pa.ChunkedArray) -> np.ndarray:
        """Decode the lists to int64 entries: user index in the high 32 bits, code in the low 32."""
        encoded = np.frombuffer(b"".join(later.to_pylist()), np.uint8)
        starts = np.flatnonzero(encoded >= 128)
        widths = np.diff(starts, append=len(encoded)).astype(np.uint8)
        deltas = encoded[starts].astype(np.int64) & 127
        for byte_idx in range(1, widths.max()):
            remaining = np.flatnonzero(widths > byte_idx)
            deltas[remaining] |= (
                encoded[starts[remaining] + byte_idx].astype(np.int64) << 7 * byte_idx
            )
        list_ends = np.flatnonzero(deltas & 1)
        deltas >>= 1
        entries = deltas.cumsum()
        offsets = (np.arange(len(list_ends)) << 32) + end_code - entries[list_ends]
        entries -= deltas
        entries += offsets.repeat(np.diff(list_ends, prepend=-1))
        return entries

    def count_overlaps(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        is_split = key[0].as_py()
        min_count = 1 if is_split else min_shared
        own = tile["own"].combine_chunks().flatten().to_numpy()
        entries = decode(tile["later"])
        users = (own < 0).cumsum() - 1
        items = np.maximum(own, ~own)
        starts = np.searchsorted(entries, users << 32 | items, side="right")
        lengths = np.searchsorted(entries, (users + 1) << 32) - starts
        order = np.lexsort((-lengths, items))
        users = users[order]
        items = items[order]
        starts = starts[order]
        lengths = lengths[order]
        # A neighbor must appear in at least `min_count` lists, so candidate generation can skip an
        # item's `min_count - 1` longest. Those are only binary searched, keeping heavy users cheap.
        group_starts = np.searchsorted(items, items)
        lengths[np.arange(len(items)) - group_starts < min_count - 1] = 0
        chunk_ids = lengths.cumsum()[group_starts] // PAIRS_PER_CHUNK
        candidates = np.zeros((3, 0), np.int64)
        for rows in np.split(
            np.arange(len(items)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            spans = lengths[rows]
            indices = (starts[rows] + spans - spans.cumsum()).repeat(spans) + np.arange(
                spans.sum()
            )
            pairs = (
                group_starts[rows].repeat(spans) << 32 | entries[indices] & code_mask
            )
            pairs, shared = np.unique(pairs, return_counts=True)
            item_idx = pairs >> 32
            neighbors = pairs & code_mask
            for i in range(min_count - 1):
                probes = users[item_idx + i] << 32 | neighbors
                shared += (
                    entries.take(np.searchsorted(entries, probes), mode="clip")
                    == probes
                )
            overlaps = np.stack([items[item_idx], neighbors, shared])[
                :, shared >= min_count
            ]
            symmetric = np.hstack([overlaps, overlaps[[1, 0, 2]]])
            candidates = np.hstack([candidates, symmetric[:, symmetric[1] % 2 == 1]])
            candidates = candidates if is_split else select_top_neighbors(candidates)
        return pa.table(
            list(np.ascontiguousarray(candidates)), ["code", "other_code", "shared"]
        )

    return count_overlaps
