"""Sharding by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard has many virtual nodes on a hash ring, and a row maps to the first node after its key's
hash. If that shard is full, the row overflows clockwise to the first shard with spare capacity
(Mirrokni et al., "Consistent Hashing with Bounded Loads", 2018).

All rows on the arc between two adjacent nodes share a probe sequence, so they can be assigned in
bulk. Spark sorts the rows by ring position and counts them per arc; those counts are enough to
determine the row at which each shard reaches capacity.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import quote
from recordflow.llm.frames import build_literal_table, bisect_right_sql, materialize


class _RowRange(NamedTuple):
    """A range of rows with consecutive serial numbers within one arc and one partition."""

    arc: int
    part: int
    first: int
    rows: int


def assign_shards(
    rows: DataFrame,
    key: str,
    num_shards: int,
    tie_break: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard size is capped at ``(1 + slack)`` times the mean, rounded up. With no slack, row counts
    differ by at most one. Rows with the same key are co-located unless their shard reaches
    capacity, in which case they are split in ``tie_break`` order. A hot key that exceeds a shard's
    capacity overflows into the following shards and, if ``tie_break`` is set, spans multiple tasks.

    Null is treated as a regular key, and duplicate rows each get their own slot. Existing columns
    named ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and the slack not negative"
        )
    ring = build_hash_ring(num_shards, virtual_nodes)
    sort_cols = ["position", *(f"row.{quote(col)}" for col in tie_break)]
    sorted_rows = (
        rows.selectExpr("struct(*) AS row", f"xxhash64({quote(key)}) AS position")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "row",
            f"{bisect_right_sql([position for position, _ in ring], 'position')} AS arc",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    sorted_rows = materialize(sorted_rows, "ring-order")
    # Range partitioning limits this collect to at most (arcs + partitions) rows.
    range_stats = (
        sorted_rows.groupBy("arc", "part").agg(F.min("serial"), F.count("*")).collect()
    )
    ranges = sorted(_RowRange(*row) for row in range_stats)
    capacities = _compute_shard_capacities(
        sum(span.rows for span in ranges), num_shards, slack
    )
    assignments = build_literal_table(
        rows.sparkSession,
        list(_place(ranges, [shard for _, shard in ring], capacities)),
        "arc int, part int, first bigint, rows bigint, shard int, first_slot bigint",
    )
    cols = [
        f"row.{quote(col)}"
        for col in rows.columns
        if col.lower() not in ("shard", "slot")
    ]
    return (
        sorted_rows.join(assignments, ["arc", "part"])
        .filter("serial >= first AND serial < first + rows")
        .selectExpr(*cols, "shard", "first_slot + serial - first AS slot")
    )


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) pairs in ring order. Adding shards never moves existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        hasher = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8)
        return int.from_bytes(hasher.digest(), signed=True)

    return sorted(
        (hash_node(s, n), s) for s in range(num_shards) for n in range(virtual_nodes)
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _place(
    ranges: list[_RowRange], owners: list[int], capacities: list[int]
) -> Iterator[dict]:
    """Assign row ranges to shards, splitting a range when its shard reaches capacity.

    Every row tries its primary shard before any row probes the next node, so overflow never
    displaces a row from its primary shard. This limits data movement when the shard count changes.
    """
    loads = [0] * len(capacities)
    probe_offset = 0
    while ranges:
        overflow = []
        for span in ranges:
            shard = owners[(span.arc + probe_offset) % len(owners)]
            count = min(span.rows, capacities[shard] - loads[shard])
            if count:
                yield span._asdict() | {
                    "rows": count,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += count
            if count < span.rows:
                overflow.append(
                    span._replace(first=span.first + count, rows=span.rows - count)
                )
        ranges, probe_offset = overflow, probe_offset + 1
