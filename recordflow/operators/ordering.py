"""Ranking, deduplication and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.sql import quote
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.shape import with_expressions
from recordflow.workspace import checkpoint

Order = Sequence[str | Column]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps
    only its local top ``n`` rows per group before the shuffle, so skewed groups stay small.
    """
    row_num = F.row_number().over(
        Window.partitionBy(*map(quote, keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_num).filter(f"place <= {n}")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order; null keys form one group.

    Each task drops its local duplicates before the shuffle.
    """
    row_num = F.row_number().over(
        Window.partitionBy(*map(quote, keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def top_n_rows(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a 1-based row number in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Mapping[str, str]
) -> DataFrame:
    """Add each group's exclusive running sum as ``<name>_before`` and total as ``<name>_total``.

    ``measures`` maps names to SQL expressions, and ``order_by`` must have no ties within a group.
    Rows are range-partitioned into roughly equal sizes, so a large group spans many tasks. Each
    partition is summed independently and then offset by the subtotals of preceding partitions.
    """
    group_cols = [quote(key) for key in keys]
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.expr(f"sum({expr}) AS _{name}") for name, expr in measures.items())
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    preceding_ranges = f"{partition_by} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = subtotals.selectExpr(
        *group_cols,
        "_range",
        *(
            f"coalesce(sum(_{name}) OVER ({preceding_ranges}), 0) AS {name}_before"
            for name in measures
        ),
        *(f"sum(_{name}) OVER ({partition_by}) AS {name}_total" for name in measures),
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        f"_{name}": F.expr(f"sum({expr})").over(preceding_rows)
        for name, expr in measures.items()
    }
    joined = skew_safe_join(
        partitioned.withColumns(local_sums),
        offsets,
        [*keys, "_range"],
        match_nulls=True,
    )
    running_sums = {
        f"{name}_before": f"{name}_before + coalesce(_{name}, 0)" for name in measures
    }
    return with_expressions(joined, running_sums).drop("_range", *local_sums)
