"""Numeric distributions: exact summary statistics, approximate quantiles and 1D/2D histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import is_finite, literal, literals, quote
from recordflow.operators.ordering import running_totals
from recordflow.operators.shape import stack
from recordflow.workspace import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


@dataclass(frozen=True)
class Comparison:
    """A pair of numeric or date columns to compare in a 2D histogram.

    If ``x_below`` is set, only rows with x below that threshold are included. Remaining nulls are
    replaced with ``fill``, or their rows are dropped if ``fill`` is not set.
    """

    x: str
    y: str
    fill: float | None = None
    x_below: float | None = None


def summarize(
    df: DataFrame, keys: Sequence[str], col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group count, sum, mean, sample std, min/max and exact quantiles of finite values.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. To support
    groups of any size, this counts each value first and ranks them with :func:`running_totals`.
    Quantiles are linearly interpolated between the values at adjacent ranks.
    """
    key_cols = [quote(key) for key in keys]
    values = df.filter(is_finite(quote(col))).selectExpr(
        *key_cols, f"double({quote(col)}) AS _value"
    )
    counts = values.groupBy(*key_cols, "_value").agg(F.expr("count(*) AS _times"))
    ranked = running_totals(
        counts, keys, ["_value"], {"rows": "_times", "sum": "_times * _value"}
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if({rank} >= rows_before, _value, NULL))"

    def quantile_sql(probability: float) -> str:
        rank = f"{literal(probability)} * (rows_total - 1)"
        low = value_at_rank_sql(f"floor({rank})")
        high = value_at_rank_sql(f"ceil({rank})")
        return f"{low} + max({rank} - floor({rank})) * ({high} - {low})"

    sum_squared_deviations = "sum(_times * pow(_value - sum_total / rows_total, 2))"
    return ranked.groupBy(*key_cols).agg(
        F.expr("sum(_times) AS n"),
        F.expr("max(sum_total) AS total"),
        F.expr("max(sum_total / rows_total) AS mean"),
        F.expr(f"sqrt(try_divide({sum_squared_deviations}, sum(_times) - 1)) AS std"),
        F.expr("min(_value) AS min_value"),
        *(
            F.expr(f"{quantile_sql(p)} AS {quote(name)}")
            for name, p in quantiles.items()
        ),
        F.expr("max(_value) AS max_value"),
    )


def describe_numeric(*dfs: DataFrame) -> DataFrame:
    """Return one row per input column with its count, mean, std, min, max and exact quartiles."""
    values, col_names = None, []
    for df in dfs:
        cast_exprs = {col: [f"double({quote(col)})"] for col in df.columns}
        stacked = stack(df, cast_exprs, ["column_name", "value"])
        values = stacked if values is None else values.union(stacked)
        col_names += df.columns
    summary = summarize(values, ["column_name"], "value", QUARTILES).drop("total")
    names_df = values.sparkSession.sql(
        f"SELECT explode(array({literals(col_names)})) AS column_name"
    )
    return names_df.join(summary, "column_name", "left").fillna(0, ["n"])


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, with rank error <= ``n / accuracy``."""
    probabilities = f"array({literals(percentile / 100 for percentile in percentiles)})"

    def percentiles_sql(col: str) -> str:
        finite_value = f"if({is_finite(quote(col))}, double({quote(col)}), NULL)"
        return f"percentile_approx({finite_value}, {probabilities}, {accuracy})"

    return (
        stack(
            df,
            {col: [percentiles_sql(col)] for col in cols},
            ["column_name", "estimates"],
        )
        .selectExpr("*", f"posexplode(array({literals(percentiles)})) AS (place, pct)")
        .selectExpr("column_name", "pct", "estimates[place] AS estimate")
    )


def histogram(
    df: DataFrame, col: str, bins: int = 10, into: str = "count"
) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is extended by 0.5 on
    each side. The result is empty if there are no finite values.
    """
    values = df.filter(is_finite(quote(col))).selectExpr(
        f"double({quote(col)}) AS value"
    )
    low, high = values.selectExpr("min(value)", "max(value)").first()
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    axis = _Axis(f"double({literal(low)})", f"double({literal(high)})", bins)
    all_bins = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    return (
        values.selectExpr(f"{axis.bin_of('value')} AS bin", "1 AS weight")
        .union(all_bins.selectExpr("int(id)", "0"))
        .groupBy("bin")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            "bin",
            f"{axis.edge('bin')} AS bin_low",
            f"{axis.edge('bin + 1')} AS bin_high",
            f"weight AS {quote(into)}",
        )
    )


def compare_sources(
    df: DataFrame,
    comparisons: Mapping[str, Comparison],
    bins: int = 10,
    into: str = "count",
) -> DataFrame:
    """Compute a 2D histogram for each named ``measure``, with one row per grid cell."""
    dtypes = dict(df.dtypes)

    def coordinate_sql(col: str, fill: float | None) -> str:
        numeric_expr = (
            f"unix_date({quote(col)})" if dtypes[col] == "date" else quote(col)
        )
        return f"coalesce(double({numeric_expr}), {literal(fill)})"

    def point_sql(comparison: Comparison) -> list[str]:
        x, y = (
            coordinate_sql(col, comparison.fill) for col in (comparison.x, comparison.y)
        )
        if comparison.x_below is not None:
            x = f"if({quote(comparison.x)} < {literal(comparison.x_below)}, {x}, NULL)"
        return [x, y]

    stacked = stack(
        df,
        {name: point_sql(c) for name, c in comparisons.items()},
        ["measure", "x", "y"],
    )
    points = checkpoint(stacked.filter(f"{is_finite('x')} AND {is_finite('y')}"))
    # One row per comparison, so this is always small enough to broadcast.
    bounds = points.groupBy("measure").agg(
        *(
            F.expr(f"{agg}({axis}) AS {axis}_{agg}")
            for axis in "xy"
            for agg in ("min", "max")
        )
    )
    x_axis = _Axis("x_min", "x_max", bins)
    y_axis = _Axis("y_min", "y_max", bins)
    counts = (
        points.join(F.broadcast(bounds), "measure")
        .selectExpr(
            "measure",
            f"{x_axis.bin_of('x')} AS x_bin",
            f"{y_axis.bin_of('y')} AS y_bin",
        )
        .groupBy("measure", "x_bin", "y_bin")
        .count()
    )
    bins_expr = f"explode(sequence(0, {bins - 1}))"
    grid = bounds.selectExpr("*", f"{bins_expr} AS x_bin").selectExpr(
        "*", f"{bins_expr} AS y_bin"
    )
    return grid.join(counts, ["measure", "x_bin", "y_bin"], "left").selectExpr(
        "measure",
        "x_bin",
        "y_bin",
        f"{x_axis.edge('x_bin')} AS x_low",
        f"{y_axis.edge('y_bin')} AS y_low",
        f"coalesce(`count`, 0) AS {quote(into)}",
    )


@dataclass(frozen=True)
class _Axis:
    low: str
    high: str
    bins: int

    def bin_of(self, value: str) -> str:
        scaled = f"try_divide({self.bins} * ({value} - {self.low}), {self.high} - {self.low})"
        return f"int(least(floor(coalesce({scaled}, 0)), {self.bins - 1}))"

    def edge(self, bin_index: str) -> str:
        return f"{self.low} + ({bin_index}) * ({self.high} - {self.low}) / {self.bins}"
