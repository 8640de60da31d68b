"""User and item bias model: rating = mean + user offset + item offset."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import literal
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.shape import with_expressions
from recordflow.workspace import scratch_table, estimate_num_partitions

CELLS_PER_SALT = 100_000


@dataclass(frozen=True)
class BiasModel:
    """A fitted model: global mean, ``users`` (user, offset) and ``items`` (item, ratings, offset)."""

    mean: float | None
    users: DataFrame
    items: DataFrame


class _RatingMatrix:
    """Sparse matrix of (user, item, n, stars) cells, cached in user and item partitionings.

    Each key is salted in proportion to its cell count. Per-key values are replicated across those
    salts, so joining them does not shuffle the matrix. Only skewed keys with multiple salts are
    tracked, fewer than one per ``CELLS_PER_SALT`` cells, and that lookup table is broadcast.

    Each cell in ``by_user`` also carries the count and sum of all its user's ratings.
    """

    def __init__(self, ratings: DataFrame):
        self._tasks = estimate_num_partitions(ratings.sparkSession, ratings.count())
        partitioned = ratings.repartition(self._tasks, "user", "item")
        aggregated = partitioned.groupBy("user", "item").agg(
            F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
        )
        self.all = scratch_table(aggregated, "cells")
        self._crowded = {
            "user": self._crowded_keys(
                "user", "sum(n) AS all_n", "sum(stars) AS all_stars"
            ),
            "item": self._crowded_keys("item"),
        }
        self.by_user = self._spread("user", "item").selectExpr(
            "* EXCEPT (all_n, all_stars)",
            "coalesce(all_n, sum(n) OVER (PARTITION BY user, salt)) AS user_n",
            "coalesce(all_stars, sum(stars) OVER (PARTITION BY user, salt)) AS user_stars",
        )
        by_item = (
            self._spread("item", "user")
            .drop("stars")
            .sortWithinPartitions("item", "salt")
        )
        self._by = {"user": self.by_user, "item": by_item}
        for cells in self._by.values():
            cells.persist(StorageLevel.MEMORY_AND_DISK)

    def join(self, df: DataFrame, key: str) -> DataFrame:
        """Join each cell to the per-user or per-item values in ``df``."""
        salts = F.broadcast(self._crowded[key].select(key, "salts"))
        replicated = df.join(salts, key, "left").selectExpr(
            "* EXCEPT (salts)", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
        )
        return self._by[key].hint("merge").join(replicated, [key, "salt"])

    def release(self) -> None:
        """Unpersist the partitioned copies; Spark can still recompute them."""
        for cells in self._by.values():
            cells.unpersist()

    def _crowded_keys(self, key: str, *extra_aggs: str) -> DataFrame:
        aggs = map(F.expr, (f"ceil(count(*) / {CELLS_PER_SALT}) AS salts", *extra_aggs))
        return scratch_table(
            self.all.groupBy(key).agg(*aggs).filter("salts > 1"), "crowded"
        )

    def _spread(self, key: str, other: str) -> DataFrame:
        joined = self.all.join(F.broadcast(self._crowded[key]), key, "left")
        salt = f"pmod(xxhash64({other}), coalesce(salts, 1)) AS salt"
        return joined.selectExpr("* EXCEPT (salts)", salt).repartition(
            self._tasks, key, "salt"
        )


def fit_bias_model(
    ratings: DataFrame, penalty: float, tolerance: float, max_steps: int | None = None
) -> BiasModel:
    """Fit user and item biases by least squares with L2 regularization of strength ``penalty``.

    ``ratings`` has the columns user, item and rating (which must be finite), and is scanned twice.
    Given the item biases, the user biases have a closed-form solution, which leaves one linear
    equation per item. These are solved by Jacobi-preconditioned conjugate gradient. The system is
    diagonally dominant, so the residuals divided by their row sums bound the error. Iteration
    stops once that bound guarantees ``mean + offset`` is within the relative ``tolerance`` for
    every item. Raises ``RuntimeError`` if the fit does not converge within ``max_steps``, if set.
    """
    matrix = _RatingMatrix(ratings)
    try:
        return _solve_biases(matrix, float(penalty), tolerance, max_steps)
    finally:
        matrix.release()


def _solve_biases(
    matrix: _RatingMatrix, penalty: float, tolerance: float, max_steps: int | None
) -> BiasModel:
    equations = scratch_table(_build_item_equations(matrix, penalty), "offsets")
    mean = equations.selectExpr("sum(total) / sum(ratings)").first()[0]
    state = equations.selectExpr(
        "item",
        "ratings",
        "diagonal",
        f"own_weight + {penalty}D AS row_sum",
        f"own_total - {literal(mean)} * own_weight AS residual",
        "0D AS offset",
        "0D AS direction",
    )
    previous_norm = float("inf")
    for step in count():
        norm, error_bound = state.selectExpr(
            "sum(residual * residual / diagonal)",
            f"max(abs(residual) / row_sum) / greatest(min(abs({literal(mean)} + offset)), 1e-3)",
        ).first()
        if error_bound is None or not error_bound > tolerance:
            break
        if step == max_steps:
            raise RuntimeError(f"the offsets did not settle within {max_steps} steps")
        direction = f"residual / diagonal + {literal(norm / previous_norm)} * direction"
        state = _line_search_step(
            matrix, with_expressions(state, {"direction": direction}), norm, penalty
        )
        previous_norm = norm
    items = state.select("item", "ratings", "offset")
    return BiasModel(
        mean, _compute_user_biases(matrix.all, items, mean, penalty), items
    )


def _build_item_equations(matrix: _RatingMatrix, penalty: float) -> DataFrame:
    """Compute the per-item terms of the normal equations after eliminating the user biases."""
    return (
        matrix.by_user.selectExpr("*", f"user_n + {penalty}D AS user_weight")
        .groupBy("item")
        .agg(
            F.expr("sum(n) AS ratings"),
            F.expr("sum(stars) AS total"),
            F.expr(f"sum(n * {penalty}D / user_weight) AS own_weight"),
            F.expr("sum(stars - n * user_stars / user_weight) AS own_total"),
            F.expr(f"sum(n * (1 - n / user_weight)) + {penalty}D AS diagonal"),
        )
    )


def _compute_user_biases(
    cells: DataFrame, items: DataFrame, mean: float | None, penalty: float
) -> DataFrame:
    """Compute each user's regularized mean residual, net of the global mean and item biases."""
    offset = (
        f"sum(stars - n * ({literal(mean)} + offset)) / (sum(n) + {penalty}D) AS offset"
    )
    return skew_safe_join(cells, items, ["item"]).groupBy("user").agg(F.expr(offset))


def _line_search_step(
    matrix: _RatingMatrix, state: DataFrame, norm: float, penalty: float
) -> DataFrame:
    """Update the item biases and residuals with an exact line search along ``direction``."""
    users = (
        matrix.join(state, "item")
        .groupBy("user")
        .agg(F.expr("sum(n * direction) AS pull"))
    )
    user_correction = (
        matrix.join(users, "user")
        .groupBy("item")
        .agg(F.expr(f"sum(n * pull / (user_n + {penalty}D)) AS absorbed"))
    )
    matvec = f"(ratings + {penalty}D) * direction - absorbed AS effect"
    step_df = scratch_table(
        state.join(user_correction, "item").selectExpr("*", matvec), "step"
    )
    alpha = literal(norm / step_df.selectExpr("sum(direction * effect)").first()[0])
    updates = {
        "offset": f"offset + {alpha} * direction",
        "residual": f"residual - {alpha} * effect",
    }
    return with_expressions(step_df, updates).drop("absorbed", "effect")
