"""Record linkage by fuzzy name matching and transitive clustering on shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import quote
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.shape import evaluate_once, with_expressions
from recordflow.workspace import checkpoint, scratch_table


def join_within_one_edit(
    left: DataFrame, right: DataFrame, name: str, block: str
) -> DataFrame:
    """Join rows that share the blocking key ``block`` and are within one edit on ``name``.

    Matching names become equal when at most one code point is deleted from each, so an equi-join
    on these deletion variants finds all candidates without a cross join. Levenshtein distance is
    checked on distinct name pairs before joining back to the rows, and is returned as ``edits``.
    """
    name_col = quote(name)
    variants_expr = f"""explode(array_distinct(transform(
        sequence(1, length({name_col}) + 1), place -> xxhash64(overlay({name_col}, '', place, 1))
    ))) AS _variant"""

    def get_variants(df: DataFrame, alias: str) -> DataFrame:
        names = df.select(quote(block), name_col).distinct()
        return names.selectExpr(
            quote(block), f"{name_col} AS {quote(alias)}", variants_expr
        )

    name_matches = (
        skew_safe_join(
            get_variants(left, name), get_variants(right, "_other"), [block, "_variant"]
        )
        .drop("_variant")
        .distinct()
        .transform(evaluate_once, "edits", f"levenshtein({name_col}, _other, 1)")
        .filter("edits >= 0")
    )
    matched_left = skew_safe_join(left, name_matches, [block, name])
    pairs = skew_safe_join(
        matched_left, right.withColumnRenamed(name, "_other"), [block, "_other"]
    )
    return pairs.drop("_other")


def cluster_by_keys(df: DataFrame, id_col: str, key: str, second_key: str) -> DataFrame:
    """Add ``cluster``, the minimum ``id_col`` among rows transitively linked by non-null keys.

    Rows that share ``key`` are grouped in a single pass. Only the edges that ``second_key`` adds
    between those groups, usually few, go through the iterative connected components step.
    """

    def with_group_min(rows: DataFrame, group_key: str, label: str) -> DataFrame:
        non_null = rows.filter(f"{quote(group_key)} IS NOT NULL")
        min_labels = non_null.groupBy(quote(group_key)).agg(
            F.expr(f"min({label}) AS _lowest")
        )
        return skew_safe_join(rows, min_labels, [group_key], "left")

    node_expr = f"coalesce(_lowest, {quote(id_col)}) AS node"
    grouped = checkpoint(
        with_group_min(df, key, quote(id_col)).selectExpr(
            "* EXCEPT (_lowest)", node_expr
        )
    )
    edges = with_group_min(grouped, second_key, "node").selectExpr(
        "node", "_lowest AS other"
    )
    labeled = skew_safe_join(grouped, connected_components(edges), ["node"], "left")
    return with_expressions(labeled, {"cluster": "coalesce(root, node)"}).drop(
        "node", "root"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Root nodes are omitted from the result.
    Uses the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): a path of n nodes takes about log n iterations, and the number of edges
    never grows.
    """
    edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges = scratch_table(edges.distinct(), "links")
        undirected = edges.union(edges.select("other", "node"))
        convergence_check = undirected.groupBy("node").agg(
            F.expr("count(*) > 1 AND min(other) < node AS unsettled")
        )
        if convergence_check.filter("unsettled").isEmpty():
            return edges.withColumnRenamed("other", "root")
        large_star = (
            _with_min_neighbor(undirected)
            .filter("other > node")
            .select("other", "lowest")
        )
        small_star = _with_min_neighbor(large_star.toDF("node", "other"))
        edges = small_star.selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.expr("least(min(other), node) AS lowest")
    )
    return skew_safe_join(edges, min_neighbors, ["node"])
