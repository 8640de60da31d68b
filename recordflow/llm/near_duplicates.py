"""Cluster near-duplicate documents with MinHash LSH, without enumerating all pairs in a bucket.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket the representatives by signature band; the lowest id in a bucket is its leader. Buckets
   with the same leader form one candidate group, so each text is shuffled once per group rather
   than once per band.
3. Split each group into blocks of bounded size. A task compares one block plus the leader and
   returns only the edges needed to connect the matching documents.
4. Compute connected components with alternating large-star and small-star passes.
5. Compare documents across blocks if they are still in different components and share enough
   shingles with other components to possibly match. Blocks of a group's largest component are
   never compared with each other, so the cost stays linear for very large near-duplicate clusters.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.frames import (
    DOCUMENT_KEY,
    to_keyed_rows,
    to_keyed_texts,
    materialize,
)
from recordflow.llm.minhash import MinHash, link_tile, list_shingles, sketch
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.linking import connected_components
from recordflow.operators.ordering import dedup_keep_first

BLOCK_SHINGLES = 250_000

# A minimum cost per document also bounds the number of documents in a block.
_DOCUMENT_COST = "greatest(n_shingles, 1000)"


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the lowest id in the connected component, and that document is kept.
    ``block_shingles`` controls memory use per task and does not affect the result.

    Rows with no words or a null id never match and are always kept. Rows that share an id are
    reported separately but form one graph node, so their matches can be connected through it.
    """
    return _compute_groups(docs, method, block_shingles).drop("version")


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, deduplicated by id and text."""
    duplicate_keys = (
        _compute_groups(docs, method, block_shingles)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    unique_rows = dedup_keep_first(to_keyed_rows(docs), DOCUMENT_KEY, DOCUMENT_KEY)
    return unique_rows.join(
        materialize(duplicate_keys, "near-copies"), [*DOCUMENT_KEY], "anti"
    ).select("row.*")


def _compute_groups(docs: DataFrame, method: MinHash, block_shingles: int) -> DataFrame:
    texts = to_keyed_texts(docs)
    sketches = texts.mapInArrow(
        partial(sketch, method),
        "doc_id bigint, version bigint, n_shingles bigint, digest binary, signature binary",
    )
    matchable_digest = F.expr("if(doc_id IS NOT NULL AND n_shingles > 0, digest, NULL)")
    sketches = materialize(sketches.withColumn("digest", matchable_digest), "sketches")
    unique_sketches = dedup_keep_first(
        sketches.filter("digest IS NOT NULL"), ["digest"], DOCUMENT_KEY
    )
    unique_sketches = materialize(unique_sketches, "distinct-sets")

    members = materialize(
        _build_candidate_groups(unique_sketches, method, block_shingles), "circles"
    )
    roots = connected_components(
        _find_duplicate_links(_assign_intra_block_tiles(members), texts, method)
    )
    unresolved = _filter_unresolved_groups(
        _with_component_labels(members.filter("blocks > 1 AND doc_id <> leader"), roots)
    )
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_groups(
            _prune_by_shingle_overlap(unresolved, texts, method)
        )
    if not unresolved.isEmpty():
        cross_block_edges = _find_duplicate_links(
            _assign_cross_block_tiles(unresolved, block_shingles), texts, method
        )
        roots = connected_components(cross_block_edges.union(roots))

    components = _with_component_labels(unique_sketches, roots).select(
        "digest", "component"
    )
    return skew_safe_join(sketches, components, ["digest"], "left").selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, TRUE) AS kept",
    )


def _build_candidate_groups(
    unique_sketches: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return each group's member sketches, including the leader's, and its number of ``blocks``."""
    band_bytes = 2 * method.band_hashes
    doc_buckets = unique_sketches.selectExpr(
        "doc_id",
        f"""explode(transform(sequence(0, {method.bands - 1}), band ->
            xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))
        )) AS bucket""",
    )
    leaders = (
        doc_buckets.groupBy("bucket")
        .agg(F.expr("min(doc_id) AS leader"), F.expr("count(*) > 1 AS shared"))
        .filter("shared")
    )
    candidate_groups = (
        skew_safe_join(doc_buckets, leaders, ["bucket"])
        .select("leader", "doc_id")
        .distinct()
    )
    members = materialize(
        candidate_groups.join(unique_sketches.drop("digest"), "doc_id"), "members"
    )
    block_counts = members.groupBy("leader").agg(
        F.expr(f"ceil(sum({_DOCUMENT_COST}) / {block_shingles}) blocks")
    )
    return skew_safe_join(members, block_counts, ["leader"])


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block and replicate the leader to every block in its group."""
    return members.selectExpr(
        "*",
        "doc_id AS component",
        "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks))) tiles",
    )


def _assign_cross_block_tiles(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a tile to every pair of blocks in a group, except pairs within its largest component."""
    component_costs = unresolved.groupBy("leader", "component").agg(
        F.expr(f"sum({_DOCUMENT_COST}) AS load")
    )
    block_layouts = component_costs.groupBy("leader").agg(
        F.expr("max(struct(load, component)).component AS largest"),
        F.expr(f"ceil(max(load) / {block_shingles}) AS inner_blocks"),
        F.expr(f"ceil((sum(load) - max(load)) / {block_shingles}) AS outer_blocks"),
    )
    block_assignments = skew_safe_join(
        unresolved, block_layouts, ["leader"]
    ).selectExpr(
        "*",
        "outer_blocks + inner_blocks AS all_blocks",
        "if(component = largest, outer_blocks, all_blocks) AS partners",
        """if(component = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),
            pmod(xxhash64(doc_id), outer_blocks)) AS block""",
    )
    return block_assignments.selectExpr(
        "*",
        """transform(array_remove(sequence(0, partners - 1), block),
            partner -> least(block, partner) * all_blocks + greatest(block, partner)) AS tiles""",
    )


def _find_duplicate_links(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Group the texts by tile, compare them and return the verified near-duplicate edges."""
    min_agreement = method.min_agreement
    edges = (
        members.join(texts, [*DOCUMENT_KEY])
        .selectExpr(
            "leader", "explode_outer(tiles) AS tile", "component", "signature", "text"
        )
        .groupBy("leader", "tile")
        .applyInArrow(
            lambda tile: link_tile(method, min_agreement, tile),
            "node bigint, other bigint",
        )
    )
    return materialize(edges, "confirmed-links")


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_roots.selectExpr(
        "* EXCEPT (root)", "coalesce(root, doc_id) AS component"
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that contain more than one component."""
    return materialize(_filter_multi_component_keys(members, "leader"), "rivals")


def _prune_by_shingle_overlap(
    unresolved: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Drop documents that share too few shingles with other components to reach the threshold.

    This removes most members of the large groups that form when many documents quote one passage.
    """
    doc_columns = (*DOCUMENT_KEY, "component", "n_shingles")
    doc_fields = ", ".join(f"{name} bigint" for name in doc_columns)
    shingles = (
        unresolved.select(*doc_columns)
        .distinct()
        .join(texts, [*DOCUMENT_KEY])
        .mapInArrow(
            partial(list_shingles, method), f"{doc_fields}, shingles array<bigint>"
        )
    )
    shingles = materialize(shingles, "shingles").selectExpr(
        *doc_columns, "explode(shingles) AS shingle"
    )
    candidates = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy(*doc_columns)
        .count()
        .filter(f"100 * count >= {method.percent} * n_shingles")
    )
    return unresolved.join(candidates, [*DOCUMENT_KEY], "semi")


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    key_flags = df.groupBy(key).agg(F.expr("min(component) < max(component) AS mixed"))
    return skew_safe_join(df, key_flags.filter("mixed"), [key], "semi")
