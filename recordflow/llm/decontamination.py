"""Detect benchmark contamination with SimHash, using only built-in Spark functions.

Each benchmark item is compared with the sliding windows of a document that have the same word
count. Both are represented as sets of word shingles, weighted by inverse document frequency (IDF)
in the benchmark, and scored by cosine similarity.

1. A window with no benchmark shingles cannot match an item. A Bloom filter discards texts that have
   none before any shuffle, and the remaining texts generate only windows with enough overlap. This
   pruning has no false negatives and retains only a tiny fraction of a clean corpus.
2. A 64-bit SimHash fingerprint is computed for each window and item.
3. Fingerprints are split into blocks. Two fingerprints within the Hamming radius differ by at most
   ``radius // blocks`` bits in at least one block. Items are indexed under all such variants, so
   an equi-join finds every pair within the radius (Norouzi et al., "Fast Search in Hamming Space
   with Multi-Index Hashing", 2012).
4. Candidate pairs are verified by the exact cosine similarity of their shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import literal, literals
from recordflow.llm.frames import (
    DOCUMENT_KEY,
    to_keyed_rows,
    to_keyed_texts,
    with_columns_evaluated_once,
    materialize,
    temporary_table,
)
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import dedup_keep_first

MAX_BROADCAST_SHINGLES = 2_000_000
# Caps the Bloom filter at 8 MB. A fuller filter has more false positives, which only costs time.
MAX_BLOOM_CELLS = 1 << 20

# Normalize to uppercase rather than lowercase so that "ß" and "SS" also compare equal.
_WORDS = "regexp_extract_all(upper(text), " + literal(r"[\p{L}\p{M}\p{N}]+") + ", 0)"
# A feature is a shingle hash with its low bits replaced by the shingle's weight.
_WEIGHT_BITS = 63


@dataclass(frozen=True)
class SimHash:
    """Match settings: a window must be within ``radius`` bits and reach ``min_similarity``.

    An exact copy has Hamming distance 0. At a similarity of 0.8, 13 bits differ on average, and
    under a binomial model the default radius misses fewer than one in a million such windows. It
    also admits nearly half of all unrelated pairs, which the exact cosine check then rejects.

    A question may leak without its answer, and line deduplication can remove the middle of an item.
    Each line with at least ``min_line_words`` words is therefore also matched on its own, provided
    it is unique to its item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 31
    blocks: int = 8
    min_line_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "the similarity must be in (0, 1] and the blocks from 2 to 64"
            )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return the best matching window per document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the window's ``start`` and ``length`` in words,
    its Hamming ``distance`` and its ``similarity``. Ties go to the longest window, then the
    earliest. Words are case-insensitive sequences of letters and digits. An item shorter than a
    shingle must appear in full, and a document shorter than an item is treated as a single window.

    Texts without words never match. Documents are deduplicated by id and text, items sharing an id
    are reported once, and a null id is treated as a regular id.
    """
    return _find_best_passages(docs, benchmark, config).drop("version")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best passage."""
    best_match = "min(struct(-similarity AS loss, start, item_id))"
    matches = (
        _find_best_passages(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("count(*) AS n_items"), F.expr(f"{best_match} AS best"))
    )
    doc_keys = to_keyed_rows(docs).select(*DOCUMENT_KEY)
    return skew_safe_join(
        doc_keys, matches, DOCUMENT_KEY, "left", match_nulls=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(-best.loss, 0) AS similarity",
        "best.item_id AS item_id",
        "best.start AS start",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_passages` finds a match."""
    matches = _find_best_passages(docs, benchmark, config).select(*DOCUMENT_KEY)
    clean_docs = skew_safe_join(
        to_keyed_rows(docs), matches, DOCUMENT_KEY, "anti", match_nulls=True
    )
    return clean_docs.select("row.*")


def hamming_join(
    probes: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join each distinct (``length``, ``fingerprint``) to every ``item`` within ``radius`` bits."""
    block_bits = 64 // blocks
    block_keys = ", ".join(
        f"{block << block_bits}L | (shiftright(fingerprint, {block * block_bits}) & {(1 << block_bits) - 1}L)"
        for block in range(blocks)
    )
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for n_flips in range(radius // blocks + 1)
        for flipped_bits in combinations(range(block_bits), n_flips)
    ]
    index = (
        items.selectExpr(
            "item",
            "length",
            "fingerprint AS other",
            f"explode(array({block_keys})) AS own",
        )
        .selectExpr("*", f"explode(array({literals(flip_masks)})) AS flip")
        .selectExpr("item", "length", "other", "own ^ flip AS key")
    )
    distinct_probes = probes.select("length", "fingerprint").distinct()
    keyed_probes = distinct_probes.selectExpr(
        "*", f"explode(array({block_keys})) AS key"
    )
    # Force a sort-merge join. Spark estimates the index size from the items, which are about
    # 1,000x smaller, and would otherwise broadcast it.
    return (
        skew_safe_join(keyed_probes, index.hint("merge"), ["length", "key"])
        .selectExpr(
            "length",
            "fingerprint",
            "item",
            "bit_count(fingerprint ^ other) AS distance",
        )
        .filter(f"distance <= {radius}")
        .distinct()
    )


def _find_best_passages(
    docs: DataFrame, benchmark: DataFrame, config: SimHash
) -> DataFrame:
    items = materialize(_build_item_shingles(benchmark, config), "items")
    n_items, n_shingles, widths = items.selectExpr(
        "count(*)", "coalesce(sum(size(shingles)), 0)", "sort_array(collect_set(width))"
    ).first()
    widths = widths or [config.shingle_words]

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_shingles <= MAX_BROADCAST_SHINGLES else df

    # IDF weights: halving a shingle's item frequency adds 1; unseen shingles get the max weight.
    shingle_counts = (
        items.selectExpr("explode(shingles) AS shingle").groupBy("shingle").count()
    )
    weights = broadcast_if_small(
        shingle_counts.selectExpr(
            "shingle", f"length(bin({n_items} div count)) AS weight"
        )
    )
    max_weight = n_items.bit_length()
    item_fingerprints = _compute_fingerprints(
        items, ["item", "item_id", "length"], weights, max_weight
    )
    item_fingerprints = materialize(item_fingerprints, "item-fingerprints")
    shingle_index = (
        items.selectExpr("item", "explode(shingles) AS shingle")
        .join(item_fingerprints, "item")
        .join(weights, "shingle")
        .groupBy("shingle", "weight", "length")
        .agg(
            F.expr(f"floor(min(mass) * {literal(config.min_similarity**2)}) AS needed")
        )
    )

    n_cells = min(4 * n_shingles + 1, MAX_BLOOM_CELLS)
    with temporary_table(
        _bloom_filter_docs(docs, items, widths, n_cells), "suspect-texts"
    ) as texts:
        starts = materialize(
            _find_window_starts(texts, broadcast_if_small(shingle_index), widths),
            "window-starts",
        )
        window_keys = [*DOCUMENT_KEY, "length", "start"]
        windows = _compute_fingerprints(
            _build_window_shingles(texts, starts, widths),
            window_keys,
            weights,
            max_weight,
        )
        windows = materialize(windows, "windows")
    candidates = hamming_join(
        windows, item_fingerprints, config.radius, config.blocks
    ).join(
        item_fingerprints.selectExpr(
            "item", "item_id", "features AS item_features", "mass AS item_mass"
        ),
        "item",
    )
    dot_product = f"""aggregate(array_intersect(features, item_features), 0L,
        (total, feature) -> total + (feature & {_WEIGHT_BITS}) * (feature & {_WEIGHT_BITS}))"""
    verified = with_columns_evaluated_once(
        skew_safe_join(windows, candidates, ["length", "fingerprint"]),
        similarity=f"{dot_product} / sqrt(double(mass) * item_mass)",
    ).filter(f"similarity >= {literal(config.min_similarity)}")
    order_by = [F.desc("similarity"), F.desc("length"), "start", "distance"]
    best_matches = dedup_keep_first(verified, [*DOCUMENT_KEY, "item_id"], order_by)
    columns = ["item_id", "start", "length", "distance", "similarity"]
    return materialize(best_matches.select(*DOCUMENT_KEY, *columns), "passages")


def _ngram_hashes_sql(width: int) -> str:
    """Build SQL that hashes every n-gram of size ``width`` in the ``words`` column."""
    ngram = ", ".join(f"words[first + {offset}]" for offset in range(width))
    hashes = (
        f"transform(sequence(0, size(words) - {width}), first -> xxhash64({ngram}))"
    )
    return f"if(size(words) < {width}, array(), {hashes})"


def _shingles_sql(widths: list[int]) -> str:
    """Build SQL for the shingle hashes at each row's ``width``, which must be in ``widths``."""
    cases = " ".join(
        f"WHEN {width} THEN {_ngram_hashes_sql(width)}" for width in widths
    )
    return f"CASE width {cases} END"


def _build_item_shingles(benchmark: DataFrame, config: SimHash) -> DataFrame:
    """Shingle the full items and their unique lines, giving each a surrogate ``item`` key."""
    full_items = benchmark.selectExpr("item_id", "text", "1 AS min_words").distinct()
    unique_lines = (
        with_columns_evaluated_once(full_items, whole="xxhash64(text)")
        .selectExpr(
            "item_id",
            "whole",
            r"explode(array_remove(split(text, '\n'), text)) AS text",
        )
        .groupBy("text")
        .agg(
            F.min("item_id").alias("item_id"), F.expr("min(whole) = max(whole) AS own")
        )
        .filter("own")
        .selectExpr("item_id", "text", f"{max(1, config.min_line_words)} AS min_words")
    )
    tokenized = with_columns_evaluated_once(
        full_items.union(unique_lines), words=_WORDS, length="size(words)"
    )
    eligible_items = tokenized.filter("length >= min_words").selectExpr(
        "*", f"least(length, {config.shingle_words}) AS width"
    )
    shingles = f"array_distinct({_shingles_sql(list(range(1, config.shingle_words + 1)))}) AS shingles"
    item_key = "monotonically_increasing_id() AS item"
    return eligible_items.selectExpr(item_key, "item_id", "length", "width", shingles)


def _compute_fingerprints(
    shingle_sets: DataFrame, keys: list[str], weights: DataFrame, default_weight: int
) -> DataFrame:
    """Compute each set's SimHash, squared norm (``mass``) and features found in the benchmark."""
    simhash_expr = " | ".join(
        f"if(sum(if(getbit(shingle, {bit}) = 1, vote, -vote)) > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    )
    shingles = shingle_sets.selectExpr(*keys, "explode(shingles) AS shingle")
    return (
        shingles.join(weights, "shingle", "left")
        .selectExpr("*", f"coalesce(weight, {default_weight}) AS vote")
        .groupBy(*keys)
        .agg(
            F.expr(f"{simhash_expr} AS fingerprint"),
            F.expr("sum(vote * vote) AS mass"),
            F.expr(f"collect_list((shingle & ~{_WEIGHT_BITS}L) | weight) AS features"),
        )
    )


def _bloom_filter_docs(
    docs: DataFrame, items: DataFrame, widths: list[int], n_cells: int
) -> DataFrame:
    """Return the keyed texts that may contain a benchmark shingle, with no false negatives.

    Uses a blocked Bloom filter: each shingle sets four bits in one 64-bit cell, so a membership
    test takes a single lookup.
    """
    cell_index = f"int(shiftrightunsigned(shingle, 24) % {n_cells})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {6 * n}) & 63))" for n in range(4)
    )
    bloom_filter = (
        items.selectExpr("explode(shingles) AS shingle")
        .selectExpr(f"{cell_index} AS cell", f"{bitmask} AS bits")
        .union(items.sparkSession.range(n_cells).selectExpr("int(id)", "0L"))
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr("shiftright(cell, 13) AS page"))
        .agg(F.expr("sort_array(collect_list(struct(cell, bits))).bits AS cells"))
        .selectExpr(
            "flatten(sort_array(collect_list(struct(page, cells))).cells) AS cells"
        )
    )
    shingles = f"concat({', '.join(map(_ngram_hashes_sql, widths))})"
    # Reference `cells` only once so Spark reads it in place instead of copying it into every row.
    return (
        with_columns_evaluated_once(to_keyed_texts(docs), words=_WORDS)
        .withColumn("cells", materialize(bloom_filter, "bloom-filter").scalar())
        .filter(
            f"exists({shingles}, shingle -> (({bitmask}) & ~cells[{cell_index}]) = 0)"
        )
        .select(*DOCUMENT_KEY, "text")
    )


def _find_window_starts(
    texts: DataFrame, shingle_index: DataFrame, widths: list[int]
) -> DataFrame:
    """Find the start offsets of candidate windows for each document and item length.

    To reach cosine similarity c, a window must share at least c^2 times the item's squared norm.
    """
    tokenized = with_columns_evaluated_once(
        texts, words=_WORDS, n_words="size(words)"
    ).selectExpr("* EXCEPT (text)", f"explode(array({literals(widths)})) AS width")
    group_keys = [*DOCUMENT_KEY, "n_words", "width", "length"]
    shingles = f"posexplode({_shingles_sql(widths)}) AS (position, shingle)"
    hits = (
        tokenized.selectExpr("* EXCEPT (words)", shingles)
        .join(shingle_index, "shingle")
        .groupBy(*group_keys)
        .agg(
            F.expr("collect_set(struct(position, weight)) AS hits"),
            F.expr("sum(weight * weight) AS mass"),
            F.expr("min(needed) AS needed"),
        )
        .filter("mass >= needed")
    )
    covering_starts = """sequence(
        greatest(0, position + width - length), greatest(0, least(position, n_words - length)))"""
    return (
        hits.selectExpr(*group_keys, "needed", "inline(hits)")
        .selectExpr("*", f"explode({covering_starts}) AS start")
        .groupBy(*group_keys, "needed", "start")
        .agg(F.expr("sum(weight * weight) AS mass"))
        .filter("mass >= needed")
        .groupBy(*group_keys)
        .agg(F.expr("sort_array(collect_list(start)) AS starts"))
    )


def _build_window_shingles(
    texts: DataFrame, starts: DataFrame, widths: list[int]
) -> DataFrame:
    joined = skew_safe_join(texts, starts, DOCUMENT_KEY, match_nulls=True)
    deduped = dedup_keep_first(joined, [*DOCUMENT_KEY, "length"], DOCUMENT_KEY)
    windows = """inline(transform(starts, first -> struct(
        bigint(first) AS start,
        array_distinct(slice(all_shingles, first + 1, length - width + 1)) AS shingles)))"""
    shingled = with_columns_evaluated_once(
        deduped, words=_WORDS, all_shingles=_shingles_sql(widths)
    )
    return shingled.selectExpr(*DOCUMENT_KEY, "length", windows)
