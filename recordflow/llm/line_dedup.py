"""Remove near-duplicate lines with an exact set-similarity join using built-in Spark functions.

Each line is treated as a set of words. With words sorted rarest first, two similar lines must share
one of their first few, so only those prefixes are joined. Length, positional and bitmap filters
then prune most pairs, and the rest are verified on the actual words (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008; Sandes et al., "Bitmap Filter", 2020). None
of these filters produces false negatives.

One earlier match is enough to remove a line, which lets the pipeline avoid enumerating all pairs
within a group of duplicates:

1. Deduplicate identical lines, keeping the first occurrence, before counting or ranking words.
2. Use a semi join, which stops at the first match, to find the lines that have any candidate pair
   and the prefix words that produce one.
3. Verify those lines against the earliest lines for each such word, which resolves near duplicates.
4. Compare only the remaining lines against all of their earlier candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import any_true
from recordflow.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    to_keyed_rows,
    to_keyed_texts,
    with_columns_evaluated_once,
    materialize,
)
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import dedup_keep_first, top_per_group

_LINE_KEY = (*DOCUMENT_KEY, "line")
_DIGEST_COLUMNS = ("digest", "second_digest")

# Number of hash buckets for word counts. A collision can inflate a word's frequency, which affects
# performance but not correctness: any ordering works as long as all lines use the same one.
_FREQUENCY_BUCKETS = 1 << 20
# A task holds and shuffles at most one count per bucket, so coalescing partitions reduces the cost.
_PARTITIONS_PER_COUNT = 8
# A word's frequency level is 4 * log2(count). Words in 4,096 or more lines are hot keys: a semi
# join would put all those lines in one task, so they skip it and are always treated as candidates.
_HIGH_FREQUENCY_LEVEL = 48
# Lines with at least this many words saturate one bitmap and get a second.
_LONG_LINE_THRESHOLD = 64


def remove_repeated_lines(
    docs_df: DataFrame,
    threshold_pct: int = 80,
    report: str | None = None,
    first_pass_lines: int = 4,
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line in the corpus.

    Lines are split on line feeds and words on ASCII whitespace; matching is case-sensitive. Two
    lines match if the Jaccard similarity of their word sets is at least ``threshold_pct`` percent.
    Lines are ordered by ``doc_id`` and line number, and an earlier line counts even if it is itself
    removed. ``report`` names an optional output column for the zero-based removed line numbers.
    ``first_pass_lines`` sets how many lines per word are compared first, and does not affect the
    result.

    Every row is returned, with an empty text if all its lines are removed. Blank lines and null
    texts are unchanged. Null ids sort first, and texts that share an id are ordered by hash. Rows
    with the same id and text are treated as one document, so they all get the same result.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the similarity must be in (0, 100] percent")
    retained_lines_df = _find_lines_to_keep(
        to_keyed_texts(docs_df), threshold_pct, first_pass_lines
    )
    annotated_df = with_columns_evaluated_once(
        join_documents(to_keyed_rows(docs_df), retained_lines_df, "left"),
        lines=r"split(coalesce(row.text, ''), '\n')",
        removed=r"""filter(array_except(sequence(0, size(lines) - 1), coalesce(staying, array())),
            line -> lines[line] RLIKE '\\S')""",
    )
    deduped_text_sql = r"""if(size(removed) = 0, row.text, concat_ws('\n',
        transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])))"""
    row = F.col("row").withField("text", F.expr(deduped_text_sql))
    if report:
        row = row.withField(report, F.col("removed"))
    return annotated_df.select(row.alias("row")).select("row.*")


def _find_lines_to_keep(
    texts_df: DataFrame, threshold_pct: int, first_pass_lines: int
) -> DataFrame:
    """Return the line numbers of non-blank lines with no earlier match, per document."""
    distinct_df = materialize(
        _dedup_exact_lines(texts_df, threshold_pct), "first-lines", hashes=True
    )
    entries_df = materialize(
        _find_candidate_entries(distinct_df, threshold_pct),
        "suspect-entries",
        hashes=True,
    )
    candidate_lines_df = materialize(
        entries_df.select("id", "size", "origin.*").distinct(), "suspect-lines"
    )
    contents_df = materialize(
        _fetch_line_contents(candidate_lines_df, texts_df), "suspect-contents"
    )
    earliest_df = top_per_group(entries_df, ["token"], ["origin"], first_pass_lines)
    early_pairs_df = materialize(
        _find_candidate_pairs(entries_df, earliest_df, threshold_pct), "early-pairs"
    )
    early_matches_df = materialize(
        _verify_candidates(early_pairs_df, contents_df, threshold_pct), "matched-lines"
    )
    unmatched_df = entries_df.join(early_matches_df, "id", "anti")
    late_pairs_df = _find_candidate_pairs(unmatched_df, entries_df, threshold_pct).join(
        early_pairs_df, early_pairs_df.columns, "anti"
    )
    matches_df = early_matches_df.union(
        _verify_candidates(
            materialize(late_pairs_df, "late-pairs"), contents_df, threshold_pct
        )
    )
    duplicates_df = candidate_lines_df.join(matches_df, "id", "semi")
    return materialize(
        _exclude_line_numbers(distinct_df, duplicates_df), "staying-lines"
    )


def _exclude_line_numbers(lines_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Collect line numbers per document, omitting ``excluded_df`` (a subset of ``lines_df``)."""
    # Bitmaps are cheaper to aggregate than lists. Excluded lines appear twice, so XOR clears them.
    bitmaps_df = (
        lines_df.select(*_LINE_KEY)
        .union(excluded_df.select(*_LINE_KEY))
        .groupBy(*DOCUMENT_KEY, F.expr("line - line % 64 AS start"))
        .agg(
            F.expr("bit_xor(shiftleft(1L, line % 64)) AS bits"),
            F.expr("max(line) AS stop"),
        )
    )
    line_numbers_sql = (
        "filter(sequence(start, stop), line -> getbit(bits, line - start) = 1)"
    )
    return bitmaps_df.groupBy(*DOCUMENT_KEY).agg(
        F.expr(f"flatten(collect_list({line_numbers_sql})) AS staying")
    )


def _dedup_exact_lines(texts_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the first occurrence of each non-blank line, with its prefix.

    Counting and ranking both read the deduplication shuffle, which is much cheaper than
    materializing the tokens. Spark reuses the exchange as long as both need the same columns.
    """
    deduped_df = dedup_keep_first(
        _hash_lines(texts_df), _DIGEST_COLUMNS, _LINE_KEY
    ).filter("size(tokens) > 0")
    return _with_prefixes(
        deduped_df, _compute_frequency_levels(deduped_df), threshold_pct
    )


def _words(line_sql: str) -> str:
    """Build SQL for a line's distinct words; splitting on one character is faster than a regex."""
    whitespace = [f"chr({code})" for code in b"\t\v\f\r"]
    replaced_sql = reduce(
        lambda acc, char: f"replace({acc}, {char}, ' ')", whitespace, line_sql
    )
    # Checking for a character takes half as long as a no-op replace.
    normalized_sql = f"if({any_true(f'contains({line_sql}, {char})' for char in whitespace)}, {replaced_sql}, {line_sql})"
    return f"array_except(split({normalized_sql}, ' '), array(''))"


def _hash_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per line, with a 128-bit digest and a 32-bit token per distinct word.

    Token hashes may collide, which only makes the filters overestimate the overlap between lines.
    """
    # A generator also hashes each text only once. Unlike ``with_columns_evaluated_once``, it keeps
    # the plan deterministic; otherwise Spark would copy the derived frequency levels into every row.
    keyed_df = texts_df.withColumn("version", F.explode(F.array(F.xxhash64("text"))))
    lines_df = keyed_df.selectExpr(
        *DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line, content)"
    )
    return lines_df.selectExpr(
        *_LINE_KEY,
        *(
            f"xxhash64({seed}, content) AS {name}"
            for seed, name in enumerate(_DIGEST_COLUMNS)
        ),
        f"transform({_words('content')}, word -> hash(word)) AS tokens",
    )


def _compute_frequency_levels(lines_df: DataFrame) -> DataFrame:
    """Return a single row with an array of log-scaled frequency levels, indexed by hash bucket."""
    spark = lines_df.sparkSession
    num_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_COUNT
    )
    coalesced_df = lines_df.coalesce(
        max(spark.sparkContext.defaultParallelism, num_tasks)
    )
    # Add one extra row per bucket so that empty buckets still appear in the array.
    tokens_df = coalesced_df.selectExpr("explode(tokens) AS token").union(
        spark.range(_FREQUENCY_BUCKETS).selectExpr("int(id)")
    )
    packed_levels_sql = (
        "collect_list(bucket * 128 + least(127, int(4 * log2(greatest(count - 1, 1)))))"
    )
    return (
        tokens_df.groupBy(F.expr(f"token & {_FREQUENCY_BUCKETS - 1} AS bucket"))
        .count()
        .groupBy(F.expr("shiftright(bucket, 13) AS page"))
        .agg(
            F.expr(
                f"transform(sort_array({packed_levels_sql}), cell -> tinyint(cell % 128)) AS levels"
            )
        )
        .selectExpr(
            "flatten(sort_array(collect_list(struct(page, levels))).levels) AS levels"
        )
    )


def _with_prefixes(
    lines_df: DataFrame, levels_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Replace ``tokens`` with a line id, token count, rarest-token prefix and parity bitmaps.

    Each ``prefix`` element packs a token in its low 32 bits and its frequency level in the high 32.
    """

    def build_parity_sql(bit_sql: str) -> str:
        return f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({bit_sql}, token))"

    # Reference ``levels`` only once, so Spark inlines the lookup instead of copying it to each row.
    level_sql = f"bigint(levels[token & {_FREQUENCY_BUCKETS - 1}])"
    # Spark sorts an array without boxing only if its elements are non-nullable.
    sort_key_sql = f"coalesce(shiftleft({level_sql}, 32) | (token & {0xFFFFFFFF}L), 0L)"
    prefix_size_sql = (
        f"int(size(tokens) - (size(tokens) * {threshold_pct}L + 99) div 100 + 1)"
    )
    return lines_df.withColumn("levels", levels_df.scalar()).selectExpr(
        *_LINE_KEY,
        "monotonically_increasing_id() AS id",
        "size(tokens) AS size",
        f"slice(sort_array(transform(tokens, token -> {sort_key_sql})), 1, {prefix_size_sql}) AS prefix",
        f"{build_parity_sql('1L')} AS bitmap",
        f"if(size(tokens) < {_LONG_LINE_THRESHOLD}, NULL, {build_parity_sql('bigint(token < 0)')}) AS half_bitmap",
    )


def _explode_prefixes(lines_df: DataFrame) -> DataFrame:
    """Return one row per prefix token; ``rest`` counts the line's tokens from that one onward."""
    return lines_df.selectExpr(
        "*", "posexplode(prefix) AS (position, token)"
    ).selectExpr(
        "token", "id", "size", "size - position AS rest", "bitmap", "half_bitmap"
    )


def _candidate_pair_condition(threshold_pct: int) -> str:
    """Build the join condition for prefix entries ``a`` and ``b``.

    A true match always passes on its first shared token. Each word unique to one line flips one
    bit, so the Hamming distance between bitmaps is at most the number of such words. Long lines
    split their tokens into two halves, which are compared separately.
    """
    total_size_sql = "(bigint(a.size) + b.size)"
    half_xor_sql = "coalesce(a.half_bitmap ^ b.half_bitmap, 0L)"
    hamming_sql = (
        f"(bit_count({half_xor_sql}) + bit_count({half_xor_sql} ^ a.bitmap ^ b.bitmap))"
    )
    length_filter = (
        f"100L * least(a.size, b.size) >= {threshold_pct}L * greatest(a.size, b.size)"
    )
    positional_filter = f"{100 + threshold_pct}L * least(a.rest, b.rest) >= {threshold_pct} * {total_size_sql}"
    bitmap_filter = f"{100 + threshold_pct} * {hamming_sql} <= {100 - threshold_pct} * {total_size_sql}"
    # Evaluate the bitmap filter first because it is the most selective.
    return f"a.token = b.token AND {bitmap_filter} AND {length_filter} AND {positional_filter}"


def _find_candidate_entries(distinct_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the prefix entries that may match another line, with the line key as ``origin``.

    The filters are symmetric, so both lines of a match keep the entry for their first shared token.
    """
    min_hot_token = _HIGH_FREQUENCY_LEVEL << 32
    entries_df = _explode_prefixes(distinct_df).filter(
        f"token >= {1 << 32} AND token < {min_hot_token}"
    )
    candidates_df = entries_df.alias("a").join(
        entries_df.alias("b"),
        F.expr(f"{_candidate_pair_condition(threshold_pct)} AND a.id <> b.id"),
        "semi",
    )
    hot_lines_df = distinct_df.filter(f"element_at(prefix, -1) >= {min_hot_token}")
    hot_entries_df = _explode_prefixes(hot_lines_df).filter(f"token >= {min_hot_token}")
    line_keys_df = distinct_df.selectExpr(
        "id", f"struct({', '.join(_LINE_KEY)}) AS origin"
    )
    return candidates_df.union(hot_entries_df).join(line_keys_df, "id")


def _fetch_line_contents(
    candidate_lines_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    lines_agg = F.expr("collect_list(struct(id, size, line)) AS wanted")
    lines_by_doc_df = candidate_lines_df.groupBy(*DOCUMENT_KEY).agg(lines_agg)
    content_sql = "struct(one.id AS id, one.size AS size, lines[one.line] AS content)"
    return with_columns_evaluated_once(
        join_documents(texts_df, lines_by_doc_df), lines=r"split(text, '\n')"
    ).selectExpr(f"inline(transform(wanted, one -> {content_sql}))")


def _find_candidate_pairs(
    later_df: DataFrame, earlier_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the distinct (later, earlier) line id pairs whose prefix entries pass the filters."""
    # The token's hash is an extra join key; see skew_safe_join for the rationale.
    condition = f"{_candidate_pair_condition(threshold_pct)} AND hash(a.token) = hash(b.token) AND b.origin < a.origin"
    pairs_df = later_df.alias("a").join(earlier_df.alias("b"), F.expr(condition))
    return pairs_df.selectExpr("a.id AS id", "b.id AS other").distinct()


def _verify_candidates(
    candidates_df: DataFrame, contents_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ids of lines that meet the Jaccard threshold with at least one candidate."""
    other_contents_df = contents_df.toDF("other", "other_size", "other_content")
    pairs_df = skew_safe_join(
        skew_safe_join(candidates_df, contents_df, ["id"]), other_contents_df, ["other"]
    )
    # Both set sizes are known, so the intersection size follows from the union size.
    concatenated_df = with_columns_evaluated_once(
        pairs_df, both_lines="concat(content, ' ', other_content)"
    )
    return (
        with_columns_evaluated_once(
            concatenated_df, together=f"bigint(size({_words('both_lines')}))"
        )
        .filter(f"100 * (size - together + other_size) >= {threshold_pct} * together")
        .select("id")
        .distinct()
    )
