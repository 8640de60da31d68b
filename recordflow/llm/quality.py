"""Score document quality by divergence from a language profile, using only built-in Spark functions.

A language profile consists of two histograms: the relative frequencies of character classes and
of the most common words. These are stable for prose regardless of topic, but differ for
symbol-heavy text, all-caps text, tables and keyword lists. The difference is measured with the
Jensen-Shannon distance.

Profiles are stored in a table. A small table is inlined into the query plan, so scoring and
filtering need no shuffle; a large one is joined instead, with identical results.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.sql import is_in, literal
from recordflow.llm.frames import (
    nested_literal,
    with_columns_evaluated_once,
    materialize,
)
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import dedup_keep_first, top_per_group

# Each character counts toward the first class it matches; unmatched characters form an extra class.
CHARACTER_CLASSES = {
    "plain": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"[\x20\x09-\x0D]",
    "punctuation": r"""[.,;:'"()\-\p{Pd}\p{Pi}\p{Pf}、。，]""",
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
}
REPEAT_WINDOW = 5
MAX_INLINE_PROFILES = 200

# Limits on plan and shuffle size when finding common words. They do not affect the result.
MAX_PREFILTER_LANGUAGES = 100
NUM_CANDIDATE_WORDS = 256
WORD_BUCKETS = 4096
MIN_SAMPLE_COUNT = 10

_TEXT = "coalesce(row.text, '')"
_WORDS = r"array_remove(split(text, '\\s+'), '')"
# Sample the word after a random position in the text, wrapping around to the first word.
_DRAWN_WORD = r"""regexp_extract(
    substr(text, 1 + int(rand(0) * n_chars)) || ' ' || text, '\\s(\\S{1,64})')"""
_PROFILES_TYPE = """array<struct<
    lang string, char_shares array<double>, words array<string>, word_shares array<double>>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    The base rules reject documents with too few words or too many words in repeated n-grams.
    Both distances must also be within their thresholds. Short texts are noisy, so histograms with
    fewer than ``min_histogram_chars`` characters or ``min_histogram_words`` words are not checked;
    otherwise the threshold is raised by the divergence expected from sampling noise. Prose may
    contain numbers, so digits also raise the character threshold, up to ``quoted_digits`` digits
    or ``quoted_digit_share`` of the characters, whichever is greater.

    For a text with no common words, the distance depends on their share in the profile. A text
    therefore also fails if it has less than ``min_common_fraction`` of that share, unless the
    probability of prose of the same length having so few could exceed ``max_chance``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_histogram_chars: int = 40
    min_histogram_words: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.33
    quoted_digits: int = 64
    quoted_digit_share: float = 0.25
    min_common_fraction: float = 0.25
    max_chance: float = 0.001


def language_profiles(
    docs: DataFrame, common_words: int = 24, min_documents: int = 5
) -> DataFrame:
    """Build a profile for each ``lang``, with its document count in ``documents``.

    ``char_shares`` and ``word_shares`` are the typical relative frequencies of the character classes
    and the common ``words``; the last element of each covers everything else. Character shares are
    medians across documents, which makes them robust to outliers. Every language with at least
    ``min_documents`` non-empty texts gets a profile. If none qualifies, all documents are pooled
    into a single profile with a null ``lang``.
    """
    texts = docs.selectExpr("string(lang) AS lang", "text").filter("text <> ''")
    corpus = texts.filter("lang IS NOT NULL")
    char_profiles = _compute_character_shares(corpus, min_documents)
    if char_profiles.isEmpty():
        corpus = texts.selectExpr("string(NULL) AS lang", "text")
        char_profiles = _compute_character_shares(corpus, 1)
    word_profiles = _find_common_words(corpus, char_profiles, common_words)
    profiles = skew_safe_join(
        char_profiles, word_profiles, ["lang"], "left", match_nulls=True
    ).selectExpr(
        *char_profiles.drop("drawn").columns,
        "coalesce(words, array()) AS words",
        "coalesce(word_shares, array(1D)) AS word_shares",
    )
    return materialize(profiles, "language-profiles")


def assess_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept`` and distances for each row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by 5-grams that occur more than once).

    Language labels can be wrong, so each document is compared with the profile it shares the most
    common words with, reported as ``profile_lang``. Ties go to its own ``lang``, then to the language
    with more documents. This also applies when the label is null or has no profile, so prose that
    resembles no profile can fail. Null or empty text fails the base rules. Rows are evaluated
    independently, regardless of their ids.
    """
    return _compute_quality_metrics(docs, profiles, rules).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.col("profile.lang").alias("profile_lang"),
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that :func:`assess_quality` marks as ``kept``."""
    return (
        _compute_quality_metrics(docs, profiles, rules).filter("kept").select("row.*")
    )


def _compute_character_shares(texts: DataFrame, min_documents: int) -> DataFrame:
    """Compute median character class shares per language, falling back to means if all are 0.

    The same pass samples one word from each text and stores the most frequent samples in ``drawn``.
    """
    shares = [
        f"char_counts[{index}] / n_chars" for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    medians = ", ".join(f"percentile(round({share}, 3), 0.5)" for share in shares)
    means = ", ".join(f"avg({share})" for share in shares)
    typical_shares = f"if(greatest({medians}) > 0, array({medians}), array({means}))"
    normalized_shares = "transform(shares, share -> share / aggregate(shares, 0D, (total, n) -> total + n))"
    top_samples = (
        f"approx_top_k(word, {NUM_CANDIDATE_WORDS}, {8 * NUM_CANDIDATE_WORDS}) AS drawn"
    )
    languages = (
        _with_character_counts(texts)
        .selectExpr("*", f"{_DRAWN_WORD} AS word")
        .groupBy("lang")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr(f"{typical_shares} AS shares"),
            F.expr(top_samples),
        )
        .filter(f"documents >= {min_documents}")
        .selectExpr("lang", "documents", f"{normalized_shares} AS char_shares", "drawn")
    )
    return materialize(languages, "character-shares")


def _find_common_words(texts: DataFrame, languages: DataFrame, limit: int) -> DataFrame:
    """Return each language's most frequent ``words`` and their exact ``word_shares``.

    Most distinct words are rare, and every task would shuffle a count for each. To avoid this, a
    language is prefiltered if its sampled (``drawn``) words are much more frequent than an average
    hash bucket: only those words are counted individually, and the rest by bucket. A bucket's count
    is an upper bound for its words, so the ranking is exact unless it contains a bucket. In that
    case the language is recounted without bucketing.
    """
    min_count = f"greatest({MIN_SAMPLE_COUNT}, 4 * documents / {WORD_BUCKETS})"
    prefilter_candidates = (
        languages.filter(f"get(drawn, {limit - 1}).count >= {min_count}")
        .orderBy(F.desc("documents"), "lang")
        .select("lang", "drawn.item")
        .take(MAX_PREFILTER_LANGUAGES)
    )
    if not prefilter_candidates:
        return _rank_words(texts, {}, limit)
    ranked = materialize(
        _rank_words(texts, dict(prefilter_candidates), limit), "common-words"
    )
    has_bucket = F.array_contains("words", "")
    langs_to_recount = [
        row.lang for row in ranked.filter(has_bucket).select("lang").collect()
    ]
    if not langs_to_recount:
        return ranked
    return ranked.filter(~has_bucket).union(
        _rank_words(texts.filter(_language_condition(langs_to_recount)), {}, limit)
    )


def _language_condition(langs: Collection[str | None]) -> str:
    """Build a SQL predicate for ``langs``. ``None`` denotes the pooled corpus and only occurs alone."""
    return "lang IS NULL" if None in langs else is_in("lang", langs)


def _rank_words(
    texts: DataFrame, drawn: Mapping[str | None, list[str]], limit: int
) -> DataFrame:
    """Run one pass of :func:`_find_common_words`. Buckets rank as empty strings, so they win ties."""
    candidate_words = sorted({word for words in drawn.values() for word in words})
    is_rare = f"{_language_condition(drawn)} AND word IS NOT NULL AND NOT {is_in('word', candidate_words)}"
    # A null sentinel word holds the total word count, so it ranks first.
    counts = (
        with_columns_evaluated_once(texts, words=_WORDS, n_words="size(words)")
        .filter("n_words > 0")
        .selectExpr("lang", "n_words", "explode(concat(words, array(NULL))) AS word")
        .selectExpr(
            "*", f"if({is_rare}, pmod(hash(word), {WORD_BUCKETS}), NULL) AS bucket"
        )
        .groupBy("lang", "bucket", F.expr("if(bucket IS NULL, word, '') AS word"))
        .agg(F.expr("sum(if(word IS NULL, n_words, 1)) AS uses"))
    )
    other_count = "aggregate(common.uses, total, (rest, n) -> rest - n)"
    shares = f"transform(concat(common.uses, array({other_count})), n -> n / total)"
    return (
        top_per_group(counts, ["lang"], [F.desc("uses"), "word"], limit + 1)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(place, word, uses))) AS ranked"))
        .selectExpr(
            "lang", "ranked[0].uses AS total", f"slice(ranked, 2, {limit}) AS common"
        )
        .selectExpr("lang", "common.word AS words", f"{shares} AS word_shares")
    )


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_chars`` and ``char_counts``.

    Unicode classes are slow to match, so spaces and a-z are counted and removed first. Each class
    is then removed in turn, which keeps the later scans short.
    """
    column_exprs = {
        "n_chars": "length(text)",
        "blanks": "octet_length(text) - octet_length(replace(text, ' ', ''))",
        "rest": f"regexp_replace(text, '[ {ascii_lowercase}]+', '')",
    }
    ascii_counts = {"plain": "n_chars - blanks - length(rest)", "space": "blanks"}
    count_exprs, source_col = [], "rest"
    for name, pattern in CHARACTER_CLASSES.items():
        column_exprs[f"without_{name}"] = (
            f"regexp_replace({source_col}, {literal(pattern + '+')}, '')"
        )
        count_exprs.append(
            f"{ascii_counts.get(name, 0)} + length({source_col}) - length(without_{name})"
        )
        source_col = f"without_{name}"
    counts_array = (
        f"CAST(array({', '.join(count_exprs)}, length({source_col})) AS array<bigint>)"
    )
    return with_columns_evaluated_once(texts, **column_exprs, char_counts=counts_array)


def _with_repeat_counts(worded: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting n-gram hashes, skipping the sort if no n-gram repeats."""
    ngram_words = ", ".join(
        f"words[first + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    return with_columns_evaluated_once(
        worded,
        windows=f"""if(n_words < {REPEAT_WINDOW}, array(), transform(
            sequence(0, size(words) - {REPEAT_WINDOW}), first -> xxhash64({ngram_words})))""",
        ordered="""if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (hashed, first) -> struct(hashed, first))))""",
        repeats="""sort_array(filter(ordered, (one, place) -> one.hashed IN (
            get(ordered, place - 1).hashed, get(ordered, place + 1).hashed)).first)""",
        n_repeat_words=f"""aggregate(
            transform(repeats, (first, n) -> least({REPEAT_WINDOW}, get(repeats, n + 1) - first)),
            0L, (total, covered) -> total + covered)""",
    )


def _with_profile(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``text``, ``words``, best ``profile`` and ``word_counts``."""
    rows = docs.selectExpr("struct(*) AS row", "string(lang) AS lang")
    top_profiles = profiles.orderBy(F.desc("documents"), "lang").take(
        MAX_INLINE_PROFILES + 1
    )
    if len(top_profiles) <= MAX_INLINE_PROFILES:
        matched = _match_profiles_inline(
            rows, [profile.asDict() for profile in top_profiles]
        )
    else:
        matched = _match_profiles_by_join(rows, profiles, top_profiles[0].lang)
    return with_columns_evaluated_once(
        matched,
        n_words="bigint(size(words))",
        uses="transform(profile.words, word -> size(common) - size(array_remove(common, word)))",
        word_counts="concat(uses, array(aggregate(uses, int(n_words), (rest, n) -> rest - n)))",
    )


def _match_profiles_inline(rows: DataFrame, profiles: list[dict]) -> DataFrame:
    """Match each row against all ``profiles``, which must be sorted by descending document count."""
    profiles_literal = nested_literal(profiles, _PROFILES_TYPE)
    vocabulary = sorted({word for profile in profiles for word in profile["words"]})
    match_scores = F.transform(
        profiles_literal,
        lambda profile, index: F.struct(
            F.size(F.array_intersect(profile["words"], "seen")).alias("overlap"),
            profile["lang"].eqNullSafe(F.col("lang")).alias("own"),
            (-index).alias("earliness"),
        ),
    )
    return with_columns_evaluated_once(
        rows,
        text=_TEXT,
        words=_WORDS,
        common=f"filter(words, word -> {is_in('word', vocabulary)})",
        seen="array_distinct(common)",
        profile=F.get(profiles_literal, -F.array_max(match_scores)["earliness"]),
    )


def _match_profiles_by_join(
    rows: DataFrame, profiles: DataFrame, largest_lang: str | None
) -> DataFrame:
    """Match each row against profiles sharing a word with it, its own language and ``largest_lang``."""
    key_columns = ["lang", "digest"]
    keyed_rows = rows.selectExpr("*", f"unhex(sha2({_TEXT}, 256)) AS digest")
    doc_words = (
        keyed_rows.selectExpr(*key_columns, f"{_TEXT} AS text")
        .selectExpr(*key_columns, f"explode(array_distinct({_WORDS})) AS word")
        .distinct()
    )
    vocabulary = profiles.selectExpr("lang AS fit", "explode(words) AS word")
    overlaps = (
        skew_safe_join(doc_words, vocabulary, ["word"])
        .selectExpr(*key_columns, "fit", "1 AS shared")
        .union(
            keyed_rows.selectExpr(
                *key_columns, f"explode(array(lang, {literal(largest_lang)}))", "0"
            )
        )
        .groupBy(*key_columns, "fit")
        .agg(F.expr("sum(shared) AS overlap"))
    )
    profile_sizes = profiles.selectExpr("lang AS fit", "documents")
    candidates = skew_safe_join(overlaps, profile_sizes, ["fit"], match_nulls=True)
    order_by = [
        F.desc("overlap"),
        F.expr("fit <=> lang").desc(),
        F.desc("documents"),
        "fit",
    ]
    best_matches = dedup_keep_first(candidates, key_columns, order_by).select(
        *key_columns, "fit"
    )
    matched = skew_safe_join(keyed_rows, best_matches, key_columns, match_nulls=True)
    profile_structs = profiles.selectExpr("lang AS fit", "struct(*) AS profile")
    return with_columns_evaluated_once(
        skew_safe_join(matched, profile_structs, ["fit"], match_nulls=True),
        text=_TEXT,
        words=_WORDS,
        common="filter(words, word -> array_contains(profile.words, word))",
    )


def _distance(unit: str) -> str:
    """Build SQL for the Jensen-Shannon distance (0 to 1) of the 'char' or 'word' histogram."""
    shares = f"transform({unit}_counts, amount -> amount / n_{unit}s)"
    terms = f"""zip_with({shares}, profile.{unit}_shares, (p, q) ->
        if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))"""
    divergence = f"aggregate({terms}, 0D, (total, term) -> total + term) / 2"
    return f"if(n_{unit}s > 0, sqrt(abs({divergence})), NULL)"


def _exceeds_distance_limit(
    unit: str, limit: float, min_units: int, tolerance: str = "0"
) -> str:
    """Build a SQL predicate for a distance above ``limit``, allowing for sampling noise.

    A sample of size n over k classes has an expected divergence of (k - 1) / (8 n ln 2) from its
    source distribution.
    """
    sampling_noise = f"(size({unit}_counts) - 1) / (8 * ln(2) * n_{unit}s)"
    exceeds_limit = f"pow({unit}_distance, 2) > {literal(float(limit) ** 2)} + {sampling_noise} + {tolerance}"
    return f"if({unit}_distance IS NULL OR n_{unit}s < {min_units}, FALSE, {exceeds_limit})"


def _lacks_common_words(rules: QualityRules) -> str:
    """Build a SQL predicate for texts with significantly fewer common words than their profile.

    By the Chernoff bound, such a deviation in n words has probability at most exp(-n * KL divergence).
    """
    p = "(1 - element_at(word_counts, -1) / n_words)"
    q = "(1 - element_at(profile.word_shares, -1))"
    kl_divergence = f"""if({p} > 0, {p} * ln({p} / {q}), 0)
        + if({q} < 1, (1 - {p}) * ln((1 - {p}) / (1 - {q})), double('inf'))"""
    return f"""CASE WHEN word_distance IS NULL OR n_words < {rules.min_histogram_words} THEN FALSE
        WHEN {p} >= {literal(rules.min_common_fraction)} * {q} THEN FALSE
        ELSE exp(-n_words * ({kl_divergence})) <= {literal(rules.max_chance)} END"""


def _compute_quality_metrics(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    tokenized = with_columns_evaluated_once(
        _with_character_counts(_with_profile(docs, profiles)),
        lines=r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
    )
    metrics = _with_repeat_counts(tokenized)
    class_names = list(CHARACTER_CLASSES)
    # A class missing from the profile adds about half its share to the divergence.
    max_digits = f"greatest({rules.quoted_digits}, {literal(rules.quoted_digit_share)} * n_chars)"
    digit_tolerance = (
        f"least(char_counts[{class_names.index('digit')}], {max_digits}) / n_chars / 2"
    )
    is_char_outlier = _exceeds_distance_limit(
        "char", rules.max_char_distance, rules.min_histogram_chars, digit_tolerance
    )
    is_word_outlier = _exceeds_distance_limit(
        "word", rules.max_word_distance, rules.min_histogram_words
    )
    with_distances = with_columns_evaluated_once(
        metrics, char_distance=_distance("char"), word_distance=_distance("word")
    )
    return with_distances.selectExpr(
        "*",
        f"n_chars - char_counts[{class_names.index('space')}] AS word_chars",
        f"char_counts[{class_names.index('symbol')}] AS n_symbols",
        f"""n_words < {rules.min_words}
            OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed""",
        f"NOT (base_failed OR {is_char_outlier} OR {is_word_outlier} OR {_lacks_common_words(rules)}) AS kept",
    )
