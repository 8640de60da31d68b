"""Suggest new synonym rules to handle schema drift in the scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json_values import value_to_array
from recordflow.functions.sql import literal, literals
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.ordering import dedup_keep_first
from recordflow.operators.records import merge_synonym_keys, explode_record_entries
from recordflow.plans import rules
from recordflow.workspace import checkpoint, run_concurrently

MIN_SCORE = 0.4

_KNOWN_FIELDS_EXPR = f"array({literals(rules.RECORD_FIELDS.values())})"
_IS_KNOWN = f"array_contains({_KNOWN_FIELDS_EXPR}, field)"

# A page describes a film if it has a film-specific field or an IMDb ID under any key.
_FILM_FIELDS = (rules.PARSED_FIELDS | rules.LIST_FIELDS).values()
_IS_FILM = f"""(arrays_overlap(map_keys(attrs), array({literals(_FILM_FIELDS)}))
    OR concat_ws(' ', map_values(attrs)) RLIKE {literal(rules.IMDB_ID_PATTERN)})"""

# Mask each word and number with one symbol to get an item's format: 'May 3, 1999' -> 'a 9, 9'.
_VALUE_SHAPE_EXPR = (
    r"regexp_replace(regexp_replace(item, r'[\p{L}\p{M}]+', 'a'), '[0-9]+', '9')"
)


def suggest_synonyms(records: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the best-matching known field, if any, for each unmapped key as ``suggested_key``.

    The ``score`` combines three metrics in [0, 1]. ``shape_similarity`` compares value formats,
    and ``value_overlap`` is the fraction of the key's items that also occur in the field. These
    alone cannot distinguish credit fields, so their mean is multiplied by ``exclusivity``: a
    synonym replaces its field, so the two co-occur far less often than expected by chance.
    Exclusivity is ignored when the key and field names have the ``same_letters``.

    All pages are included. Expected co-occurrence is computed separately for film and non-film
    pages, since a person's page lacks the known fields without using synonyms for them.
    """
    pages = checkpoint(merge_synonym_keys(records.select("attrs"), rules.SYNONYMS))
    similarity, exclusivity = run_concurrently(
        records.sparkSession,
        lambda: _compute_value_similarity(pages),
        lambda: _compute_exclusivity(pages),
    )
    normalized_key_exprs = (
        rf"lower(regexp_replace({column}, r'\PL', ''))"
        for column in ("field", "suggested_key")
    )
    score_expr = (
        "if(same_letters, 1, exclusivity) * (shape_similarity + value_overlap) / 2"
    )
    candidates = (
        similarity.join(exclusivity, ["field", "suggested_key"])
        .selectExpr(
            "*",
            f"{' = '.join(normalized_key_exprs)} AS same_letters",
            f"{score_expr} AS score",
        )
        .filter(f"score >= {min_score}")
    )
    return dedup_keep_first(candidates, ["field"], [F.desc("score"), "suggested_key"])


def _compute_value_similarity(pages: DataFrame) -> DataFrame:
    """Compare values by joining on hashed tokens. Fan-out is bounded by the few known fields."""
    tokens_expr = f"stack(2, TRUE, xxhash64({_VALUE_SHAPE_EXPR}), FALSE, xxhash64(item)) AS (is_shape, token)"
    token_counts = checkpoint(
        explode_record_entries(pages)
        .selectExpr("field", f"explode({value_to_array('value')}) AS item")
        .selectExpr("field", tokens_expr)
        .groupBy("field", "is_shape", "token")
        .count()
    )
    field_totals = (
        token_counts.filter("is_shape")
        .groupBy("field")
        .agg(F.expr("sum(`count`) AS total"))
    )
    token_shares = skew_safe_join(token_counts, field_totals, ["field"]).selectExpr(
        "field", "is_shape", "token", "`count` / total AS share"
    )
    known_shares = token_shares.filter(_IS_KNOWN).toDF(
        "suggested_key", "is_shape", "token", "known_share"
    )
    return (
        skew_safe_join(
            token_shares.filter(f"NOT {_IS_KNOWN}"), known_shares, ["is_shape", "token"]
        )
        .groupBy("field", "suggested_key")
        .agg(
            F.expr(
                "least(sum(if(is_shape, sqrt(share * known_share), 0)), 1) AS shape_similarity"
            ),
            F.expr("least(sum(if(is_shape, 0, share)), 1) AS value_overlap"),
        )
    )


def _compute_exclusivity(pages: DataFrame) -> DataFrame:
    """Score how rarely each unmapped key co-occurs with each known field, relative to chance."""
    # Append a null key to every page. Its counts give each known field's baseline frequency.
    unmapped_keys_expr = f"explode(array_append(array_except(keys, {_KNOWN_FIELDS_EXPR}), NULL)) AS field"
    cooccurrences = checkpoint(
        pages.selectExpr("map_keys(attrs) AS keys", f"{_IS_FILM} AS is_film")
        .selectExpr("*", unmapped_keys_expr)
        .selectExpr("*", f"explode({_KNOWN_FIELDS_EXPR}) AS suggested_key")
        .groupBy("is_film", "field", "suggested_key")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(array_contains(keys, suggested_key)) AS together"),
        )
    )
    # Two rows per known field, so this is always small enough to broadcast.
    baseline_rates = cooccurrences.filter("field IS NULL").selectExpr(
        "is_film", "suggested_key", "together / records AS usual"
    )
    # Add-one smoothing prevents high scores based on only a few pages.
    exclusivity_expr = (
        "greatest(0, 1 - (sum(together) + 1) / (sum(records * usual) + 1))"
    )
    return (
        cooccurrences.join(F.broadcast(baseline_rates), ["is_film", "suggested_key"])
        .groupBy("field", "suggested_key")
        .agg(
            F.expr(f"{exclusivity_expr} AS exclusivity"),
            F.expr("sum(records) AS records"),
        )
    )
