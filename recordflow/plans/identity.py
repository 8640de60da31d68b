"""Entity resolution for records and catalog rows, beyond exact IMDb ID matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.free_text import matches_any
from recordflow.operators.joins import skew_safe_join
from recordflow.operators.linking import cluster_by_keys, join_within_one_edit
from recordflow.operators.records import filter_by_keys
from recordflow.plans import rules
from recordflow.plans.records import identify_films, with_film_code, with_texts
from recordflow.workspace import checkpoint

# Lowercase the title and strip any trailing parenthetical, such as '(film)'.
_NORMALIZED_TITLE_EXPR = (
    r"lower(trim(regexp_replace(trim(title), r'\([^()]*\)\z', ''))) AS name"
)


def link_by_title(records: DataFrame, cleaned_catalog: DataFrame) -> DataFrame:
    """Find candidate catalog matches for film pages without a usable IMDb link.

    Titles must be within an edit distance of 1, and years may differ by at most 1.
    """
    unlinked = checkpoint(
        filter_by_keys(records, any_of=rules.DIRECTOR_KEYS, none_of=[rules.SERIES_KEY])
        .transform(with_film_code)
        .filter("imdb_id IS NULL")
        .transform(with_texts, {"title": "title", "year": "year"})
        .filter(matches_any("year", [r"^\d{4}\z"]))
        .selectExpr(
            "record_pos",
            _NORMALIZED_TITLE_EXPR,
            "explode(sequence(int(year) - 1, int(year) + 1)) AS year",
        )
        .filter("name <> ''")
    )
    films = checkpoint(
        cleaned_catalog.filter("release_date IS NOT NULL")
        .selectExpr(
            "catalog_pos",
            "imdb_id",
            _NORMALIZED_TITLE_EXPR,
            "year(release_date) AS year",
        )
        .filter("name <> ''")
    )
    candidates = join_within_one_edit(unlinked, films, "name", "year")
    return candidates.select("record_pos", "catalog_pos", "imdb_id", "edits")


def build_identity_clusters(
    records: DataFrame, cleaned_catalog: DataFrame
) -> DataFrame:
    """Cluster film pages and catalog rows connected by a shared IMDb ID, page URL or catalog ID.

    A cluster much larger than one page and one catalog row suggests a chain of incorrect links.
    """
    pages = with_texts(identify_films(records), {"url": "url"}).selectExpr(
        "struct('record' AS side, record_pos AS pos) AS member",
        "imdb_id AS code",
        "concat('page ', nullif(url, '')) AS own_key",
    )
    is_valid_imdb_id = matches_any("imdb_id", [rf"^{rules.IMDB_ID_PATTERN}\z"])
    catalog_rows = cleaned_catalog.selectExpr(
        "struct('catalog' AS side, catalog_pos AS pos)",
        f"if({is_valid_imdb_id}, imdb_id, NULL)",
        "concat('id ', id)",
    )
    members = cluster_by_keys(
        checkpoint(pages.union(catalog_rows)), "member", "code", "own_key"
    )
    cluster_sizes = members.groupBy("cluster").agg(F.expr("count(*) AS cluster_size"))
    return skew_safe_join(members, cluster_sizes, ["cluster"]).selectExpr(
        "member.*",
        "cluster.side AS cluster_side",
        "cluster.pos AS cluster_pos",
        "cluster_size",
    )
