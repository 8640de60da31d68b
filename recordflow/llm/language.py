"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Vectors
are clustered per language, so that one language may have several scripts or styles, and a text is
assigned the language of the centroid with the highest cosine similarity. A text is rejected if it
lies much farther from that centroid than training texts of a similar size do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.batches import slice_text_batches
from recordflow.llm.frames import nested_literal
from recordflow.operators.ordering import top_per_group

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 10
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, stored as matrix columns, and their language labels.

    ``typical[centroid, size]`` is the median cosine similarity of the language's training texts
    whose distinct feature count has bit length ``size``.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    typical: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Document frequencies and median similarities use the full dataset. Only the centroids are fitted
    on a sample: each language's ``sample_per_language`` distinct texts with the lowest hashes. The
    model is broadcast, so exceeding ``MAX_CENTROIDS`` centroids (256 MB) raises ``ValueError``.
    """
    labelled_df = labelled_df.selectExpr("string(lang) AS lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    sample_df = _sample_per_language(
        labelled_df, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _compute_idf(labelled_df)
    vectors_df = sample_df.mapInArrow(
        partial(_vectorize_batches, idf),
        "lang string, draw bigint, features array<int>, weights array<float>",
    )
    clusters_df = vectors_df.groupBy("lang").applyInArrow(
        lambda group: _fit_spherical_kmeans(group, centroids_per_language),
        "lang string, number bigint, total binary",
    )
    languages, centroids = _prune_centroids(sorted(clusters_df.collect()))
    median_cosines = np.zeros((len(languages), _FEATURE_BITS + 2))
    model = LanguageModel(languages, idf, centroids, median_cosines)
    return replace(model, typical=_compute_median_cosines(labelled_df, model))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, tolerance: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``nearest`` language, cosine ``score``, ``rejected`` and ``lang`` per row.

    A text is ``rejected`` if its score is at most ``tolerance`` times the training median. ``lang``
    is ``und`` for rejected texts and the nearest language otherwise. If the text is null or has no
    letters, or the model is empty, ``nearest`` is ``und`` and the score is 0. Ties between
    centroids are broken alphabetically by language. Ids are only passed through.
    """
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    return _predict_nearest_language(texts_df, model, "doc_id bigint").selectExpr(
        "doc_id",
        "nearest",
        "score",
        f"score <= {tolerance} * typical AS rejected",
        f"if(rejected, '{UNDETERMINED}', nearest) AS lang",
    )


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the lowest hash (``draw``) per language.

    Hashes are first counted in 64 tiers, each twice as wide as the one below. Only the tiers needed
    to fill the sample are ranked: up to about twice the sample size, however large the language is.
    """
    hashed_df = labelled_df.selectExpr("lang", "xxhash64(text) AS draw", "text")
    tier = F.expr("length(bin(draw ^ shiftleft(1L, 63)))")
    required_tiers_df = (
        hashed_df.select("lang", "draw")
        .distinct()
        .groupBy("lang", tier.alias("tier"))
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY lang ORDER BY tier) - count AS lower"
        )
        .filter(f"lower < {sample_size}")
    )
    max_tier_by_lang = dict(
        required_tiers_df.groupBy("lang").max("tier").take(max_languages + 1)
    )
    if len(max_tier_by_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; use fewer centroids for each"
        )
    max_tier = F.try_element_at(
        nested_literal(max_tier_by_lang, "map<string, bigint>"), F.col("lang")
    )
    candidates_df = hashed_df.filter(tier <= max_tier).distinct()
    return top_per_group(candidates_df, ["lang"], ["draw"], sample_size).drop("place")


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    counts_df = labelled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, texts bigint"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in a partition; index ``_NUM_FEATURES`` holds the row count."""
    doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in slice_text_batches(batches):
        doc_freqs[:-1] += np.bincount(
            _count_terms(batch["text"])[1], minlength=_NUM_FEATURES
        )
        doc_freqs[-1] += len(batch)
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        [seen_features, doc_freqs[seen_features]], ["feature", "texts"]
    )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as sparse COO arrays (rows, features, counts), sorted by row."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.arange(len(padded), dtype=np.uint32).repeat(
        [len(text) for text in padded]
    )
    is_letter = np.char.isalpha(code_points.view("U1"))
    code_points = np.where(is_letter, code_points, np.uint32(_SPACE))
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        # An n-gram lies within one space-padded word if it has a letter at its middle.
        in_word = (
            is_letter[(length - 1) // 2 :][: len(hashes)]
            | is_letter[length // 2 :][: len(hashes)]
        )
        keys.append(
            (rows[: len(hashes)] << _FEATURE_BITS | hashes >> (32 - _FEATURE_BITS))[
                in_word
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        unique_keys >> _FEATURE_BITS,
        (unique_keys & (_NUM_FEATURES - 1)).astype(np.int32),
        counts,
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as sparse CSR arrays (offsets, features, weights)."""
    rows, features, counts = _count_terms(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.bincount(rows, weights * weights)).astype(np.float32)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
    return offsets, features, weights / norms[rows]


def _vectorize_batches(
    idf: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        offsets, *flat_arrays = _compute_tfidf_vectors(batch["text"], idf)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        column_names = ["lang", "draw", "features", "weights"]
        yield pa.record_batch(
            [batch["lang"], batch["draw"], *list_arrays], column_names
        )


def _fit_spherical_kmeans(sample: pa.Table, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample and return each cluster's vector sum."""
    sample = sample.sort_by("draw")
    feature_lists = sample["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    weights = sample["weights"].combine_chunks().flatten().to_numpy()
    assignments = np.arange(len(sample)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[rows] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        )
        sums = sums.reshape(num_clusters, _NUM_FEATURES)
        cosines = [
            np.bincount(rows, weights * c[features], len(sample))
            for c in _l2_normalize(sums)
        ]
        prev_assignments = assignments
        assignments = np.argmax(cosines, axis=0)
        if (assignments == prev_assignments).all():
            break
    serialized_sums = [cluster_sum.astype(np.float32).tobytes() for cluster_sum in sums]
    labels = [sample["lang"][0].as_py()] * num_clusters
    return pa.table(
        {"lang": labels, "number": np.arange(num_clusters), "total": serialized_sums}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _prune_centroids(clusters: list) -> tuple[tuple[str, ...], np.ndarray]:
    """Drop empty clusters and those closer to another language's mean (mislabelled texts)."""
    labels = np.array([cluster.lang for cluster in clusters], object)
    sums = np.frombuffer(b"".join(cluster.total for cluster in clusters), np.float32)
    sums = sums.reshape(-1, _NUM_FEATURES)
    centroids = _l2_normalize(sums)
    language_means = _l2_normalize((labels[:, None] == labels) @ sums)
    cosines = centroids @ language_means.T
    same_lang_cosines = cosines.diagonal()
    is_valid = (same_lang_cosines > 0) & (
        same_lang_cosines >= cosines.max(axis=1, initial=0) - 1e-5
    )
    return tuple(labels[is_valid]), np.ascontiguousarray(centroids[is_valid].T)


def _compute_median_cosines(labelled_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the median score of correctly classified texts per language and size bucket.

    Empty buckets are imputed from the nearest non-empty one.
    """
    median_rows = (
        _predict_nearest_language(labelled_df, model, "lang string")
        .filter("lang = nearest")
        .groupBy("lang", "size")
        .agg(F.expr("percentile(round(score, 3), 0.5) AS median"))
        .collect()
    )
    median_cosines = np.zeros_like(model.typical)
    for centroid_idx, language in enumerate(model.languages):
        median_by_size = {
            row.size: row.median for row in median_rows if row.lang == language
        }
        for size in range(median_cosines.shape[1] if median_by_size else 0):
            nearest = min(
                sorted(median_by_size), key=lambda other_size: abs(other_size - size)
            )
            # A short text's cosine similarity grows with the square root of its feature count.
            median_cosines[centroid_idx, size] = median_by_size[nearest] * min(
                1, 2 ** ((size - nearest) / 2)
            )
    return median_cosines


def _predict_nearest_language(
    texts_df: DataFrame, model: LanguageModel, passthrough_schema: str
) -> DataFrame:
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(vars(model))
    schema = (
        f"{passthrough_schema}, nearest string, score double, size int, typical double"
    )
    return texts_df.mapInArrow(partial(_classify_batches, broadcast_model), schema)


def _classify_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    for batch in slice_text_batches(batches):
        offsets, features, weights = _compute_tfidf_vectors(batch["text"], model.idf)
        predictions = []
        for start, end in pairwise(offsets.tolist()):
            size = (end - start).bit_length()
            if size and model.languages:
                cosines = weights[start:end] @ model.centroids.take(
                    features[start:end], axis=0
                )
                best_idx = cosines.argmax()
                score = min(1.0, round(float(cosines[best_idx]), 6))
                predictions.append(
                    (
                        model.languages[best_idx],
                        score,
                        size,
                        model.typical[best_idx, size],
                    )
                )
            else:
                predictions.append((UNDETERMINED, 0.0, size, 0.0))
        nearest, scores, sizes, median_cosines = zip(*predictions)
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [
                *passthrough.columns,
                nearest,
                scores,
                pa.array(sizes, pa.int32()),
                median_cosines,
            ],
            [*passthrough.column_names, "nearest", "score", "size", "typical"],
        )
