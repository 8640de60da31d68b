"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_safe_join
from recordflow.workspace import new_scratch_path

# ``version`` is a hash of the text. It distinguishes rows with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "version")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text, replacing null text with an empty string."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return with_columns_evaluated_once(texts, version="xxhash64(text)")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(coalesce(text, '')) AS version",
        "struct(*) AS row",
    )


def join_documents(
    docs: DataFrame, doc_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join keyed documents to at most one small result row each, without sorting the texts.

    Uses a shuffle hash join: each task holds its partition of ``doc_results`` in memory, which is
    small relative to the texts it streams.
    """
    return skew_safe_join(
        docs, doc_results.hint("shuffle_hash"), DOCUMENT_KEY, how, match_nulls=True
    )


def with_columns_evaluated_once(
    df: DataFrame, **expressions: str | Column
) -> DataFrame:
    """Add columns that are evaluated once per row; each may reference the ones before it.

    The optimizer inlines ordinary expressions into the filters and loops that use them, but never
    inlines a partition-dependent (nondeterministic) one.
    """
    for name, expression in expressions.items():
        column = F.expr(expression) if isinstance(expression, str) else expression
        df = df.withColumn(name, F.when(F.spark_partition_id() >= 0, column))
    return df


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def build_literal_table(
    spark: SparkSession, rows: list[dict], fields: str
) -> DataFrame:
    """Build a small DataFrame from rows embedded in the query plan, with a broadcast hint."""
    rows_array = nested_literal(rows, f"array<struct<{fields}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(rows_array)))


def bisect_right_sql(bounds: Sequence[int], value: str) -> str:
    """Build SQL that counts the sorted bounds <= ``value`` by binary search; 0 for null."""
    if not bounds:
        return "0"
    bounds_array = f"CAST(split('{','.join(map(str, bounds))}', ',') AS array<bigint>)"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    return f"""aggregate(array({steps}), 0,
        (passed, step) -> if(get({bounds_array}, passed + step - 1) <= {value}, passed + step, passed))"""


def materialize(df: DataFrame, label: str, hashes: bool = False) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files and read it back.

    Set ``hashes`` for tables of hash values to disable Parquet dictionary encoding, since the
    writer would build dictionaries only to discard them.
    """
    return _stored(df, new_scratch_path(df.sparkSession, label), hashes)


@contextmanager
def temporary_table(
    df: DataFrame, label: str, hashes: bool = False
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Intended for large results."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    materialized = _stored(df, path, hashes)
    try:
        yield materialized
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _stored(df: DataFrame, path: str, hashes: bool) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.option("parquet.enable.dictionary", not hashes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup; otherwise files remain until the JVM garbage-collects their plan."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
