"""Schemas of the three sources, as raw files and as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The catalog CSV's columns, in file order. All are read as strings and cast later.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
CATALOG_CSV_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)

RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")
RATINGS_CSV_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
RATING_COLUMNS = ("user_id", "movie_id", "rating", "epoch_s")

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, file_text string"
)

TABLE_SCHEMAS = {
    "film_records": "record_pos bigint, record_json string",
    "film_catalog": "catalog_pos bigint, "
    + CATALOG_CSV_SCHEMA.replace(" id string", " id bigint"),
    "film_ratings": "user_id bigint, movie_id bigint, rating double, epoch_s bigint",
    "record_files": DELIVERY_SCHEMA,
    "catalog_files": DELIVERY_SCHEMA,
    "rating_files": DELIVERY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw text table with :func:`read_table` and rebalance it for parsing.

    The text is compact but expensive to parse, so compressed split size is a poor measure of cost.
    Rebalancing on the unique first column lets Spark size partitions by the text itself.
    """
    df = read_table(spark, data_dir, table_name)
    return df.hint("rebalance", df.columns[0])
