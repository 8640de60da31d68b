"""Incremental ingestion and streaming aggregation of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow.functions.epoch import utc_date
from recordflow.operators.joins import left_enrich
from recordflow.operators.ordering import running_totals
from recordflow.plans.movies import pivot_star_counts, get_star_columns, bucket_ratings
from recordflow.plans.ratings import HAS_PLAUSIBLE_TIME, IS_VALID
from recordflow.sources.deliveries import (
    RATING_FEED,
    read_empty_deliveries,
    scan_distinct_ratings,
    scan_ratings,
    stream_deliveries,
)
from recordflow.sources.loading import BatchLoader
from recordflow.sources.schemas import RATING_COLUMNS, TABLE_SCHEMAS
from recordflow.sources.tables import MergeRule, ParquetTable, Table
from recordflow.streaming.batches import apply_each_batch, start_append_stream
from recordflow.workspace import scratch_table

_LEDGER_SCHEMA = "file_id bigint, arrived_at timestamp_ntz, rows_loaded bigint"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class IncrementalRatings:
    """Append incoming files to a ratings table exactly once, tracked in a ledger under ``path``.

    The target can be a warehouse or database table and may already contain rows. By default it is
    also stored under ``path``. Ratings and their ledger entries (one per file) are written in the
    same load, so after a crash the next call restores consistency between the ledger and the table.
    Each batch of at most ``batch_rows`` rows is logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table | None = None,
        batch_rows: int | None = None,
    ):
        self.spark = spark
        self.table = table or ParquetTable(spark, f"{path}/ratings")
        self._loader = BatchLoader(spark, self.table, path, batch_rows)

    def start(self, ratings: DataFrame) -> None:
        """Overwrite the table with an initial load and clear the file ledger."""
        self._prepare()
        self._loader.load(ratings.selectExpr(*RATING_COLUMNS), "overwrite")
        self._loader.receipts.clear()

    def append(self, rating_files: DataFrame) -> None:
        """Append well-formed records from files whose IDs are not yet in the ledger."""
        self._prepare()
        new_files = rating_files.join(self._loader.receipts.read(), "file_id", "anti")
        new_files = scratch_table(new_files, "new-files")
        if not new_files.isEmpty():
            self._load_files(new_files, None)

    def load(self, rating_files: DataFrame, checkpoint_dir: str) -> None:
        """Append a stream of files, tracking processed files in ``checkpoint_dir``."""
        self._prepare()
        apply_each_batch(rating_files, checkpoint_dir, self._load_files)

    def follow(
        self, input_dir: str, checkpoint_dir: str, files_per_batch: int = 1000
    ) -> None:
        """Ingest a directory of raw files via :meth:`load`, adding empty files to the ledger too."""
        self.load(
            stream_deliveries(self.spark, input_dir, files_per_batch), checkpoint_dir
        )
        self.append(read_empty_deliveries(self.spark, input_dir))

    def read(self) -> DataFrame:
        """Return the ratings loaded so far."""
        return self.table.read()

    def file_ledger(self) -> DataFrame:
        """Return each file's row count and row range by arrival order, including malformed files."""
        order_by = ["arrived_at", "file_id"]
        offsets = running_totals(
            self._loader.receipts.read(), [], order_by, {"rows": "rows_loaded"}
        )
        return offsets.selectExpr(
            "file_id",
            "rows_loaded",
            "rows_before AS row_from",
            "row_from + rows_loaded AS row_to",
        )

    def batch_ledger(self) -> DataFrame:
        """Return each batch's start time, duration in seconds and appended row range."""
        return self._loader.progress()

    def _prepare(self) -> None:
        self._loader.receipts.create_if_missing(StructType.fromDDL(_LEDGER_SCHEMA))
        self._loader.resume()
        if not self.table.exists():
            self.table.write(
                self.spark.read.schema(TABLE_SCHEMAS["film_ratings"]).parquet(),
                "append",
            )

    def _load_files(self, files: DataFrame, batch_id: str | None) -> None:
        rows_loaded = f"coalesce({RATING_FEED.row_count}, 0L) AS rows_loaded"
        ledger_entries = files.selectExpr("file_id", "arrived_at", rows_loaded)
        self._loader.load(
            scan_ratings(files).selectExpr(*RATING_COLUMNS),
            "append",
            ledger_entries,
            batch_id,
        )


def load_distinct_ratings(
    rating_files: DataFrame, path: str, checkpoint_dir: str
) -> DataFrame:
    """Append deduplicated ratings to the table at ``path`` and return the table.

    Duplicates can arrive arbitrarily late, so deduplication state is kept on disk indefinitely.
    """
    spark = rating_files.sparkSession
    deduplicated = scan_distinct_ratings(rating_files).dropDuplicates()
    start_append_stream(
        deduplicated, path, checkpoint_dir, _ROCKSDB_STATE_CONF
    ).awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS["film_ratings"]).parquet(path)


def run_star_counts_stream(
    ratings: DataFrame, table: ParquetTable, checkpoint_dir: str
) -> None:
    """Merge streaming ratings into a table of counts per movie and star value."""
    bucketed = bucket_ratings(ratings)
    merge_rule = MergeRule(["movie_id"])
    table.create_if_missing(pivot_star_counts(bucketed).schema)
    apply_each_batch(
        bucketed,
        checkpoint_dir,
        lambda batch, batch_id: table.merge(
            pivot_star_counts(batch), merge_rule, batch_id
        ),
    )


def build_star_counts_report(
    table: ParquetTable, cleaned_catalog: DataFrame
) -> DataFrame:
    """Return the counts from :func:`run_star_counts_stream` with an ``in_catalog`` flag."""
    catalog_ids = (
        cleaned_catalog.select("id").distinct().selectExpr("id", "TRUE AS known")
    )
    return left_enrich(table.read(), catalog_ids, "movie_id", "id").selectExpr(
        "movie_id", "known IS NOT NULL AS in_catalog", *get_star_columns()
    )


def run_daily_totals_stream(
    ratings: DataFrame, table: ParquetTable, checkpoint_dir: str
) -> None:
    """Merge streaming ratings into a table of daily totals keyed by UTC event date."""
    increments = ratings.filter(HAS_PLAUSIBLE_TIME).selectExpr(
        f"{utc_date('epoch_s')} AS rating_day",
        "1L AS row_count",
        f"if({IS_VALID}, 1L, 0L) AS valid_ratings",
        f"if({IS_VALID}, rating, 0D) AS stars",
    )
    table.create_if_missing(increments.schema)
    merge_rule = MergeRule(["rating_day"])
    apply_each_batch(
        increments,
        checkpoint_dir,
        lambda batch, batch_id: table.merge(batch, merge_rule, batch_id),
    )


def build_daily_report(table: ParquetTable) -> DataFrame:
    """Return the totals from :func:`run_daily_totals_stream` with each day's mean valid rating."""
    return table.read().selectExpr(
        "* EXCEPT (stars)", "try_divide(stars, valid_ratings) AS mean_rating"
    )
