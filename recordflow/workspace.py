"""Shared scratch storage and helpers for materializing intermediate results.

All data is stored under ``spark.checkpoint.dir``, which every executor can access,
so intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARQUET_CODEC = "zstd"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
ROWS_PER_TASK = 1_000_000

T = TypeVar("T")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/recordflow-{app_id}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch storage and read it back.

    Unlike :func:`checkpoint`, this allows column pruning and gives the optimizer accurate size
    statistics. Iterative algorithms need those statistics because a checkpoint inherits its plan's
    size estimate, which compounds with every iteration.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str, **options: str | int) -> int:
    """Write ``df`` to a new Parquet directory and return the row count observed while writing."""
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS rows")).write.options(
        **options
    ).parquet(path)
    return observation.get["rows"]


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to use all cores with at most ``ROWS_PER_TASK`` narrow rows each."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
