"""Helpers to stream files from a directory and write each micro-batch to a table exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from posixpath import basename
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.sources.files import build_stream_reader
from recordflow.sources.filesystem import Folder
from recordflow.sources.schemas import TABLE_SCHEMAS

POLL_SECONDS = 0.1

# Disable file sink log compaction so that each batch keeps its own list of files.
_NO_LOG_COMPACTION_CONF = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}
_stream_start_lock = Lock()


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``input_dir``, with a source table's schema."""
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(input_dir)
    )


def start_append_stream(
    stream_df: DataFrame, path: str, state_dir: str, default_conf: Mapping[str, str]
) -> StreamingQuery:
    """Start appending all available rows to a Parquet directory, committing each micro-batch.

    ``default_conf`` applies to this query only, and only for keys not already set in the session.
    """
    conf = stream_df.sparkSession.conf
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    with _stream_start_lock:
        unset_keys = [key for key in default_conf if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, default_conf[key])
        try:
            return writer.start(path, checkpointLocation=f"{state_dir}/checkpoint")
        finally:
            for key in unset_keys:
                conf.unset(key)


def apply_each_batch(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's DataFrame and unique batch ID.

    Works like ``foreachBatch`` without opening PySpark's callback port. The stream commits to a
    journal, and each batch is read back from only its committed files while the next one runs.
    After a crash, the latest batch may be replayed with the same ID and rows.
    """
    spark = stream_df.sparkSession
    journal_dir = f"{state_dir}/journal"
    commit_log = Folder(spark, f"{journal_dir}/_spark_metadata")
    applied_batches = Folder(spark, f"{state_dir}/applied")
    batch_number = len(applied_batches.names())
    is_running = True
    query = start_append_stream(
        stream_df, journal_dir, state_dir, _NO_LOG_COMPACTION_CONF
    )
    try:
        while is_running:
            is_running = not query.awaitTermination(POLL_SECONDS)
            while commit_log.has(str(batch_number)):
                entries = map(
                    json.loads, commit_log.read(str(batch_number)).splitlines()[1:]
                )
                files = (
                    f"{journal_dir}/{basename(entry['path'])}" for entry in entries
                )
                process_batch(
                    spark.read.schema(stream_df.schema).parquet(*files),
                    f"{query.id}-{batch_number}",
                )
                applied_batches.add(str(batch_number))
                batch_number += 1
    finally:
        query.stop()
    if commit_log.has(f"{batch_number}.compact"):
        raise RuntimeError(
            f"cannot apply batch {batch_number}; leave {[*_NO_LOG_COMPACTION_CONF]} unset"
        )
