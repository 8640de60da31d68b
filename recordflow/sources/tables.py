"""Tables with atomic writes.

Spark's overwrite mode clears a directory before writing, so a failed load loses the existing rows,
and a merge cannot read the directory it replaces. A :class:`ParquetTable` therefore writes every
change to a new directory and only then commits a manifest of the table's current files.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.sql import quote
from recordflow.operators.counts import group_count
from recordflow.operators.joins import bitmap_semi_join
from recordflow.operators.shape import select_columns
from recordflow.sources.filesystem import Folder
from recordflow.workspace import PARQUET_CODEC, run_concurrently, write_and_count

log = logging.getLogger(__name__)

# 'overwrite' replaces a table's rows and schema; 'truncate' replaces only its rows.
WriteMode = Literal["errorifexists", "overwrite", "truncate", "append"]


class TableExistsError(RuntimeError):
    """Raised when the table to be created already exists."""


class Table(Protocol):
    """A persistent table with atomic writes.

    A write may include a batch ID, which is committed with it. Replaying the last batch is a
    no-op, so it is safe to retry after a crash.
    """

    name: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def schema(self) -> StructType: ...

    def count(self) -> int: ...

    def count_by(self, keys: Sequence[str], value_col: str) -> DataFrame: ...

    def last_batch(self) -> str | None: ...

    def write(
        self, df: DataFrame, mode: WriteMode, batch_id: str | None = None
    ) -> None: ...


class Target(Protocol):
    """A destination for named tables: a :class:`Warehouse` or a database."""

    def table(self, name: str) -> Table: ...


@dataclass(frozen=True)
class LoadReport:
    """A table's row count after a load, and the load's duration."""

    table: str
    rows: int
    seconds: float


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same keys, treating null keys as equal.

    Keeps the first row by the SQL ordering ``first_by``; if it is unset, sums the non-key columns.
    """

    keys: Sequence[str]
    first_by: str | None = None

    def reduce(self, df: DataFrame) -> DataFrame:
        """Return one row per key. Rows are reduced map-side before the shuffle."""
        keys = [quote(key) for key in self.keys]
        if self.first_by is None:
            value_cols = [quote(name) for name in df.columns if name not in self.keys]
            return df.groupBy(*keys).agg(
                *(F.expr(f"sum({name}) AS {name}") for name in value_cols)
            )
        row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {self.first_by})"
        return (
            df.selectExpr("*", f"{row_number} AS _place")
            .filter("_place = 1")
            .drop("_place")
        )


def write_table(
    df: DataFrame, table: Table, mode: WriteMode, batch_id: str | None = None
) -> LoadReport:
    """Write the DataFrame, then log and return the table's row count and the elapsed time."""
    start_time = time.monotonic()
    table.write(df, mode, batch_id)
    report = LoadReport(table.name, table.count(), time.monotonic() - start_time)
    log.info("%s holds %d rows after %.1f s", report.table, report.rows, report.seconds)
    return report


def prepare_write(df: DataFrame, table: Table, mode: WriteMode) -> DataFrame:
    """Check that the mode allows the write, and align columns to the table schema if it is kept."""
    if mode not in get_args(WriteMode):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "overwrite" or not table.exists():
        return df
    if mode == "errorifexists":
        raise TableExistsError(f"table {table.name} exists already")
    table_dtypes = {
        column.name: column.dataType.simpleString() for column in table.schema()
    }
    if dict(df.dtypes) != table_dtypes:
        raise ValueError(
            f"table {table.name} has the columns {table_dtypes}, not {dict(df.dtypes)}"
        )
    return select_columns(df, table_dtypes)


class ParquetTable:
    """A directory of Parquet files, tracked by numbered manifests in ``_versions``.

    Concurrent writers are not supported. Superseded files are never removed, so a DataFrame read
    before a change stays valid.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self._versions = Folder(spark, f"{self.path}/_versions")

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._versions.names())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        current = self._existing()
        return current.resolve(self._stored(current))

    def lookup(self, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows whose ``join_key`` occurs in ``keys_df``.

        If it is a merge key, rows are filtered before the merge rule is applied.
        """
        current = self._existing()
        if current.rule and join_key in current.rule.keys:
            return current.resolve(
                bitmap_semi_join(self._stored(current), keys_df, join_key)
            )
        return bitmap_semi_join(self.read(), keys_df, join_key)

    def schema(self) -> StructType:
        """Return the table's schema."""
        return self._existing().schema

    def count(self) -> int:
        """Return the row count, scanning the data only if the manifest does not record it."""
        row_count = self._existing().rows
        return self.read().count() if row_count is None else row_count

    def count_by(self, keys: Sequence[str], value_col: str) -> DataFrame:
        """Return the ``count`` of values in ``value_col`` for each combination of non-null keys."""
        return group_count(self.read(), keys, value_col)

    def last_batch(self) -> str | None:
        """Return the batch ID of the latest commit."""
        return self._current().batch

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._publish(_Version(schema=schema, rows=0))

    def clear(self) -> None:
        """Truncate the table."""
        self._publish(replace(self._existing(), parts=(), batch=None, rows=0))

    def write(
        self, df: DataFrame, mode: WriteMode, batch_id: str | None = None
    ) -> None:
        """Create, replace or append to the table. Appends use the table's merge rule, if any."""
        current = self._current()
        base_version = (
            current if mode == "append" else replace(current, parts=(), rule=None)
        )
        self._commit(base_version, df, mode, batch_id)

    def merge(
        self, changes: DataFrame, rule: MergeRule, batch_id: str | None = None
    ) -> None:
        """Upsert rows, creating the table if needed.

        Uses merge-on-read: only the reduced changes are written, and no existing rows are read.
        Readers apply the rule, at the cost of one shuffle, until :meth:`compact` is called.
        """
        self._commit(replace(self._current(), rule=rule), changes, "append", batch_id)

    def compact(self) -> None:
        """Rewrite all appends and merges as a single part that needs no merging on read."""
        current = self._existing()
        if len(current.parts) > 1:
            self._publish(
                replace(current, parts=()).with_part(*self._write_part(self.read()))
            )

    def _current(self) -> _Version:
        names = self._versions.names()
        if not names:
            return _Version()
        manifest = json.loads(self._versions.read(names[-1]))
        rule = MergeRule(**manifest["rule"]) if manifest.get("rule") else None
        return _Version(
            **manifest
            | {"schema": StructType.fromJson(manifest["schema"]), "rule": rule}
        )

    def _existing(self) -> _Version:
        current = self._current()
        if current.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return current

    def _stored(self, version: _Version) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in version.parts]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _commit(
        self,
        base_version: _Version,
        df: DataFrame,
        mode: WriteMode,
        batch_id: str | None,
    ) -> None:
        if batch_id is not None and batch_id == base_version.batch:
            return
        output_df = prepare_write(
            base_version.rule.reduce(df) if base_version.rule else df, self, mode
        )
        new_version = base_version.with_part(*self._write_part(output_df))
        self._publish(replace(new_version, schema=output_df.schema, batch=batch_id))

    def _write_part(self, df: DataFrame) -> tuple[str, int]:
        """Write a new part and return its name and row count."""
        part = uuid.uuid4().hex
        return part, write_and_count(
            df, f"{self.path}/{part}", compression=PARQUET_CODEC
        )

    def _publish(self, version: _Version) -> None:
        """Write the manifest for ``version`` as the successor of its base version."""
        number, rule = version.number + 1, version.rule and vars(version.rule)
        overrides = {
            "number": number,
            "schema": version.schema.jsonValue(),
            "rule": rule,
        }
        self._versions.add(f"{number:012d}.json", json.dumps(vars(version) | overrides))


class WideTable:
    """A table of any width, stored as column groups that each include its key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")

    def write(self, groups: Iterable[DataFrame]) -> None:
        """Atomically overwrite the table with the given column groups."""
        groups_by_name = {uuid.uuid4().hex: group for group in groups}
        writes = (
            partial(self._group(name).write, df, "overwrite")
            for name, df in groups_by_name.items()
        )
        run_concurrently(self.spark, *writes)
        self._versions.append(json.dumps(list(groups_by_name)))

    def read_groups(self) -> list[DataFrame]:
        """Read the column groups in their original order."""
        manifest_json = self._versions.latest()
        if manifest_json is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return [self._group(name).read() for name in json.loads(manifest_json)]

    def _group(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class Warehouse:
    """A directory with one :class:`ParquetTable` per subdirectory."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> ParquetTable:
        """Return a handle to the named table, which need not exist yet."""
        return ParquetTable(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class _Version:
    """A table snapshot. ``parts`` are its data directories; ``rows`` is its row count, if known."""

    number: int = 0
    schema: StructType | None = None
    parts: Sequence[str] = ()
    batch: str | None = None
    rule: MergeRule | None = None
    rows: int | None = None

    def with_part(self, part: str, row_count: int) -> _Version:
        """Return a copy with the part added.

        Merging into existing parts leaves the total row count unknown, as rows may be replaced.
        """
        if not self.parts:
            return replace(self, parts=[part], rows=row_count)
        total = None if self.rule or self.rows is None else self.rows + row_count
        return replace(self, parts=[*self.parts, part], rows=total)

    def resolve(self, stored_df: DataFrame) -> DataFrame:
        """Apply the merge rule to this version's rows; a single part is already reduced."""
        return (
            self.rule.reduce(stored_df)
            if self.rule and len(self.parts) > 1
            else stored_df
        )
