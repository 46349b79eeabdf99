"""Read the source tables with their declared schemas."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import reduce
from os import PathLike
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hopledger.session import run_concurrently
from hopledger.sources import files
from hopledger.sources.releases import (
    Release,
    list_current_releases,
    publishing,
    load_release,
)
from hopledger.sources.schema import TABLES

# The table of requests processed by a run. Jobs publish it together with the tables they change.
HANDLED_REQUESTS = "handled_request"

# A published `added_NAME` table is appended to table NAME instead of replacing it.
ADDED_PREFIX = "added_"

# A published `months_of_NAME` table replaces only some month partitions of table NAME.
MONTHS_PREFIX = "months_of_"
MONTH_PARTITION_COLUMN = "stored_month"


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema differs from its declared schema."""


def require_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` unless the schemas have the same columns and types, in any order."""
    actual, expected = (
        {column.simpleString() for column in schema}
        for schema in (actual_schema, expected_schema)
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
        )


def parse_partition_month(path: str) -> str | None:
    """Return the month of a partition path, or None if the path is not a month partition."""
    column, _, month = path.rpartition("/")[2].partition("=")
    return month if column == MONTH_PARTITION_COLUMN else None


@dataclass(frozen=True)
class Tables:
    """A dataset: a folder of `NAME.parquet` tables, which later updates may replace or append to."""

    spark: SparkSession
    folder: str
    newer_paths: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    history: tuple[Release, ...] = ()

    def paths(self, name: str) -> tuple[str, ...]:
        """Return the paths that hold a table's current rows."""
        return self.newer_paths.get(name, (f"{self.folder}/{name}.parquet",))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table as stored, including duplicate rows."""
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.schema(TABLES[name].schema).parquet(*self.paths(name))

    def replacing(self, **frames: DataFrame) -> "Tables":
        """Return a copy of the dataset with the named tables overridden by DataFrames."""
        return replace(self, frames={**self.frames, **frames})

    def updated_from(self, folder: str) -> "Tables":
        """Return the dataset updated with a folder's top-level tables, then with its current releases."""
        applied_folders = {release.folder for release in self.history}
        new_releases = [
            release
            for release in list_current_releases(self.spark, folder)
            if release.folder not in applied_folders
        ]
        tables = replace(self, history=(*self.history, *new_releases))
        top_level_tables = [
            (path, {}) for path in files.glob_paths(self.spark, f"{folder}/*.parquet")
        ]
        for path, notes in top_level_tables + [
            (release.path(name), release.notes)
            for release in new_releases
            for name in release.schemas
        ]:
            stored_name = path.rpartition("/")[2].removesuffix(".parquet")
            name = stored_name.removeprefix(ADDED_PREFIX).removeprefix(MONTHS_PREFIX)
            paths = (
                (*tables.paths(name), path)
                if stored_name.startswith(ADDED_PREFIX)
                else (path,)
            )
            if stored_name.startswith(MONTHS_PREFIX):
                replaced_months = (None, *notes["replaced_months"][name])
                retained_paths = [
                    p
                    for p in tables.paths(name)
                    if parse_partition_month(p) not in replaced_months
                ]
                paths = (
                    *retained_paths,
                    *files.glob_paths(self.spark, f"{path}/{MONTH_PARTITION_COLUMN}=*"),
                )
            tables = replace(tables, newer_paths={**tables.newer_paths, name: paths})
        return tables

    def accumulated(self, name: str) -> DataFrame | None:
        """Return the union of a table across this dataset's releases, or None if no release contains it."""
        releases = []
        for release in self.history:
            if name in release:
                releases = (
                    [release]
                    if name in release.notes.get("whole_history", ())
                    else [*releases, release]
                )
        if not releases:
            return None
        return self.spark.read.schema(releases[-1].schema(name)).parquet(
            *[release.path(name) for release in releases]
        )

    def publishing(
        self, output_dir: str | None, *, job: str, **notes: Any
    ) -> AbstractContextManager[Release]:
        """Open a release for tables that a job derives from this dataset."""
        return publishing(self.spark, output_dir, self.history, job=job, **notes)

    def publish(
        self,
        output_dir: str | None,
        tables: Mapping[str, DataFrame],
        *,
        job: str,
        **notes: Any,
    ) -> Release:
        """Publish independent tables derived from this dataset as one release."""
        with self.publishing(output_dir, job=job, **notes) as release:
            release.write_all(tables)
        return release

    def verified(self, *names: str) -> "Tables":
        """Validate that the named tables have exactly the declared columns and types, and return this dataset."""
        run_concurrently(self.spark, self._verify, names)
        return self

    def _verify(self, name: str) -> None:
        has_files = name not in self.frames and self.paths(name)
        df = (
            self.spark.read.parquet(*self.paths(name), mergeSchema=True)
            if has_files
            else self[name]
        )
        require_schema(name, df.schema, TABLES[name].schema)

    def unique_rows(
        self, name: str, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Return deduplicated rows with the key and the given columns (all columns by default).

        The filter and projection are applied first to reduce the data shuffled by deduplication.
        """
        table = TABLES[name]
        df = self[name] if where is None else self[name].filter(where)
        if columns:
            df = df.select(*dict.fromkeys(table.key + columns))
        return df.distinct() if table.repeats else df

    def shipments(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return deduplicated shipment lines, which count as sales."""
        return self.unique_rows("transfer_line", *columns, where=where)

    def receipts(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return deduplicated goods receipt lines."""
        return self.unique_rows("invoice_line", *columns, where=where)

    def requests(
        self, kind: str, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Return deduplicated requests of the given kind that no earlier run has processed."""
        kind_filter = col("kind") == kind
        return self.unhandled(
            self.unique_rows(
                "request_log",
                *columns,
                where=kind_filter if where is None else kind_filter & where,
            )
        )

    def unhandled(self, requests_df: DataFrame) -> DataFrame:
        """Filter out requests that have already been processed."""
        handled_df = self.accumulated(HANDLED_REQUESTS)
        return (
            requests_df
            if handled_df is None
            else requests_df.join(handled_df, "seq", "left_anti")
        )

    def _of_kind(
        self, name: str, kind: str, columns: Sequence[str | Column]
    ) -> DataFrame:
        df = self[name].filter(col("kind") == kind)
        return df.select(*TABLES[name].key, *columns)

    def breweries(self, *columns: str | Column) -> DataFrame:
        """Return suppliers, with `partner_id` and the given columns."""
        return self._of_kind("partner", "brewery", columns)

    def venues(self, *columns: str | Column) -> DataFrame:
        """Return customers, with `partner_id` and the given columns."""
        return self._of_kind("partner", "venue", columns)

    def purchase_contracts(self, *columns: str | Column) -> DataFrame:
        """Return brewery contracts, with `contract_id` and the given columns."""
        return self._of_kind("contract", "purchase", columns)

    def delivery_contracts(self, *columns: str | Column) -> DataFrame:
        """Return venue contracts, with `contract_id` and the given columns."""
        return self._of_kind("contract", "delivery", columns)

    def instalments(self, *columns: str | Column) -> DataFrame:
        """Return planned payments to breweries, with `contract_id`, `item_no` and the given columns."""
        return self._of_kind("plan_item", "instalment", columns)

    def planned_deliveries(self, *columns: str | Column) -> DataFrame:
        """Return planned deliveries to venues, with `contract_id`, `item_no` and the given columns."""
        return self._of_kind("plan_item", "delivery", columns)

    def payments(self, kind: str, *columns: str | Column) -> DataFrame:
        """Return 'outgoing' or 'incoming' payments, with `payment_id`, `contract_id` and the given columns."""
        return self._of_kind("payment", kind, ("contract_id", *columns))


Source = str | PathLike | Sequence[str | PathLike] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a dataset from a single folder, or from a base folder followed by update folders.

    An update folder is either a job's output folder or contains `NAME.parquet` tables directly. If the base is a
    release, such as a consolidated one, its auxiliary tables and metadata are included.
    """
    if isinstance(source, Tables):
        return source
    folders = [source] if isinstance(source, (str, PathLike)) else source
    base, *updates = [str(folder).rstrip("/") for folder in folders]
    release = load_release(spark, base)
    return reduce(
        Tables.updated_from,
        updates,
        Tables(spark, base, history=(release,) if release else ()),
    )
