"""Incrementally updated tables that publish only the changed rows of each commit."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import union_by_name
from hopledger.session import run_concurrently
from hopledger.sources.buckets import BucketLayout, get_bucket_paths, write_by_key
from hopledger.sources.releases import iter_releases_newest_first, publishing

VERSION_COLUMN = "_version"
MERGE_WIDTH = 4


@dataclass(frozen=True)
class StoredTable:
    """A table definition. With a `key`, new rows replace all stored rows with that key; otherwise they are appended."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


class IncrementalStore:
    """A folder of releases, each holding the changes of one commit. Concurrent writers are not supported.

    Whenever `merge_width` releases cover the same number of commits, they are compacted into one. A read therefore
    opens few releases even after a million commits, and each row is rewritten only a few times. Keyed tables are
    bucketed, so the cost of looking up a few keys does not depend on the table size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge_width: int = MERGE_WIDTH
    ):
        self.spark = spark
        self.folder = folder
        self._merge_width = merge_width
        self._last = next(iter_releases_newest_first(spark, folder), None)

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata recorded by the last successful commit."""
        return self._last.notes if self._last else {}

    @property
    def _parts(self) -> dict[str, int]:
        """The commit count of each active release, oldest first."""
        return self.notes.get("parts", {})

    @property
    def _buckets(self) -> dict[str, dict[str, BucketLayout | None]]:
        """The bucket layout of each table in each active release."""
        return self.notes.get("buckets", {})

    def read(self, table: StoredTable, among: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to the keys in `among`."""
        return self._read(table, list(self._parts), among)

    def _read(
        self,
        table: StoredTable,
        release_names: list[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromDDL(table.columns)
        paths = [f"{self.folder}/{name}/{table.name}.parquet" for name in release_names]
        if not paths:
            return conform_to_schema(self.spark.range(1).limit(0), schema)

        reader = self.spark.read.schema(f"{table.columns}, {VERSION_COLUMN} int")
        if among is not None:
            among = conform_to_schema(
                among, StructType([schema[name] for name in table.key])
            )
            layouts = [
                self._buckets.get(name, {}).get(table.name) for name in release_names
            ]
            paths = get_bucket_paths(among, dict(zip(paths, layouts)))
        if table.partition_by:
            df = union_by_name(map(reader.parquet, paths))
        else:
            df = reader.parquet(*paths, recursiveFileLookup=True)
        if among is not None:
            df = df.join(among.distinct(), list(table.key), "left_semi")
        if table.key and len(release_names) > 1:
            latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(*table.key))
            df = df.withColumn(
                "_is_current", col(VERSION_COLUMN) == latest_version
            ).filter("_is_current")
        return df.select(*schema.names)

    def commit(self, changes: Mapping[StoredTable, DataFrame], **notes: Any) -> None:
        """Apply a set of changes atomically. Every commit must include every table in the store."""
        retained, to_compact, commit_count, width = (
            dict(self._parts),
            [],
            1,
            self._merge_width,
        )
        while list(retained.values()).count(commit_count) == width - 1:
            to_compact += [retained.popitem()[0] for _ in range(width - 1)]
            commit_count *= width

        def build_output(table: StoredTable) -> DataFrame:
            df = conform_to_schema(changes[table], StructType.fromDDL(table.columns))
            if to_compact:
                existing_df = self._read(table, to_compact)
                df = df.unionByName(
                    existing_df.join(df, list(table.key), "left_anti")
                    if table.key
                    else existing_df
                )
            if to_compact or table.partition_by:
                df = df.hint("rebalance", *table.partition_by)
            return df.withColumn(VERSION_COLUMN, lit(sum(self._parts.values())))

        def write_table(table: StoredTable) -> BucketLayout | None:
            if table.key and not table.partition_by:
                return write_by_key(release, table.name, build_output(table), table.key)
            release.write(table.name, build_output(table), table.partition_by)
            return None

        names = [table.name for table in changes]
        with publishing(
            self.spark,
            self.folder,
            job=f"the store of {', '.join(sorted(names))}",
            **notes,
        ) as release:
            layouts = {
                release.name: dict(
                    zip(names, run_concurrently(self.spark, write_table, changes))
                )
            }
            release.notes["parts"] = retained | {release.name: commit_count}
            release.notes["buckets"] = {
                name: self._buckets.get(name, {}) for name in retained
            } | layouts
        self._last = release
