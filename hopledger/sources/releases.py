"""Publish multiple tables atomically.

Each run writes a new numbered release under its output folder and writes the completion marker last. Readers see
only complete releases, so an interrupted run has no effect. A run that read the folder's earlier releases
builds on them. A run that did not read them supersedes them if it is a rerun of the same job, and fails otherwise.
Nothing is ever overwritten or deleted.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from hopledger.session import run_concurrently
from hopledger.sources import files
from hopledger.sources.scratch import new_scratch_path

RELEASE_PREFIX = "release-"
STARTED_MARKER = "_STARTED"
MANIFEST_FILE = "_manifest.json"
COMPLETE_MARKER = "_COMPLETE"


class OutputConflictError(ValueError):
    """Raised when publishing would supersede another job's release in the same folder."""


@dataclass
class Release:
    """The tables written by one run of `job`, with its `parent` release's name and metadata (`notes`) for later runs."""

    spark: SparkSession
    folder: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    parent: str | None = None
    job: str | None = None

    @property
    def name(self) -> str:
        """The release's name within its output folder."""
        return self.folder.rpartition("/")[2]

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def path(self, name: str) -> str:
        """Return the path of a table in this release."""
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str) -> StructType:
        """Return the schema a table was written with."""
        return StructType.fromJson(self.schemas[name])

    def read(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def row_counts(self, *group_by: str) -> DataFrame:
        """Return `row_count` per non-empty `table_name`, grouped by the given string columns (null where missing)."""
        reader = self.spark.read.schema(
            StructType([StructField(name, StringType()) for name in group_by])
        )
        df = reader.parquet(*map(self.path, self.schemas))
        file_counts_df = df.groupBy("_metadata.file_path", *df.columns).count()
        table_name = regexp_extract(
            "file_path", rf".*/{RELEASE_PREFIX}[0-9]+/([^/]+)[.]parquet/", 1
        ).alias("table_name")
        return file_counts_df.groupBy(table_name, *df.columns).agg(
            F.sum("count").alias("row_count")
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write a table to an in-progress release and read it back."""
        df.write.options(**(options or {})).parquet(
            self.path(name), partitionBy=list(partition_by) or None
        )
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared checkpoint folder."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )


@contextmanager
def publishing(
    spark: SparkSession,
    output_dir: str | None,
    inputs: Collection[Release] = (),
    *,
    job: str,
    **notes: Any,
) -> Iterator[Release]:
    """Open the next release for a run that read `inputs`. It becomes visible only if the block succeeds."""
    root = resolve_output_folder(spark, output_dir)
    parent = _find_parent_release(list_current_releases(spark, root), inputs, job)
    latest_path = next(
        files.glob_paths_reversed(spark, f"{root}/{RELEASE_PREFIX}[0-9]*"),
        f"{RELEASE_PREFIX}0",
    )
    next_number = int(latest_path.rpartition(RELEASE_PREFIX)[2]) + 1
    release = Release(
        spark,
        f"{root}/{RELEASE_PREFIX}{next_number:08d}",
        notes=notes,
        parent=parent,
        job=job,
    )
    files.create_text(spark, f"{release.folder}/{STARTED_MARKER}")
    yield release
    manifest = {
        name: getattr(release, name) for name in ("schemas", "notes", "parent", "job")
    }
    files.create_text(spark, f"{release.folder}/{MANIFEST_FILE}", json.dumps(manifest))
    files.create_text(spark, f"{release.folder}/{COMPLETE_MARKER}")


def _find_parent_release(
    current_releases: Sequence[Release], inputs: Collection[Release], job: str
) -> str | None:
    """Return the name of the latest current release in `inputs`. Later ones get superseded, so must belong to `job`."""
    input_folders = {release.folder for release in inputs}
    for release in reversed(current_releases):
        if release.folder in input_folders:
            return release.name
        if release.job != job:
            raise OutputConflictError(
                f"{job} would hide {release.folder}, which {release.job} published; "
                "add that output folder to the source, or publish to another one"
            )
    return None


def _iter_complete_releases(
    spark: SparkSession, folder_pattern: str
) -> Iterator[Release]:
    for marker in files.glob_paths_reversed(
        spark, f"{folder_pattern}/{COMPLETE_MARKER}"
    ):
        folder = marker.rpartition("/")[0]
        yield Release(
            spark,
            folder,
            **json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}")),
        )


def load_release(spark: SparkSession, folder: str) -> Release | None:
    """Load the release at `folder`, or return None if the folder is not a complete release."""
    return next(_iter_complete_releases(spark, folder), None)


def iter_releases_newest_first(
    spark: SparkSession, output_dir: str
) -> Iterator[Release]:
    """Iterate over the folder's complete releases, newest first, reading each manifest lazily."""
    return _iter_complete_releases(spark, f"{output_dir}/{RELEASE_PREFIX}[0-9]*")


def list_releases(spark: SparkSession, output_dir: str) -> list[Release]:
    """Return all complete releases in the folder, oldest first."""
    return list(iter_releases_newest_first(spark, output_dir))[::-1]


def list_current_releases(spark: SparkSession, output_dir: str) -> list[Release]:
    """Return the folder's latest complete release and its ancestors, oldest first."""
    chain = []
    for release in iter_releases_newest_first(spark, output_dir):
        if not chain or chain[-1].parent == release.name:
            chain.append(release)
            if release.parent is None:
                break
    return chain[::-1]


def find_latest_release_with(
    spark: SparkSession, output_dir: str, *names: str
) -> Release:
    """Return the latest complete release that contains any of the named tables."""
    for release in iter_releases_newest_first(spark, output_dir):
        if any(name in release for name in names):
            return release
    raise FileNotFoundError(
        f"no complete release under {output_dir} holds {' or '.join(names)}"
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest complete release that contains it."""
    return find_latest_release_with(spark, output_dir, name).read(name)
