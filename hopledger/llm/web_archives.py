"""Read and write WACZ web archives: ZIP files with WARC files under `archive/` and CDXJ indexes under `indexes/`.

The WARC files are stored in the ZIP without further compression, so records can be fetched by byte range without
extracting anything. Tasks access the packages through Arrow file systems (shared directories, HDFS, S3, GCS).
"""

import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from hashlib import sha256
from itertools import chain, groupby, islice
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    isnull,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopledger.llm import warc_records, zip_directory
from hopledger.llm.columns import coalesce_empty
from hopledger.llm.warc_records import build_index_line, build_page_record, parse_record
from hopledger.llm.zip_directory import (
    GZIP,
    STORED,
    ArchiveError,
    decompress_chunks,
    iter_members,
    read_range,
)
from hopledger.operators.joins import skew_safe_join
from hopledger.session import register_pickle_by_value, get_shuffle_partitions

for module_name in (__name__, warc_records.__name__, zip_directory.__name__):
    register_pickle_by_value(module_name)

RECORDS_PER_PACKAGE = 100_000
RANGE_BYTES = 4 << 20
# Records separated by at most this many bytes are coalesced into a single read.
MAX_GAP_BYTES = 64 << 10
BATCH_ROWS = 4096

WARC_NAME = "pages.warc.gz"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

PACKAGES_SCHEMA = pa.schema({"package": pa.string(), "records": pa.int64()})
LOCATIONS_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_records: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` rows in a new directory, and return each `package` with its `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a
    response record and the others become revisit records. Each task attempt writes packages under unique names, and
    the directory's `manifest` table lists only those from successful attempts, so a lost executor cannot corrupt or
    duplicate records. `captured_at` is in UTC.

    Every row produces one record, including duplicate rows. Null HTML is treated as empty, a null or empty URL becomes
    `about:blank`, and spaces, control and non-ASCII characters in URLs are percent-encoded. Null IDs sort last among
    identical payloads. Other columns are ignored. Empty input produces no packages.
    """
    payload = coalesce_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("digest"),
    )
    original_page = F.min(struct(isnull("page_id").alias("is_last"), "page_id", "url"))
    digest_groups = hashed_pages.where(
        col("payload_bytes") >= min_revisit_bytes
    ).groupBy("digest")
    duplicate_digests = (
        digest_groups.agg(original_page.alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    deduplicated = skew_safe_join(
        hashed_pages, duplicate_digests, "digest"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _rows(batches)
        for page in page_iter:
            package = f"{output_dir}/{uuid4().hex}.wacz"
            num_records = _write_package(
                package,
                chain([page], islice(page_iter, package_records - 1)),
                captured_at,
            )
            yield pa.record_batch([[package], [num_records]], PACKAGES_SCHEMA)

    packages = deduplicated.mapInArrow(
        write_partition, from_arrow_schema(PACKAGES_SCHEMA)
    )
    packages.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.schema(packages.schema).parquet(
        f"{output_dir}/manifest"
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return every record's `offset`, `length`, `url` and `mime` from the ZIP directory and indexes of each `package`.

    Filter the result before `read_records` to fetch a subset of records. Null paths are ignored, and duplicate paths
    are read once. The job fails if a package is corrupt, has no index or has recompressed its WARC files.
    """

    def locate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = chain.from_iterable(
            _read_record_locations(row["package"]) for row in _rows(batches)
        )
        while batch_rows := list(islice(locations, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, LOCATIONS_SCHEMA)

    # Path rows are tiny but expensive to process, so adaptive query execution must not coalesce these partitions.
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    paths = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    return paths.mapInArrow(locate_partition, from_arrow_schema(LOCATIONS_SCHEMA))


def read_records(locations: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch and parse located records. Packages are partitioned by byte range, so large ones are read in parallel.

    Returns `page_id`, `url`, `captured_at`, `record_type`, `refers_to` (the original page of a revisit record),
    `payload_bytes`, `payload_digest` (base32 SHA-1) and `payload`. Records from other writers have no page IDs.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package, _), range_rows in groupby(
            _rows(batches), lambda row: (row["package"], row["range"])
        ):
            file_system, path = _resolve_file_system(package)
            with file_system.open_input_file(path) as file:
                yield pa.RecordBatch.from_pylist(
                    [
                        parse_record(record)
                        for record in _fetch_records(file, range_rows)
                    ],
                    RECORDS_SCHEMA,
                )

    ranges = locations.select(
        "package", "offset", "length", floor(col("offset") / range_bytes).alias("range")
    )
    partitioned = ranges.repartition(
        get_shuffle_partitions(locations.sparkSession), "package", "range"
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        yield from batch.to_pylist()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_package(
    package: str, pages: Iterable[dict[str, Any]], captured_at: datetime
) -> int:
    file_system, path = _resolve_file_system(package)
    file_system.create_dir(path.rpartition("/")[0])
    index_lines, warc_size, warc_hash = [], 0, sha256()
    with file_system.open_output_stream(
        path, buffer_size=RANGE_BYTES
    ) as file, zipfile.ZipFile(file, "w") as archive:
        with archive.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record = build_page_record(page, captured_at)
                index_lines.append(
                    build_index_line(
                        page, captured_at, WARC_NAME, warc_size, len(record)
                    )
                )
                warc_size += warc.write(record)
                warc_hash.update(record)
        index = "".join(sorted(index_lines)).encode()
        archive.writestr("indexes/index.cdxj", index)
        resources = [
            {
                "name": name,
                "path": f"{directory}/{name}",
                "bytes": length,
                "hash": f"sha256:{checksum.hexdigest()}",
            }
            for directory, name, length, checksum in (
                ("archive", WARC_NAME, warc_size, warc_hash),
                ("indexes", "index.cdxj", len(index), sha256(index)),
            )
        ]
        archive.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _read_record_locations(package: str) -> Iterator[dict[str, Any]]:
    file_system, path = _resolve_file_system(package)
    with file_system.open_input_file(path) as file:
        members = list(iter_members(file))
        stored_warcs = [
            member
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        ]
        extents = {
            member.name.rpartition("/")[2]: (
                member.data_offset(file),
                member.stored_bytes,
            )
            for member in stored_warcs
        }
        indexes = [
            member
            for member in members
            if member.name.startswith("indexes/")
            and member.name.endswith(INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ArchiveError(f"{package} has no index")
        for index in indexes:
            chunks = (
                decompress_chunks(index.chunks(file), GZIP)
                if index.name.endswith(".gz")
                else index.chunks(file)
            )
            for entry in _parse_index_entries(chunks):
                start, size = extents.get(entry["filename"].rpartition("/")[2], (0, 0))
                offset, length = int(entry["offset"]), int(entry["length"])
                if offset + length > size:
                    raise ArchiveError(
                        f"{package} does not store all of {entry['filename']} plainly"
                    )
                yield entry | {
                    "package": package,
                    "offset": start + offset,
                    "length": length,
                }


def _parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Yield the parsed JSON from each line of a CDXJ index, skipping `!` metadata lines."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            json.loads(line.split(b" ", 2)[2])
            for line in lines
            if line.strip() and not line.startswith(b"!")
        )


def _fetch_records(
    file: pa.NativeFile, locations: Iterable[dict[str, Any]]
) -> Iterator[bytes]:
    """Yield each record's bytes, coalescing nearby records into one read. `locations` must be sorted by offset."""
    range_groups: list[list[tuple[int, int]]] = []
    for row in locations:
        if not range_groups or row["offset"] > range_groups[-1][-1][1] + MAX_GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((row["offset"], row["offset"] + row["length"]))
    for ranges in range_groups:
        base_offset = ranges[0][0]
        data = read_range(
            file, base_offset, max(end for _, end in ranges) - base_offset
        )
        yield from (
            data[start - base_offset : end - base_offset] for start, end in ranges
        )
