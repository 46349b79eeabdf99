"""Tables in Spark's native bucketed format, which join and aggregate on the bucket key without a shuffle.

Spark reads a table's bucket spec only from its catalog. The release stores this metadata, so any later session
can re-register the table, with or without a metastore.
"""

from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from hopledger.sources.releases import Release


def write_bucketed(
    release: Release,
    name: str,
    df: DataFrame,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a table bucketed and sorted by `key`. Input partitioned to match the buckets yields one file per bucket."""
    layout = {
        "key": key,
        "buckets": num_buckets,
        "partition_by": list(partition_by),
        "run": uuid4().hex,
    }
    release.notes.setdefault("bucketed", {})[name] = layout
    writer = (
        df.write.bucketBy(num_buckets, key)
        .sortBy(key)
        .option("path", release.path(name))
    )
    writer.saveAsTable(
        _get_catalog_name(release, name),
        "parquet",
        partitionBy=list(partition_by) or None,
    )
    release.schemas[name] = df.schema.jsonValue()


def read_bucketed(release: Release, name: str) -> DataFrame:
    """Read a table written by `write_bucketed`, registering it in the catalog so the optimizer can use its buckets."""
    spark = release.spark
    layout = release.notes["bucketed"][name]
    table = _get_catalog_name(release, name)
    if not spark.catalog.tableExists(table):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(layout['partition_by'])})"
            if layout["partition_by"]
            else ""
        )
        location = release.path(name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({release.schema(name).toNullable().toDDL()}) USING parquet "
            f"{partition_clause} CLUSTERED BY ({layout['key']}) SORTED BY ({layout['key']}) INTO {layout['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
    if layout["partition_by"]:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def _get_catalog_name(release: Release, name: str) -> str:
    identity = f"{release.folder} {release.notes['bucketed'][name]['run']}"
    return f"hopledger_{name}_{sha256(identity.encode()).hexdigest()[:24]}"
