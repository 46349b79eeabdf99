"""Update a large table by rewriting only the affected month partitions.

The first update rewrites the whole table, partitioned by month. Each later release holds only the partitions it
replaces, and readers load every other partition from the release that last wrote it. Files are never overwritten, so
an interrupted run has no effect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from hopledger.operators.joins import union_by_name
from hopledger.sources.releases import Release
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import (
    MONTHS_PREFIX,
    MONTH_PARTITION_COLUMN,
    Tables,
    parse_partition_month,
)

PARTITION_DATE_COLUMNS = {
    "invoice_line": "invoice_date",
    "transfer_line": "transfer_date",
    "payment": "payment_date",
}


def rewrite_month_partitions(
    tables: Tables,
    release: Release,
    name: str,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to the month partitions that contain `affected_df` rows and write the result to the release.

    `transform` must not change a row's date. Unpartitioned rows, such as newly appended ones, are also partitioned.
    """
    reader = tables.spark.read.schema(TABLES[name].schema)
    month_col = date_format(PARTITION_DATE_COLUMNS[name], "yyyy-MM").alias(
        MONTH_PARTITION_COLUMN
    )
    unpartitioned_df = reader.parquet(
        *[path for path in tables.paths(name) if not parse_partition_month(path)]
    )
    months = sorted(
        month
        for (month,) in union_by_name([unpartitioned_df, affected_df])
        .select(month_col)
        .distinct()
        .collect()
    )

    partitioned_df = reader.parquet(
        *[path for path in tables.paths(name) if parse_partition_month(path) in months]
    )
    updated_df = transform(union_by_name([unpartitioned_df, partitioned_df])).select(
        "*", month_col
    )
    release.write(
        MONTHS_PREFIX + name,
        updated_df.hint("rebalance", MONTH_PARTITION_COLUMN),
        [MONTH_PARTITION_COLUMN],
    )
    release.notes.setdefault("replaced_months", {})[name] = months
