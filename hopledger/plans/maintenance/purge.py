"""Reset a data set to its base rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from hopledger.operators.integrity import ForeignKey, flag_orphans
from hopledger.operators.joins import union_by_name
from hopledger.plans.quality.constraints import get_parent_keys
from hopledger.sources.schema import (
    PARENT_TABLE_BY_COLUMN,
    RECORD_TABLES,
    TABLES,
    parents_of,
)
from hopledger.sources.tables import Source, Tables, open_tables

# Maximum value of each table's first key column in the base data. A "table/kind" entry overrides it for that kind.
BASE_THRESHOLDS = {
    "employee": 4,
    "warehouse": 3,
    "partner": 3,
    "partner/brewery": 5,
    "beer": 5,
    "warehouse_stock": 3,
    "contract": 1,
    "contract_item": 1,
    "plan_item": 1,
    "payment": 1,
    "payment/outgoing": 2,
    "invoice_line": 1,
    "transfer_line": 2,
}


def _is_retained(table_name: str, thresholds: Mapping[str, int]) -> Column:
    row_threshold = lit(thresholds[table_name])
    max_threshold = thresholds[table_name]
    for name, value in thresholds.items():
        if name.startswith(f"{table_name}/"):
            row_threshold = when(
                col("kind") == name.partition("/")[2], value
            ).otherwise(row_threshold)
            max_threshold = max(max_threshold, value)
    # The constant bound is logically redundant, but unlike the per-kind bound it can be pushed down to skip files.
    key = col(TABLES[table_name].key[0])
    return (key <= max_threshold) & (key <= row_threshold)


def _union_retained_rows(retained_tables: Tables) -> DataFrame:
    """Return `table_name` and `is_orphan` for every retained row across all record tables."""
    union_df = union_by_name(
        retained_tables[name].select(lit(name).alias("table_name"), *parents_of(name))
        for name in RECORD_TABLES
    )
    foreign_keys = [
        ForeignKey((column,), parent)
        for column, parent in PARENT_TABLE_BY_COLUMN.items()
    ]
    return flag_orphans(
        union_df, foreign_keys, get_parent_keys(retained_tables)
    ).select("table_name", "is_orphan")


def purge_above_thresholds(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    thresholds: Mapping[str, int] | None = None,
) -> DataFrame:
    """Publish the data set without rows whose key exceeds their table's threshold, and return row counts per table.

    `thresholds` overrides entries of `BASE_THRESHOLDS`. Deletes do not cascade: `dangling_rows` counts the retained
    rows whose parent row was not retained. The input is not modified, and all tables are published in one release.
    """
    effective_thresholds = BASE_THRESHOLDS | dict(thresholds or {})
    if unknown_tables := {
        name
        for name in effective_thresholds
        if name.partition("/")[0] not in RECORD_TABLES
    }:
        raise ValueError(f"thresholds name unknown tables: {sorted(unknown_tables)}")
    tables = open_tables(spark, source)
    retained_dfs = {
        name: tables[name].filter(_is_retained(name, effective_thresholds))
        for name in RECORD_TABLES
    }
    release = tables.publish(output_dir, retained_dfs, job="purge_above_thresholds")
    input_rows = union_by_name(
        tables[name].select(lit(name).alias("table_name")) for name in RECORD_TABLES
    )
    summary_inputs = [
        spark.range(1).select(explode(lit(list(RECORD_TABLES))).alias("table_name")),
        input_rows.withColumn("is_input", lit(True)),
        _union_retained_rows(open_tables(spark, release.folder)),
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy("table_name")
        .agg(
            (count("is_input") - count("is_orphan")).alias("deleted_rows"),
            count("is_orphan").alias("kept_rows"),
            count_if("is_orphan").alias("dangling_rows"),
        )
    )
