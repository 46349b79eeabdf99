"""Data profiling: row counts and column statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructField, TimestampType

from hopledger.functions.money import coalesce_zero, sum_where
from hopledger.operators.joins import union_by_name
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import Source, open_tables

PROFILED_TABLES = ("transfer_line", "warehouse_stock", "contract")


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, distinct and duplicate rows per table, after validating its files against the declared schema.

    Rows that share a key are exact duplicates, so only the key columns are read.
    """
    tables = open_tables(spark, source).verified(*TABLES)
    counts = union_by_name(
        tables[name]
        .groupBy(*table.key)
        .count()
        .agg(
            lit(name).alias("table_name"),
            coalesce_zero(F.sum("count")).alias("row_count"),
            count("*").alias("distinct_rows"),
        )
        for name, table in TABLES.items()
    )
    return counts.withColumn("repeated_rows", col("row_count") - col("distinct_rows"))


def _column_stats(column: StructField) -> Column:
    """Build a struct of one column's statistics from a frequency table of distinct values and their `_rows` counts."""

    def cast_to_string(value: Column) -> Column:
        return (
            unix_micros(value) if column.dataType == TimestampType() else value
        ).cast("string")

    return struct(
        lit(column.name).alias("column_name"),
        sum_where(isnotnull(column.name), "_rows").alias("filled_count"),
        count(column.name).alias("distinct_count"),
        cast_to_string(F.min(column.name)).alias("min_value"),
        cast_to_string(F.max(column.name)).alias("max_value"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min and max in one scan and one shuffle."""
    column_names = df.columns
    frequencies = df.groupingSets([[name] for name in column_names], *column_names).agg(
        count("*").alias("_rows")
    )
    summary = frequencies.agg(
        coalesce_zero(expr(f"sum(_rows) DIV {len(column_names)}")).alias("row_count"),
        array(*map(_column_stats, df.schema)).alias("figures"),
    )
    return summary.select("row_count", inline("figures")).select(
        "column_name",
        "row_count",
        (col("row_count") - col("filled_count")).alias("null_count"),
        "distinct_count",
        "min_value",
        "max_value",
    )


def profile_columns(
    spark: SparkSession, source: Source, *, table_names: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile every column of the tables that the reports depend on: null count, distinct count, min and max.

    Min and max values are returned as strings, with timestamps as microseconds since the Unix epoch.
    """
    tables = open_tables(spark, source)
    return union_by_name(
        column_profile(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )
