"""Inserts and updates as DataFrame transformations that return a new table without modifying the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({f'`{field.name}`' if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        ]
    )


def append_rows(target_df: DataFrame, new_rows_df: DataFrame) -> DataFrame:
    """Append rows to the target after conforming them to its schema."""
    return target_df.unionByName(conform_to_schema(new_rows_df, target_df.schema))


def update_rows(
    target_df: DataFrame, updates_df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Update matching target rows with the non-key columns of `updates_df`, which must be unique on `key`."""
    keys = [key] if isinstance(key, str) else list(key)
    column_types = {field.name: field.dataType for field in target_df.schema}
    update_cols = [name for name in updates_df.columns if name not in keys]
    joined_df = target_df.join(
        updates_df.select(*keys, struct(*update_cols).alias("_new")), keys, "left"
    )
    update = col("_new")
    assignments = {
        name: when(update.isNull(), col(name)).otherwise(
            update[name].cast(column_types[name])
        )
        for name in update_cols
    }
    return joined_df.withColumns(assignments).select(*column_types)
