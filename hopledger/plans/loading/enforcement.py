"""Apply the normalised model's column defaults and constraints to DataFrames."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when
from pyspark.sql.types import DecimalType

from hopledger.operators.changes import conform_to_schema
from hopledger.operators.integrity import ForeignKey, flag_orphans
from hopledger.operators.joins import skew_safe_join
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES, NormalizedTable
from hopledger.sources.tables import SchemaMismatchError


def with_defaults(df: DataFrame, table_name: str, today: date) -> DataFrame:
    """Conform the rows to a normalised table's schema, applying defaults as a SQL INSERT would.

    An omitted column takes its default, or null if it is nullable. Explicit nulls are preserved.
    """
    table = NORMALIZED_TABLES[table_name]
    omitted_fields = {
        column: field
        for column, field in table.fields.items()
        if column not in df.columns
    }
    if missing_required := [
        column
        for column, field in omitted_fields.items()
        if field.required and not field.default
    ]:
        raise SchemaMismatchError(f"{table_name} lacks {missing_required}")
    defaults = {
        column: expr(field.default.format(today=today))
        for column, field in omitted_fields.items()
        if field.default
    }
    return conform_to_schema(df.withColumns(defaults), table.schema)


def fill_nulls_with_defaults(df: DataFrame, table_name: str, today: date) -> DataFrame:
    """Replace nulls with column defaults, since exports represent omitted values as null."""
    defaults = {
        column: field.default
        for column, field in NORMALIZED_TABLES[table_name].fields.items()
        if field.default
    }
    return df.withColumns(
        {
            column: coalesce(column, expr(default.format(today=today)))
            for column, default in defaults.items()
        }
    )


def mark_fault(df: DataFrame, violation: Column) -> DataFrame:
    """Set the `fault` column to `violation`, preserving any existing non-null value."""
    return df.withColumn(
        "fault", coalesce("fault", violation) if "fault" in df.columns else violation
    )


def first_row_violation(table: NormalizedTable, today: date) -> Column:
    """Return the name of the first row-level constraint that a row violates, or null."""
    predicates = {
        violation: []
        for violation in (
            "not_null",
            "too_long",
            "overflow",
            "check",
            "enum",
            "foreign_key",
        )
    }
    for column, field in table.fields.items():
        if field.required:
            predicates["foreign_key" if field.parent else "not_null"].append(
                f"{column} IS NULL"
            )
        if field.max_length:
            predicates["too_long"].append(f"length({column}) > {field.max_length}")
        if isinstance(field.data_type, DecimalType):
            predicates["overflow"].append(
                f"abs({column}) >= {10 ** (field.data_type.precision - field.data_type.scale)}"
            )
        if field.check:
            predicates["check"].append(
                f"NOT ({column} {field.check.format(year=today.year)})"
            )
        if field.allowed:
            predicates["enum"].append(f"{column} NOT IN {field.allowed}")
    when_clauses = [
        f"WHEN {' OR '.join(conditions)} THEN '{violation}'"
        for violation, conditions in predicates.items()
        if conditions
    ]
    return expr(f"CASE {' '.join(when_clauses)} END")


def with_constraint_violation(
    df: DataFrame,
    table: NormalizedTable,
    loaded_tables: Mapping[str, DataFrame],
    today: date,
) -> DataFrame:
    """Record each row's first constraint violation in `fault`, checking foreign keys against `loaded_tables`.

    When otherwise valid rows share a value in a unique column, all but the one with the lowest id are flagged.
    """
    foreign_keys = [
        ForeignKey((column,), parent) for column, parent in table.parents.items()
    ]
    flagged_df = flag_orphans(
        df,
        foreign_keys,
        {
            parent: loaded_tables[parent].select("id")
            for parent in table.parents.values()
        },
    )
    violation = coalesce(
        first_row_violation(table, today), when(col("is_orphan"), "foreign_key")
    )
    checked_df = mark_fault(flagged_df, violation).drop("is_orphan")
    for unique_column in (
        column for column, field in table.fields.items() if field.unique
    ):
        min_ids_df = (
            checked_df.filter(isnull("fault"))
            .groupBy(unique_column)
            .agg(F.min("id").alias("holder_id"))
        )
        unique_violation = when(col("holder_id") < col("id"), "unique")
        checked_df = mark_fault(
            skew_safe_join(checked_df, min_ids_df, unique_column), unique_violation
        ).drop("holder_id")
    return checked_df
