"""Load valid rows and quarantine those that fail validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from hopledger.functions.logic import first_matching_condition
from hopledger.plans.outputs import QUARANTINE_PREFIX
from hopledger.sources.releases import Release
from hopledger.sources.schema import TABLES

LOADED = "loaded"


def load_outcome(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that a row matches, or 'loaded' if none match."""
    return coalesce(first_matching_condition(**failure_conditions), lit(LOADED))


def load(
    release: Release, table_name: str, df: DataFrame, **failure_conditions: Column
) -> DataFrame:
    """Write a source table's valid rows, quarantine the rest with their first failure, and return the stored valid rows."""
    table = TABLES[table_name]
    checked_df = df.select(
        *table.schema.names, load_outcome(**failure_conditions).alias("outcome")
    )
    if table.repeats:
        checked_df = checked_df.distinct()
    is_valid = col("outcome") == LOADED
    output_dfs = {
        table_name: checked_df.filter(is_valid).drop("outcome"),
        QUARANTINE_PREFIX + table_name: checked_df.filter(~is_valid),
    }
    return release.write_all(output_dfs)[table_name]


def summarize_load(release: Release) -> DataFrame:
    """Return the number of rows written per table and outcome."""
    return release.row_counts("outcome").select(
        regexp_replace("table_name", f"^{QUARANTINE_PREFIX}", "").alias("table_name"),
        coalesce("outcome", lit(LOADED)).alias("outcome"),
        "row_count",
    )
