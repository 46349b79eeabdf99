"""Load master data: employees, warehouses, partners and the beer catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length

from hopledger.business import MAX_NAME_LENGTH, POSITIONS, TODAY, VENUE_TYPES
from hopledger.functions.logic import any_null
from hopledger.operators.joins import skew_safe_join, flag_key_exists
from hopledger.plans.loading.quarantine import load, summarize_load
from hopledger.plans.quality.rules import violates_value_rule
from hopledger.session import run_concurrently
from hopledger.sources.releases import Release
from hopledger.sources.tables import Source, Tables, open_tables

MASTER_TABLES = ("employee", "warehouse", "partner", "beer")


def _flag_unique_violations(
    df: DataFrame, id_column: str, unique_column: str, passes_other_checks: Column
) -> DataFrame:
    """Add `is_taken`, which is true if a valid row with a lower id has the same value in `unique_column`."""
    min_ids_df = (
        df.filter(passes_other_checks)
        .groupBy(unique_column)
        .agg(F.min(id_column).alias("holder_id"))
    )
    return skew_safe_join(df, min_ids_df, unique_column).withColumn(
        "is_taken", col("holder_id") < col(id_column)
    )


def _load_staff(release: Release, tables: Tables, today: date) -> None:
    missing_name = isnull("full_name")
    invalid_dates = violates_value_rule("employee", today)
    unknown_position = ~col("position_code").isin(*POSITIONS)
    employees_df = _flag_unique_violations(
        tables["employee"],
        "employee_id",
        "passport_number",
        ~(missing_name | invalid_dates | unknown_position),
    )
    load(
        release,
        "employee",
        employees_df,
        not_null=missing_name,
        check=invalid_dates,
        unique=col("is_taken"),
        foreign_key=unknown_position,
    )


def _load_warehouses(release: Release, tables: Tables, today: date) -> None:
    invalid_capacity = violates_value_rule("warehouse", today)
    warehouses_df = _flag_unique_violations(
        tables["warehouse"], "warehouse_id", "code", ~invalid_capacity
    )
    load(
        release,
        "warehouse",
        warehouses_df,
        check=invalid_capacity,
        unique=col("is_taken"),
    )


def _load_partners_and_beers(release: Release, tables: Tables, today: date) -> None:
    partners_df = load(
        release,
        "partner",
        tables["partner"],
        not_null=(col("kind") == "brewery") & isnull("country"),
        too_long=length("partner_name") > MAX_NAME_LENGTH,
        check=violates_value_rule("partner", today),
        enum=~col("venue_type").isin(*VENUE_TYPES),
    )
    breweries_df = tables.replacing(partner=partners_df).breweries().toDF("brewery_id")
    load(
        release,
        "beer",
        flag_key_exists(tables["beer"], breweries_df, "has_brewery"),
        not_null=any_null("style", "alcohol_pct"),
        too_long=length("beer_name") > MAX_NAME_LENGTH,
        check=violates_value_rule("beer", today),
        foreign_key=~col("has_brewery"),
    )


def load_master_data(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY
) -> DataFrame:
    """Load employees, warehouses, partners and beers, and return row counts per table and outcome.

    Publishes each table's valid rows, and writes invalid rows to `quarantined_NAME` with the first constraint they
    violate. For duplicate passport numbers or warehouse codes, the valid row with the lowest id is kept. A beer must
    reference a loaded brewery.
    """
    tables = open_tables(spark, source).verified(*MASTER_TABLES)
    with tables.publishing(output_dir, job="load_master_data") as release:
        loaders = (_load_partners_and_beers, _load_staff, _load_warehouses)
        run_concurrently(spark, lambda loader: loader(release, tables, today), loaders)
    return summarize_load(release)
