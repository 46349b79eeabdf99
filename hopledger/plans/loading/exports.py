"""Import an export in which the 24 normalised tables are stacked into three wide tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from hopledger.business import TODAY
from hopledger.functions.money import round_money, coalesce_zero, cast_quantity
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.plans.loading.enforcement import fill_nulls_with_defaults
from hopledger.plans.loading.folding import EXCLUDED_ROWS_TABLE, denormalize_tables
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.session import run_concurrently
from hopledger.sources.schema import TEXT, columns
from hopledger.sources.scratch import stage, temporary_tables
from hopledger.sources.sizes import estimate_partition_count
from hopledger.sources.tables import Source, Tables, open_tables, require_schema

# A stacked export has three tables. Normalised tables with a composite key share the key column names in LINE_KEY.
MASTER_TABLES = (
    "country",
    "beer_style",
    "position_dir",
    "address",
    "employee",
    "brewery",
    "venue",
    "warehouse",
    "beer",
)
LINE_TABLES = tuple(
    name for name, table in NORMALIZED_TABLES.items() if len(table.key) == 2
)
STACKED_EXPORTS = {
    "export_master": MASTER_TABLES,
    "export_document": tuple(
        name for name in NORMALIZED_TABLES if name not in MASTER_TABLES + LINE_TABLES
    ),
    "export_line": LINE_TABLES,
}
LINE_KEY = ("parent_id", "item_id")


def import_normalized_schema(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY
) -> DataFrame:
    """Denormalise a stacked export into the 12 source tables and return a summary of each imported contract.

    The source folder contains `export_master`, `export_document` and `export_line`, where `table_name` identifies each
    row's normalised table. Rows are deduplicated and nulls are replaced with column defaults. The published release
    folder can be used as the source for any other job. It also contains `imported_key`, `empty_document` and
    `set_aside_row`, which holds the rows that cannot be stored or belong to an unknown table.
    """
    export = open_tables(spark, source)
    with temporary_tables(spark):
        stacked_dfs = dict(
            zip(
                STACKED_EXPORTS,
                run_concurrently(
                    spark,
                    lambda name: _read_stacked_export(export, name),
                    STACKED_EXPORTS,
                ),
            )
        )
        normalized_dfs = {
            name: unstack_table(stacked_dfs[export_name], name)
            for export_name, names in STACKED_EXPORTS.items()
            for name in names
        }
        output_dfs = denormalize_tables(
            {
                name: fill_nulls_with_defaults(df, name, today)
                for name, df in normalized_dfs.items()
            },
            today,
        )
        unknown_table_dfs = [
            df.filter(~col("table_name").isin(*STACKED_EXPORTS[name]))
            for name, df in stacked_dfs.items()
        ]
        exclusion_exprs = (
            "table_name",
            "to_json(struct(*)) AS row",
            "'unknown_table' AS reason",
        )
        output_dfs[EXCLUDED_ROWS_TABLE] = union_by_name(
            [
                output_dfs[EXCLUDED_ROWS_TABLE],
                *(df.selectExpr(*exclusion_exprs) for df in unknown_table_dfs),
            ]
        )
        release = export.publish(output_dir, output_dfs, job="import_normalized_schema")
    return _build_contract_overview(
        Tables(spark, release.folder), release.read("imported_key")
    )


def unstack_table(stacked_df: DataFrame, table_name: str) -> DataFrame:
    """Extract one normalised table from a stacked export, restoring its column names."""
    table_columns = [
        col(stacked_name).alias(column)
        for column, stacked_name in _get_stacked_column_names(table_name).items()
    ]
    return stacked_df.filter(col("table_name") == table_name).select(*table_columns)


def _get_stacked_column_names(table_name: str) -> dict[str, str]:
    """Map each column of a normalised table to its name in the stacked export."""
    table = NORMALIZED_TABLES[table_name]
    return {column: column for column in table.fields} | (
        dict(zip(table.key, LINE_KEY)) if table_name in LINE_TABLES else {}
    )


def _read_stacked_export(export: Tables, export_name: str) -> DataFrame:
    expected_types = {
        stacked_name: NORMALIZED_TABLES[table_name].fields[column].data_type
        for table_name in STACKED_EXPORTS[export_name]
        for column, stacked_name in _get_stacked_column_names(table_name).items()
    }
    df = export.spark.read.parquet(*export.paths(export_name), mergeSchema=True)
    require_schema(export_name, df.schema, columns(table_name=TEXT, **expected_types))
    # Stacked rows are mostly nulls, so they are tiny in files and shuffles but wide in memory: repartition by row count.
    deduplicated_df = df.repartition(
        estimate_partition_count(df), *df.columns
    ).distinct()
    # Sort by table name so that reading one table skips the other tables' row groups.
    return stage(deduplicated_df.sortWithinPartitions("table_name"))


def _build_contract_overview(tables: Tables, imported_keys_df: DataFrame) -> DataFrame:
    paid_items_df = (
        tables["payment"]
        .select("contract_id", explode("item_nos").alias("paid_item"))
        .distinct()
    )
    fact_dfs = [
        tables["contract_item"].select("contract_id", "beer_id"),
        tables["plan_item"].select("contract_id", "item_no"),
        tables["payment"].select("contract_id", "amount"),
        paid_items_df,
        *[
            tables[name].select("contract_id", "quantity")
            for name in ("invoice_line", "transfer_line")
        ],
        imported_keys_df.filter(col("table_name").endswith("_contract")).select(
            "contract_id", "source_id"
        ),
    ]
    by_contract = union_by_name(fact_dfs).groupBy("contract_id")
    totals_df = by_contract.agg(
        F.max("source_id").alias("source_id"),
        count("beer_id").alias("item_count"),
        count("item_no").alias("plan_items"),
        round_money(coalesce_zero(F.sum("amount"))).alias("paid_amount"),
        count("paid_item").alias("paid_items"),
        cast_quantity(coalesce_zero(F.sum("quantity"))).alias("moved_qty"),
    )
    partners_df = tables["partner"].select(
        "partner_id", "partner_name", "country", "city"
    )
    managers_df = tables["employee"].select(
        col("employee_id").alias("manager_id"), "position_code"
    )
    contracts_df = skew_safe_join(
        tables["contract"].join(totals_df, "contract_id"), partners_df, "partner_id"
    )
    contracts_df = skew_safe_join(contracts_df, managers_df, "manager_id")
    header_columns = ("kind", "source_id", "contract_id", "contract_date", "is_paid")
    return contracts_df.select(
        *header_columns,
        *partners_df.columns[1:],
        "position_code",
        *totals_df.columns[2:]
    )
