"""Build the normalised model from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from hopledger.business import TODAY
from hopledger.operators.changes import conform_to_schema
from hopledger.plans.loading.enforcement import with_constraint_violation
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.plans.loading.quarantine import summarize_load
from hopledger.plans.loading.unfolding import Normalizer
from hopledger.plans.outputs import QUARANTINE_PREFIX
from hopledger.session import run_in_dependency_order
from hopledger.sources.schema import RECORD_TABLES
from hopledger.sources.scratch import temporary_tables
from hopledger.sources.tables import Source, open_tables

TABLES_WITH_DUPLICATES = ("invoice_item", "transfer_document_item")


def build_normalized_schema(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    today: date = TODAY
) -> DataFrame:
    """Publish the dataset as 24 normalised tables that satisfy all constraints, and return row counts per outcome.

    Lookups, addresses, plans and plan items get new surrogate keys. Existing ids are preserved for
    traceability. Parent tables are loaded before their children, and rows that violate a constraint or are
    orphaned are written to `quarantined_NAME` along with their source columns.
    """
    tables = open_tables(spark, source).verified(*RECORD_TABLES)
    dependencies = {
        name: list(table.parents.values()) for name, table in NORMALIZED_TABLES.items()
    }
    dependencies["invoice"].append("beer")
    loaded_tables: dict[str, DataFrame] = {}
    normalizer = Normalizer(tables, loaded_tables, today)
    with temporary_tables(spark), tables.publishing(
        output_dir, job="build_normalized_schema"
    ) as release:

        def load_table(table_name: str) -> None:
            checked_df = with_constraint_violation(
                getattr(normalizer, table_name)(),
                NORMALIZED_TABLES[table_name],
                loaded_tables,
                today,
            )
            if table_name in TABLES_WITH_DUPLICATES:
                checked_df = checked_df.distinct()
            output_dfs = {
                table_name: conform_to_schema(
                    checked_df.filter(isnull("fault")),
                    NORMALIZED_TABLES[table_name].schema,
                ),
                QUARANTINE_PREFIX
                + table_name: checked_df.filter(isnotnull("fault")).withColumnRenamed(
                    "fault", "outcome"
                ),
            }
            loaded_tables[table_name] = release.write_all(output_dfs)[table_name]

        run_in_dependency_order(spark, load_table, dependencies)
    return summarize_load(release)
