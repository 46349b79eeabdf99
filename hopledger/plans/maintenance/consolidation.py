"""Compact a base folder and its incremental updates into a single snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hopledger.plans.inventory.sourcing import DELIVERY_PARTS
from hopledger.plans.replay.job import JOURNAL
from hopledger.plans.requests.nested_receipts import HANDLED_RECORDS
from hopledger.plans.requests.turns import ID_COLUMNS, last_ids
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import HANDLED_REQUESTS, Source, open_tables

# Line tables are sorted by date first so that date filters skip most files. Other tables are sorted by key.
LEADING_DATE_COLUMNS = {
    "invoice_line": ("invoice_date",),
    "transfer_line": ("transfer_date",),
}

# Auxiliary tables that each release appends to. Dropping them would change later jobs' results or lose records.
HANDLED_TABLES = (HANDLED_REQUESTS, HANDLED_RECORDS)
HISTORY_TABLES = (
    *HANDLED_TABLES,
    JOURNAL,
    DELIVERY_PARTS,
    "rate_posting",
    "invoice",
    "delivery_plan",
    "placement",
)


def consolidate_data_set(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish a sorted, deduplicated snapshot of all twelve tables without processed requests, and return row counts.

    Every run that appends to a table adds files to read. This release can replace them all as the next base folder,
    so it also carries over the posted rates, receipt and plan headers, sourced deliveries, journal, record of
    processed requests and last issued ids.
    """
    tables = open_tables(spark, source).verified(*TABLES)
    deduplicated_dfs = {name: tables.unique_rows(name) for name in TABLES}
    deduplicated_dfs["request_log"] = tables.unhandled(deduplicated_dfs["request_log"])
    sorted_dfs = {
        name: df.orderBy(*LEADING_DATE_COLUMNS.get(name, ()), *TABLES[name].key)
        for name, df in deduplicated_dfs.items()
    }
    history_dfs = {
        name: df.hint("rebalance")
        for name in HISTORY_TABLES
        if (df := tables.accumulated(name)) is not None
    }
    metadata = {
        "last_ids": last_ids(tables, ID_COLUMNS),
        "whole_history": list(history_dfs),
    }
    return tables.publish(
        output_dir, sorted_dfs | history_dfs, job="consolidate_data_set", **metadata
    ).row_counts()
