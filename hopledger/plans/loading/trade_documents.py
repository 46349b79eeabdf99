"""Load contracts and their dependent tables. Quarantining a parent row cascades to its child rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, isnull

from hopledger.business import PURCHASE_TYPES
from hopledger.functions.logic import is_true, any_null_or_non_positive
from hopledger.operators.integrity import ForeignKey, flag_orphans
from hopledger.operators.joins import skew_safe_join, flag_key_exists
from hopledger.plans.loading.quarantine import load, summarize_load
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.plans.quality.constraints import get_foreign_keys, get_parent_keys
from hopledger.plans.quality.rules import violates_value_rule
from hopledger.session import run_concurrently
from hopledger.sources.releases import Release
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables

MASTER_TABLES = ("partner", "employee", "warehouse", "beer")
PURCHASE_TABLES = ("contract", "contract_item", "plan_item", "payment", "invoice_line")
SALES_TABLES = ("contract", "contract_item", "plan_item", "payment", "transfer_line")


class _TradeDocumentLoader:
    """Loads purchase or sales tables, validating foreign keys against previously loaded parent tables."""

    def __init__(self, release: Release, tables: Tables, partners: DataFrame):
        self._release = release
        self._parents = get_parent_keys(tables) | {"partner": partners}

    def load(
        self,
        table_name: str,
        df: DataFrame,
        invalid: Column,
        orphan: Column | None = None,
        keys: Sequence[ForeignKey] = (),
    ) -> None:
        """Load a table, quarantining invalid and orphaned rows.

        A row is an orphan if it violates one of `keys` (default: all the table's foreign keys) or matches `orphan`.
        """
        flagged_df = flag_orphans(
            df, keys or get_foreign_keys(table_name), self._parents
        )
        is_orphan = col("is_orphan") if orphan is None else col("is_orphan") | orphan
        loaded_df = load(
            self._release, table_name, flagged_df, invalid=invalid, orphan=is_orphan
        )
        self._parents[table_name] = loaded_df.select(*TABLES[table_name].key)

    def with_unplanned(self, payments: DataFrame) -> DataFrame:
        """Add `is_unplanned`, true if a payment references an item that is not a loaded plan item of its contract."""
        payment_items = payments.select(
            "payment_id", "contract_id", explode("item_nos").alias("item_no")
        )
        unmatched_items = skew_safe_join(
            payment_items, self._parents["plan_item"], PLAN_ITEM_KEY, "left_anti"
        )
        return flag_key_exists(
            payments, unmatched_items.select("payment_id").distinct(), "is_unplanned"
        )


def _of_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(col("kind") == kind)


def load_purchase_documents(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load purchase contracts with their items, instalments, payments and receipts, and return row counts by outcome.

    Publishes each table's valid rows and writes the rest to `quarantined_NAME`: as 'invalid' if a value is missing
    or out of range, otherwise as 'orphan' if a referenced parent row is missing or was itself quarantined.
    """
    tables = open_tables(spark, source).verified(*PURCHASE_TABLES, *MASTER_TABLES)
    with temporary_tables(spark), tables.publishing(
        output_dir, job="load_purchase_documents"
    ) as release:
        loader = _TradeDocumentLoader(release, tables, tables.breweries())
        contracts = _of_kind(tables["contract"], "purchase")
        loader.load(
            "contract",
            contracts,
            any_null_or_non_positive("total_amount_usd", "exchange_rate"),
        )

        def load_items() -> None:
            items = skew_safe_join(
                tables["contract_item"],
                tables.delivery_contracts(),
                "contract_id",
                "left_anti",
            )
            loader.load(
                "contract_item", items, any_null_or_non_positive("quantity", "price")
            )

        def load_instalments_and_payments() -> None:
            instalments = _of_kind(tables["plan_item"], "instalment")
            is_invalid = any_null_or_non_positive("amount_usd") | isnull("due_date")
            loader.load(
                "plan_item",
                instalments,
                is_invalid,
                keys=[ForeignKey(("contract_id",), "contract")],
            )
            loader.load(
                "payment",
                loader.with_unplanned(_of_kind(tables["payment"], "outgoing")),
                invalid=any_null_or_non_positive("amount", "exchange_rate")
                | ~is_true(col("purchase_type").isin(*PURCHASE_TYPES)),
                orphan=col("is_unplanned") | ~is_true(array_size("item_nos") == 1),
            )

        def load_receipts() -> None:
            loader.load(
                "invoice_line",
                tables["invoice_line"],
                violates_value_rule("invoice_line"),
            )

        run_concurrently(
            spark,
            lambda task: task(),
            (load_instalments_and_payments, load_items, load_receipts),
        )
    return summarize_load(release)


def load_sales_documents(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load delivery contracts with their items, plans, prepayments and shipments, and return row counts by outcome.

    Publishes each table's valid rows and writes the rest to `quarantined_NAME`: as 'invalid' if a value is missing
    or out of range, otherwise as 'orphan' if a referenced parent row is missing or was itself quarantined.
    """
    tables = open_tables(spark, source).verified(*SALES_TABLES, *MASTER_TABLES)
    with temporary_tables(spark), tables.publishing(
        output_dir, job="load_sales_documents"
    ) as release:
        loader = _TradeDocumentLoader(release, tables, tables.venues())
        loader.load(
            "contract",
            _of_kind(tables["contract"], "delivery"),
            col("end_date") < col("contract_date"),
        )
        planned_deliveries = _of_kind(tables["plan_item"], "delivery")
        loader.load(
            "plan_item",
            planned_deliveries,
            any_null_or_non_positive("quantity") | isnull("beer_id"),
        )

        def load_items() -> None:
            items = skew_safe_join(
                tables["contract_item"],
                tables.delivery_contracts(),
                "contract_id",
                "left_semi",
            )
            loader.load(
                "contract_item", items, any_null_or_non_positive("quantity", "price")
            )

        def load_payments() -> None:
            payments = loader.with_unplanned(_of_kind(tables["payment"], "incoming"))
            loader.load(
                "payment",
                payments,
                any_null_or_non_positive("amount"),
                orphan=col("is_unplanned"),
            )

        def load_shipments() -> None:
            foreign_keys = [
                *get_foreign_keys("transfer_line"),
                ForeignKey(tuple(PLAN_ITEM_KEY), "plan_item"),
            ]
            lines = tables["transfer_line"]
            loader.load(
                "transfer_line",
                lines,
                violates_value_rule("transfer_line"),
                keys=foreign_keys,
            )

        run_concurrently(
            spark, lambda task: task(), (load_shipments, load_items, load_payments)
        )
    return summarize_load(release)
