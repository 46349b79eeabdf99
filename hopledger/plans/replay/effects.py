"""Build the dataset changes that result from a batch's applied requests."""

from collections import defaultdict
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from hopledger.business import ACCOUNTANT_ID
from hopledger.operators.changes import append_rows, conform_to_schema
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.running import number_rows
from hopledger.plans import documents
from hopledger.plans.catalogue.prices import latest_purchase_prices, reprice_catalogue
from hopledger.plans.inventory.movements import apply_stock_balances
from hopledger.plans.measures import STOCK_KEY
from hopledger.plans.outputs import filter_accepted
from hopledger.plans.replay.decisions import Decisions, filter_by_kind
from hopledger.plans.requests import (
    booking,
    cancellation,
    fulfilment,
    receiving,
    settlement,
    staff,
)
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables


class ChangeSetBuilder:
    """Derives a batch's changes from its decisions, for the requests that the journal marks as applied."""

    def __init__(
        self,
        tables: Tables,
        requests: DataFrame,
        decisions: Decisions,
        journal: DataFrame,
        today: date,
    ):
        self._tables = tables
        self._requests = requests
        self._decided = decisions
        self._journal = filter_accepted(journal)
        purchases = self._applied(
            decisions.purchases, "contract_id", "invoice_id", "payment_id"
        )
        sales = self._applied(
            decisions.sales, "contract_id", "payment_id", "document_id"
        )
        self._bought = booking.build_purchase_records(
            filter_by_kind(requests, "buy"), purchases, ACCOUNTANT_ID
        )
        self._sold = booking.build_sale_records(
            decisions.sale_items, sales, ACCOUNTANT_ID
        )
        self._invoices = self._applied(decisions.receipts, "invoice_id").withColumn(
            "invoice_date", lit(today)
        )

    def _applied(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Filter to the rows of applied requests, and add their issued `id_columns` from the journal."""
        with_turn = df if "turn" in df.columns else df.withColumn("turn", col("seq"))
        return skew_safe_join(
            with_turn, self._journal.select("turn", *id_columns), "turn", "inner"
        )

    def _paperwork(self) -> dict[str, list[DataFrame]]:
        dfs_by_table = defaultdict(list)
        for order_records in (self._bought, self._sold):
            for name in order_records.keys() - {"invoice", "delivery_plan"}:
                dfs_by_table[name].append(order_records[name])
        return dfs_by_table

    def _typed_in(self) -> dict[str, DataFrame]:
        decisions = self._decided
        filter_applied = self._applied
        return {
            "employee": filter_applied(decisions.hires),
            "beer": filter_applied(decisions.new_beers, "beer_id"),
            "contract": filter_applied(decisions.new_contracts, "contract_id"),
        }

    def created(self) -> dict[str, DataFrame]:
        """Return the new records that later requests in the same batch can reference.

        Goods receipt lines have zero quantity here, because the batch already counts it against the contract.
        """
        dfs_by_table = self._paperwork()
        for name, manual_entries in self._typed_in().items():
            dfs_by_table[name].append(manual_entries)
        receipt_lines = receiving.build_invoice_lines(
            self._decided.receipt_items, self._invoices
        )
        dfs_by_table["invoice_line"].append(
            receipt_lines.withColumn("quantity", lit(0))
        )
        return _conform_and_union(dfs_by_table)

    def added(self) -> dict[str, DataFrame]:
        """Return the rows to append to each source table. No later request in the batch can modify them."""
        decisions = self._decided
        filter_applied = self._applied
        dfs_by_table = self._paperwork()
        dfs_by_table["invoice_line"].append(
            receiving.build_invoice_lines(decisions.receipt_items, self._invoices)
        )
        dfs_by_table["invoice_line"].append(filter_applied(decisions.added_lines))
        dfs_by_table["payment"].append(
            settlement.build_outgoing_payments(
                filter_applied(decisions.payments, "payment_id")
            )
        )
        dfs_by_table["payment"].append(
            fulfilment.build_incoming_payments(
                self._extended, filter_applied(decisions.prepayments, "payment_id")
            )
        )
        dfs_by_table["transfer_line"].append(self._shipment_documents())
        return _conform_and_union(dfs_by_table)

    def written(self) -> dict[str, DataFrame]:
        """Return the source tables to overwrite, and the batch's auxiliary tables."""
        decisions = self._decided
        filter_applied = self._applied
        tables = self._extended
        new_plans = documents.build_plan_headers(
            filter_applied(decisions.schedules), completed=False
        )
        rates = filter_applied(filter_by_kind(self._requests, "rate"))
        return {
            **self._contract_tables(),
            "employee": staff.apply_dismissals(
                tables["employee"], filter_applied(decisions.dismissals)
            ),
            "beer": reprice_catalogue(
                tables, latest_purchase_prices(self._bought["contract_item"])
            )["beer"],
            **apply_stock_balances(tables, self._closing_stock()),
            "invoice": union_by_name(
                [
                    self._bought["invoice"],
                    self._invoices.select(*documents.INVOICE_HEADER_COLUMNS),
                ]
            ),
            "delivery_plan": union_by_name([self._sold["delivery_plan"], new_plans]),
            "rate_posting": rates.select(
                "seq", "request_date", "employee_id", "exchange_rate"
            ),
            "placement": filter_applied(decisions.placements).select(
                "seq", "warehouse_id"
            ),
        }

    def _shipment_documents(self) -> DataFrame:
        numbered_lines = number_rows(
            self._decided.shipment_lines, ["item_no"], "position", keys=["seq"]
        )
        lines = self._applied(numbered_lines, "document_id")
        return lines.withColumn("document_id", col("document_id") + col("position") - 1)

    @cached_property
    def _extended(self) -> Tables:
        """The dataset plus the new rows that later requests in the batch may update or delete."""
        new_records = self._typed_in() | {
            "plan_item": self._applied(self._decided.deliveries)
        }
        return self._tables.replacing(
            **{
                name: append_rows(self._tables[name], df)
                for name, df in new_records.items()
            }
        )

    def _contract_tables(self) -> dict[str, DataFrame]:
        decisions = self._decided
        filter_applied = self._applied
        settling_payments = union_by_name(
            [
                filter_applied(decisions.payments).filter("settles"),
                filter_applied(decisions.prepayments),
            ]
        )
        tables = self._extended.replacing(
            contract=settlement.mark_contracts_paid(
                self._extended["contract"], settling_payments
            )
        )
        shipment_updates = fulfilment.close_shipped_contracts(
            tables,
            filter_applied(decisions.shipments),
            filter_applied(decisions.shipment_lines),
        )
        return cancellation.remove_contracts(
            tables.replacing(**shipment_updates),
            filter_applied(filter_by_kind(self._requests, "cancel")),
        )

    def _closing_stock(self) -> DataFrame:
        entries = union_by_name(
            [self._tables["warehouse_stock"], self._applied(self._decided.stock_ledger)]
        )
        closing_balance = coalesce(max_by("balance_after", "turn"), F.max("quantity"))
        return stage(
            entries.groupBy(*STOCK_KEY).agg(closing_balance.alias("quantity")).dropna()
        )


def _conform_and_union(
    dfs_by_table: dict[str, list[DataFrame]],
) -> dict[str, DataFrame]:
    return {
        name: union_by_name(conform_to_schema(df, TABLES[name].schema) for df in dfs)
        for name, dfs in dfs_by_table.items()
    }
