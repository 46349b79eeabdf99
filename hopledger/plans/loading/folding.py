"""Denormalise the relational model into the source tables that the jobs read.

A missing lookup, address or header yields nulls, and dangling foreign keys are preserved. A row is excluded only if
it would have a null in a non-nullable column, or lacks a required reference to a plan item of its own contract.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
)

from hopledger.business import TODAY
from hopledger.functions.dates import utc_midnight
from hopledger.functions.logic import any_null, first_matching_condition
from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.running import number_rows
from hopledger.plans.loading.enforcement import with_defaults
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.session import run_concurrently
from hopledger.sources.schema import NOT_NULL_COLUMNS, TABLES
from hopledger.sources.scratch import stage

EXCLUDED_ROWS_TABLE = "set_aside_row"

# Maps each purchase table to the sales table with which it shares a target table and id space after denormalisation.
PURCHASE_TO_SALES_TABLES = {
    "brewery": "venue",
    "purchase_contract": "delivery_contract",
    "outgoing_payment": "incoming_payment",
}

# Maps each header table that is flattened into its line items to the line table and its foreign key to the header.
HEADER_TO_LINE_TABLES = {
    "invoice": ("invoice_item", "invoice_id"),
    "transfer_document": ("transfer_document_item", "document_id"),
    "delivery_plan": ("delivery_plan_item", "plan_id"),
}


def denormalize_tables(
    normalized_dfs: Mapping[str, DataFrame], today: date = TODAY
) -> dict[str, DataFrame]:
    """Build the source tables from the 24 normalised tables, which can come from any reader, such as JDBC.

    Also returns `set_aside_row` with each excluded row as JSON and its `reason`, `imported_key` with the new key of
    each partner, contract, payment and plan item, and `empty_document` with the headers that have no line items.
    """
    normalized_dfs = {
        name: with_defaults(normalized_dfs[name], name, today)
        for name in NORMALIZED_TABLES
    }
    denormalizer = _Denormalizer(normalized_dfs)
    checked_dfs = denormalizer.tables()
    valid_dfs = {
        name: conform_to_schema(df.filter(isnull("reason")), TABLES[name].schema)
        for name, df in checked_dfs.items()
    }
    excluded_dfs = [
        df.filter(isnotnull("reason"))
        for df in (*checked_dfs.values(), denormalizer.payment_links)
    ]
    key_mapping_dfs = [
        checked_dfs[name]
        .filter(isnull("reason"))
        .select("origin.table_name", "origin.source_id", *TABLES[name].key)
        for name in ("partner", "contract", "payment", "plan_item")
    ]
    empty_header_dfs = [
        normalized_dfs[name]
        .select("id", _lineage_column(name))
        .join(
            normalized_dfs[line_table].select(foreign_key).toDF("id"), "id", "left_anti"
        )
        for name, (line_table, foreign_key) in HEADER_TO_LINE_TABLES.items()
    ]
    return valid_dfs | {
        "request_log": conform_to_schema(
            normalized_dfs["country"].select().limit(0), TABLES["request_log"].schema
        ),
        EXCLUDED_ROWS_TABLE: union_by_name(
            df.select("origin.table_name", "origin.row", "reason")
            for df in excluded_dfs
        ),
        "imported_key": union_by_name(key_mapping_dfs),
        "empty_document": union_by_name(empty_header_dfs).select("origin.*"),
    }


def _lineage_column(table_name: str) -> Column:
    """Return an `origin` struct with a normalised row's table name, original id and contents as JSON."""
    source_id = (
        col("id")
        if "id" in NORMALIZED_TABLES[table_name].fields
        else lit(None).cast("long")
    )
    row_json = to_json(struct(*NORMALIZED_TABLES[table_name].fields))
    return struct(
        lit(table_name).alias("table_name"),
        source_id.alias("source_id"),
        row_json.alias("row"),
    ).alias("origin")


def _get_id_columns(table_name: str) -> list[tuple[str, str]]:
    """Return (table, column) pairs for a table's primary key and every foreign key that references it."""
    foreign_keys = [
        (name, column)
        for name, table in NORMALIZED_TABLES.items()
        for column in table.parents
        if table.parents[column] == table_name
    ]
    return [(table_name, "id"), *foreign_keys]


def _with_exclusion_reason(
    df: DataFrame, table_name: str, **extra_conditions: Column
) -> DataFrame:
    """Add the `reason` for excluding a row, or null. `item_no` is not required because it is assigned later."""
    required_columns = {*TABLES[table_name].key, *NOT_NULL_COLUMNS[table_name]} - {
        "item_no"
    }
    return df.withColumn(
        "reason",
        first_matching_condition(
            missing_value=any_null(*sorted(required_columns)), **extra_conditions
        ),
    )


class _Denormalizer:
    """Builds the source tables from the normalised tables.

    Purchase and sales records are merged into shared tables. If their ids collide, even in a dangling foreign key,
    the sales ids are offset to start above the highest id used or referenced on the purchase side.
    """

    def __init__(self, normalized_dfs: Mapping[str, DataFrame]):
        self._normal = {
            name: df.select("*", _lineage_column(name))
            for name, df in normalized_dfs.items()
        }
        id_offsets = run_concurrently(
            normalized_dfs["country"].sparkSession,
            self._shift,
            PURCHASE_TO_SALES_TABLES,
        )
        for sales_table, offset in zip(PURCHASE_TO_SALES_TABLES.values(), id_offsets):
            for name, column in _get_id_columns(sales_table):
                self._normal[name] = self._normal[name].withColumn(
                    column, col(column) + offset
                )

        self._plan_items = _with_exclusion_reason(self._planned(), "plan_item")
        valid_items_df = self._plan_items.filter(isnull("reason")).withColumn(
            "origin", col("origin").dropFields("row")
        )
        self._plan = stage(
            number_rows(valid_items_df, ["kind", "id"], "item_no", keys=["contract_id"])
        )
        self._incoming = self._as_payments(
            self._rows("incoming_payment", "incoming", payment_id="id")
        )
        self.payment_links = self._payment_links()

    def _shift(self, purchase_table: str) -> int:
        all_ids_df = union_by_name(
            self._normal[name].select(
                col(column).alias("id"),
                lit(parent_table == purchase_table).alias("buys"),
            )
            for parent_table in (
                purchase_table,
                PURCHASE_TO_SALES_TABLES[purchase_table],
            )
            for name, column in _get_id_columns(parent_table)
        )
        by_id = all_ids_df.dropna().groupBy("id")
        id_usage_df = by_id.agg(
            bool_or("buys").alias("buys"), bool_and("buys").alias("only_buys")
        )
        has_collision, offset = id_usage_df.selectExpr(
            "bool_or(buys AND NOT only_buys)",
            "try_subtract(max(IF(buys, id, NULL)), min(IF(only_buys, NULL, id)))",
        ).first()
        return offset + 1 if has_collision else 0

    def _rows(
        self, table_name: str, kind: str | None = None, **column_mapping: str
    ) -> DataFrame:
        df = self._normal[table_name].withColumnsRenamed(
            {old: new for new, old in column_mapping.items()}
        )
        return df.withColumn("kind", lit(kind)) if kind else df

    def _with(
        self, df: DataFrame, parent_table: str, join_key: str, **column_mapping: str
    ) -> DataFrame:
        """Join the parent table's columns: those given as `new_name="old_name"`, or all of them by default."""
        parent_df = self._rows(parent_table, **{join_key: "id"}, **column_mapping).drop(
            "origin"
        )
        return skew_safe_join(
            df,
            (
                parent_df.select(join_key, *column_mapping)
                if column_mapping
                else parent_df
            ),
            join_key,
        )

    def _written_items(self, kind: str, join_key: str) -> DataFrame:
        return self._plan.filter(col("kind") == kind).select(
            col("id").alias(join_key), "contract_id", "item_no"
        )

    def _with_own_delivery(self, df: DataFrame) -> DataFrame:
        """Add the `item_no` of the referenced delivery plan item, if it is valid and belongs to the row's contract."""
        return skew_safe_join(
            df,
            self._written_items("delivery", "plan_item_id"),
            ["plan_item_id", "contract_id"],
        )

    def _planned(self) -> DataFrame:
        deliveries_df = self._rows(
            "delivery_plan_item", "delivery", due_date="planned_date"
        )
        deliveries_df = self._with(
            deliveries_df, "delivery_plan", "plan_id", contract_id="contract_id"
        )
        return union_by_name(
            [self._rows("payment_plan_item", "instalment"), deliveries_df]
        )

    def _partners(self) -> DataFrame:
        breweries_df = self._rows(
            "brewery", "brewery", partner_id="id", partner_name="name"
        )
        venues_df = self._rows(
            "venue", "venue", partner_id="id", partner_name="name", venue_type="type"
        )
        partners_df = union_by_name([breweries_df, venues_df])
        return self._with(
            self._with(partners_df, "country", "country_id", country="name"),
            "address",
            "address_id",
        )

    def _contracts(self) -> DataFrame:
        purchases_df = self._rows(
            "purchase_contract", "purchase", contract_id="id", partner_id="brewery_id"
        )
        sales_df = self._rows(
            "delivery_contract", "delivery", contract_id="id", partner_id="venue_id"
        )
        return union_by_name(
            [purchases_df, sales_df.withColumnRenamed("start_date", "contract_date")]
        )

    def _as_payments(self, df: DataFrame) -> DataFrame:
        return _with_exclusion_reason(
            df.withColumn("recorded_at", utc_midnight("payment_date")), "payment"
        )

    def _payment_links(self) -> DataFrame:
        payments_df = self._incoming.filter(isnull("reason")).select(
            "payment_id", "contract_id"
        )
        links_df = self._with_own_delivery(
            skew_safe_join(
                self._normal["incoming_payment_item"], payments_df, "payment_id"
            )
        )
        reason = first_matching_condition(
            no_payment=isnull("contract_id"), no_plan_item=isnull("item_no")
        )
        return links_df.withColumn("reason", reason)

    def _payments(self) -> DataFrame:
        outgoing_df = self._rows(
            "outgoing_payment", "outgoing", payment_id="id", amount="amount_usd"
        )
        outgoing_df = skew_safe_join(
            outgoing_df,
            self._written_items("instalment", "payment_plan_item_id"),
            "payment_plan_item_id",
        )
        links_by_payment = self.payment_links.filter(isnull("reason")).groupBy(
            "payment_id"
        )
        item_nos_df = links_by_payment.agg(
            sort_array(collect_list("item_no")).alias("item_nos")
        )
        outgoing_df = self._as_payments(
            outgoing_df.withColumn("item_nos", array("item_no"))
        )
        return union_by_name(
            [outgoing_df, self._incoming.join(item_nos_df, "payment_id", "left")]
        )

    def _shipments(self) -> DataFrame:
        headers_df = self._with_own_delivery(
            self._rows("transfer_document", document_id="id").drop("origin")
        )
        lines_df = skew_safe_join(
            self._normal["transfer_document_item"], headers_df, "document_id"
        )
        timestamped_df = lines_df.withColumn(
            "recorded_at", utc_midnight("transfer_date")
        )
        return _with_exclusion_reason(
            timestamped_df, "transfer_line", no_plan_item=isnull("item_no")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the 11 record tables, with each row's `origin` and exclusion `reason` (null for valid rows)."""
        employees_df = self._rows("employee", employee_id="id")
        beers_df = self._rows("beer", beer_id="id", beer_name="name")
        purchase_items_df = self._rows("purchase_contract_item", price="price_usd")
        invoice_lines_df = self._with(
            self._normal["invoice_item"], "invoice", "invoice_id"
        )
        denormalized_dfs = {
            "employee": self._with(
                employees_df, "position_dir", "position_id", position_code="code"
            ),
            "warehouse": self._with(
                self._rows("warehouse", warehouse_id="id"), "address", "address_id"
            ),
            "partner": self._partners(),
            "beer": self._with(beers_df, "beer_style", "style_id", style="name"),
            "warehouse_stock": self._normal["warehouse_stock"],
            "contract": self._contracts(),
            "contract_item": union_by_name(
                [
                    purchase_items_df,
                    self._rows("delivery_contract_item", price="price_rub"),
                ]
            ),
            "invoice_line": invoice_lines_df.withColumn(
                "recorded_at", utc_midnight("invoice_date")
            ),
        }
        return {
            name: _with_exclusion_reason(df, name)
            for name, df in denormalized_dfs.items()
        } | {
            "plan_item": union_by_name(
                [self._plan, self._plan_items.filter(isnotnull("reason"))]
            ),
            "payment": self._payments(),
            "transfer_line": self._shipments(),
        }
