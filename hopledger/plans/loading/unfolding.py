"""Derive the rows of each normalised table from the eleven source tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_and,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from hopledger.business import POSITION_NAMES
from hopledger.functions.logic import any_of, first_matching_condition, is_true
from hopledger.functions.money import round_money, coalesce_zero
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.running import number_rows
from hopledger.plans.loading.enforcement import mark_fault, first_row_violation
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.plans.measures import PLAN_ITEM_KEY
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables

ADDRESS_COLUMNS = ["city", "street", "latitude", "longitude"]
RECEIPT_HEADER_COLUMNS = ("contract_id", "warehouse_id", "invoice_date")
SHIPMENT_HEADER_COLUMNS = (
    "contract_id",
    "item_no",
    "warehouse_id",
    "sales_manager_id",
    "transfer_date",
)

# The (purchase, sales) values of `kind` in each source table that holds both types of row.
KINDS_BY_TABLE = {
    "partner": ("brewery", "venue"),
    "contract": ("purchase", "delivery"),
    "plan_item": ("instalment", "delivery"),
    "payment": ("outgoing", "incoming"),
}


def _rename_columns(df: DataFrame, **old_names: str) -> DataFrame:
    return df.withColumnsRenamed({old: new for new, old in old_names.items()})


def _build_lookup_table(values_df: DataFrame) -> DataFrame:
    return number_rows(values_df.toDF("name").dropna().distinct(), ["name"], "id")


def _extract_headers(
    lines: DataFrame, id_column: str, header_columns: Sequence[str]
) -> DataFrame:
    """Return one header per document, taken from its line with the lowest `beer_id`, and flag conflicting values."""
    header_aggs = [min_by(name, "beer_id").alias(name) for name in header_columns]
    has_conflict = any_of(F.min(name) != F.max(name) for name in header_columns)
    return lines.groupBy(col(id_column).alias("id")).agg(
        *header_aggs, has_conflict.alias("is_disputed")
    )


def _flag_header_conflicts(
    lines: DataFrame, headers: DataFrame, id_column: str, header_columns: Sequence[str]
) -> DataFrame:
    """Set `fault` on lines that conflict with their document's header. Few documents have conflicts."""
    conflicting_headers = stage(
        headers.filter("is_disputed")
        .select("id", struct(*header_columns))
        .toDF(id_column, "stated")
    )
    is_mismatch = col("stated") != struct(*header_columns)
    return mark_fault(
        skew_safe_join(lines, conflicting_headers, id_column),
        when(is_mismatch, "header"),
    ).drop("stated")


class Normalizer:
    """Builds the candidate rows of the normalised tables, with one method per table.

    A table's parents must be in `loaded` before its method is called. Candidate rows retain their source columns
    for the quarantine output and may already have `fault` set.
    """

    def __init__(self, tables: Tables, loaded: Mapping[str, DataFrame], today: date):
        self._tables = tables
        self._loaded = loaded
        self._today = today
        self._for_children: dict[str, DataFrame] = {}

    def _buying(self, table_name: str) -> DataFrame:
        """Return the purchase rows of a shared table. Rows with an unknown `kind` are included with `fault` set."""
        purchase_kind, sales_kind = KINDS_BY_TABLE[table_name]
        return mark_fault(
            self._tables[table_name].filter(col("kind") != sales_kind),
            when(col("kind") != purchase_kind, "enum"),
        )

    def _selling(self, table_name: str) -> DataFrame:
        return self._tables[table_name].filter(
            col("kind") == KINDS_BY_TABLE[table_name][1]
        )

    def _with_lookup(
        self,
        df: DataFrame,
        lookup_table: str,
        lookup_key: str,
        join_key: str,
        fk_column: str,
    ) -> DataFrame:
        joined_df = skew_safe_join(
            df,
            self._loaded[lookup_table]
            .select(lookup_key, "id")
            .toDF(join_key, fk_column),
            join_key,
        )
        return mark_fault(
            joined_df, first_matching_condition(not_null=isnull(join_key))
        )

    def _with_address(self, df: DataFrame) -> DataFrame:
        addresses = (
            self._loaded["address"]
            .select(struct(*ADDRESS_COLUMNS), "id")
            .toDF("place", "address_id")
        )
        joined_df = skew_safe_join(
            df.withColumn("place", struct(*ADDRESS_COLUMNS)), addresses, "place"
        ).drop("place")
        is_unmatched = isnull("address_id") & any_of(
            isnotnull(name) for name in ADDRESS_COLUMNS
        )
        return mark_fault(joined_df, first_matching_condition(foreign_key=is_unmatched))

    def _with_item_id(
        self, df: DataFrame, parent_table: str, fk_column: str
    ) -> DataFrame:
        return skew_safe_join(
            df,
            self._for_children[parent_table].select(
                *PLAN_ITEM_KEY, col("id").alias(fk_column)
            ),
            PLAN_ITEM_KEY,
        )

    def _contract_items(self, how: str) -> DataFrame:
        return skew_safe_join(
            self._tables["contract_item"],
            self._tables.delivery_contracts(),
            "contract_id",
            how,
        )

    def country(self) -> DataFrame:
        return _build_lookup_table(self._tables.breweries("country").select("country"))

    def beer_style(self) -> DataFrame:
        return _build_lookup_table(self._tables["beer"].select("style"))

    def address(self) -> DataFrame:
        addresses = union_by_name(
            self._tables[name].select(ADDRESS_COLUMNS)
            for name in ("partner", "warehouse")
        )
        return number_rows(
            addresses.dropna(how="all").distinct(), ADDRESS_COLUMNS, "id"
        )

    def position_dir(self) -> DataFrame:
        exploded_positions = posexplode(
            lit([list(position) for position in POSITION_NAMES.items()])
        )
        positions_df = self._tables.spark.range(1).select(exploded_positions)
        return positions_df.selectExpr(
            "pos + 1 AS id", "col[0] AS code", "col[1] AS name"
        )

    def employee(self) -> DataFrame:
        employees = _rename_columns(self._tables["employee"], id="employee_id")
        return self._with_lookup(
            employees, "position_dir", "code", "position_code", "position_id"
        )

    def warehouse(self) -> DataFrame:
        return self._with_address(
            _rename_columns(self._tables["warehouse"], id="warehouse_id")
        )

    def brewery(self) -> DataFrame:
        breweries = _rename_columns(
            self._buying("partner"), id="partner_id", name="partner_name"
        )
        return self._with_address(
            self._with_lookup(breweries, "country", "name", "country", "country_id")
        )

    def venue(self) -> DataFrame:
        venues = _rename_columns(
            self._selling("partner"),
            id="partner_id",
            name="partner_name",
            type="venue_type",
        )
        return self._with_address(venues)

    def beer(self) -> DataFrame:
        beers = _rename_columns(self._tables["beer"], id="beer_id", name="beer_name")
        return self._with_lookup(beers, "beer_style", "name", "style", "style_id")

    def warehouse_stock(self) -> DataFrame:
        return self._tables["warehouse_stock"]

    def purchase_contract(self) -> DataFrame:
        return _rename_columns(
            self._buying("contract"), id="contract_id", brewery_id="partner_id"
        )

    def purchase_contract_item(self) -> DataFrame:
        return _rename_columns(self._contract_items("left_anti"), price_usd="price")

    def payment_plan_item(self) -> DataFrame:
        self._for_children["payment_plan_item"] = stage(
            number_rows(self._buying("plan_item"), PLAN_ITEM_KEY, "id")
        )
        return self._for_children["payment_plan_item"]

    def outgoing_payment(self) -> DataFrame:
        single_item_no = when(array_size("item_nos") == 1, get("item_nos", 0))
        payments = _rename_columns(
            self._buying("payment"), id="payment_id", amount_usd="amount"
        )
        return self._with_item_id(
            payments.withColumn("item_no", single_item_no),
            "payment_plan_item",
            "payment_plan_item_id",
        )

    def invoice(self) -> DataFrame:
        """Return invoice headers with totals over the lines that will be loaded. Requires `beer` to be loaded first."""
        headers = stage(
            _extract_headers(
                self._tables["invoice_line"], "invoice_id", RECEIPT_HEADER_COLUMNS
            )
        )
        lines = _flag_header_conflicts(
            self._tables["invoice_line"], headers, "invoice_id", RECEIPT_HEADER_COLUMNS
        )
        self._for_children["invoice_item"] = lines

        valid_lines = lines.filter(
            coalesce(
                "fault",
                first_row_violation(NORMALIZED_TABLES["invoice_item"], self._today),
            ).isNull()
        )
        loadable_lines = skew_safe_join(
            valid_lines,
            self._loaded["beer"].select("id").toDF("beer_id"),
            "beer_id",
            "left_semi",
        ).distinct()
        amount_exprs = {
            f"total_{currency}": col("quantity") * col(f"price_{currency}")
            for currency in ("usd", "rub")
        }
        totals_df = loadable_lines.groupBy(col("invoice_id").alias("id")).agg(
            *[F.sum(amount_exprs[name]).alias(name) for name in amount_exprs]
        )
        return stage(
            headers.join(totals_df, "id", "left").withColumns(
                {name: round_money(coalesce_zero(name)) for name in amount_exprs}
            )
        )

    def invoice_item(self) -> DataFrame:
        return self._for_children["invoice_item"]

    def delivery_contract(self) -> DataFrame:
        return _rename_columns(
            self._selling("contract"),
            id="contract_id",
            venue_id="partner_id",
            start_date="contract_date",
        )

    def delivery_contract_item(self) -> DataFrame:
        return _rename_columns(self._contract_items("left_semi"), price_rub="price")

    def delivery_plan(self) -> DataFrame:
        all_completed = bool_and(is_true("is_completed")).alias("is_completed")
        plans = self._selling("plan_item").groupBy("contract_id").agg(all_completed)
        return stage(number_rows(plans, ["contract_id"], "id"))

    def delivery_plan_item(self) -> DataFrame:
        items = number_rows(
            _rename_columns(self._selling("plan_item"), planned_date="due_date"),
            PLAN_ITEM_KEY,
            "id",
        )
        plans = self._loaded["delivery_plan"].select(
            "contract_id", col("id").alias("plan_id")
        )
        self._for_children["delivery_plan_item"] = stage(
            skew_safe_join(items, plans, "contract_id")
        )
        return self._for_children["delivery_plan_item"]

    def incoming_payment(self) -> DataFrame:
        return _rename_columns(self._selling("payment"), id="payment_id")

    def incoming_payment_item(self) -> DataFrame:
        payment_items = self._tables.payments(
            "incoming", explode(array_distinct("item_nos")).alias("item_no")
        )
        return stage(
            self._with_item_id(payment_items, "delivery_plan_item", "plan_item_id")
        )

    def transfer_document(self) -> DataFrame:
        headers = _extract_headers(
            self._tables["transfer_line"], "document_id", SHIPMENT_HEADER_COLUMNS
        )
        self._for_children["transfer_document"] = stage(
            self._with_item_id(headers, "delivery_plan_item", "plan_item_id")
        )
        return self._for_children["transfer_document"]

    def transfer_document_item(self) -> DataFrame:
        headers = self._for_children["transfer_document"]
        return _flag_header_conflicts(
            self._tables["transfer_line"],
            headers,
            "document_id",
            SHIPMENT_HEADER_COLUMNS,
        )
