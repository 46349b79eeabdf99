"""Audits that find documents violating business rules."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from hopledger.functions.logic import first_matching_condition, is_true
from hopledger.functions.money import (
    shipment_line_amount,
    round_money,
    coalesce_zero,
    cast_quantity,
)
from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.plans import measures
from hopledger.plans.measures import CONTRACT_ITEM_KEY, PLAN_ITEM_KEY
from hopledger.sources.tables import Source, open_tables

# Maximum allowed difference between the sum of equal instalments and the contract total.
PLAN_TOLERANCE_USD = Decimal("0.01")

DOCUMENT_COLUMNS = ("document_kind", "document_id", "employee_id", "document_date")


def audit_contract_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Find purchase contracts whose stated total does not match their items or their payment plan."""
    tables = open_tables(spark, source)
    plan_totals = (
        tables.instalments("amount_usd")
        .groupBy("contract_id")
        .agg(F.sum("amount_usd").alias("planned"))
    )
    totals = (
        tables.purchase_contracts(col("total_amount_usd").alias("stated_usd"))
        .join(measures.contract_values(tables), "contract_id", "left")
        .join(plan_totals, "contract_id", "left")
        .select(
            "contract_id",
            "stated_usd",
            round_money(coalesce_zero("items_value")).alias("items_usd"),
            round_money("planned").alias("planned_usd"),
        )
    )
    stated_usd = col("stated_usd")
    mismatch_flags = {
        "items_differ": ~stated_usd.eqNullSafe(col("items_usd")),
        "plan_differs": is_true(
            F.abs(stated_usd - col("planned_usd")) > PLAN_TOLERANCE_USD
        ),
    }
    return totals.withColumns(mismatch_flags).filter("items_differ OR plan_differs")


def reconcile_sales_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile ordered, planned and shipped quantities per delivery contract and beer.

    `finding` is the first match of: 'not_in_contract', 'over_shipped', 'off_price' if any line differs from the
    contract price, or 'plan_differs' if the contract has a plan that does not match the ordered quantity.
    """
    tables = open_tables(spark, source)
    items = tables["contract_item"]
    planned = tables.planned_deliveries("beer_id", col("quantity").alias("planned_qty"))
    lines = skew_safe_join(
        tables.shipments("contract_id", "quantity", "actual_price"),
        items.drop("quantity"),
        CONTRACT_ITEM_KEY,
    )
    price_diff = col("actual_price") - col("price")
    shipped = lines.select(
        *CONTRACT_ITEM_KEY,
        col("quantity").alias("shipped_qty"),
        price_diff.alias("gap"),
    )
    grouped_items = (
        union_by_name([items, planned, shipped])
        .filter(isnotnull("beer_id"))
        .groupBy(*CONTRACT_ITEM_KEY)
    )
    totals = grouped_items.agg(
        F.max("quantity").alias("ordered_qty"),
        *[
            cast_quantity(coalesce_zero(F.sum(name))).alias(name)
            for name in ("planned_qty", "shipped_qty")
        ],
        count_if(col("gap") != 0).alias("off_price_lines"),
        round_money(coalesce_zero(F.sum(col("shipped_qty") * col("gap")))).alias(
            "price_gap_rub"
        ),
    )
    contracts = flag_key_exists(
        tables.delivery_contracts(),
        planned.select("contract_id").distinct(),
        "has_plan",
    )
    finding = first_matching_condition(
        not_in_contract=isnull("ordered_qty"),
        over_shipped=col("shipped_qty") > col("ordered_qty"),
        off_price=col("off_price_lines") > 0,
        plan_differs=col("has_plan") & (col("planned_qty") != col("ordered_qty")),
    )
    delivery_totals = skew_safe_join(totals, contracts, "contract_id", "inner")
    return delivery_totals.select(
        *CONTRACT_ITEM_KEY, finding.alias("finding"), *totals.columns[2:]
    ).filter(isnotnull("finding"))


def contracts_without_plan(spark: SparkSession, source: Source) -> DataFrame:
    """List contracts that have items but are missing the required plan.

    Plans are created by `plan_instalments` for purchase contracts and `schedule_deliveries` for delivery contracts.
    """
    tables = open_tables(spark, source)
    ids_with_items, ids_with_plan = (
        tables[name].select("contract_id").distinct()
        for name in ("contract_item", "plan_item")
    )
    return (
        tables["contract"]
        .join(ids_with_plan, "contract_id", "left_anti")
        .join(ids_with_items, "contract_id", "left_semi")
        .select("contract_id", "kind", "partner_id", "manager_id", "contract_date")
    )


def prepayment_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """List shipment lines that shipped before any payment covered their plan item.

    Sales require full prepayment; a payment on the shipment date counts as on time.
    """
    tables = open_tables(spark, source)
    lines = skew_safe_join(
        tables["transfer_line"],
        measures.paid_plan_items(tables, "incoming"),
        PLAN_ITEM_KEY,
    )
    breaches = lines.filter(~is_true(col("first_payment_date") <= col("transfer_date")))
    return breaches.select(
        "document_id",
        "beer_id",
        *PLAN_ITEM_KEY,
        "transfer_date",
        "first_payment_date",
        round_money(shipment_line_amount()).alias("value_rub"),
    ).distinct()


def signer_role_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """List documents whose signer is unknown, has the wrong role, or was not employed on the document date.

    Purchase managers sign purchases, sales managers sign sales and shipments, and accountants sign payments.
    The employment period includes both the hire date and the dismissal date.
    """
    tables = open_tables(spark, source)

    def normalize_documents(kind: str, required_role: str, df: DataFrame) -> DataFrame:
        return df.select(lit(kind), "*", lit(required_role)).toDF(
            *DOCUMENT_COLUMNS, "needed_role"
        )

    def get_payments(kind: str) -> DataFrame:
        return tables.payments(kind, "accountant_id", "payment_date").drop(
            "contract_id"
        )

    shipments = tables["transfer_line"].select(
        "document_id", "sales_manager_id", "transfer_date"
    )
    documents = union_by_name(
        [
            normalize_documents(
                "purchase",
                "purchase_manager",
                tables.purchase_contracts("manager_id", "contract_date"),
            ),
            normalize_documents(
                "delivery",
                "sales_manager",
                tables.delivery_contracts("manager_id", "contract_date"),
            ),
            normalize_documents("outgoing", "accountant", get_payments("outgoing")),
            normalize_documents("incoming", "accountant", get_payments("incoming")),
            normalize_documents("transfer", "sales_manager", shipments),
        ]
    )
    reason = first_matching_condition(
        unknown_employee=isnull("position_code"),
        wrong_role=col("position_code") != col("needed_role"),
        not_yet_hired=col("document_date") < col("hire_date"),
        dismissed=col("document_date") > col("dismiss_date"),
    )
    checked_documents = skew_safe_join(
        documents, tables["employee"], "employee_id"
    ).select(*DOCUMENT_COLUMNS, reason.alias("reason"))
    return checked_documents.filter(isnotnull("reason")).distinct()
