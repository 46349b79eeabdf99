"""Validate a mixed batch of requests with the same result as processing them sequentially.

Each request kind is validated in bulk by its own rules. The only dependencies between kinds are:

- a purchase header may reference the passport of an employee hired earlier;
- a sale is priced from the latest purchase order booked before it;
- receipts and added lines consume the same ordered quantities;
- a prepayment or a shipment requires the plan from an earlier schedule;
- a placement depends on the stock left by earlier orders and movements;
- a cancellation is blocked by earlier payments, receipts and shipments, and invalidates later requests.

A reference to an id issued within the batch resolves only if the input tables contain that record.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from hopledger.functions import pricing
from hopledger.functions.logic import is_true
from hopledger.functions.money import clamp_non_negative, coalesce_zero, to_thousandths
from hopledger.operators.admission import admit_claims_in_order
from hopledger.operators.changes import append_rows
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ledger import compute_floored_balances
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from hopledger.operators.sites import SiteIndex
from hopledger.plans.inventory.movements import is_movement
from hopledger.plans.inventory.placement import (
    prepare_placement_requests,
    get_warehouse_sites,
)
from hopledger.plans.measures import STOCK_KEY, items_with_receipts
from hopledger.plans.outputs import filter_accepted, reject_overflows
from hopledger.plans.requests import (
    booking,
    fulfilment,
    imports,
    receiving,
    scheduling,
    settlement,
    staff,
)
from hopledger.session import run_concurrently
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables


@dataclass(frozen=True)
class Decisions:
    """Decisions per request kind, before cancellations are applied, and the rows derived from them."""

    hires: DataFrame
    dismissals: DataFrame
    new_beers: DataFrame
    new_contracts: DataFrame
    purchases: DataFrame
    sales: DataFrame
    sale_items: DataFrame
    stock_ledger: DataFrame
    placements: DataFrame
    receipts: DataFrame
    receipt_items: DataFrame
    added_lines: DataFrame
    payments: DataFrame
    schedules: DataFrame
    deliveries: DataFrame
    prepayments: DataFrame
    shipments: DataFrame
    shipment_lines: DataFrame


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, without the `turn` column."""
    return requests.filter(col("kind") == kind).drop("turn")


def decide_batch(tables: Tables, requests: DataFrame, today: date) -> Decisions:
    """Compute decisions for deduplicated requests of all kinds. Independent groups of kinds run concurrently."""
    groups = [
        *ID_DEPENDENT_GROUPS.values(),
        partial(_typed_in, today=today),
        _decide_new_beers,
    ]
    return Decisions(**_run_decision_groups(groups, tables, requests))


def recompute_decisions(
    previous: Decisions, tables: Tables, requests: DataFrame, kinds: Collection[str]
) -> Decisions:
    """Recompute the groups that contain any of `kinds`, and keep the other decisions."""
    groups = [
        decide
        for group_kinds, decide in ID_DEPENDENT_GROUPS.items()
        if set(group_kinds) & set(kinds)
    ]
    return replace(previous, **_run_decision_groups(groups, tables, requests))


def _run_decision_groups(
    groups: list[Callable], tables: Tables, requests: DataFrame
) -> dict[str, DataFrame]:
    results = run_concurrently(
        tables.spark, lambda decide: decide(tables, requests), groups
    )
    return {name: df for result in results for name, df in result.items()}


def _payments(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    accounts = settlement.get_purchase_accounts(tables)
    return {
        "payments": stage(
            settlement.decide_payments(
                tables, filter_by_kind(requests, "payment"), accounts
            )
        )
    }


def _decide_dismissals(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    return {
        "dismissals": stage(
            staff.decide_dismissals(tables, filter_by_kind(requests, "dismiss"))
        )
    }


def _decide_new_beers(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    return {
        "new_beers": stage(
            imports.decide_new_beers(tables, filter_by_kind(requests, "new_beer"))
        )
    }


def _typed_in(tables: Tables, requests: DataFrame, today: date) -> dict[str, DataFrame]:
    hires = stage(staff.decide_hires(tables, filter_by_kind(requests, "hire")))
    tables_with_hires = tables.replacing(
        employee=append_rows(tables["employee"], filter_accepted(hires))
    )
    contracts = imports.decide_new_contracts(
        tables_with_hires, filter_by_kind(requests, "new_contract"), today
    )
    hire_seqs = (
        filter_accepted(hires)
        .select("employee_id", "seq")
        .toDF("manager_id", "hired_at")
    )
    reason = coalesce(
        "reason", when(col("hired_at") > col("seq"), "manager_unresolved")
    )
    return {
        "hires": hires,
        "new_contracts": stage(
            skew_safe_join(contracts, hire_seqs, "manager_id").withColumn(
                "reason", reason
            )
        ),
    }


def _decide_goods_receipts(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    items = receiving.validate_calls(tables, filter_by_kind(requests, "receipt"))
    lookups = receiving.get_invoiced_beers(tables), items_with_receipts(tables)
    lines = receiving.validate_lines(filter_by_kind(requests, "line"), *lookups)
    admissions = stage(
        admit_claims_in_order(
            union_by_name(
                [receiving.build_call_claims(items), receiving.build_line_claims(lines)]
            )
        )
    )
    return {
        "receipt_items": items,
        "receipts": receiving.finalize_call_decisions(items, admissions),
        "added_lines": receiving.finalize_line_decisions(lines, admissions),
    }


def _decide_deliveries(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    schedules = scheduling.decide_schedules(
        tables, filter_by_kind(requests, "schedule")
    )
    deliveries = stage(scheduling.build_plan_items(tables, filter_accepted(schedules)))
    tables_with_plans = tables.replacing(
        plan_item=append_rows(tables["plan_item"], deliveries)
    )
    with_planned_at = skew_safe_join(
        requests,
        filter_accepted(schedules).select(
            "contract_id", col("seq").alias("planned_at")
        ),
        "contract_id",
    )
    is_before_plan = is_true(col("seq") < col("planned_at"))

    prepayments = [
        fulfilment.decide_prepayments(
            tables, filter_by_kind(with_planned_at, "prepay").filter(is_before_plan)
        ),
        fulfilment.decide_prepayments(
            tables_with_plans,
            filter_by_kind(with_planned_at, "prepay").filter(~is_before_plan),
        ),
    ]
    shipments_after_plan = fulfilment.decide_shipments(
        tables, filter_by_kind(with_planned_at, "ship").filter(~is_before_plan)
    )
    return {
        "schedules": schedules,
        "deliveries": deliveries,
        "prepayments": stage(reject_overflows(union_by_name(prepayments))),
        "shipments": fulfilment.decide_shipments(
            tables, filter_by_kind(requests, "ship")
        ),
        "shipment_lines": stage(
            fulfilment.shipment_lines(
                tables_with_plans, filter_accepted(shipments_after_plan)
            )
        ),
    }


def _decide_orders_and_stock(
    tables: Tables, requests: DataFrame
) -> dict[str, DataFrame]:
    buy_requests = filter_by_kind(requests, "buy")
    purchases = stage(
        reject_overflows(booking.decide_purchase_orders(tables, buy_requests))
    )
    purchased_items = skew_safe_join(
        buy_requests.select(*booking.PURCHASE_ITEM_COLUMNS),
        filter_accepted(purchases),
        "call_id",
        "inner",
    )
    sale_items = stage(
        _with_price_at_sale(tables, requests.filter("kind = 'sell'"), purchased_items)
    )
    sales = stage(reject_overflows(booking.decide_sales_orders(tables, sale_items)))
    sold_items = skew_safe_join(
        sale_items.select(*booking.SALE_ITEM_COLUMNS),
        filter_accepted(sales),
        "call_id",
        "inner",
    )

    signed_sources = (
        (purchased_items, 1),
        (sold_items, -1),
        (requests.filter(is_movement()), 1),
    )
    movements = union_by_name(
        df.select(*STOCK_KEY, "turn", (col("quantity") * sign).alias("delta"))
        for df, sign in signed_sources
    )
    opening_balances = tables["warehouse_stock"].withColumnRenamed(
        "quantity", "opening"
    )
    ledger = stage(
        compute_floored_balances(movements, opening_balances, STOCK_KEY, ["turn"])
    )
    return {
        "purchases": purchases,
        "sales": sales,
        "sale_items": sale_items,
        "stock_ledger": ledger,
        "placements": stage(
            _recommend_placements(tables, filter_by_kind(requests, "place"), ledger)
        ),
    }


def _with_price_at_sale(
    tables: Tables, sell_requests: DataFrame, purchased_items: DataFrame
) -> DataFrame:
    """Return sales order rows with `price_rub`, the catalogue price as of each row's `turn`."""
    new_price = pricing.wholesale_price(
        pricing.convert_usd_to_rub("price_usd", "exchange_rate")
    )
    price_updates = purchased_items.select(
        "beer_id", "turn", new_price.alias("new_price")
    )
    events = union_by_name(
        [
            sell_requests.select(
                "seq", "turn", *booking.SALE_HEADER_COLUMNS, *booking.SALE_ITEM_COLUMNS
            ),
            price_updates,
        ]
    )
    timeline = with_running_aggregates(
        events,
        Ordering.of(events, ["beer_id"], ["turn", "seq"]),
        repriced=running_last("new_price"),
    )
    items = skew_safe_join(
        timeline.filter(isnotnull("seq")),
        tables["beer"].select("beer_id", "wholesale_price_rub"),
        "beer_id",
    )
    priced_items = items.withColumn(
        "wholesale_price_rub", coalesce("repriced", "wholesale_price_rub")
    )
    return priced_items.select(
        "seq",
        *booking.SALE_HEADER_COLUMNS,
        *booking.SALE_ITEM_COLUMNS,
        pricing.selling_price().alias("price_rub")
    )


def _recommend_placements(
    tables: Tables, requests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Recommend the nearest `warehouse_id` with enough free capacity as of each request. No capacity is reserved."""
    stock_delta = coalesce_zero("balance_after") - coalesce_zero("balance_before")
    inflow, outflow = (
        F.sum(to_thousandths(clamp_non_negative(delta)))
        for delta in (stock_delta, -stock_delta)
    )
    site_flows = ledger.groupBy(col("warehouse_id").alias("site_id")).agg(
        inflow.alias("added"), outflow.alias("freed")
    )
    sites = stage(get_warehouse_sites(tables).join(site_flows, "site_id", "left"))
    capacity_bounds = {
        "room": col("room") + coalesce_zero("freed"),
        "sure_room": col("room") - coalesce_zero("added"),
    }

    # Prune sites beyond the nearest one that would have enough capacity even with no outflow.
    validated = prepare_placement_requests(tables, requests)
    nearby_sites = SiteIndex.of(sites.withColumns(capacity_bounds)).shortlist(
        validated.filter(isnull("fault")), ["seq"]
    )
    candidates = skew_safe_join(
        nearby_sites.select("seq", "amount", "site_id", "km"),
        sites.select("site_id", "room"),
        "site_id",
    )
    stock_changes = ledger.select(
        col("warehouse_id").alias("site_id"),
        col("turn").alias("seq"),
        "beer_id",
        to_thousandths(stock_delta).alias("change"),
    )
    events = stage(union_by_name([candidates, stock_changes]))
    timeline = with_running_aggregates(
        events,
        Ordering.of(events, ["site_id"], ["seq", "beer_id"]),
        filled=running_sum("change"),
    )
    eligible_sites = timeline.filter(col("room") - col("filled") >= col("amount"))
    recommendations = eligible_sites.groupBy("seq").agg(
        F.min(struct("km", "site_id"))["site_id"].alias("warehouse_id")
    )
    reason = coalesce("fault", when(isnull("warehouse_id"), "no_room"))
    return validated.join(recommendations, "seq", "left").select(
        "seq", "warehouse_id", reason.alias("reason")
    )


ID_DEPENDENT_GROUPS = {
    ("buy", "sell", "place"): _decide_orders_and_stock,
    ("schedule", "prepay", "ship"): _decide_deliveries,
    ("receipt", "line"): _decide_goods_receipts,
    ("payment",): _payments,
    ("dismiss",): _decide_dismissals,
}
