"""Registry of all jobs, used for imports and by the CLI."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from hopledger.plans.catalogue.prices import (
    price_at_current_rate,
    price_ladder,
    price_sales_lines,
    publish_price_list,
    refresh_catalog_prices,
)
from hopledger.plans.finance.accounts import (
    exchange_gain_loss,
    monthly_financials,
    payables_aging,
)
from hopledger.plans.finance.position import month_end_position
from hopledger.plans.finance.prepayments import allocate_prepayments
from hopledger.plans.inventory.costing import (
    fifo_cost_of_sales,
    moving_average_cost,
    weighted_unit_cost,
)
from hopledger.plans.inventory.levels import (
    allocate_stock_to_backlog,
    month_end_stock,
    reorder_suggestions,
    stock_reconciliation,
    stock_totals,
    warehouse_utilization,
)
from hopledger.plans.inventory.movements import (
    decrement_stock_issues,
    stock_ledger,
    upsert_stock_receipts,
)
from hopledger.plans.inventory.placement import (
    nearest_warehouse,
    place_purchases_with_capacity,
)
from hopledger.plans.inventory.sourcing import (
    source_deliveries,
    split_purchases_over_warehouses,
)
from hopledger.plans.inventory.stockouts import stockout_spells
from hopledger.plans.learning.customers import recommend_products, segment_venues
from hopledger.plans.learning.demand import forecast_product_demand
from hopledger.plans.learning.risks import (
    predict_customer_pause,
    predict_late_instalments,
)
from hopledger.plans.loading.exports import import_normalized_schema
from hopledger.plans.loading.master_data import load_master_data
from hopledger.plans.loading.normalization import build_normalized_schema
from hopledger.plans.loading.table_files import import_table_files
from hopledger.plans.loading.trade_documents import (
    load_purchase_documents,
    load_sales_documents,
)
from hopledger.plans.maintenance.consolidation import consolidate_data_set
from hopledger.plans.maintenance.contract_layout import store_sales_by_contract
from hopledger.plans.maintenance.daily_totals import merge_late_sales
from hopledger.plans.maintenance.key_layout import lookup_by_document_or_beer
from hopledger.plans.maintenance.layout import (
    cluster_sales_by_month,
    write_recent_sales_extract,
)
from hopledger.plans.maintenance.purge import purge_above_thresholds
from hopledger.plans.purchasing.contracts import (
    contract_payment_progress,
    contract_receipt_progress,
    plan_instalments,
    purchase_completion,
    supplier_scorecard,
)
from hopledger.plans.purchasing.receipts import invoice_totals, receipt_price_history
from hopledger.plans.quality.audits import (
    audit_contract_totals,
    contracts_without_plan,
    prepayment_breaches,
    reconcile_sales_contracts,
    signer_role_breaches,
)
from hopledger.plans.quality.constraints import (
    check_enums,
    check_foreign_keys,
    check_not_null,
    check_text_lengths,
    check_unique_keys,
    check_value_rules,
)
from hopledger.plans.quality.profiles import profile_columns, table_counts
from hopledger.plans.replay.job import replay_request_log
from hopledger.plans.reports.management import (
    customer_activity,
    payables_calendar,
    product_profitability,
    product_supply_profile,
    stock_cover,
)
from hopledger.plans.reports.pack import publish_report_pack
from hopledger.plans.requests.booking import book_purchase_orders, book_sales_orders
from hopledger.plans.requests.cancellation import cancel_contracts, delete_documents
from hopledger.plans.requests.fulfilment import build_prepayments, build_shipments
from hopledger.plans.requests.imports import (
    import_catalog_rows,
    import_purchase_headers,
)
from hopledger.plans.requests.nested_receipts import receive_nested_receipts
from hopledger.plans.requests.receiving import admit_receipt_lines, receive_goods
from hopledger.plans.requests.scheduling import schedule_deliveries
from hopledger.plans.requests.settlement import settle_payments
from hopledger.plans.requests.staff import apply_staff_changes
from hopledger.plans.sales.customers import (
    customer_cohort_retention,
    customer_statement,
    daily_customer_sales,
    duplicate_venue_groups,
    similar_venues,
)
from hopledger.plans.sales.deliveries import delivery_completion, delivery_punctuality
from hopledger.plans.sales.estimates import (
    approx_best_sellers,
    approx_price_quantiles,
    approx_product_reach,
)
from hopledger.plans.sales.products import (
    monthly_product_margin,
    product_abc_classes,
    product_sales,
    products_ordered_together,
    sales_rollup,
    top_products_by_city,
)
from hopledger.plans.synthetic.data_set import generate_data_set
from hopledger.plans.synthetic.dimensions import generate_dimensions
from hopledger.plans.synthetic.trade import generate_purchases, generate_sales
from hopledger.streaming.catalogue import stream_catalog_prices
from hopledger.streaming.decisions import (
    stream_payment_settlement,
    stream_receipt_guard,
    stream_stock_balance,
)
from hopledger.streaming.intake import stream_request_intake
from hopledger.streaming.matching import stream_prepayment_match
from hopledger.streaming.purchases import stream_purchase_closing
from hopledger.streaming.sales import stream_customer_spells, stream_daily_sales

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "reports": (
        stock_cover,
        product_profitability,
        payables_calendar,
        product_supply_profile,
        customer_activity,
        publish_report_pack,
    ),
    "sales": (
        daily_customer_sales,
        customer_statement,
        customer_cohort_retention,
        duplicate_venue_groups,
        similar_venues,
        delivery_completion,
        delivery_punctuality,
        approx_product_reach,
        approx_price_quantiles,
        approx_best_sellers,
        product_sales,
        monthly_product_margin,
        sales_rollup,
        top_products_by_city,
        product_abc_classes,
        products_ordered_together,
    ),
    "purchasing": (
        plan_instalments,
        contract_receipt_progress,
        contract_payment_progress,
        purchase_completion,
        supplier_scorecard,
        invoice_totals,
        receipt_price_history,
    ),
    "finance": (
        monthly_financials,
        month_end_position,
        payables_aging,
        exchange_gain_loss,
        allocate_prepayments,
    ),
    "inventory": (
        weighted_unit_cost,
        moving_average_cost,
        fifo_cost_of_sales,
        stock_totals,
        stock_reconciliation,
        month_end_stock,
        stockout_spells,
        warehouse_utilization,
        reorder_suggestions,
        allocate_stock_to_backlog,
        upsert_stock_receipts,
        decrement_stock_issues,
        stock_ledger,
        nearest_warehouse,
        place_purchases_with_capacity,
        split_purchases_over_warehouses,
        source_deliveries,
    ),
    "catalogue": (
        price_ladder,
        refresh_catalog_prices,
        price_at_current_rate,
        price_sales_lines,
        publish_price_list,
    ),
    "requests": (
        book_purchase_orders,
        book_sales_orders,
        cancel_contracts,
        delete_documents,
        build_prepayments,
        build_shipments,
        import_catalog_rows,
        import_purchase_headers,
        receive_goods,
        receive_nested_receipts,
        admit_receipt_lines,
        schedule_deliveries,
        settle_payments,
        apply_staff_changes,
    ),
    "replay": (replay_request_log,),
    "quality": (
        audit_contract_totals,
        reconcile_sales_contracts,
        contracts_without_plan,
        prepayment_breaches,
        signer_role_breaches,
        check_not_null,
        check_value_rules,
        check_text_lengths,
        check_enums,
        check_unique_keys,
        check_foreign_keys,
        table_counts,
        profile_columns,
    ),
    "loading": (
        import_normalized_schema,
        import_table_files,
        load_master_data,
        build_normalized_schema,
        load_purchase_documents,
        load_sales_documents,
    ),
    "maintenance": (
        consolidate_data_set,
        merge_late_sales,
        cluster_sales_by_month,
        write_recent_sales_extract,
        store_sales_by_contract,
        lookup_by_document_or_beer,
        purge_above_thresholds,
    ),
    "learning": (
        segment_venues,
        recommend_products,
        forecast_product_demand,
        predict_late_instalments,
        predict_customer_pause,
    ),
    "synthetic": (
        generate_dimensions,
        generate_purchases,
        generate_sales,
        generate_data_set,
    ),
    "streaming": (
        stream_catalog_prices,
        stream_receipt_guard,
        stream_payment_settlement,
        stream_stock_balance,
        stream_purchase_closing,
        stream_request_intake,
        stream_prepayment_match,
        stream_daily_sales,
        stream_customer_spells,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}


def get_cross_check_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job run with default arguments, or None if it has none.

    A streaming job whose final result matches a batch job's reuses that job's query.
    """
    job = {
        stream_receipt_guard: admit_receipt_lines,
        stream_payment_settlement: settle_payments,
    }.get(job, job)
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
