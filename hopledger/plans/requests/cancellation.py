"""Delete contracts and documents, cascading to their child rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from hopledger.functions.money import clamp_non_negative, round_money
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.plans.outputs import publish_result
from hopledger.plans.requests.turns import last_ids
from hopledger.session import run_concurrently
from hopledger.sources.months import rewrite_month_partitions
from hopledger.sources.schema import TABLES
from hopledger.sources.scratch import removes_staging, stage, temporary_tables
from hopledger.sources.tables import Source, Tables, open_tables

# Deleting a contract cascades to its rows in these tables.
OWNED_TABLES = ("contract", "contract_item", "plan_item")

# Rows in these tables record payments or stock movements, so they block deletion of the contract they reference.
BLOCKING_TABLES = ("payment", "invoice_line", "transfer_line")

# Maps each document kind with line items to its table and its rouble price column.
LINE_DOCUMENTS = {
    "receipt": ("invoice_line", "price_rub"),
    "shipment": ("transfer_line", "actual_price"),
}
DELETED_DOCUMENT_COLUMNS = (
    "document_kind",
    "document_id",
    "contract_id",
    "lines_deleted",
    "value_rub",
)


def count_rows_per_contract(tables: Tables, contracts: DataFrame) -> DataFrame:
    """Count the rows for each given `contract_id` in every owned or blocking table, with one column per table."""
    references = [contracts]
    for name in OWNED_TABLES + BLOCKING_TABLES:
        keys = tables[name].select(*dict.fromkeys(("contract_id", *TABLES[name].key)))
        rows = skew_safe_join(keys, contracts, "contract_id", "left_semi")
        rows = rows.distinct() if TABLES[name].repeats else rows
        references.append(rows.select("contract_id", lit(name).alias("table_name")))
    count_exprs = [
        count_if(col("table_name") == name).alias(name)
        for name in OWNED_TABLES + BLOCKING_TABLES
    ]
    counts = union_by_name(references).groupBy("contract_id").agg(*count_exprs)
    return counts.withColumn(
        "blocking_rows", sum(col(name) for name in BLOCKING_TABLES)
    )


def remove_contracts(
    tables: Tables, deleted_contracts: DataFrame
) -> dict[str, DataFrame]:
    """Return the contract tables with the deleted contracts' rows removed."""
    deleted_ids = deleted_contracts.select("contract_id")
    return {
        name: skew_safe_join(tables[name], deleted_ids, "contract_id", "left_anti")
        for name in OWNED_TABLES
    }


@removes_staging
def cancel_contracts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested contracts with their items and plans, and return the outcome for each.

    A contract referenced by any payment, receipt or shipment is reported as 'blocked' and left unchanged.
    Publishes `contract`, `contract_item` and `plan_item` together.
    """
    tables = open_tables(spark, source)
    requests = tables.requests("cancel", "contract_id")
    counts = count_rows_per_contract(
        tables, stage(requests.select("contract_id").dropna().distinct())
    )
    skip_reason = when(col("contract") == 0, "not_found").when(
        col("blocking_rows") > 0, "blocked"
    )
    outcomes = stage(
        counts.select(
            "contract_id",
            skip_reason.otherwise("deleted").alias("outcome"),
            "blocking_rows",
            when(skip_reason.isNull(), col("contract_item"))
            .otherwise(0)
            .alias("items_deleted"),
            when(skip_reason.isNull(), col("plan_item"))
            .otherwise(0)
            .alias("plan_items_deleted"),
        )
    )
    output_tables = remove_contracts(tables, outcomes.filter("outcome = 'deleted'"))
    max_ids = last_ids(tables, ["contract"])
    return publish_result(
        outcomes,
        tables,
        output_dir,
        job="cancel_contracts",
        written=output_tables,
        handled=requests,
        last_ids=max_ids,
    )


def delete_documents(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    by_month: bool = False
) -> DataFrame:
    """Delete the goods receipts, customer payments and shipments of contracts with a cancellation request.

    If any row of a document references such a contract, the whole document is deleted, including all its lines or
    plan item links. Supplier payments, flags and stock are unchanged, and the requests stay pending so that
    `cancel_contracts` can run next. Publishes the three tables together with `deleted_document`, which is also
    returned: one row per document, with its line count and value.

    With `by_month`, the tables are partitioned by month and later runs rewrite only the affected partitions.
    """
    tables = open_tables(spark, source)
    with temporary_tables(spark):
        contract_ids = stage(
            tables.requests("cancel", "contract_id")
            .select("contract_id")
            .dropna()
            .distinct()
        )
        payments = skew_safe_join(
            tables.payments("incoming", "item_nos", "amount"),
            contract_ids,
            "contract_id",
            "left_semi",
        )
        link_count = clamp_non_negative(
            size(array_distinct(array_compact("item_nos")))
        ).cast("long")
        summaries = [
            payments.select(
                lit("payment"),
                "payment_id",
                "contract_id",
                link_count,
                round_money("amount"),
            )
        ]
        delete_keys = {"payment": stage(payments.select("payment_id"))}

        for kind, (name, price_col) in LINE_DOCUMENTS.items():
            key = TABLES[name].key[0]
            matched_lines = skew_safe_join(
                tables[name], contract_ids, "contract_id", "left_semi"
            )
            matched_docs = stage(
                matched_lines.groupBy(key).agg(F.min("contract_id").alias("named_id"))
            )
            lines = skew_safe_join(
                tables[name].select(key, "beer_id", "quantity", price_col),
                matched_docs,
                key,
                "inner",
            ).distinct()
            totals = lines.groupBy(key, "named_id").agg(
                count("*"), round_money(F.sum(col("quantity") * col(price_col)))
            )
            summaries.append(totals.select(lit(kind), "*"))
            delete_keys[name] = matched_docs.select(key)

        def write_table(name: str) -> None:
            def drop_deleted_rows(df: DataFrame) -> DataFrame:
                return skew_safe_join(
                    df, delete_keys[name], delete_keys[name].columns, "left_anti"
                )

            if by_month:
                affected_rows = skew_safe_join(
                    tables[name],
                    delete_keys[name],
                    delete_keys[name].columns,
                    "left_semi",
                )
                rewrite_month_partitions(
                    tables, release, name, affected_rows, drop_deleted_rows
                )
            else:
                release.write(name, drop_deleted_rows(tables[name]))

        max_ids = last_ids(tables, BLOCKING_TABLES)
        with tables.publishing(
            output_dir, job="delete_documents", last_ids=max_ids
        ) as release:
            run_concurrently(spark, write_table, delete_keys)
            return release.write(
                "deleted_document",
                union_by_name(df.toDF(*DELETED_DOCUMENT_COLUMNS) for df in summaries),
            )
