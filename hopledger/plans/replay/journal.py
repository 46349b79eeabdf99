"""Build a batch's journal: the final outcome of every request, and the ids issued to those applied."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from hopledger.business import INSTALMENT_DAYS, REQUEST_KINDS
from hopledger.functions.logic import (
    any_of,
    first_matching_condition,
    is_true,
    any_null_or_non_positive,
)
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.operators.ordering import Ordering
from hopledger.operators.running import with_running_aggregates, running_sum
from hopledger.plans.inventory.movements import is_movement
from hopledger.plans.outputs import filter_accepted
from hopledger.plans.replay.decisions import Decisions, filter_by_kind
from hopledger.plans.requests.cancellation import (
    BLOCKING_TABLES,
    count_rows_per_contract,
)
from hopledger.plans.requests.turns import ID_COLUMNS
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Tables


def _build_entries(
    df: DataFrame, turn_column: str, subject: bool = False, **id_counts: Column | int
) -> DataFrame:
    """Build journal entries with `turn`, `reason`, the id count per table and, optionally, the `subject` contract."""
    count_columns = [
        lit(count).cast("long").alias(name) for name, count in id_counts.items()
    ]
    subject_columns = [col("contract_id").alias("subject")] if subject else []
    return df.select(
        col(turn_column).alias("turn"), "reason", *subject_columns, *count_columns
    )


def _build_provisional_entries(requests: DataFrame, decided: Decisions) -> DataFrame:
    kind = col("kind")
    stateless_reason = first_matching_condition(
        unknown_kind=~kind.isin(*REQUEST_KINDS),
        invalid_value=when(kind == "move", ~is_true(is_movement())).otherwise(
            any_null_or_non_positive("exchange_rate")
        ),
    )
    stateless_decisions = requests.filter(
        kind.isin("move", "rate") | ~kind.isin(*REQUEST_KINDS)
    ).withColumn("reason", stateless_reason)
    shipments = decided.shipments.join(
        decided.shipment_lines.groupBy("seq").count(), "seq", "left"
    )
    return union_by_name(
        [
            _build_entries(stateless_decisions, "seq"),
            _build_entries(decided.hires, "seq", employee=1),
            _build_entries(decided.dismissals, "seq"),
            _build_entries(decided.new_beers, "seq", beer=1),
            _build_entries(decided.new_contracts, "seq", contract=1),
            _build_entries(
                decided.purchases,
                "turn",
                contract=1,
                invoice_line=1,
                payment=len(INSTALMENT_DAYS),
            ),
            _build_entries(
                decided.sales,
                "turn",
                contract=1,
                payment=1,
                transfer_line=col("line_count"),
            ),
            _build_entries(decided.placements, "seq"),
            _build_entries(decided.added_lines, "seq"),
            _build_entries(decided.receipts, "turn", subject=True, invoice_line=1),
            _build_entries(decided.payments, "seq", subject=True, payment=1),
            _build_entries(decided.schedules, "seq", subject=True),
            _build_entries(decided.prepayments, "seq", subject=True, payment=1),
            _build_entries(shipments, "seq", subject=True, transfer_line=col("count")),
        ]
    )


def _resolve_cancellations(
    tables: Tables, cancel_requests: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return `is_stored` and the `deleted_at` turn, if any, for each `subject` contract with a cancellation request.

    A blocked contract is never unblocked, so only its first cancellation can succeed.
    """
    first_cancels = (
        cancel_requests.dropna(subset=["contract_id"])
        .groupBy("contract_id")
        .agg(F.min("seq").alias("asked_at"))
    )
    row_counts = count_rows_per_contract(
        tables, first_cancels.select("contract_id")
    ).join(first_cancels, "contract_id")
    blocking_entries = filter_accepted(entries).filter(
        any_of(col(name) > 0 for name in BLOCKING_TABLES)
    )
    first_blocks = blocking_entries.groupBy("subject").agg(
        F.min("turn").alias("blocked_at")
    )
    is_stored = col("contract") > 0
    is_unblocked = (col("blocking_rows") == 0) & ~is_true(
        col("blocked_at") < col("asked_at")
    )
    return (
        row_counts.withColumnRenamed("contract_id", "subject")
        .join(first_blocks, "subject", "left")
        .select(
            "subject",
            is_stored.alias("is_stored"),
            when(is_stored & is_unblocked, col("asked_at")).alias("deleted_at"),
        )
    )


def build_journal(
    tables: Tables, requests: DataFrame, decided: Decisions, last_ids: Mapping[str, int]
) -> DataFrame:
    """Return one row per request or call, with its `turn`, `call_id`, `kind` and final `reason`.

    For each table in `ID_COLUMNS`, its id column holds the first id issued to the request, and `after_TABLE`
    the highest id in use after it.
    """
    cancel_requests = filter_by_kind(requests, "cancel")
    cancel_entries = _build_entries(
        cancel_requests.withColumn("reason", lit(None)), "seq", subject=True
    )
    first_rows = requests.filter("seq = turn").select("turn", "call_id", "kind")
    entries = stage(
        union_by_name(
            [_build_provisional_entries(requests, decided), cancel_entries]
        ).join(first_rows, "turn")
    )

    kind = col("kind")
    is_deleted = col("turn") > col("deleted_at")
    override_reason = first_matching_condition(
        bad_count=col("reason") == "bad_count",
        no_accountant=col("reason") == "no_accountant",
        instalment_not_found=is_deleted & (kind == "payment"),
        contract_not_found=is_deleted | ((kind == "cancel") & ~is_true("is_stored")),
        blocked=(kind == "cancel") & isnull("deleted_at"),
    )
    final_entries = skew_safe_join(
        entries, _resolve_cancellations(tables, cancel_requests, entries), "subject"
    )
    final_entries = final_entries.withColumn(
        "reason", coalesce(override_reason, "reason")
    )

    issued_counts = {name: when(isnull("reason"), col(name)) for name in ID_COLUMNS}
    ordering = Ordering.of(entries, [], ["turn"])
    with_totals = with_running_aggregates(
        final_entries,
        ordering,
        **{f"used_{name}": running_sum(count) for name, count in issued_counts.items()},
    )
    ids_after = {name: col(f"used_{name}") + last_ids[name] for name in ID_COLUMNS}
    return stage(
        with_totals.select(
            "turn",
            "call_id",
            "kind",
            "reason",
            *[
                (ids_after[name] - issued_counts[name] + 1).alias(column)
                for name, column in ID_COLUMNS.items()
            ],
            *[ids_after[name].alias(f"after_{name}") for name in ID_COLUMNS],
        )
    )
