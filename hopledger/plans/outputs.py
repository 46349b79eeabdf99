"""Helpers for publishing a job's changes to the dataset."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from hopledger.operators.changes import append_rows, conform_to_schema
from hopledger.operators.joins import skew_safe_join
from hopledger.sources.releases import Release
from hopledger.sources.schema import TABLES
from hopledger.sources.tables import ADDED_PREFIX, HANDLED_REQUESTS, Tables

RESULT_TABLE = "result"
REJECTED_REQUESTS_TABLE = "rejected_request"
QUARANTINE_PREFIX = "quarantined_"

# Rejection reason for otherwise valid rows with a value that overflows its column type. Values are never truncated.
OVERFLOW = "overflow"


class RequestRejected(ValueError):
    """Raised when a request is rejected in strict mode."""


def filter_accepted(decisions: DataFrame) -> DataFrame:
    """Return the decisions that have no rejection reason."""
    return decisions.filter(isnull("reason"))


def filter_rejected(decisions: DataFrame) -> DataFrame:
    """Return the decisions that have a rejection reason."""
    return decisions.filter(isnotnull("reason"))


def reject_overflows(decisions: DataFrame) -> DataFrame:
    """Reject in full any accepted decision flagged `too_large`, so that the decisions are safe to publish."""
    return decisions.withColumn(
        "reason", coalesce("reason", when(col("too_large"), OVERFLOW))
    )


def get_rejected_call_rows(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all original request rows of the rejected calls, with each call's rejection reason."""
    return skew_safe_join(
        requests,
        filter_rejected(decisions).select("call_id", "reason"),
        "call_id",
        "inner",
    )


def require_all_accepted(decisions: DataFrame) -> None:
    """Raise `RequestRejected` for the earliest rejected request, if any."""
    first_rejected = (
        filter_rejected(decisions).select("seq", "reason").orderBy("seq").first()
    )
    if first_rejected:
        raise RequestRejected(
            f"request {first_rejected.seq} is refused: {first_rejected.reason}"
        )


def publish_changes(
    tables: Tables,
    output_dir: str | None,
    *,
    job: str,
    written: Mapping[str, DataFrame] | None = None,
    added: Mapping[str, DataFrame] | None = None,
    copy_tables: bool = False,
    handled: DataFrame | None = None,
    **notes: Any,
) -> Release:
    """Atomically publish changes to the dataset as a single release.

    `written` tables are stored as is. `added` rows are appended to a source table: they are stored separately as
    `added_NAME`, or in a full copy of the table if `copy_tables` is set. The `handled` requests are
    marked as processed, so that jobs reading this release do not reapply them.
    """
    outputs = dict(written or {})
    for name, new_rows in (added or {}).items():
        if copy_tables or name in outputs:
            outputs[name] = append_rows(
                outputs[name] if name in outputs else tables[name], new_rows
            )
        else:
            outputs[ADDED_PREFIX + name] = conform_to_schema(
                new_rows, TABLES[name].schema
            )
    if handled is not None:
        outputs[HANDLED_REQUESTS] = handled.select("seq")
    return tables.publish(output_dir, outputs, job=job, **notes)


def publish_result(
    result: DataFrame,
    tables: Tables,
    output_dir: str | None,
    *,
    written: Mapping[str, DataFrame],
    **kwargs: Any,
) -> DataFrame:
    """Publish a job's changes and `result` with `publish_changes`, and return the result read back from storage."""
    return publish_changes(
        tables, output_dir, written={**written, RESULT_TABLE: result}, **kwargs
    ).read(RESULT_TABLE)
