"""Completion logic shared by purchase and delivery contracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopledger.operators.changes import update_rows
from hopledger.sources.tables import Tables


def with_completion(progress_df: DataFrame, goods_done: str) -> DataFrame:
    """Replace the stored flags with `completed`, true for contracts both paid and delivered, and `flags_changed`."""
    completed = col(goods_done) & col("fully_paid")
    flags_changed = (col("is_paid") != col("fully_paid")) | (
        col("is_completed") != completed
    )
    return progress_df.withColumns(
        {"completed": completed, "flags_changed": flags_changed}
    ).drop("is_paid", "is_completed")


def correct_contract_flags(tables: Tables, status_df: DataFrame) -> DataFrame:
    """Return the contract table with updated flags for the rows that `with_completion` marked as changed."""
    corrections_df = status_df.filter("flags_changed").select(
        "contract_id",
        col("fully_paid").alias("is_paid"),
        col("completed").alias("is_completed"),
    )
    return update_rows(tables["contract"], corrections_df, "contract_id")
