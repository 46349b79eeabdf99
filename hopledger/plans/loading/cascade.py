"""Delete rows from the normalised model with ON DELETE CASCADE and RESTRICT semantics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.plans.loading.normal_form import NORMALIZED_TABLES
from hopledger.sources.scratch import stage


def delete_cascade(
    normalized_tables: Mapping[str, DataFrame], table_name: str, ids: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the rows of a table whose `id` is in `ids`, cascading to their dependent rows.

    A row and all its dependents are retained if a non-cascading foreign key references any of them. Returns the
    updated tables, and the `id` of each row whose deletion was blocked.
    """
    delete_candidates = {
        table_name: normalized_tables[table_name]
        .join(ids, "id", "left_semi")
        .select("id", col("id").alias("root"))
    }
    blocked_root_dfs = [delete_candidates[table_name].select("root").limit(0)]
    # The model lists parents before their children, and each table has at most one cascading foreign key.
    for name, child in NORMALIZED_TABLES.items():
        for foreign_key, parent in child.parents.items():
            if parent in delete_candidates:
                referencing_rows = skew_safe_join(
                    normalized_tables[name],
                    delete_candidates[parent].withColumnRenamed("id", foreign_key),
                    foreign_key,
                    "inner",
                )
                if child.fields[foreign_key].cascades:
                    delete_candidates[name] = referencing_rows.select(
                        *child.key, "root"
                    )
                else:
                    blocked_root_dfs.append(referencing_rows.select("root"))

    blocked_roots = stage(union_by_name(blocked_root_dfs).distinct())
    updated_tables = {
        name: normalized_tables[name].join(
            skew_safe_join(rows, blocked_roots, "root", "left_anti"),
            NORMALIZED_TABLES[name].key,
            "left_anti",
        )
        for name, rows in delete_candidates.items()
    }
    return updated_tables, blocked_roots.toDF("id")
