"""Foreign key checks that shuffle only keys rather than full rows.

The distinct referenced keys are first anti-joined against the parent tables. The few missing keys are
staged and joined back, so any number of checks can run on a large table without shuffling it. Small
parent tables are joined directly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hopledger.operators.joins import skew_safe_join, flag_key_exists, union_by_name
from hopledger.sources.scratch import stage
from hopledger.sources.sizes import is_small

KEY_PARTS = ["major", "minor"]
PARENT_KEY = ["parent", *KEY_PARTS]


@dataclass(frozen=True)
class ForeignKey:
    """One or two integer columns that must match a key of the named parent table."""

    columns: tuple[str, ...]
    parent: str


def _parent_code(parent: str) -> str:
    """Return a SQL expression that hashes the parent's name, since integers are much cheaper to group by."""
    return f"xxhash64('{parent}')"


def _parent_key_exprs(parent: str, key_cols: Sequence[str]) -> list[str]:
    major, minor, *_ = *[f"`{name}`" for name in key_cols], "0"
    return [
        f"{_parent_code(parent)} AS parent",
        f"BIGINT({major}) AS major",
        f"BIGINT({minor}) AS minor",
    ]


def extract_key_references(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], *extra_cols: Column
) -> DataFrame:
    """Unpivot non-null foreign keys into a schema shared by all tables, labelling each by its last column name."""
    struct_exprs = [
        f"struct('{key.columns[-1]}' AS column_name, {', '.join(_parent_key_exprs(key.parent, key.columns))})"
        for key in foreign_keys
    ]
    return df.select(
        *extra_cols, expr(f"inline(array({', '.join(struct_exprs)}))")
    ).dropna(subset=KEY_PARTS)


def _union_parent_keys(parents: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        keys_df.selectExpr(*_parent_key_exprs(name, keys_df.columns))
        for name, keys_df in parents.items()
    )


def _find_missing_keys(
    references_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    return stage(
        references_df.select(*PARENT_KEY)
        .distinct()
        .join(parent_keys_df, PARENT_KEY, "left_anti")
    )


def find_dangling_references(
    references_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows from `extract_key_references` whose key is missing from the parent table.

    Each parent DataFrame must contain only its key columns.
    """
    parent_keys_df = _union_parent_keys(parents)
    if is_small(parent_keys_df):
        return references_df.join(parent_keys_df, PARENT_KEY, "left_anti")
    return skew_safe_join(
        references_df,
        _find_missing_keys(references_df, parent_keys_df),
        PARENT_KEY,
        "left_semi",
    )


def flag_orphans(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `is_orphan`, which is true if any non-null foreign key of the row has no match in its parent table."""
    large_parents = {
        key.parent: parents[key.parent]
        for key in foreign_keys
        if not is_small(parents[key.parent])
    }
    if large_parents:
        missing_keys_df = _find_missing_keys(
            extract_key_references(
                df, [key for key in foreign_keys if key.parent in large_parents]
            ),
            _union_parent_keys(large_parents),
        )

    flagged_df, orphan_conditions = df, ["false"]
    for i, key in enumerate(foreign_keys):
        flag_col = f"_listed_{i}"
        if key.parent in large_parents:
            lookup_df = missing_keys_df.filter(
                f"parent = {_parent_code(key.parent)}"
            ).select(KEY_PARTS[: len(key.columns)])
            orphan_conditions.append(flag_col)
        else:
            lookup_df = parents[key.parent]
            orphan_conditions.append(
                " AND ".join(
                    [
                        f"NOT {flag_col}",
                        *[f"`{name}` IS NOT NULL" for name in key.columns],
                    ]
                )
            )
        flagged_df = flag_key_exists(flagged_df, lookup_df.toDF(*key.columns), flag_col)
    return flagged_df.select(
        *df.columns, expr(" OR ".join(orphan_conditions)).alias("is_orphan")
    )
