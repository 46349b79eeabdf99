"""Deterministic uniform sampling based on a seed and a row key, independent of partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    date_add,
    get,
    least,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)


@dataclass(frozen=True)
class SeededSampler:
    """Per-row random values, namespaced by `subject`. Each `label` gives an independent value; ranges are inclusive."""

    seed: int
    subject: str
    key: Sequence[str]

    def _below(self, label: str, upper_bound: Column, *salt_cols: Column) -> Column:
        return pmod(
            xxhash64(*self.key, *salt_cols, lit(f"{self.seed}/{self.subject}/{label}")),
            upper_bound,
        )

    def whole(self, label: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`."""
        return self._below(label, lit(max(high - low + 1, 1))) + low

    def decimal(self, label: str, low: str, high: str) -> Column:
        """Sample a decimal between `low` and `high`, with the same scale as `low`."""
        step = Decimal(1).scaleb(Decimal(low).as_tuple().exponent)
        return self.whole(
            label, int(Decimal(low) / step), int(Decimal(high) / step)
        ) * lit(step)

    def choice(self, label: str, values: Sequence) -> Column:
        """Sample one element of `values`."""
        return get(lit(list(values)), self.whole(label, 0, len(values) - 1).cast("int"))

    def days_after(
        self, label: str, start_date: Column | str, low: int, high: int
    ) -> Column:
        """Sample a date `low` to `high` days after `start_date`. Negative offsets give earlier dates."""
        return date_add(start_date, self.whole(label, low, high).cast("int"))

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        """Sample a date between `start_date` and `end_date`."""
        return self.days_after(label, lit(start_date), 0, (end_date - start_date).days)

    def different_wholes(self, label: str, count: Column, high: int) -> Column:
        """Sample a sorted array of `min(count, high)` integers from 1 to `high`, without replacement."""

        def sample_next(sampled: Column, _: Column) -> Column:
            unsampled_rank = (
                self._below(label, lit(high) - size(sampled), size(sampled)) + 1
            )
            value = aggregate(
                sampled, unsampled_rank, lambda acc, x: acc + (acc >= x).cast("long")
            )
            return sort_array(array_append(sampled, value))

        iterations = array_repeat(lit(0), least(count, lit(high)).cast("int"))
        return aggregate(iterations, array().cast("array<long>"), sample_next)
