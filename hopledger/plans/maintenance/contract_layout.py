"""Bucket contracts and shipment lines by `contract_id` so that sales join to their venues without a shuffle.

Each bucket is read by a single task, so a contract with more lines than the target bucket size is treated as skewed
(`is_busy`). Its lines are spread across many files in a separate partition and joined to the contract with a
broadcast join. The number of skewed contracts cannot exceed the number of buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when, xxhash64

from hopledger.functions.money import coalesce_zero
from hopledger.plans.measures import reported_units, sales_rub, sales_totals
from hopledger.session import block_rows, get_shuffle_partitions
from hopledger.sources.bucketed import read_bucketed, write_bucketed
from hopledger.sources.releases import Release
from hopledger.sources.tables import Source, open_tables

SALES_BY_CONTRACT = "sales_by_contract"
CONTRACTS_BY_ID = "contracts_by_id"

BLOCKS_PER_BUCKET = 25
MAX_BUCKETS_CONFIG_KEY = "spark.sql.sources.bucketing.maxBuckets"


def store_sales_by_contract(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    buckets: int | None = None
) -> DataFrame:
    """Write contracts and deduplicated shipment lines bucketed by contract, and return sales totals per contract.

    Publishes `contracts_by_id` and `sales_by_contract`. By default, `buckets` is derived from the line count.
    Returns every delivery contract and every contract referenced by a line; only the former have a `venue_id`.
    """
    tables = open_tables(spark, source)
    lines = tables["transfer_line"]
    line_count = lines.count()
    estimated_buckets = max(
        ceil(line_count / (BLOCKS_PER_BUCKET * block_rows(spark))),
        get_shuffle_partitions(spark),
    )
    buckets = buckets or min(
        estimated_buckets, int(spark.conf.get(MAX_BUCKETS_CONFIG_KEY))
    )
    skewed_counts = (
        lines.groupBy("contract_id")
        .count()
        .filter(col("count") > max(line_count / buckets, block_rows(spark)))
    )
    skewed_ids = sorted(row.contract_id for row in skewed_counts.collect())

    # Duplicate lines share a partition key, so a single shuffle handles both bucketing and deduplication.
    partition_key = when(
        _contract_id_in(skewed_ids), xxhash64("document_id", "beer_id")
    ).otherwise(col("contract_id"))
    partitioned_lines = (
        lines.withColumns(
            {"is_busy": _contract_id_in(skewed_ids), "deal": partition_key}
        )
        .repartition(buckets, "deal")
        .distinct()
    )
    with tables.publishing(
        output_dir, job="store_sales_by_contract", busy_contracts=skewed_ids
    ) as release:
        write_bucketed(
            release,
            SALES_BY_CONTRACT,
            partitioned_lines.drop("deal"),
            "contract_id",
            buckets,
            ["is_busy"],
        )
        contracts = tables["contract"].repartition(buckets, "contract_id")
        write_bucketed(release, CONTRACTS_BY_ID, contracts, "contract_id", buckets)
    return ContractLayout(release).totals()


@dataclass(frozen=True)
class ContractLayout:
    """Reader for the two bucketed tables published by `store_sales_by_contract`."""

    release: Release

    def lines_with_venue(self) -> DataFrame:
        """Return every stored line with the `venue_id` of its delivery contract, or null if it has none."""
        return self._matched(
            lambda lines, venues, _: lines.join(venues, "contract_id", "left")
        )

    def totals(self) -> DataFrame:
        """Return each contract's venue, line count, quantity sold, sales value and first and last shipment date."""

        def aggregate_by_contract(
            lines: DataFrame, venues: DataFrame, is_skewed: bool
        ) -> DataFrame:
            date_aggs = F.min("transfer_date").alias("first_date"), F.max(
                "transfer_date"
            ).alias("last_date")
            totals = lines.groupBy("contract_id").agg(
                count("*").alias("line_count"), *sales_totals(), *date_aggs
            )
            return totals.join(venues, "contract_id", "left" if is_skewed else "full")

        measure_columns = (
            coalesce_zero("line_count").alias("line_count"),
            reported_units("qty_sold"),
            sales_rub(),
        )
        return self._matched(aggregate_by_contract).select(
            "contract_id", "venue_id", *measure_columns, "first_date", "last_date"
        )

    def _matched(
        self, join_fn: Callable[[DataFrame, DataFrame, bool], DataFrame]
    ) -> DataFrame:
        lines = read_bucketed(self.release, SALES_BY_CONTRACT)
        skewed_ids = self.release.notes["busy_contracts"]
        delivery_contracts = read_bucketed(self.release, CONTRACTS_BY_ID).filter(
            col("kind") == "delivery"
        )
        venues = delivery_contracts.select(
            "contract_id", col("partner_id").alias("venue_id")
        )
        joined_df = join_fn(
            lines.filter("NOT is_busy"),
            venues.filter(~_contract_id_in(skewed_ids)).hint("merge"),
            False,
        )
        if skewed_ids:
            joined_df = joined_df.union(
                join_fn(
                    lines.filter("is_busy"),
                    broadcast(venues.filter(_contract_id_in(skewed_ids))),
                    True,
                )
            )
        return joined_df.drop("is_busy")


def _contract_id_in(contract_ids: list[int]) -> Column:
    return col("contract_id").isin(contract_ids) if contract_ids else lit(False)
