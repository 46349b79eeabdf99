"""Store shipment lines and stock so that point lookups by document or beer skip most of the data.

A single copy serves both keys. It is sorted by `beer_id`, so min/max statistics prune row groups for beer lookups.
That order scatters each document's few lines, so every row group also has a Bloom filter on `document_id`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hopledger.functions.money import shipment_line_amount
from hopledger.operators.joins import union_by_name
from hopledger.session import block_rows
from hopledger.sources.releases import Release, find_latest_release_with
from hopledger.sources.sizes import estimate_partition_count
from hopledger.sources.tables import Source, Tables, open_tables

SALES_BY_KEY = "sales_by_key"
STOCK_BY_BEER = "stock_by_beer"

TOP_SALES_LIMIT = 10
BLOOM_FILTER_FPP = 0.001
LOOKUP_RESULT_COLUMNS = (
    "lookup",
    "document_id",
    "beer_id",
    "warehouse_id",
    "transfer_date",
    "quantity",
    "actual_price",
)


@dataclass(frozen=True)
class KeyLayout:
    """Shipment and stock tables optimised for repeated point lookups."""

    release: Release

    @classmethod
    def store(cls, tables: Tables, output_dir: str | None) -> "KeyLayout":
        """Publish the deduplicated shipment lines and all stock balances.

        Range partitioning keeps file sizes even, so a high-volume beer spans more files.
        """
        row_group_rows = block_rows(tables.spark)
        row_group_options = {"parquet.block.row.count.limit": row_group_rows}
        sales_options = row_group_options | {
            "parquet.bloom.filter.enabled#document_id": True,
            "parquet.bloom.filter.expected.ndv#document_id": row_group_rows,
            "parquet.bloom.filter.fpp#document_id": BLOOM_FILTER_FPP,
        }
        with tables.publishing(output_dir, job="lookup_by_document_or_beer") as release:
            lines, stock = tables["transfer_line"], tables["warehouse_stock"]
            lines = lines.repartitionByRange(
                estimate_partition_count(lines), "beer_id", "document_id"
            ).distinct()
            release.write(
                SALES_BY_KEY,
                lines.sortWithinPartitions("beer_id", "document_id"),
                options=sales_options,
            )
            stock = stock.repartitionByRange(
                estimate_partition_count(stock), "beer_id", "warehouse_id"
            )
            release.write(
                STOCK_BY_BEER,
                stock.sortWithinPartitions("beer_id", "warehouse_id"),
                options=row_group_options,
            )
        return cls(release)

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str) -> "KeyLayout":
        """Open the layout most recently published to `output_dir`."""
        return cls(find_latest_release_with(spark, output_dir, SALES_BY_KEY))

    def lines_of_documents(self, document_ids: Sequence[int]) -> DataFrame:
        """Return all shipment lines for the given documents."""
        return self.release.read(SALES_BY_KEY).filter(
            col("document_id").isin(list(document_ids))
        )

    def lines_of_beers(self, beer_ids: Sequence[int]) -> DataFrame:
        """Return all shipment lines for the given beers."""
        return self.release.read(SALES_BY_KEY).filter(
            col("beer_id").isin(list(beer_ids))
        )

    def stock_of_beers(self, beer_ids: Sequence[int]) -> DataFrame:
        """Return all stock balances for the given beers."""
        return self.release.read(STOCK_BY_BEER).filter(
            col("beer_id").isin(list(beer_ids))
        )

    def look_up(
        self, document_ids: Sequence[int], beer_ids: Sequence[int]
    ) -> DataFrame:
        """Return the union of the three lookups, with a `lookup` column identifying which one produced each row."""
        results = {
            "document": self.lines_of_documents(document_ids),
            "beer": self.lines_of_beers(beer_ids),
            "stock": self.stock_of_beers(beer_ids),
        }
        return union_by_name(
            df.withColumn("lookup", lit(name)) for name, df in results.items()
        ).select(*LOOKUP_RESULT_COLUMNS)


def lookup_by_document_or_beer(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    document_ids: Sequence[int] | None = None,
    beer_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the lookup layout, and return the lines for `document_ids` and the lines and stock for `beer_ids`.

    If neither is given, the ids of the ten highest-value lines are used. Publishes `sales_by_key` and
    `stock_by_beer`; use `KeyLayout.open` to run further lookups without rewriting them.
    """
    layout = KeyLayout.store(open_tables(spark, source), output_dir)
    if document_ids is None and beer_ids is None:
        lines_by_amount = layout.release.read(SALES_BY_KEY).orderBy(
            shipment_line_amount().desc(), "document_id", "beer_id"
        )
        top_lines = lines_by_amount.select("document_id", "beer_id").take(
            TOP_SALES_LIMIT
        )
        document_ids = [line.document_id for line in top_lines]
        beer_ids = [line.beer_id for line in top_lines]
    return layout.look_up(document_ids or (), beer_ids or ())
