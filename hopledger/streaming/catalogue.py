"""Update catalogue prices from a stream of contract items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopledger.functions.logic import is_true
from hopledger.plans.catalogue.prices import latest_purchase_prices, with_contract_rate
from hopledger.sources.incremental import IncrementalStore, StoredTable
from hopledger.sources.releases import resolve_output_folder
from hopledger.sources.tables import Source, Tables, open_tables
from hopledger.streaming.runtime import StreamJob, build_store_job, stream_table

CATALOG_PRICES = StoredTable(
    "catalog_price",
    "beer_id long, source_contract_id long, last_price_usd decimal(14,2), last_price_rub decimal(38,2), "
    "wholesale_price_rub decimal(38,2)",
    key=("beer_id",),
)


def catalog_prices(items: DataFrame, tables: Tables, folder: str) -> StreamJob:
    """Build a streaming job that upserts a beer's prices when an item from a newer purchase contract arrives."""
    store = IncrementalStore(tables.spark, folder)

    def process_batch(batch_df: DataFrame) -> dict[StoredTable, DataFrame]:
        incoming_df = latest_purchase_prices(with_contract_rate(batch_df, tables)).join(
            tables["beer"], "beer_id", "left_semi"
        )
        stored_df = store.read(CATALOG_PRICES, among=batch_df)
        current_df = stored_df.select(
            "beer_id", col("source_contract_id").alias("current")
        )
        joined_df = incoming_df.join(current_df, "beer_id", "left")
        return {
            CATALOG_PRICES: joined_df.filter(
                ~is_true(col("source_contract_id") <= col("current"))
            )
        }

    return build_store_job(
        items.select("contract_id", "beer_id", "price"),
        store,
        process_batch,
        lambda: store.read(CATALOG_PRICES),
    )


def stream_catalog_prices(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the purchase and wholesale prices in `catalog_price` and return that table.

    As in `refresh_catalog_prices`, the contract with the highest ID takes precedence, so late-arriving items
    from older contracts are ignored.
    """
    tables = open_tables(spark, source)
    return catalog_prices(
        stream_table(tables, "contract_item"),
        tables,
        resolve_output_folder(spark, output_dir),
    ).catch_up()
