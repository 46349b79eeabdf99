"""Generate synthetic dimension tables: addresses, breweries, beers, warehouses and venues."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit, substring, upper

from hopledger.business import VENUE_TYPES
from hopledger.functions import pricing
from hopledger.functions.draws import SeededSampler
from hopledger.operators.changes import conform_to_schema
from hopledger.operators.joins import union_by_name
from hopledger.plans.synthetic import vocabulary
from hopledger.session import run_concurrently
from hopledger.sources.schema import CAPACITY, DEGREES, TABLES
from hopledger.sources.tables import Source, Tables, open_tables

DEFAULT_SEED = 42
SPARE_ADDRESSES = 5
ROWS_PER_TASK = 2_000_000


def generate_ids(spark: SparkSession, count: int, column_name: str) -> DataFrame:
    """Generate the ids 1 to `count`, scaling the number of partitions with the row count."""
    if count < 0:
        raise ValueError(f"cannot create {count} rows")
    num_partitions = max(
        count // ROWS_PER_TASK + 1,
        min(count // 5000, spark.sparkContext.defaultParallelism),
    )
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(column_name)


def _random_trade_name(sampler: SeededSampler, *extra_parts: Column | str) -> Column:
    words = sampler.choice("opening", vocabulary.NAME_PREFIXES), sampler.choice(
        "ending", vocabulary.NAME_SUFFIXES
    )
    return concat_ws(" ", *words, *extra_parts)


def _random_phone(sampler: SeededSampler) -> Column:
    return format_string(
        "+7-000-%03d-%04d",
        sampler.whole("exchange", 0, 999),
        sampler.whole("line", 0, 9999),
    )


def _generate_addresses(ids: DataFrame, sampler: SeededSampler) -> DataFrame:
    street = format_string(
        "ул. %s, %d",
        sampler.choice("street", vocabulary.STREETS),
        sampler.whole("house", 1, 200),
    )
    return ids.select(
        "address_id",
        sampler.choice("city", vocabulary.CITIES).alias("city"),
        street.alias("street"),
        sampler.decimal("latitude", "50.000000", "70").cast(DEGREES).alias("latitude"),
        sampler.decimal("longitude", "30.000000", "80")
        .cast(DEGREES)
        .alias("longitude"),
    )


def _generate_breweries(
    ids: DataFrame, sampler: SeededSampler, num_addresses: int
) -> DataFrame:
    return ids.select(
        "brewery_id",
        _random_trade_name(
            sampler, lit("Brewery"), sampler.whole("number", 1, 999)
        ).alias("name"),
        sampler.choice("country", vocabulary.COUNTRIES).alias("country"),
        sampler.whole("address", 1, num_addresses).alias("address_id"),
        sampler.whole("founded", 1800, 2010).cast("int").alias("founded_year"),
    )


def _generate_beers(
    ids: DataFrame, sampler: SeededSampler, num_breweries: int
) -> DataFrame:
    price_usd = sampler.decimal("price", "1.50", "8")
    cost_rub = pricing.convert_usd_to_rub(
        price_usd, sampler.choice("rate", vocabulary.EXCHANGE_RATES)
    )
    wholesale_rub = pricing.wholesale_price(cost_rub)
    beers = ids.withColumns(
        {
            "brewery_id": sampler.whole("brewery", 1, num_breweries),
            "beer_name": _random_trade_name(sampler, "beer_id"),
            "style": sampler.choice("style", vocabulary.STYLES),
            "alcohol_pct": sampler.decimal("alcohol", "3.0", "12"),
            "color": sampler.choice("color", vocabulary.COLORS),
            "density": sampler.decimal("density", "9.000", "20"),
            "drinkability": sampler.decimal("drinkability", "4.0", "9.5"),
            "rating": sampler.decimal("rating", "5.0", "9.5"),
            "volume_l": sampler.choice("volume", vocabulary.VOLUMES),
            "container": sampler.choice("container", vocabulary.CONTAINERS),
            "last_price_usd": price_usd,
            "last_price_rub": cost_rub,
            "wholesale_price_rub": wholesale_rub,
            "retail_price_rub": pricing.retail_price(wholesale_rub),
        }
    )
    return conform_to_schema(
        beers.withColumn("description", concat_ws(", ", "style", "color")),
        TABLES["beer"].schema,
    )


def _generate_warehouses(
    ids: DataFrame, sampler: SeededSampler, num_addresses: int
) -> DataFrame:
    city_code = upper(substring(sampler.choice("city", vocabulary.CITIES), 1, 3))
    return ids.select(
        "warehouse_id",
        format_string("WH-%s-%02d", city_code, "warehouse_id").alias("code"),
        sampler.whole("address", 1, num_addresses).alias("address_id"),
        sampler.whole("capacity", 5000, 100_000).cast(CAPACITY).alias("capacity"),
        _random_phone(sampler).alias("phone"),
        sampler.choice("manager", vocabulary.SURNAMES).alias("manager_name"),
    )


def _generate_venues(
    ids: DataFrame, sampler: SeededSampler, num_addresses: int
) -> DataFrame:
    return ids.select(
        "venue_id",
        _random_trade_name(sampler, sampler.whole("number", 1, 999)).alias("name"),
        sampler.whole("address", 1, num_addresses).alias("address_id"),
        _random_phone(sampler).alias("phone"),
        sampler.choice("type", VENUE_TYPES).alias("venue_type"),
        lit("active").alias("status"),
    )


def resolve_dimension_sizes(
    tables: Tables, requested_sizes: Mapping[str, int | None]
) -> dict[str, int]:
    """Return the row count to generate per entity, defaulting to its count in `tables`, plus the address count."""

    def resolve_size(entity: str) -> int:
        if requested_sizes[entity] is not None:
            return requested_sizes[entity]
        return (
            tables[entity]
            if entity in TABLES
            else tables["partner"].filter(col("kind") == entity)
        ).count()

    sizes = dict(
        zip(
            requested_sizes,
            run_concurrently(tables.spark, resolve_size, requested_sizes),
        )
    )
    if sizes["beer"] and not sizes["brewery"]:
        raise ValueError("beers need at least one brewery")
    return sizes | {
        "address": sizes["brewery"]
        + sizes["venue"]
        + sizes["warehouse"]
        + SPARE_ADDRESSES
    }


def draw_dimensions(
    spark: SparkSession, sizes: Mapping[str, int], seed: int
) -> dict[str, DataFrame]:
    """Build a synthetic DataFrame for each entity, with ids starting at 1."""

    def make_ids_and_sampler(entity: str) -> tuple[DataFrame, SeededSampler]:
        return generate_ids(spark, sizes[entity], f"{entity}_id"), SeededSampler(
            seed, entity, [f"{entity}_id"]
        )

    return {
        "address": _generate_addresses(*make_ids_and_sampler("address")),
        "brewery": _generate_breweries(
            *make_ids_and_sampler("brewery"), sizes["address"]
        ),
        "warehouse": _generate_warehouses(
            *make_ids_and_sampler("warehouse"), sizes["address"]
        ),
        "venue": _generate_venues(*make_ids_and_sampler("venue"), sizes["address"]),
        "beer": _generate_beers(*make_ids_and_sampler("beer"), sizes["brewery"]),
    }


def generate_dimensions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    breweries: int | None = None,
    venues: int | None = None,
    beers: int | None = None,
    warehouses: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate valid synthetic addresses, breweries, beers, warehouses and venues, and return them in one DataFrame.

    Sizes default to those of the source. Beer names and warehouse codes contain their id, so they are
    unique at any size. Publishes one table per entity. Output is deterministic for a given seed.
    """
    tables = open_tables(spark, source)
    requested_sizes = {
        "brewery": breweries,
        "venue": venues,
        "beer": beers,
        "warehouse": warehouses,
    }
    dimensions = draw_dimensions(
        spark, resolve_dimension_sizes(tables, requested_sizes), seed
    )
    release = tables.publish(
        output_dir, dimensions, job="generate_dimensions", seed=seed
    )

    def read_entity(
        entity: str, label_col: str, parent_col: Column | str, *extra_cols: Column | str
    ) -> DataFrame:
        df = release.read(entity).select(
            lit(entity), f"{entity}_id", label_col, parent_col, *extra_cols
        )
        return df.toDF("entity", "entity_id", "label", "parent_id", *df.columns[4:])

    return union_by_name(
        [
            read_entity(
                "address", "city", lit(None).cast("long"), "latitude", "longitude"
            ),
            read_entity("brewery", "name", "address_id", "founded_year"),
            read_entity("warehouse", "code", "address_id", "capacity"),
            read_entity("venue", "name", "address_id", "venue_type"),
            read_entity(
                "beer",
                "beer_name",
                "brewery_id",
                "alcohol_pct",
                col("last_price_usd").alias("price_usd"),
            ),
        ]
    )
