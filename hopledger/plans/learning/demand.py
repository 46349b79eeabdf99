"""Monthly demand forecasting per beer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, explode, inline, lit, struct

from hopledger.functions.dates import month_index
from hopledger.functions.money import coalesce_zero, sum_where, cast_quantity
from hopledger.operators.models import fit_amount
from hopledger.sources.scratch import stage
from hopledger.sources.tables import Source, open_tables

FORECAST_START_DATE = date(2026, 7, 1)
HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12

# Forecast origins used to build the training set, in months relative to the forecast start.
TRAINING_ORIGIN_OFFSETS = (-3, -6, -9, -12)


def _build_forecast_features(
    monthly_shipments: DataFrame, origins: Sequence[int]
) -> DataFrame:
    """Build pre-origin lag features and the `actual` quantity for each beer, forecast origin and `target` month."""
    month_offset = col("month") - col("origin")

    def sum_shipped(start_offset: int, end_offset: int) -> Column:
        return sum_where(month_offset.between(start_offset, end_offset), "quantity")

    targets = [
        struct(
            (col("origin") + step).alias("target"),
            sum_shipped(step - MONTHS_PER_YEAR, step - MONTHS_PER_YEAR)
            .cast("double")
            .alias("year_before"),
            sum_shipped(step, step).alias("actual"),
        )
        for step in range(HORIZON_MONTHS)
    ]
    trailing_means = [
        (sum_shipped(-span, -1).cast("double") / span).alias(f"mean_of_{span}")
        for span in (1, 3, MONTHS_PER_YEAR)
    ]
    return (
        monthly_shipments.withColumn("origin", explode(lit(list(origins))))
        .groupBy("beer_id", "origin")
        .agg(
            F.min(month_offset).alias("first_sold"),
            *trailing_means,
            array(*targets).alias("targets"),
        )
        .filter("first_sold < 0")
        .select("*", inline("targets"))
    )


def forecast_product_demand(
    spark: SparkSession, source: Source, *, forecast_from: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each beer's shipments for the three months starting at `forecast_from`, alongside the actuals.

    A single regression across all beers uses the trailing 1, 3 and 12-month means and the same month of the previous
    year. Training and features use only data before `forecast_from`, which must be the first day of a month.
    """
    if forecast_from.day != 1:
        raise ValueError("a forecast starts on the first day of a month")
    tables = open_tables(spark, source)
    month_offset = month_index("transfer_date") - month_index(lit(forecast_from))
    shipments = tables.shipments("transfer_date", "quantity", where=col("quantity") > 0)
    monthly_shipments = shipments.groupBy("beer_id", month_offset.alias("month")).agg(
        F.sum("quantity").alias("quantity")
    )
    monthly_shipments = stage(
        monthly_shipments.join(tables["beer"], "beer_id", "left_semi")
    )

    trailing_year_mean = col(f"mean_of_{MONTHS_PER_YEAR}")
    features = {
        "last month": col("mean_of_1"),
        "last quarter": col("mean_of_3"),
        "last year": trailing_year_mean,
        "same month last year": col("year_before"),
    }
    # Errors grow with a beer's volume, so without these weights the best seller would dominate the fit.
    sample_weight = 1 / (1 + trailing_year_mean)
    forecast = fit_amount(
        _build_forecast_features(monthly_shipments, TRAINING_ORIGIN_OFFSETS),
        features,
        col("actual"),
        sample_weight,
        col("mean_of_3"),
    )
    return _build_forecast_features(monthly_shipments, [0]).select(
        "beer_id",
        add_months(lit(forecast_from), "target").alias("month_start"),
        forecast.alias("forecast_qty"),
        cast_quantity(coalesce_zero("actual")).alias("actual_qty"),
    )
