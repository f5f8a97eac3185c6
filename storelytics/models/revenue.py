"""Twelve-month revenue forecast based on trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
)

from storelytics.functions import zero_if_null
from storelytics.functions.dates import month_start
from storelytics.reports.markets import monthly_revenue
from storelytics.sources.scratch import materialize_measuring
from storelytics.sources.store import Source, open_store

# Separating trend from seasonality requires at least two observations of each calendar month.
MIN_HISTORY_MONTHS = 24


def revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast revenue by billing country for the latest (incomplete) month and the next eleven.

    The model is a linear trend plus a level per calendar month, fitted by least squares to all
    complete months, treating those without invoices as 0. The closed-form solution needs no rows
    for empty months. Let x be a month's offset, in half years, from the midpoint of the n
    observations of its season. The slope is then sum(x * revenue) / sum(x * x), where each season
    adds n * (n * n - 1) / 3 to the denominator, and the season's next occurrence is at x = n + 1.
    """
    monthly, month_range = materialize_measuring(
        monthly_revenue(open_store(spark, source)),
        first=zero_if_null(F.min("month")),
        unfinished=zero_if_null(F.max("month")),
    )
    history_months = month_range["unfinished"] - month_range["first"]

    # Seasons are indexed by months until their next occurrence; each has `years` observations.
    months_ago = month_range["unfinished"] - col("month")
    years = floor((history_months + col("season")) / 12)
    half_year_offset = years + 1 - 2 * ceil(months_ago / 12)
    seasonal_stats = (
        monthly.filter((months_ago > 0) & lit(history_months >= MIN_HISTORY_MONTHS))
        .withColumn("season", pmod(-months_ago, lit(12)))
        .groupBy("country", "season")
        .agg(
            F.sum("total_revenue").alias("revenue"),
            F.sum(col("total_revenue") * half_year_offset.cast("int")).alias("moment"),
        )
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("season", "revenue"))).alias(
                "revenues"
            ),
            F.sum("moment").cast("double").alias("moment"),
        )
        .withColumn("season", explode(sequence(lit(0), lit(11))))
    )
    sum_of_squares = F.sum(years * (years * years - 1) / 3).over(
        Window.partitionBy("country")
    )
    level = zero_if_null(col("revenues")[col("season")]).cast("double") / years
    return seasonal_stats.select(
        "country",
        month_start(month_range["unfinished"] + col("season")).alias("month_start"),
        (level + col("moment") / sum_of_squares * (years + 1)).alias(
            "forecast_revenue"
        ),
    )
