"""Revenue bridge, customer survival analysis and regional significance tests."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    pandas_udf,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.functions.dates import month_number, month_start
from storelytics.functions.money import to_money, money_sum_or_zero
from storelytics.operators.ranking import rank_distinct_values
from storelytics.plans.activity import CHURN_MONTHS, dated_invoices, latest_invoice_date
from storelytics.plans.labels import normalize_labels
from storelytics.reports.retention import buyer_lifetimes
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, Store, open_store

MOVEMENTS = ("new", "won_back", "growing", "shrinking", "lost")
TESTED_MEASURES = ("is_churned", "total_orders", "total_spent")


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each home country's quarter-over-quarter revenue change by buyer category.

    A buyer is `new` in their first quarter, `won_back` after a quarter or more without an invoice,
    and `lost` in the first inactive quarter. Buyers active in both quarters are `growing` or
    `shrinking`. The five amounts reconcile `prior_revenue` to `revenue`.
    """
    store = open_store(spark, source)
    quarter = col("quarter")
    spend = col("spend")
    zero = to_money(lit(0))
    customers = store["store_customer"].select("customer_id", "country")
    quarterly_spend = (
        dated_invoices(store)
        .groupBy("customer_id", _quarter(col("invoice_date")).alias("quarter"))
        .agg(money_sum_or_zero("total").alias("spend"))
        .join(normalize_labels(store, customers, "country"), "customer_id")
    )

    # Window partitions stay small: each customer has at most one row per quarter.
    window = Window.partitionBy("customer_id").orderBy("quarter")
    gap = quarter - lag("quarter").over(window)
    prior = when(gap == 1, lag("spend").over(window)).otherwise(zero)
    category = (
        when(gap.isNull(), "new")
        .when(gap > 1, "won_back")
        .when(spend > prior, "growing")
        .otherwise("shrinking")
    )
    inactive_next_quarter = ~lead("quarter").over(window).eqNullSafe(quarter + 1)

    def build_movement(*values: Column) -> Column:
        names = "quarter", "kind", "prior", "spend"
        return struct(*[value.alias(name) for value, name in zip(values, names)])

    lost = when(
        inactive_next_quarter, build_movement(quarter + 1, lit("lost"), spend, zero)
    )
    movements = quarterly_spend.withColumn(
        "moves", array(build_movement(quarter, category, prior, spend), lost)
    )
    change = spend - col("prior")
    changes = [
        money_sum_or_zero(when(col("kind") == name, change)).alias(f"from_{name}")
        for name in MOVEMENTS
    ]
    return (
        movements.select("country", inline("moves"))
        .where(quarter <= _quarter(latest_invoice_date(store)))
        .groupBy("country", month_start(3 * quarter).alias("quarter_start"))
        .agg(
            money_sum_or_zero("prior").alias("prior_revenue"),
            *changes,
            money_sum_or_zero("spend").alias("revenue"),
        )
    )


def _quarter(timestamp: Column) -> Column:
    return floor(month_number(timestamp) / 3)


def customer_survival(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of buyer tenure for each home country.

    Buyers who haven't churned are right-censored: they are `at_risk` only for their observed
    tenure. `expected_days` is the restricted mean survival time (cumulative area under the curve).
    """
    buyers = _buyers_by_country(open_store(spark, source), months).where(
        "tenure_days IS NOT NULL"
    )
    # Window partitions stay small: each country has at most one row per day of tenure.
    window = Window.partitionBy("country")
    tenure_asc = window.orderBy("tenure_days")
    tenure_desc = window.orderBy(desc("tenure_days"))
    interval_days = col("tenure_days") - zero_if_null(
        lag("tenure_days").over(tenure_asc)
    )
    return (
        buyers.groupBy("country", "tenure_days")
        .agg(count("*").alias("at_risk"), F.sum("is_churned").alias("churned"))
        .withColumn("still_active", col("at_risk") - col("churned"))
        .withColumn("at_risk", F.sum("at_risk").over(tenure_desc))
        .withColumn(
            "survival", product(1 - col("churned") / col("at_risk")).over(tenure_asc)
        )
        .withColumn(
            "expected_days",
            interval_days * lag("survival", default=1.0).over(tenure_asc),
        )
        .withColumn("expected_days", F.sum("expected_days").over(tenure_asc))
    )


def regional_significance(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Test whether each home country's churn, orders and spend differ significantly from the rest.

    Runs a tie-corrected Wilcoxon rank-sum test of each country's buyers against all others. Using
    ranks limits the influence of outliers. To account for multiple comparisons, use `q_value`,
    the Benjamini-Hochberg false discovery rate. Test results are null if all buyers have the same
    value or the same country.
    """
    buyers = _buyers_by_country(open_store(spark, source), months)
    metrics = buyers.select(
        "country", *[to_money(name).alias(name) for name in TESTED_MEASURES]
    )
    values = metrics.unpivot("country", None, "measure", "value").where(
        "value IS NOT NULL"
    )
    values = materialize(values)

    # Twice a rank's deviation from the mean rank is an integer, so it can be summed exactly.
    rank_offset = col("below") - col("above")
    country_stats = (
        values.groupBy("measure", "value", "country")
        .count()
        .join(rank_distinct_values(values, "value", ["measure"]), ["measure", "value"])
        .groupBy("measure", "country", "population")
        .agg(
            F.sum("count").alias("buyers"),
            F.sum(rank_offset.cast("decimal(18)") * col("count"))
            .cast("double")
            .alias("offsets"),
            F.sum(F.pow(rank_offset, 2) * col("count")).alias("squares"),
        )
    )

    window = Window.partitionBy("measure")
    n_country = col("buyers").cast("double")
    n_total = col("population")
    mean_rank_diff = col("offsets") / 2 / n_country
    variance = F.sum("squares").over(window) / 4 / n_total
    std_error = sqrt(
        try_divide(variance * (n_total - n_country), n_country * (n_total - 1))
    )
    fdr_factor = count("*").over(window) / count("*").over(window.orderBy("p_value"))
    return (
        country_stats.select(
            "measure",
            "country",
            "buyers",
            ((n_total + 1) / 2 + mean_rank_diff).alias("mean_rank"),
            try_divide(mean_rank_diff, std_error).alias("z_score"),
        )
        .withColumn("p_value", _two_sided_p_value(col("z_score")))
        .withColumn("q_value", col("p_value") * fdr_factor)
        .withColumn("q_value", F.min("q_value").over(window.orderBy(desc("p_value"))))
    )


def _buyers_by_country(store: Store, months: int) -> DataFrame:
    return normalize_labels(store, buyer_lifetimes(store, months), "country")


def _two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of a z-score. Uses a UDF because Spark has no built-in erfc."""

    @pandas_udf("double")
    def erfc(values: pd.Series) -> pd.Series:
        return values.map(math.erfc)

    return erfc(F.abs(z_score) / math.sqrt(2))
