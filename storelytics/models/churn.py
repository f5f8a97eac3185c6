"""Customer churn prediction and risk factor analysis."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log1p

from storelytics.functions import flag
from storelytics.functions.dates import day_number
from storelytics.models.lifetimes import LifetimeModel
from storelytics.models.snapshots import buyer_snapshot
from storelytics.operators.frames import create_small_df
from storelytics.plans.activity import CHURN_MONTHS, cutoff_literal
from storelytics.plans.labels import in_market
from storelytics.plans.sales import HOME_MARKET
from storelytics.sources.scratch import materialize_measuring
from storelytics.sources.store import Source, open_store

INTERCEPT = "intercept"
DAYS_PER_MONTH = 365.25 / 12
# Assumed purchase rate multipliers by calendar month. Other months default to 1.
SEASONAL_FACTORS = {11: 1.25, 12: 1.5}
# Days of history at which the model's estimate and the 0.5 prior get equal weight.
CREDIBLE_DAYS = 15


def churn_prediction(
    spark: SparkSession,
    source: Source,
    months: int = CHURN_MONTHS,
    busy_months: Mapping[int, float] = SEASONAL_FACTORS,
) -> DataFrame:
    """Return each buyer's probability of no orders in the last `months`, and the actual outcome.

    Fits a `LifetimeModel` to all invoices before the holdout period, however short that history is.
    Seasonality can't be estimated from a short history, so it is supplied as `busy_months`: the
    forecast horizon is scaled by the holdout period's mean seasonal factor relative to that of the
    training period. Probabilities are also shrunk towards 0.5, more strongly for shorter histories.
    """
    store = open_store(spark, source)
    cutoff = cutoff_literal(store, months)
    buyers, metrics = materialize_measuring(
        buyer_snapshot(store, cutoff),
        days=F.max("tenure_days"),
        end=F.max(day_number(cutoff)),
    )
    history_days = metrics["days"] or 1
    cutoff_day = metrics["end"] or 0
    horizon = round(months * DAYS_PER_MONTH)

    def mean_seasonality(first_day: int, days: int) -> float:
        dates = np.arange(first_day, first_day + days).astype("datetime64[D]")
        months_of_year = dates.astype("datetime64[M]").astype(int) % 12 + 1
        return np.mean([busy_months.get(month, 1) for month in months_of_year.tolist()])

    adjusted_horizon = round(
        horizon
        * mean_seasonality(cutoff_day, horizon)
        / mean_seasonality(cutoff_day - history_days, history_days)
    )
    scored = LifetimeModel(buyers).with_chance_of_no_order(adjusted_horizon, "chance")
    probability = 0.5 + (col("chance") - 0.5) * history_days / (
        history_days + CREDIBLE_DAYS
    )
    return scored.select(
        "customer_id",
        _churn_label().alias("churned"),
        probability.alias("churn_probability"),
    )


def churn_risk_factors(
    spark: SparkSession,
    source: Source,
    market: str = HOME_MARKET,
    months: int = CHURN_MONTHS,
    penalty: float = 0.005,
) -> DataFrame:
    """Estimate how recency, tenure, order count and living in `market` affect churn log odds.

    Days and counts are transformed with ln(1 + x) and features are not standardised, so the
    coefficients are directly interpretable. The fit minimises the mean log loss plus `penalty`
    times the sum of squared coefficients. Returns no rows unless both classes are present.
    """
    store = open_store(spark, source)
    features = {
        "recency": log1p("recency_days"),
        "tenure": log1p("tenure_days"),
        "orders": log1p("orders"),
        "home_market": flag(in_market(store, market)),
    }
    buyers = buyer_snapshot(store, cutoff_literal(store, months))
    coefficients = _fit_coefficients(
        buyers, features, regParam=2 * penalty, standardization=False, tol=1e-12
    )
    return create_small_df(spark, coefficients.items(), "factor string, weight double")


def _churn_label() -> Column:
    return flag(col("later_orders") == 0)


def _fit_coefficients(
    buyers: DataFrame, features: dict[str, Column], **params
) -> dict[str, float]:
    """Return logistic regression coefficients and intercept, or `{}` unless both classes occur."""
    training_data, metrics = materialize_measuring(
        buyers.select(
            _churn_label().alias("label"), array(*features.values()).alias("values")
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if metrics["lowest"] == metrics["highest"]:
        return {}
    estimator = LogisticRegression(maxIter=500, **params)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("values"))
    )
    return dict(zip(features, map(float, model.coefficients))) | {
        INTERCEPT: model.intercept
    }
