"""Tests comparing the models with brute-force fits, simple baselines and holdout outcomes."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from storelytics import StoredTable
from storelytics.models.churn import churn_prediction, churn_risk_factors
from storelytics.models.recommendations import album_recommendations
from storelytics.models.revenue import revenue_forecast
from storelytics.models.segments import customer_taste_segments
from storelytics.models.spend import lifetime_value_forecast
from storelytics.operators.frames import run_concurrently
from tests.stores import read_store, write_store
from tests.support import connect_duckdb, collect_rows, without_broadcasts


def get_split_time(folder: str, months: int) -> datetime:
    sql = f"SELECT max(invoice_date) - INTERVAL {months} MONTH FROM invoice"
    return connect_duckdb(folder).sql(sql).fetchall()[0][0]


def load_buyer_histories(folder: str, months: int) -> pd.DataFrame:
    """Return each buyer's pre-split features and post-split outcomes."""
    sql = f"""
        WITH split AS (SELECT max(invoice_date) - INTERVAL {months} MONTH AS moment FROM invoice)
        SELECT customer_id, (country = 'USA') IS TRUE AS at_home,
               count(*) FILTER (invoice_date < moment) AS orders,
               min(moment::DATE - invoice_date::DATE) FILTER (invoice_date < moment) AS recency,
               max(moment::DATE - invoice_date::DATE) AS tenure,
               bool_and(invoice_date < moment)::INT AS churned,
               coalesce(sum(total) FILTER (invoice_date >= moment), 0) AS actual_spend,
               coalesce(sum(total) FILTER (
                   invoice_date < moment AND invoice_date >= moment - INTERVAL 1 YEAR), 0)
                   AS prior_spend
        FROM split, invoice JOIN store_customer USING (customer_id)
        GROUP BY ALL HAVING orders > 0 ORDER BY customer_id
    """
    return (
        connect_duckdb(folder)
        .sql(sql)
        .to_arrow_table()
        .to_pandas()
        .set_index("customer_id")
    )


def index_by_customer(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def write_store_with_altered_future(folder: str, target, months: int) -> str:
    """Copy the store, setting the customer ID to 2 and the total to 99 on all holdout invoices."""
    tables = read_store(folder)
    split_time = get_split_time(folder, months)
    tables["invoice"] = [
        (row[0], 2, *row[2:-1], Decimal(99)) if row[2] and row[2] >= split_time else row
        for row in tables["invoice"]
    ]
    return write_store(target, tables)


def write_store_with_invoice_window(
    folder, target, start_date: str, end_date: str = "9999-01-01"
) -> str:
    """Write a store with all customers and only the invoices in [`start_date`, `end_date`)."""
    write_store(target, {})
    date_filters = [("invoice_date", ">=", datetime.fromisoformat(start_date))]
    date_filters.append(("invoice_date", "<", datetime.fromisoformat(end_date)))
    for name, filters in (("store_customer", None), ("invoice", date_filters)):
        table = pq.read_table(folder / f"{name}.parquet", filters=filters)
        pq.write_table(table, target / f"{name}.parquet" / "rows.parquet")
    return str(target)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_every_pre_split_buyer_gets_churn_probability(spark, any_store):
    predictions = index_by_customer(churn_prediction(spark, any_store))
    assert (
        predictions.churned.to_dict()
        == load_buyer_histories(any_store, 3).churned.to_dict()
    )
    assert predictions.churn_probability.between(0, 1).all()


def test_churn_model_beats_recency_and_constant_baselines(spark, sample):
    predictions = index_by_customer(churn_prediction(spark, sample))
    actuals = load_buyer_histories(sample, 3)
    recency_auc = area_under_curve(actuals.recency, actuals.churned)
    assert (
        area_under_curve(predictions.churn_probability, actuals.churned) > recency_auc
    )
    assert (
        (predictions.churn_probability - actuals.churned) ** 2
    ).mean() < actuals.churned.var(ddof=0)


def test_churn_model_beats_constant_baseline_in_every_season(spark, data_dir, tmp_path):
    def compute_brier_improvement(end: pd.Timestamp, months: int) -> float:
        date_bounds = [
            f"{day:%Y-%m-%d}" for day in (end - pd.DateOffset(months=months + 3), end)
        ]
        folder = write_store_with_invoice_window(
            data_dir / "sf0.1", tmp_path / "_".join(date_bounds), *date_bounds
        )
        predictions = index_by_customer(churn_prediction(spark, folder))
        return (
            predictions.churned.var(ddof=0)
            - ((predictions.churn_probability - predictions.churned) ** 2).mean()
        )

    end_dates = pd.date_range("2023-04-01", "2024-04-01", freq="QS")
    assert (
        min(
            run_concurrently(
                spark,
                [
                    partial(compute_brier_improvement, *case)
                    for case in product(end_dates, (2, 5))
                ],
            )
        )
        > 0
    )


@pytest.mark.parametrize(
    "model, months, prediction",
    [
        (churn_prediction, 3, "churn_probability"),
        (lifetime_value_forecast, 12, "predicted_spend"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample, tmp_path, model, months, prediction
):
    altered = index_by_customer(
        model(spark, write_store_with_altered_future(sample, tmp_path, months))
    )
    original = index_by_customer(model(spark, sample))
    assert altered[prediction].to_dict() == original[prediction].to_dict()
    assert not altered.equals(original)


@pytest.mark.parametrize("store", ["sample", "messy", "by_hand"])
def test_risk_factors_minimize_regularized_log_loss(spark, request, store):
    folder = request.getfixturevalue(store)
    histories = load_buyer_histories(folder, 3)
    log_features = np.log1p(histories[["recency", "tenure", "orders"]])
    x = log_features.assign(home_market=histories.at_home, intercept=1).astype(float)
    ridge = np.diag([0.01] * 4 + [0])
    weights = np.zeros(5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x.values @ weights))
        gradient = (
            x.values.T @ (p - histories.churned.values) / len(x) + ridge @ weights
        )
        weights -= np.linalg.solve(
            (x.values.T * p * (1 - p)) @ x.values / len(x) + ridge, gradient
        )
    expected = pytest.approx(dict(zip(x.columns, weights)), rel=1e-3, abs=5e-5)
    assert dict(collect_rows(churn_risk_factors(spark, folder))) == expected


def test_risk_factors_require_both_classes(spark, by_hand, empty):
    assert churn_risk_factors(spark, by_hand, months=30).isEmpty()
    assert churn_risk_factors(spark, empty).isEmpty()


def test_every_pre_split_buyer_gets_spend_forecast(spark, any_store):
    forecast = index_by_customer(lifetime_value_forecast(spark, any_store))
    spend_columns = ["prior_spend", "actual_spend"]
    assert (
        forecast[spend_columns].to_dict()
        == load_buyer_histories(any_store, 12)[spend_columns].to_dict()
    )
    assert (
        np.isfinite(forecast.predicted_spend) & (forecast.predicted_spend >= 0)
    ).all()


def test_spend_forecast_beats_prior_year_baseline(spark, sample):
    forecast = index_by_customer(lifetime_value_forecast(spark, sample)).astype(float)
    mae = forecast.sub(forecast.actual_spend, axis=0).abs().mean()
    assert mae.predicted_spend < 0.95 * mae.prior_spend


@pytest.mark.parametrize(
    "opened", ["2022-12-01", "2023-08-01", "2023-11-01", "2023-12-10"]
)
def test_churn_model_beats_baselines_with_short_history(
    spark, data_dir, tmp_path, opened
):
    folder = write_store_with_invoice_window(data_dir / "sf0.1", tmp_path, opened)
    predictions = index_by_customer(churn_prediction(spark, folder))
    actuals = load_buyer_histories(folder, 3)
    recency_auc = area_under_curve(actuals.recency, actuals.churned)
    assert (
        area_under_curve(predictions.churn_probability, actuals.churned) > recency_auc
    )
    assert (
        (predictions.churn_probability - actuals.churned) ** 2
    ).mean() < actuals.churned.var(ddof=0)


@pytest.mark.parametrize(
    "opened", ["2021-07-01", "2022-07-01", "2023-01-01", "2023-04-01"]
)
def test_spend_forecast_beats_baseline_with_short_history(
    spark, data_dir, tmp_path, opened
):
    folder = write_store_with_invoice_window(data_dir / "sf0.1", tmp_path, opened)
    forecast = index_by_customer(lifetime_value_forecast(spark, folder)).astype(float)
    mae = forecast.sub(forecast.actual_spend, axis=0).abs().mean()
    assert mae.predicted_spend < mae.prior_spend


def test_spend_forecast_is_not_capped(spark, tmp_path):
    """One week of three orders a day extrapolates to about fifty times that spend over a year."""
    timestamps = [datetime(2023, 5, 24) + timedelta(hours=8 * n) for n in range(21)]
    orders = [*product(range(100), timestamps), (0, datetime(2024, 5, 31))]
    invoices = [
        (n, *order, None, None, None, Decimal(2)) for n, order in enumerate(orders)
    ]
    folder = write_store(
        tmp_path, {"invoice": invoices, "store_customer": list(zip(range(100)))}
    )
    forecast = index_by_customer(lifetime_value_forecast(spark, folder)).astype(float)
    assert (forecast.predicted_spend / forecast.prior_spend).between(35, 70).all()


def test_taste_segment_clustering_converges(spark, any_store, tmp_path):
    lines = connect_duckdb(any_store).sql(
        """SELECT customer_id, genre_id FROM invoice_line
           JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
           JOIN track USING (track_id) JOIN genre USING (genre_id)"""
    )
    lines = lines.df()
    assignments = index_by_customer(
        customer_taste_segments(spark, any_store, str(tmp_path))
    )
    stored_centroids = collect_rows(
        StoredTable(spark, f"{tmp_path}/taste_segments").read()
    )
    if lines.empty:
        assert assignments.empty and not stored_centroids
        return
    genre_shares = pd.crosstab(lines.customer_id, lines.genre_id, normalize="index")
    leading_genres = genre_shares.idxmax(axis=1)
    assert assignments.leading_genre_id.to_dict() == leading_genres.to_dict()
    assert assignments.segment.between(0, 7).all()
    assert (
        assignments.segment.groupby(genre_shares.apply(tuple, axis=1)).nunique() == 1
    ).all()

    centroids = genre_shares.groupby(assignments.segment).mean()
    assigned_distances = np.linalg.norm(
        genre_shares.values - centroids.loc[assignments.segment].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        genre_shares.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert assignments.distance.values == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.97

    top_genres = sorted(
        set(leading_genres), key=lambda genre: (-(leading_genres == genre).sum(), genre)
    )[:7]
    baseline_centroids = genre_shares.groupby(
        leading_genres.where(leading_genres.isin(top_genres), -1)
    ).transform("mean")
    assert (assigned_distances**2).sum() <= (
        (genre_shares - baseline_centroids) ** 2
    ).values.sum() + 1e-9

    assert len(stored_centroids) == (centroids.values > 0).sum()
    for segment, num_customers, genre, share in stored_centroids:
        assert num_customers == (assignments.segment == segment).sum()
        assert share == pytest.approx(centroids.loc[segment, genre])


def get_albums_before_and_after_split(folder: str) -> tuple[dict, dict]:
    split_time = get_split_time(folder, 3)
    owned = defaultdict(set)
    holdout = defaultdict(set)
    sql = """SELECT customer_id, album_id, invoice_date FROM invoice_line
             JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
             JOIN track USING (track_id) JOIN album USING (album_id)
             WHERE invoice_date IS NOT NULL"""
    for customer, album, invoice_date in connect_duckdb(folder).sql(sql).fetchall():
        (owned if invoice_date < split_time else holdout)[customer].add(album)
    return owned, holdout


def test_recommends_up_to_ten_unowned_albums_per_buyer(spark, any_store):
    owned, holdout = get_albums_before_and_after_split(any_store)
    candidates = set().union(*owned.values())
    recommendations = defaultdict(list)
    for customer, rank, album, bought_later in sorted(
        collect_rows(album_recommendations(spark, any_store))
    ):
        recommendations[customer].append(album)
        assert rank == len(recommendations[customer])
        assert album in candidates and album not in owned[customer]
        assert bought_later == (album in holdout[customer])
    for customer, albums in owned.items():
        assert (
            len(set(recommendations[customer]))
            == len(recommendations[customer])
            == min(10, len(candidates - albums))
        )


def test_recommendations_beat_popularity_baseline(spark, sample):
    owned, holdout = get_albums_before_and_after_split(sample)
    owner_counts = Counter(album for albums in owned.values() for album in albums)
    ranked_albums = sorted(
        owner_counts, key=lambda album: (-owner_counts[album], album)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [album for album in ranked_albums if album not in albums][:10]
            )
        )
        for customer, albums in owned.items()
    )
    assert (
        sum(row[-1] for row in collect_rows(album_recommendations(spark, sample)))
        > 1.15 * baseline_hits
    )


def test_recommendations_are_independent_of_holdout_data_and_join_strategy(
    spark, messy, tmp_path
):
    def collect_recommendations(folder: str) -> list[tuple]:
        return sorted(
            collect_rows(album_recommendations(spark, folder).drop("bought_later"))
        )

    original = collect_recommendations(messy)
    with without_broadcasts(spark):
        assert (
            collect_recommendations(write_store_with_altered_future(messy, tmp_path, 3))
            == original
        )


def test_revenue_forecast_matches_least_squares_fit(spark, any_store):
    revenue = Counter()
    for _, _, invoice_date, country, _, _, total in read_store(any_store)["invoice"]:
        if invoice_date:
            revenue[country, invoice_date.year * 12 + invoice_date.month - 1] += float(
                total or 0
            )
    months = [month for _, month in revenue]
    expected = {}
    for country in {country for country, month in revenue if month < max(months)}:
        timeline = np.arange(min(months), max(months) + 12)
        design_matrix = np.column_stack(
            [timeline - timeline[0], np.eye(12)[timeline % 12]]
        )
        observed = [revenue[country, month] for month in timeline[:-12]]
        predicted = (
            design_matrix[-12:] @ np.linalg.lstsq(design_matrix[:-12], observed)[0]
        )
        for month, value in zip(timeline[-12:], predicted):
            expected[country, date(month // 12, month % 12 + 1, 1)] = value
    forecast = collect_rows(revenue_forecast(spark, any_store))
    assert len(forecast) == len(expected)
    assert {row[:2]: row[2] for row in forecast} == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("first_month, rows", [(1, 12), (2, 0)])
def test_revenue_forecast_requires_two_full_years(spark, tmp_path, first_month, rows):
    invoices = [
        (1, 1, datetime(2020, first_month, 5)),
        (2, 1, datetime(2022, 1, 5), "Peru"),
    ]
    assert (
        revenue_forecast(spark, write_store(tmp_path, {"invoice": invoices})).count()
        == rows
    )
