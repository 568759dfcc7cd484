"""Tests for the ML models: holdout accuracy, no data leakage, and determinism."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratemart.catalog import JOBS
from cratemart.models.churn import evaluate_churn, backtest_churn, churn_model
from cratemart.models.clustering import outlet_clustering
from cratemart.models.demand import backtest_demand, demand_forecast
from cratemart.models.elasticity import price_elasticity
from cratemart.models.seasonality import calendar_factor_fit
from cratemart.models.suggestions import suggest_products
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables
from tests.support import assert_matches_sql, query_rows, collect_sorted_rows, make_sale

ALL_DATASETS = ["sf0.01", "messy", "no_masters", "no_feeds"]


@pytest.mark.parametrize("dataset", ALL_DATASETS)
def test_clustering_reports_rfm_features_for_active_outlets(spark, datasets, dataset):
    assert_matches_sql(
        outlet_clustering(spark, datasets[dataset]),
        datasets[dataset],
        """
        SELECT outlet_id, sum(net)::DECIMAL(18, 2) AS net,
               count(DISTINCT sale_date) AS purchase_days,
               (DATE '2025-12-31' - max(sale_date))::INT AS days_silent
        FROM sales WHERE outlet_id IS NOT NULL AND year(sale_date) IN (2024, 2025) GROUP BY ALL
        """,
        uses=["sales"],
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_ordered_by_revenue(spark, datasets, dataset):
    rows = np.array(outlet_clustering(spark, datasets[dataset]).collect(), dtype=float)
    log_features = np.log1p(rows[:, 1:4])
    labels = rows[:, 4].astype(int) - 1
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([scaled[labels == k].mean(axis=0) for k in range(4)])
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.4 * (scaled**2).sum()
    mean_revenue = [rows[labels == k, 1].mean() for k in range(4)]
    assert mean_revenue == sorted(mean_revenue, reverse=True)


@pytest.mark.parametrize("outlets", [1, 7])
def test_outlets_with_identical_features_share_first_cluster(spark, data_dir, outlets):
    lines = [make_sale(n, date(2025, 3, 1), outlet_id=n) for n in range(outlets)]
    clustered_df = outlet_clustering(spark, data_dir(invoice_lines=lines))
    assert [row.cluster_id for row in clustered_df.collect()] == [1] * outlets


@pytest.mark.parametrize("dataset", ALL_DATASETS)
def test_churn_scores_outlets_active_in_year_before_cutoff(spark, datasets, dataset):
    scored_df = churn_model(spark, datasets[dataset])
    assert_matches_sql(
        scored_df,
        datasets[dataset],
        """
        SELECT outlet_id, NOT bool_or(sale_date BETWEEN '2025-07-01' AND '2025-12-31') AS churned
        FROM sales WHERE outlet_id IS NOT NULL GROUP BY ALL
        HAVING bool_or(sale_date BETWEEN '2024-07-01' AND '2025-06-30')
        """,
        uses=["sales"],
    )
    assert all(0 <= row.churn_probability <= 1 for row in scored_df.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_churn_meets_auc_and_calibration_thresholds_on_holdout(
    spark, datasets, dataset
):
    scored_df = churn_model(spark, datasets[dataset])
    _, churned, probabilities = np.array(scored_df.collect()).T
    pairwise_diffs = np.subtract.outer(
        probabilities[churned == 1], probabilities[churned == 0]
    )
    auc = np.mean(pairwise_diffs > 0) + np.mean(pairwise_diffs == 0) / 2
    assert auc > 0.78
    assert probabilities.mean() == pytest.approx(churned.mean(), abs=0.07)
    assert evaluate_churn(scored_df).auc == pytest.approx(auc, abs=0.002)


def test_churn_probability_defaults_to_half_without_training_data(spark, data_dir):
    data_path = data_dir(invoice_lines=[make_sale(1, date(2025, 6, 30), outlet_id=5)])
    assert collect_sorted_rows(churn_model(spark, data_path)) == [(5, True, 0.5)]


@pytest.mark.parametrize("dataset", ALL_DATASETS)
def test_demand_is_forecast_for_every_product_and_month(spark, datasets, dataset):
    forecast_df = demand_forecast(spark, datasets[dataset])
    assert_matches_sql(
        forecast_df,
        datasets[dataset],
        """
        SELECT p.sku, make_date(2025, month_no, 1) AS month_start,
               sum(if(year(sale_date) = 2025, quantity, 0))::BIGINT AS actual_units,
               sum(if(year(sale_date) = 2024, quantity, 0))::BIGINT AS naive_units
        FROM (SELECT sku, unnest(range(1, 13)) AS month_no FROM products) p
        LEFT JOIN sales s ON s.sku = p.sku AND month(sale_date) = month_no GROUP BY ALL
        """,
        uses=["sales"],
    )
    sold_skus = query_rows(
        datasets[dataset],
        "SELECT DISTINCT sku FROM sales WHERE year(sale_date) < 2025",
        ["sales"],
    )
    for row in forecast_df.collect():
        assert (
            row.forecast_units >= 0
            if (row.sku,) in sold_skus
            else row.forecast_units == 0
        )


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, datasets, dataset):
    rows = demand_forecast(spark, datasets[dataset]).collect()
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() < 0.85 * np.abs(naive - actual).sum()


def test_holdout_data_does_not_leak_into_predictions(spark, datasets):
    raw = RawTables(spark, datasets["sf0.01"])

    def collect_predictions(half_year_end, year_end):
        def get_sales_through(cutoff_date):
            return stage_valid_sales(raw.invoice_lines).where(
                F.col("sale_date") <= cutoff_date
            )

        return (
            collect_sorted_rows(
                backtest_churn(get_sales_through(half_year_end)).drop("churned")
            ),
            collect_sorted_rows(
                backtest_demand(get_sales_through(year_end), raw.products).drop(
                    "actual_units"
                )
            ),
            collect_sorted_rows(
                suggest_products(get_sales_through(year_end), raw.products)
            ),
        )

    assert collect_predictions(
        date(2025, 6, 30), date(2024, 12, 31)
    ) == collect_predictions(date.max, date.max)


def _load_baskets(data_path, date_filter):
    baskets = defaultdict(set)
    sql = f"SELECT outlet_id, sku FROM sales SEMI JOIN products USING (sku) WHERE {date_filter}"
    for outlet, sku in query_rows(
        data_path, sql + " AND outlet_id IS NOT NULL", uses=["sales"]
    ):
        baskets[outlet].add(sku)
    return baskets


def _collect_recommendations(spark, data_path):
    raw = RawTables(spark, data_path)
    recommendations = defaultdict(list)
    recommendations_df = suggest_products(
        stage_valid_sales(raw.invoice_lines), raw.products
    )
    for outlet, rank, sku in collect_sorted_rows(recommendations_df):
        recommendations[outlet].append(sku)
        assert rank == len(recommendations[outlet])
    return recommendations


@pytest.mark.parametrize("dataset", ALL_DATASETS)
def test_recommends_up_to_five_unpurchased_products_per_outlet(
    spark, datasets, dataset
):
    history = _load_baskets(datasets[dataset], "year(sale_date) < 2025")
    recommendations = _collect_recommendations(spark, datasets[dataset])
    assert recommendations.keys() <= history.keys()
    for outlet, basket in history.items():
        candidates = set().union(*history.values()) - basket
        assert set(recommendations[outlet]) <= candidates
        assert (
            len(set(recommendations[outlet]))
            == len(recommendations[outlet])
            == min(5, len(candidates))
        )


def test_recommendations_beat_popularity_baseline(spark, datasets):
    data_path = datasets["sf0.01"]
    history = _load_baskets(data_path, "year(sale_date) < 2025")
    holdout = _load_baskets(data_path, "year(sale_date) = 2025")
    skus = sorted(set().union(*history.values()))
    skus.sort(key=lambda sku: -sum(sku in basket for basket in history.values()))
    baseline = {
        outlet: [sku for sku in skus if sku not in basket][:5]
        for outlet, basket in history.items()
    }

    def count_hits(recommendations):
        return sum(
            len(holdout[outlet].intersection(top_skus))
            for outlet, top_skus in recommendations.items()
        )

    assert count_hits(_collect_recommendations(spark, data_path)) >= 1.25 * count_hits(
        baseline
    )


def test_unsold_products_do_not_affect_recommendations(spark, datasets):
    raw = RawTables(spark, datasets["sf0.01"])
    sales_df = stage_valid_sales(raw.invoice_lines)
    products_df = raw.products.select("sku")
    extended_df = products_df.union(spark.range(9000).selectExpr("concat('A-', id)"))
    assert collect_sorted_rows(
        suggest_products(sales_df, extended_df)
    ) == collect_sorted_rows(suggest_products(sales_df, products_df))


def test_calendar_fit_recovers_known_factors(spark, data_dir):
    holidays = [date(year, 1, 1) for year in range(2021, 2027)] + [date(2023, 1, 3)]
    true_factors = {"month_7": 1.25, "weekday_5": 2.0, "payday": 1.5, "holiday": 0.5}
    true_factors |= {"before_holiday": 4.0, "after_holiday": 0.25, "intercept": 64.0}

    def simulate_revenue(day):
        indicators = {
            "intercept": True,
            "month_7": day.month == 7,
            "weekday_5": day.isoweekday() == 5,
            "payday": day.day == 15 or day.day >= 28,
            "holiday": day in holidays,
            "before_holiday": day not in holidays and day + timedelta(1) in holidays,
            "after_holiday": day not in holidays and day - timedelta(1) in holidays,
        }
        return Decimal(
            np.prod([true_factors[term] for term in true_factors if indicators[term]])
        )

    days = [date(2020, 12, 1) + timedelta(n) for n in range(1900)]
    data_path = data_dir(
        invoice_lines=[
            make_sale(n, day, unit_price=simulate_revenue(day))
            for n, day in enumerate(days)
            if day.month != 3
        ],
        master_lists=[
            {
                "entry_id": n,
                "list_name": "holiday",
                "name": "Fiesta",
                "holiday_date": day,
            }
            for n, day in enumerate(holidays)
        ],
    )
    fit = {
        term: rest for term, *rest in calendar_factor_fit(spark, data_path).collect()
    }
    assert len(fit) == 23
    assert fit.pop("month_3") == [0, None]
    assert (fit["before_holiday"][0], fit["trend"][0]) == (6, fit["intercept"][0] - 1)
    for term, (_, factor) in fit.items():
        assert factor == pytest.approx(true_factors.get(term, 1.0)), term


@pytest.mark.parametrize("dataset", ["sf0.01", "messy"])
def test_calendar_factors_match_numpy_least_squares(spark, datasets, dataset):
    data_path = datasets[dataset]
    start_date = date(2021, 1, 1)
    holiday_rows = query_rows(
        data_path, "SELECT holiday_date FROM master_lists WHERE list_name = 'holiday'"
    )
    holidays = {day for (day,) in holiday_rows}
    daily_revenue = query_rows(
        data_path,
        """
        SELECT sale_date, sum(net)::DOUBLE FROM sales
        WHERE year(sale_date) BETWEEN 2021 AND 2025 GROUP BY 1 HAVING sum(net) > 0
        """,
        uses=["sales"],
    )

    def build_features(day):
        return [
            1,
            (day - start_date).days / 365,
            *(day.month == month for month in range(2, 13)),
            *(day.isoweekday() == weekday for weekday in range(2, 8)),
            day.day == 15 or day.day >= 28,
            day in holidays,
            *(
                day not in holidays and day + timedelta(offset) in holidays
                for offset in (1, -1)
            ),
        ]

    design_matrix = np.array([build_features(day) for day, _ in daily_revenue])
    coefficients = np.linalg.lstsq(
        design_matrix, np.log([net for _, net in daily_revenue])
    )[0]
    _, day_counts, factors = zip(*calendar_factor_fit(spark, data_path).collect())
    assert [*day_counts] == np.count_nonzero(design_matrix, axis=0).tolist()
    assert factors == pytest.approx(np.exp(coefficients), rel=1e-10)


def test_calendar_factors_are_null_without_baseline_month(spark, data_dir):
    days = (date(2021, 1, 1) + timedelta(n) for n in range(1826))
    lines = [
        make_sale(n, day, quantity=1 + n % 11)
        for n, day in enumerate(days)
        if day.month > 1
    ]
    fit = calendar_factor_fit(spark, data_dir(invoice_lines=lines)).collect()
    assert [term.factor for term in fit] == [None] * 23


@pytest.mark.parametrize("days", [0, 4])
def test_calendar_factors_are_null_with_too_few_days(spark, data_dir, days):
    lines = [make_sale(n, date(2024, 5, 1 + n)) for n in range(days)]
    fit = calendar_factor_fit(spark, data_dir(invoice_lines=lines)).collect()
    assert [term.factor for term in fit] == [None] * 23
    assert fit[0].day_count == days


def test_elasticity_requires_price_variation_and_is_zero_for_constant_quantity(
    spark, data_dir
):
    observations_by_sku = {
        "halves": [(10, 8), (20, 2)] * 15,
        "steady": [(10, 3), (20, 3)] * 15,
        "one price": [(10, 8), (10, 2)] * 15,
        "too few": [(10, 8), (20, 2)] * 14,
    }
    observations = [
        (sku, *pair) for sku, pairs in observations_by_sku.items() for pair in pairs
    ]
    lines = [
        make_sale(
            n, date(2024, 5, 1), sku=sku, unit_price=Decimal(price), quantity=quantity
        )
        for n, (sku, price, quantity) in enumerate(observations)
    ]
    assert collect_sorted_rows(
        price_elasticity(spark, data_dir(invoice_lines=lines))
    ) == [
        pytest.approx(("halves", 30, -2.0, np.log(800), 1.0)),
        pytest.approx(("steady", 30, 0.0, np.log(3), None)),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "outlet_clustering",
        "churn_model",
        "demand_forecast",
        "outlet_product_suggestions",
    ],
)
def test_models_are_independent_of_row_order_and_partitioning(
    spark, datasets, request, name
):
    expected = collect_sorted_rows(JOBS[name](spark, datasets["sf0.01"]))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(JOBS[name](spark, datasets["reshuffled"])) == expected
