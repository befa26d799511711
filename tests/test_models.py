"""Tests for models and approximate aggregations, checked against exact pandas results and holdout orders."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from shoplake.analytics import sketches
from shoplake.models.anomalies import fit_baselines, score_orders
from shoplake.models.forecast import forecast_revenue
from shoplake.models.repeat_purchase import predict_repeat_purchases
from shoplake.models.segments import segment_customers
from shoplake.plans import analytics, models
from shoplake.schemas import BRONZE_ROWS
from shoplake.sources.tables import read_table
from tests.support import to_multiset, bronze_row, data_dir, table

JUNE = models.HOLDOUT_START


@pytest.fixture(scope="module")
def shop():
    return data_dir("sf0.01")


def read_order_history(folder):
    return pd.read_parquet(f"{folder}/bronze_orders.parquet")


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_matches_least_squares_fit(spark, tables):
    history = read_order_history(tables).fillna({"category": "<null>"})
    days = sorted(history.order_date.unique())
    weekdays = {day.weekday() for day in days}

    def build_features(day):
        return [
            *(day.weekday() == weekday for weekday in range(7)),
            (day - days[0]).days,
        ]

    forecasts = (
        models.revenue_forecast(spark, tables).fillna({"category": "<null>"}).collect()
    )
    assert len(forecasts) == 14 * history.category.nunique()
    for category, orders in history.groupby("category"):
        revenue = (
            orders.groupby("order_date").order_total.sum().reindex(days, fill_value=0)
        )
        weights = np.linalg.lstsq(
            np.array([build_features(day) for day in days], float), revenue.to_numpy()
        )[0]
        for row in (row for row in forecasts if row.category == category):
            expected = pytest.approx(
                weights @ build_features(row.forecast_day), rel=1e-7, abs=1e-6
            )
            assert row.forecast == (
                expected if row.forecast_day.weekday() in weekdays else None
            )
            assert (
                row.training_days == len(days)
                and 1 <= (row.forecast_day - days[-1]).days <= 14
            )


def test_forecast_is_null_with_only_one_week_of_history(spark):
    one_week_df = table(
        spark,
        BRONZE_ROWS,
        [bronze_row(offset, JUNE + timedelta(days=offset)) for offset in range(7)],
    )
    assert to_multiset(forecast_revenue(one_week_df).select("forecast")) == {
        (None,): 14
    }


def test_segments_converge_with_low_within_cluster_variance(spark, shop):
    result = models.customer_segments(spark, shop).toPandas()
    features = np.c_[
        result.recency,
        np.log1p(result.frequency),
        np.log1p(result.revenue.clip(lower=0)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_every_customer_has_rfm_metrics_and_segment(spark, tables):
    history = read_order_history(tables)
    as_of_date = history.order_date.max()
    expected = [
        (
            customer,
            (as_of_date - orders.order_date.max()).days,
            orders.order_date.nunique(),
            round(orders.order_total.sum(), 2),
        )
        for customer, orders in history.groupby("customer_id")
    ]
    segmented = models.customer_segments(spark, tables).where("segment BETWEEN 0 AND 4")
    assert to_multiset(segmented.drop("segment")) == to_multiset(expected)


def test_identical_customers_share_a_segment(spark):
    orders = table(
        spark, BRONZE_ROWS, [bronze_row(n, JUNE, customer_id=n) for n in range(20)]
    )
    assert segment_customers(orders).select("segment").distinct().count() == 1


def test_repeat_purchase_model_meets_baseline_auc_and_is_calibrated_on_holdout(
    spark, shop
):
    result = models.repeat_purchase_model(spark, shop).toPandas()
    recency_auc = roc_auc(result.last_order.map(date.toordinal), result.ordered_in_june)
    assert roc_auc(result.probability, result.ordered_in_june) >= recency_auc
    assert result.probability.mean() == pytest.approx(
        result.ordered_in_june.mean(), abs=0.05
    )


def test_future_orders_do_not_leak_into_repeat_purchase_probabilities(spark, tables):
    bronze = read_table(spark, tables, "bronze_orders")
    probabilities = to_multiset(predict_repeat_purchases(bronze, JUNE))
    assert probabilities == to_multiset(
        predict_repeat_purchases(
            bronze.where(col("order_date") < JUNE).repartition(5), JUNE
        )
    )
    assert all(0 <= probability <= 1 for _, _, probability in probabilities)


def test_recommends_up_to_ten_unpurchased_products(spark, tables):
    history = read_order_history(tables).query("order_date < @JUNE")
    catalogue = set(history.product_id)
    recommendations = dict(
        list(
            models.product_recommendations(spark, tables)
            .toPandas()
            .groupby("customer_id")
        )
    )
    for customer, purchased in (
        history.groupby("customer_id").product_id.agg(set).items()
    ):
        rows = recommendations.pop(
            customer, pd.DataFrame(columns=["position", "product_id"])
        )
        assert sorted(rows.position) == list(
            range(1, min(10, len(catalogue - purchased)) + 1)
        )
        assert (
            rows.product_id.is_unique and set(rows.product_id) <= catalogue - purchased
        )
    assert not recommendations


def test_recommendations_beat_popularity_baseline_on_holdout(spark, shop):
    orders = read_order_history(shop)
    history = orders[orders.order_date < JUNE]
    holdout = orders[orders.order_date >= JUNE]
    holdout_purchases = set(zip(holdout.customer_id, holdout.product_id))
    ranking = (
        history.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    popularity_baseline = {
        (customer, product)
        for customer, purchased in history.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in ranking[~ranking.isin(purchased)][:10]
    }
    recommended = set(
        to_multiset(
            models.product_recommendations(spark, shop).select(
                "customer_id", "product_id"
            )
        )
    )
    assert len(recommended & holdout_purchases) >= 1.5 * len(
        popularity_baseline & holdout_purchases
    )


def test_every_order_is_scored(spark, tables):
    assert models.order_anomaly_scores(spark, tables).where(
        "score >= 0"
    ).count() == len(read_order_history(tables))


@pytest.mark.parametrize(
    ("price", "qty", "total", "least_held", "most_held"),
    [
        (1, 1, 1, 0, 0.04),
        (10, 1, 10, 0.97, 1),
        (1, 20, 20, 0.97, 1),
        (1, 1, 2, 0.99, 1),
    ],
)
def test_tampered_orders_are_flagged_for_review(
    spark, shop, price, qty, total, least_held, most_held
):
    bronze = read_table(spark, shop, "bronze_orders")
    is_holdout = col("order_date") >= JUNE
    factors = {"unit_price": price, "qty": qty, "order_total": total}
    tampered = bronze.where(is_holdout).withColumns(
        {name: col(name) * factor for name, factor in factors.items()}
    )
    scored = score_orders(tampered, fit_baselines(bronze.where(~is_holdout)))
    assert (
        least_held
        <= scored.agg(avg(col("needs_review").cast("int"))).first()[0]
        <= most_held
    )


def test_expensive_order_is_flagged_only_for_low_spend_customer(spark):
    cheap = {"product_id": 1, "qty": 1, "unit_price": 2.0, "order_total": 2.0}
    expensive = {"product_id": 2, "qty": 1, "unit_price": 900.0, "order_total": 900.0}
    history = [
        bronze_row(n, JUNE, customer_id=n % 2, **(expensive if n % 2 else cheap))
        for n in range(400)
    ]
    new_orders = table(
        spark,
        BRONZE_ROWS,
        [bronze_row(n, JUNE, customer_id=n, **expensive) for n in (0, 1)],
    )
    scored = score_orders(new_orders, fit_baselines(table(spark, BRONZE_ROWS, history)))
    assert to_multiset(
        scored.where("needs_review").select("customer_id", "reason")
    ) == to_multiset([(0, "spend")])


def test_approx_active_customers_are_within_tolerance(spark, tables):
    history = read_order_history(tables)
    estimates = analytics.approx_active_customers(spark, tables).collect()
    assert {row.order_date: row.row_count for row in estimates} == history.groupby(
        "order_date"
    ).size().to_dict()
    for row in estimates:
        for window_days in (1, 7, 30):
            in_window = history.order_date.between(
                row.order_date - timedelta(days=window_days - 1), row.order_date
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                history[in_window].customer_id.nunique(), rel=0.03, abs=1
            )


def test_incremental_sketches_match_full_rebuild_after_reloads_and_deletes(
    spark, lake, shop
):
    bronze = read_table(spark, shop, "bronze_orders")
    sketch_store = sketches.customer_sketches(lake)
    for batch_filter in (
        col("extract_day") < JUNE,
        col("extract_day") >= JUNE,
        col("extract_day") == JUNE,
    ):
        sketches.update_sketches(sketch_store, bronze.where(batch_filter))
    wrong_day = JUNE.replace(year=2030)
    sketches.update_sketches(
        sketch_store, bronze.withColumn("extract_day", lit(wrong_day))
    )
    sketches.update_sketches(sketch_store, bronze.limit(0), [wrong_day])
    full_rebuild = sorted(analytics.approx_active_customers(spark, shop).collect())
    for actual, expected in zip(
        sorted(sketches.active_customers(sketch_store.read()).collect()),
        full_rebuild,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.01
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    history = (
        read_order_history(tables)
        .dropna(subset="order_total")
        .fillna({"category": "<null>"})
    )
    months = history.order_date.map(lambda day: day.replace(day=1))
    groups = dict(list(history.groupby([months, "category"]).order_total))
    for row in (
        analytics.approx_order_quantiles(spark, tables)
        .fillna({"category": "<null>"})
        .collect()
    ):
        totals = groups.pop((row.order_month, row.category))
        tolerance = 0.001 * len(totals) + 1
        assert row.row_count == len(totals)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = (totals < value).sum() + 1
            max_rank = (totals <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )
    assert not groups


def test_approx_heavy_keys_finds_all_heavy_hitters_and_no_rare_keys(spark, tables):
    history = read_order_history(tables)
    heavy_hitters = analytics.approx_heavy_keys(spark, tables).collect()
    for dimension in ("customer", "product"):
        counts = history[f"{dimension}_id"].value_counts()
        estimates = {
            row.member_id: row.estimated_rows
            for row in heavy_hitters
            if row.dimension == dimension
        }
        assert set(counts.index[counts > 0.005 * len(history)]) <= set(estimates)
        for member, estimate in estimates.items():
            assert abs(estimate - counts[member]) <= 0.0005 * len(history) and counts[
                member
            ] >= 0.0025 * len(history)
    assert all(row.total_rows == len(history) for row in heavy_hitters)
