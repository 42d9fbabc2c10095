"""The models are accurate on the holdout period and do not leak data from it."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import fetch_sql_rows, create_df, collect_sorted_rows, write_tables
from tillworks.functions.dates import parse_date
from tillworks.models import (
    demand,
    recommendations,
    repeat_purchase,
    return_risk,
    segments,
)
from tillworks.operators import entities
from tillworks.plans import predictions
from tillworks.sources.tables import Tables

RFM_COLUMNS = ["recency_days", "frequency", "monetary"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_return_risk_is_accurate_without_data_leakage(spark, medium_shop):
    scores_pdf = to_pandas(predictions.return_risk_model(spark, medium_shop))
    assert (
        area_under_roc(scores_pdf.return_probability, scores_pdf.was_returned) >= 0.68
    )
    assert (
        abs(scores_pdf.return_probability.mean() - scores_pdf.was_returned.mean())
        <= 0.04
    )

    raw = Tables(spark, medium_shop)
    cutoff = date(2026, 1, 1)
    holdout_df = entities.order_days(raw.orders).where(F.col("day") >= cutoff)
    train_returns_df = raw.returns.join(holdout_df, "order_id", "anti")
    rescored_df = return_risk.score_orders(
        raw.orders, raw.customers, raw.items, train_returns_df, cutoff
    )
    expected = dict(zip(scores_pdf.order_id, scores_pdf.return_probability))
    assert dict(collect_sorted_rows(rescored_df.drop("was_returned"))) == pytest.approx(
        expected, abs=1e-5
    )


def test_return_risk_scores_every_holdout_order_on_edge_case_data(spark, nan_shop):
    query = """
        SELECT order_id, EXISTS (FROM clean_returns r WHERE r.order_id = o.order_id)
        FROM order_days o WHERE day >= DATE '2026-01-01'
    """
    scores_pdf = to_pandas(predictions.return_risk_model(spark, nan_shop))
    assert sorted(zip(scores_pdf.order_id, scores_pdf.was_returned)) == sorted(
        fetch_sql_rows(nan_shop, query)
    )
    assert scores_pdf.return_probability.between(0, 1).all()


def test_repeat_purchase_is_accurate_without_data_leakage(spark, medium_shop):
    scores_pdf = to_pandas(predictions.repeat_purchase_model(spark, medium_shop))
    assert (
        area_under_roc(scores_pdf.repeat_probability, scores_pdf.ordered_again) >= 0.83
    )

    holdout_period = date(2026, 4, 1), date(2026, 6, 30)
    train_orders_df = Tables(spark, medium_shop).orders.where(
        parse_date("order_date") < holdout_period[0]
    )
    rescored_df = repeat_purchase.score_customers(
        train_orders_df, *holdout_period
    ).drop("ordered_again")
    expected = dict(zip(scores_pdf.customer_id, scores_pdf.repeat_probability))
    assert dict(collect_sorted_rows(rescored_df)) == pytest.approx(expected, abs=1e-5)


def test_repeat_purchase_scores_every_prior_buyer_on_edge_case_data(spark, odd_shop):
    query = """
        SELECT customer_id, bool_or(day BETWEEN DATE '2026-04-01' AND DATE '2026-06-30')
        FROM placed GROUP BY ALL HAVING min(day) < DATE '2026-04-01'
    """
    scores_pdf = to_pandas(predictions.repeat_purchase_model(spark, odd_shop))
    assert sorted(zip(scores_pdf.customer_id, scores_pdf.ordered_again)) == sorted(
        fetch_sql_rows(odd_shop, query)
    )
    assert scores_pdf.repeat_probability.between(0, 1).all()


def test_segments_have_low_within_cluster_variance(spark, medium_shop):
    buyers_pdf = to_pandas(predictions.customer_segments(spark, medium_shop))
    log_rfm = np.log1p(buyers_pdf[RFM_COLUMNS].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    assert (
        distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.33 * (features.to_numpy() ** 2).sum()
    )


def test_equivalent_buyers_share_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    rows = [(5, 1, -3.0), (5, 1, 0.0), (5, 1, float("nan")), (5, 9, 50.0), (5, 9, 50.0)]
    rfm_df = create_df(spark, rows, "recency_days int, frequency long, monetary double")
    assignments = set(
        collect_sorted_rows(
            segments.segment_customers(rfm_df, 5).select("frequency", "segment")
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == 2


def test_forecast_beats_recent_mean_baseline_without_data_leakage(spark, large_shop):
    query = """
        SELECT category, count(DISTINCT (order_id, day)) / 28
        FROM placed JOIN clean_items USING (order_id)
        WHERE day BETWEEN DATE '2026-05-06' AND DATE '2026-06-02' GROUP BY ALL
    """
    forecast_pdf = to_pandas(predictions.category_demand_forecast(spark, large_shop))
    recent_mean = forecast_pdf.category.map(
        defaultdict(float, fetch_sql_rows(large_shop, query))
    )
    error = (forecast_pdf.forecast_orders - forecast_pdf.actual_orders).abs().sum()
    assert error <= 0.75 * (recent_mean - forecast_pdf.actual_orders).abs().sum()

    raw = Tables(spark, large_shop)
    train_end = date(2026, 6, 2)
    train_df = demand.daily_demand(raw.orders, raw.items).where(
        F.col("day") <= train_end
    )
    reforecast_pdf = to_pandas(
        demand.forecast_demand(train_df, date(2024, 1, 1), train_end, 28)
    )
    assert sorted(reforecast_pdf.forecast_orders) == pytest.approx(
        sorted(forecast_pdf.forecast_orders), abs=1e-4
    )


def test_forecast_covers_every_category_and_day_on_edge_case_data(spark, odd_shop):
    query = """
        SELECT category, day, count(DISTINCT order_id) FROM placed JOIN clean_items USING (order_id)
        WHERE category IS NOT NULL AND day >= DATE '2024-01-01' GROUP BY ALL
    """
    order_counts = {
        (category, day): count
        for category, day, count in fetch_sql_rows(odd_shop, query)
    }
    train_categories = {
        category for category, day in order_counts if day <= date(2026, 6, 2)
    }
    expected_keys = [
        (category, date(2026, 6, day))
        for category in train_categories
        for day in range(3, 31)
    ]
    forecast_pdf = to_pandas(predictions.category_demand_forecast(spark, odd_shop))
    actual = zip(
        forecast_pdf.category, forecast_pdf.forecast_date, forecast_pdf.actual_orders
    )
    assert sorted(actual) == sorted(
        (*key, order_counts.get(key, 0)) for key in expected_keys
    )
    assert (
        np.isfinite(forecast_pdf.forecast_orders).all()
        and (forecast_pdf.forecast_orders >= 0).all()
    )


def test_forecast_captures_annual_sales_spike():
    days = np.arange(900)
    counts = (
        (100 + 50 * (days % 7 == 5)) * np.where(days % 364 == 160, 4, 1) * 1.0003**days
    )
    np.testing.assert_allclose(
        demand.forecast_series(counts[:872], 28), counts[872:], rtol=0.02
    )


def test_forecast_is_stable_when_history_grows_by_one_day():
    counts = 200 * np.exp(0.5 * np.sin(2 * np.pi * np.arange(400) / 365.25))
    day_28_forecasts = np.array(
        [demand.forecast_series(counts[:n], 28)[-1] for n in range(30, 400)]
    )
    assert np.abs(np.diff(np.log(day_28_forecasts))).max() < 0.03


@pytest.mark.parametrize(
    "counts", [[0, 0], [3], [5] + [0] * 800, [1] + [0] * 400 + [10**7]]
)
def test_forecast_is_finite_for_sparse_history(counts):
    forecast = demand.forecast_series(np.array(counts, float), 28)
    assert len(forecast) == 28 and np.isfinite(forecast).all() and (forecast >= 0).all()


def get_products_by_customer(data_dir, condition):
    query = f"""
        SELECT customer_id, list(product_id) FROM placed JOIN clean_items USING (order_id)
        WHERE product_id IS NOT NULL AND {condition} GROUP BY ALL
    """
    return {
        customer: set(products)
        for customer, products in fetch_sql_rows(data_dir, query)
    }


def collect_recommendations(df):
    recommended = defaultdict(list)
    for customer, rank, product in sorted(collect_sorted_rows(df)):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return recommended


def test_recommendations_beat_best_seller_baseline(spark, medium_shop):
    purchased = get_products_by_customer(medium_shop, "day < DATE '2026-04-01'")
    holdout = get_products_by_customer(
        medium_shop, "day BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'"
    )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = collect_recommendations(
        predictions.product_recommendations(spark, medium_shop)
    )

    hits = baseline_hits = 0
    for customer in purchased.keys() & holdout.keys():
        baseline = islice(
            (product for product in best_sellers if product not in purchased[customer]),
            10,
        )
        baseline_hits += not holdout[customer].isdisjoint(baseline)
        hits += not holdout[customer].isdisjoint(recommended[customer])
    assert hits >= 1.3 * baseline_hits


def test_every_buyer_gets_ten_unpurchased_products_or_all_remaining(spark, odd_shop):
    purchased = get_products_by_customer(odd_shop, "day < DATE '2026-04-01'")
    all_products = set().union(*purchased.values())
    recommended = collect_recommendations(
        predictions.product_recommendations(spark, odd_shop)
    )
    assert recommended.keys() <= purchased.keys()
    for customer, products in purchased.items():
        candidates = all_products - products
        assert (
            len(recommended[customer])
            == len(candidates.intersection(recommended[customer]))
            == min(10, len(candidates))
        )


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = np.random.default_rng(3)
    purchased = {f"C{n}": set(rng.zipf(1.3, 1 + n) % 1500) for n in range(40)}
    purchased["guest"] = set(range(1490))
    purchased["collector"] = set(range(1480, 1500))
    rows = [
        (customer, f"P{p:04}", f"K{p % 4}")
        for customer, products in purchased.items()
        for p in products
    ]
    purchases_df = create_df(
        spark, rows, "customer_id string, product_id string, category string"
    )
    recommended = collect_recommendations(recommendations.recommend(purchases_df, 5))

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    category_totals = Counter(product % 4 for product in buyer_counts.elements())
    prior = recommendations.PRIOR_PURCHASES / buyer_counts.total()
    for customer, products in purchased.items():
        category_counts = Counter(product % 4 for product in products)
        scores = {
            p: (category_counts[p % 4] / category_totals[p % 4] + prior)
            * buyer_counts[p]
            for p in buyer_counts
        }
        ranked = sorted(
            (-score, f"P{p:04}") for p, score in scores.items() if p not in products
        )
        assert recommended[customer] == [product for _, product in ranked[:5]]


def test_habitual_returns_score_higher_than_one_off_returns_or_high_return_categories(
    spark, tmp_path
):
    # Synthetic customers: (name, category, orders, returned orders, refund for an order of 100).
    customers = [(f"pens {n}", "pens", 10, n % 2, 100.0) for n in range(30)]
    customers += [(f"shoes {n}", "shoes", 10, 6, 100.0) for n in range(30)]
    customers += [("habit", "pens", 10, 6, 100.0), ("greedy", "pens", 10, 6, 150.0)]
    customers += [("unlucky", "pens", 1, 1, 100.0)]
    tables = defaultdict(list)
    for name, category, order_count, return_count, refund in customers:
        for i in range(order_count):
            key = f"{name}/{i}"
            tables["shop_orders"].append((key, name, "2025-01-01", "sent", 100.0, 0.0))
            tables["shop_order_items"].append((key, key, "P1", 1, 100.0, category))
            if i < return_count:
                tables["shop_returns"].append((key, key, None, None, refund))
    scores_pdf = to_pandas(
        predictions.refund_abuse_scores(spark, write_tables(tmp_path, tables))
    )
    ranked_pdf = scores_pdf.sort_values("abuse_score", ascending=False)
    assert len(ranked_pdf) == len(customers)
    assert list(ranked_pdf.customer_id[:3]) == ["greedy", "habit", "unlucky"]
    assert list(ranked_pdf.main_signal[:2]) == ["over_refunded", "returned"]


def test_abuse_scores_are_finite_on_edge_case_data(spark, nan_shop):
    scores_pdf = to_pandas(predictions.refund_abuse_scores(spark, nan_shop))
    order_counts = fetch_sql_rows(
        nan_shop, "SELECT customer_id, count(*) FROM facts GROUP BY ALL"
    )
    assert sorted(zip(scores_pdf.customer_id, scores_pdf.order_count)) == sorted(
        order_counts
    )
    assert (
        np.isfinite(scores_pdf.abuse_score).all()
        and (scores_pdf.abuse_score >= 0).all()
    )
    assert scores_pdf.returned_expected.sum() == pytest.approx(
        scores_pdf.returned_orders.sum()
    )
