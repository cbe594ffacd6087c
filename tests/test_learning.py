"""Tests for the ML models: holdout performance against baselines, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from stallbook.defaults import (
    CHURN_CUTOFF,
    FORECAST_CUTOFF,
    REPORT_DATE,
    TRAINING_CUTOFF,
)
from stallbook.learning import queries
from stallbook.learning.categories import predict_categories
from stallbook.learning.churn import predict_churn
from stallbook.learning.demand import forecast_demand
from stallbook.learning.lead_times import predict_lead_times
from stallbook.learning.recommendations import recommend_craftsmen
from stallbook.learning.segments import segment_customers
from stallbook.schemas import PRODUCT
from stallbook.sources.warehouse import Warehouse
from stallbook.statements import expand_references, load_statement
from tests.comparison import assert_matches_sql, run_sql
from tests.samples import (
    craftsman,
    customer,
    fact,
    make_df,
    product,
    values,
    make_warehouse,
)


@pytest.fixture(scope="module")
def orders(medium_dir):
    return run_sql(medium_dir, load_statement("dated_orders")).to_pandas()


def test_segments_are_compact_and_converged(spark, medium_dir):
    customers = queries.customer_segments(spark, medium_dir).toPandas()
    features = np.log1p(
        customers[["spend", "orders", "recency_days"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert distances[customers.index, customers.segment].sum() <= 0.35 * features.size


@pytest.mark.parametrize("orders_each", [[2], [2, 2, 2], [1, 1, 50]])
def test_identical_customers_share_a_segment_in_tiny_datasets(spark, orders_each):
    customers = spark.createDataFrame(
        [(3, count, -1.0) for count in orders_each],
        "recency_days int, orders long, spend double",
    )
    segments = set(values(segment_customers(customers), "orders", "segment"))
    assert segments == {(count, n) for n, count in enumerate(sorted(set(orders_each)))}


def test_lead_time_model_beats_median_baseline(spark, medium_dir, orders):
    labeled = orders[orders.lead_days >= 0]
    median = labeled[labeled.order_completion_date < TRAINING_CUTOFF].lead_days.median()
    predictions = queries.lead_time_prediction(spark, medium_dir).toPandas().dropna()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.75 * (predictions.actual_days - median).abs().mean()


def test_lead_time_model_trains_only_on_orders_completed_before_cutoff(spark):
    def predict(facts):
        warehouse = make_warehouse(
            spark, facts, [craftsman(1), craftsman(2)], [product(type=None)]
        )
        rows = predict_lead_times(warehouse, TRAINING_CUTOFF).collect()
        return [row.predicted_days for row in rows]

    excluded = [
        fact(1, "2024-01-01", "2024-07-01"),
        fact(2, "2024-03-05", "2024-03-01"),
    ]
    holdout = [
        fact(3, "2024-07-01", "2024-12-24"),
        fact(4, "2024-08-01", craftsman_id=2),
    ]
    assert predict(excluded + holdout) == [0, 0]
    training = [fact(5, "2024-01-01", "2024-01-07")]
    assert predict(excluded + training + holdout) == pytest.approx([6, 6])


def test_churn_model_ranks_churners_first_without_label_leakage(spark, medium_dir):
    warehouse = Warehouse.read(spark, medium_dir)
    full, pre_cutoff = (
        predict_churn(snapshot, CHURN_CUTOFF).toPandas().sort_values("customer_id")
        for snapshot in (warehouse, warehouse.created_before(CHURN_CUTOFF))
    )
    diffs = np.subtract.outer(
        *(full.churn_score[full.churned == label].values for label in (1, 0))
    )
    assert np.heaviside(diffs, 0.5).mean() >= 0.85
    assert pre_cutoff.churned.all()
    assert list(pre_cutoff.churn_score) == pytest.approx(
        list(full.churn_score), abs=2e-6
    )


def test_churn_score_is_constant_without_training_examples_of_both_classes(spark):
    facts = [
        fact(1, "2024-09-30"),
        fact(2, "2024-12-31"),
        fact(3, "2024-10-01", customer_id=2),
    ]
    warehouse = make_warehouse(spark, facts, customers=[customer(1), customer(2)])
    assert values(predict_churn(warehouse, CHURN_CUTOFF)) == [(1, False, 0.5)]


def test_category_model_meets_minimum_accuracy_on_recent_products(spark, medium_dir):
    labeled_df = queries.product_type_prediction(spark, medium_dir).where(
        "stored_type IS NOT NULL"
    )
    predictions = labeled_df.toPandas()
    assert (predictions.stored_type == predictions.predicted_type).mean() >= 0.5


def test_category_model_uses_last_token_of_long_description(spark):
    filler = "lovely handmade piece " * 500
    training = [
        product(n, name="piece", description=filler + word, type=category)
        for n, (word, category) in enumerate(
            [("wick", "candles"), ("шерсть", "Knitwear")] * 2
        )
    ]
    recent = product(8, description=filler + "ШЕРСТЬ", load_dttm=datetime(2024, 7, 1))
    unlabeled = product(9, None, name=None, description=filler + "wick", type=None)

    def predict(products):
        return values(
            predict_categories(make_df(spark, PRODUCT, products), TRAINING_CUTOFF)
        )

    assert predict([*training, recent, unlabeled]) == [
        (8, "toys", "Knitwear"),
        (9, None, "candles"),
    ]
    assert predict([training[0], recent]) == [(8, "toys", "candles")]
    assert predict([recent, unlabeled]) == [(8, "toys", None), (9, None, None)]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir, orders):
    train_mask = orders.order_created_date < TRAINING_CUTOFF
    training, holdout = (
        split.groupby("customer_id").craftsman_id.agg(set)
        for split in (orders[train_mask], orders[~train_mask])
    )
    popularity = Counter(seller for sellers in training for seller in sellers)
    ranked = sorted(popularity, key=lambda seller: (-popularity[seller], seller))
    baseline = training.map(
        lambda sellers: set([s for s in ranked if s not in sellers][:5])
    )
    recs = queries.craftsman_recommendations(spark, medium_dir).toPandas()

    def count_hits(top_k):
        return sum(
            bool(sellers & holdout.get(buyer, set()))
            for buyer, sellers in top_k.items()
        )

    assert count_hits(
        recs.groupby("customer_id").craftsman_id.agg(set)
    ) > 1.2 * count_hits(baseline)


@pytest.mark.parametrize("count", [5, 30])
def test_recommendations_match_brute_force_scoring(spark, odd_dir, count):
    orders = Warehouse.read(spark, odd_dir).orders()
    order_counts = defaultdict(Counter)
    for buyer, seller in values(orders, "customer_id", "craftsman_id"):
        order_counts[buyer][seller] += 1
    top_seller = {
        buyer: max(sorted(seen), key=seen.get) for buyer, seen in order_counts.items()
    }
    popularity, support = Counter(), Counter()
    for buyer, seen in order_counts.items():
        for seller, num_orders in seen.items():
            popularity[seller] += 1
            support[top_seller[buyer], seller] += num_orders.bit_length()

    expected = []
    for buyer, seen in order_counts.items():
        candidates = popularity.keys() - seen
        scores = [
            (-support[top_seller[buyer], s], -popularity[s], s) for s in candidates
        ]
        expected += [
            (buyer, n, s) for n, (*_, s) in enumerate(sorted(scores)[:count], start=1)
        ]
    assert values(recommend_craftsmen(orders, count)) == expected


def test_forecast_beats_four_week_mean_baseline(spark, medium_dir, orders):
    recent = orders.order_created_date.between(date(2024, 10, 4), date(2024, 10, 31))
    forecast = queries.category_demand_forecast(spark, medium_dir).toPandas()
    baseline = forecast.product_type.map(
        orders[recent].product_type.value_counts() / 28
    ).fillna(0)
    error = (forecast.actual_orders - forecast.forecast_orders).abs().sum()
    assert error < 0.9 * (forecast.actual_orders - baseline).abs().sum()


def test_forecast_captures_yearly_seasonality_without_leakage(spark):
    days = [FORECAST_CUTOFF + timedelta(n) for n in range(-420, 0)]
    peak_days = [FORECAST_CUTOFF + timedelta(n - 364) for n in range(7, 14)]
    order_dates = days * 10 + peak_days * 20 + [FORECAST_CUTOFF] * 500
    warehouse = make_warehouse(
        spark, [fact(n, str(day)) for n, day in enumerate(order_dates)]
    )
    rows = values(
        forecast_demand(warehouse, FORECAST_CUTOFF, FORECAST_CUTOFF + timedelta(21))
    )
    assert [actual for _, _, actual, _ in rows] == [500] + [0] * 20
    assert [row[-1] for row in rows] == pytest.approx(
        [10] * 7 + [30] * 7 + [10] * 7, rel=0.1
    )

    with pytest.raises(ValueError):
        forecast_demand(warehouse, FORECAST_CUTOFF, REPORT_DATE.replace(year=2026))


# Query name -> (prediction column, validity predicate, reference SQL for the other columns).
EDGE_CASE_CHECKS = {
    "customer_segments": ("segment", lambda x: x in range(5), "FROM $rfm_values"),
    "lead_time_prediction": (
        "predicted_days",
        lambda x: 0 <= x < math.inf,
        """SELECT order_id, if(lead_days >= 0, lead_days, NULL) AS actual_days
        FROM $dated_orders WHERE order_created_date >= '2024-07-01'""",
    ),
    "customer_churn_prediction": (
        "churn_score",
        lambda x: 0 <= x <= 1,
        """SELECT customer_id, NOT bool_or(report_period BETWEEN '2024-10' AND '2024-12') AS churned
        FROM $dated_orders GROUP BY ALL HAVING min(order_created_date) < '2024-10-01'""",
    ),
    "product_type_prediction": (
        "predicted_type",
        lambda x: x is not None,
        """SELECT product_id, product_type AS stored_type
        FROM d_product WHERE product_type IS NULL OR load_dttm >= '2024-07-01'""",
    ),
    "category_demand_forecast": (
        "forecast_orders",
        lambda x: 0 <= x < math.inf,
        """SELECT product_type, day::DATE AS forecast_date,
            count(*) FILTER (order_created_date = day) AS actual_orders
        FROM $dated_orders, range(DATE '2024-11-01', DATE '2025-01-01', INTERVAL 1 DAY) days (day)
        WHERE product_type IS NOT NULL
        GROUP BY product_type, day HAVING min(order_created_date) < '2024-11-01'""",
    ),
}


@pytest.mark.parametrize("name", EDGE_CASE_CHECKS)
def test_every_edge_case_row_gets_a_valid_prediction(spark, odd_dir, name):
    prediction_col, is_valid, reference_sql = EDGE_CASE_CHECKS[name]
    result_df = getattr(queries, name)(spark, odd_dir)
    assert_matches_sql(
        result_df.drop(prediction_col), odd_dir, expand_references(reference_sql)
    )
    assert all(
        is_valid(prediction) for (prediction,) in values(result_df, prediction_col)
    )
