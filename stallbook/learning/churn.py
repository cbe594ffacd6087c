"""Customer churn prediction using logistic regression on order history features.

Training labels come from the period just before the cutoff, and training features from the orders
before that period. The model then scores customers using all their orders before the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.schemas import CUSTOMER
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse


def _order_history_features(as_of: date, period_days: int) -> Column:
    """Aggregate a customer's orders before ``as_of`` into features; null if there are no orders."""
    days_ago = F.datediff(F.lit(as_of), "order_created_date")
    order_count = F.count_if(days_ago > 0)
    recency_days = F.min(F.when(days_ago > 0, days_ago))
    tenure_days = F.max(days_ago)
    # Orders expected since the last one, given the customer's historical order rate.
    expected_orders = (
        recency_days.cast("double") * order_count / (tenure_days - recency_days + 30)
    )
    recent_counts = (
        F.count_if(days_ago.between(1, days)) for days in (period_days, 365)
    )
    features = (order_count, recency_days, tenure_days, expected_orders, *recent_counts)
    return F.when(order_count > 0, F.array(*map(F.log1p, features)))


def _churn_label(start: date, period_days: int) -> Column:
    """Return an aggregate that is true if a customer has no orders in the period from ``start``."""
    return ~F.bool_or(
        F.datediff("order_created_date", F.lit(start)).between(0, period_days - 1)
    )


def _fit_churn_score(train_df: DataFrame, features: Column) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``.

    Falls back to a constant unless the training data contains both classes.
    """
    customer_count, churned_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if churned_count in (0, customer_count):
        return F.lit((churned_count + 1) / (customer_count + 2))
    # Iteratively reweighted least squares converges in a few passes; gradient methods take dozens.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2).fit(
        train_df
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * features[i] for i, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_churn(
    warehouse: Warehouse, cutoff: date, period_days: int = 92
) -> DataFrame:
    """Predict churn (no orders in the next period) for each customer who ordered before ``cutoff``.

    ``churned`` is the observed outcome and the only column that uses orders on or after ``cutoff``.
    """
    training_cutoff = cutoff - timedelta(period_days)
    aggregates = {
        "earlier_rhythm": _order_history_features(training_cutoff, period_days),
        "stayed_away": _churn_label(training_cutoff, period_days),
        "rhythm": _order_history_features(cutoff, period_days),
        "churned": _churn_label(cutoff, period_days),
    }
    customers = materialize(
        warehouse.dated()
        .per_member(
            CUSTOMER, [], *(expr.alias(name) for name, expr in aggregates.items())
        )
        .where(F.isnotnull("rhythm"))
        .select("customer_id", *aggregates)
    )
    train_df = customers.where(F.isnotnull("earlier_rhythm")).select(
        array_to_vector("earlier_rhythm").alias("features"),
        F.col("stayed_away").cast("double").alias("label"),
    )
    score = _fit_churn_score(train_df, F.col("rhythm"))
    return customers.select(
        "customer_id", "churned", F.round(score, 6).alias("churn_score")
    )
