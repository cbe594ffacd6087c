"""Predict order lead times from a baseline scaled by season, category and craftsman effects.

The model is additive in log days, which limits the influence of a few very slow orders. Effects
are stored as DataFrames, so the model stays distributed as the number of craftsmen grows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import lead_days
from stallbook.functions.keys import folded
from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse

# Pseudocount that shrinks an effect toward zero when it is estimated from few orders.
_PRIOR_ORDERS = 2


def _order_features() -> dict[str, Column]:
    """Return the features available at order creation, from coarsest to most granular."""
    return {
        "season": F.month("order_created_date"),
        "category": folded("product_type"),
        "craftsman_id": F.col("craftsman_id"),
    }


@dataclass(frozen=True)
class LeadTimeModel:
    """A baseline (the mean of ``log1p(days)``) and a table of additive effects for each feature."""

    usual: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, completed_orders: DataFrame) -> LeadTimeModel:
        """Train on completed orders, fitting each feature to the residuals of the previous ones."""
        group_stats = materialize(
            completed_orders.withColumns(_order_features())
            .groupBy(*_order_features())
            .agg(
                F.count("*").alias("orders"), F.avg(F.log1p(lead_days())).alias("rest")
            )
        )
        residual_sum = F.sum(F.expr("orders * rest"))
        order_count = F.sum("orders")
        baseline = group_stats.agg(residual_sum / order_count).first()[0] or 0.0
        group_stats = group_stats.withColumn("rest", F.col("rest") - baseline)

        effects = {}
        for feature in _order_features():
            effect = (residual_sum / (order_count + _PRIOR_ORDERS)).alias("effect")
            effects[feature] = materialize(group_stats.groupBy(feature).agg(effect))
            group_stats = _add_effect(
                group_stats, effects[feature], feature, "rest", sign=-1
            )
        return cls(baseline, effects)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Null or unseen feature values have no effect."""
        df = orders.withColumns({**_order_features(), "log_days": F.lit(self.usual)})
        for feature, effects in self.effects.items():
            df = _add_effect(df, effects, feature, "log_days", sign=1)
        predicted_days = F.greatest(F.expm1("log_days"), F.lit(0.0))
        return df.select(*orders.columns, predicted_days.alias("predicted_days"))


def _add_effect(
    df: DataFrame, effects: DataFrame, feature: str, target_col: str, sign: int
) -> DataFrame:
    adjusted = F.col(target_col) + sign * F.coalesce("effect", F.lit(0.0))
    return (
        lookup_join(df, effects, [feature], "left")
        .withColumn(target_col, adjusted)
        .drop("effect")
    )


def predict_lead_times(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train on orders completed before ``cutoff`` and score those created on or after it.

    ``actual_days`` is included for evaluation; it is null if the lead time is missing or negative.
    """
    has_valid_lead_time = lead_days() >= 0
    train_data = warehouse.where(
        has_valid_lead_time & (F.col("order_completion_date") < cutoff)
    )
    scoring_data = warehouse.where(F.col("order_created_date") >= cutoff)
    predictions = LeadTimeModel.fit(train_data.orders()).predict(scoring_data.orders())
    actual_days = F.when(has_valid_lead_time, lead_days()).alias("actual_days")
    return predictions.select("order_id", actual_days, "predicted_days")
