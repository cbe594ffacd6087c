"""Built-in machine learning queries over the warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import (
    CHURN_CUTOFF,
    FORECAST_CUTOFF,
    REPORT_DATE,
    TRAINING_CUTOFF,
)
from stallbook.learning.categories import predict_categories
from stallbook.learning.churn import predict_churn
from stallbook.learning.demand import forecast_demand
from stallbook.learning.lead_times import predict_lead_times
from stallbook.learning.recommendations import recommend_craftsmen
from stallbook.learning.segments import segment_customers
from stallbook.reports.customers import rfm_values
from stallbook.schemas import PRODUCT
from stallbook.sources.tables import read_table
from stallbook.sources.warehouse import Warehouse


def customer_segments(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(rfm_values(Warehouse.read(spark, data_dir), report_date))


def lead_time_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual lead times in days for orders created on or after ``cutoff``."""
    return predict_lead_times(Warehouse.read(spark, data_dir), cutoff)


def customer_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability and outcome for the quarter from ``cutoff``."""
    return predict_churn(Warehouse.read(spark, data_dir), cutoff)


def product_type_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict categories for products that are unlabeled or were loaded on or after ``cutoff``."""
    return predict_categories(read_table(spark, data_dir, PRODUCT), cutoff)


def craftsman_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five craftsmen per customer based on orders created before ``cutoff``."""
    return recommend_craftsmen(
        Warehouse.read(spark, data_dir).created_before(cutoff).orders()
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_CUTOFF,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Return forecast and actual daily orders per category, by default over the year-end peak."""
    return forecast_demand(Warehouse.read(spark, data_dir), start, end)
