"""Compute the mart's metrics per customer and month.

The star join is shuffled once. Most customers have too few orders to benefit from pre-aggregation,
so each customer's orders go directly to one task. Orders of high-volume (hot) customers are
pre-aggregated on evenly distributed keys, so even a customer with a third of all orders causes no
skew. The counts are additive, so a stream can keep them as state instead of the raw facts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    timestamp_literal,
    lead_days,
    order_month,
    report_period,
)
from stallbook.functions.money import mean_price, platform_revenue
from stallbook.functions.status import status_counts
from stallbook.operators.joins import union_all
from stallbook.operators.ordered import histogram_median
from stallbook.operators.projections import select_once
from stallbook.operators.ranking import most_frequent
from stallbook.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DAYS,
    DIMENSIONS,
    LOAD_TIME,
    Dimension,
)
from stallbook.sources.warehouse import Warehouse

MEMBER_LOAD_TIME = "member_load_dttm"
DELTA_LOAD_TIME = "delta_load_dttm"

# Customers with more facts than this are hot keys. If too many to list, all are treated as hot.
MAX_COLLECTED_ORDERS = 100_000
MAX_LISTED_CUSTOMERS = 1000

_PARTNER_DIMENSIONS = {CUSTOMER: CRAFTSMAN, CRAFTSMAN: CUSTOMER}
_PREFERENCE_COLUMNS = ["product_type", "partner"]


def order_counts(
    warehouse: Warehouse,
    dimension: Dimension,
    scope_cols: Sequence[str] = (),
    mark: date | None = None,
) -> DataFrame:
    """Pre-aggregate orders into additive measures per customer or craftsman id.

    Rows flagged ``by_days`` hold measures per ``month`` and lead time. Other rows count orders per
    ``product_type`` or ``partner`` within ``scope_cols``: per month, or over all time by default.
    If the watermark ``mark`` is given, measures for orders changed since then are added. The caller
    joins ``dimension``, so load times come from the other two dimensions.

    The two row types are aggregated separately to keep the many preference rows narrow, but they
    reuse the same shuffles of the star join.
    """
    orders = select_once(
        _orders(warehouse, dimension),
        dimension.id,
        *_aggregation_input_columns(dimension, mark),
    )
    histogram = orders.groupBy(dimension.id, "month", "days").agg(
        *_measure_aggregates(mark)
    )
    preferences = preference_counts(orders, [dimension.id, *scope_cols], "partner")
    return histogram.withColumn("by_days", F.lit(True)).unionByName(
        preferences.withColumnRenamed("orders", "count_order").withColumn(
            "by_days", F.lit(False)
        ),
        allowMissingColumns=True,
    )


def merge_order_counts(counts: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge the partial :func:`order_counts` of several sets of orders into combined totals."""
    group_keys = [dimension.id, "by_days", "month", "days", *_PREFERENCE_COLUMNS]
    return counts.groupBy(*group_keys).agg(*_rollup_aggregates(counts, group_keys))


def monthly_metrics_with_favourites(
    counts: DataFrame, dimension: Dimension, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`monthly_metrics` from ``counts``, adding favourites and a ``partners`` count.

    Both are computed within ``scope_cols``. Ties for ``top_product_category`` and ``top_partner``
    resolve to the smallest value.
    """
    group_keys = [dimension.id, *scope_cols]
    favourites = (
        counts.where("NOT by_days")
        .groupBy(*group_keys)
        .agg(
            most_frequent("product_type", "count_order").alias("top_product_category"),
            most_frequent("partner", "count_order").alias("top_partner"),
            F.count("partner").alias("partners"),
        )
    )
    histogram = counts.where("by_days").drop("by_days", *_PREFERENCE_COLUMNS)
    return _aggregate_months(histogram.repartition(dimension.id), dimension).join(
        favourites, group_keys
    )


def monthly_metrics(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Compute monetary metrics, status counts and median lead time per dimension id and ``month``.

    Monetary metrics ignore null prices and are null if every price is null.
    """
    orders = _orders(warehouse, dimension)
    histogram = orders.groupBy(dimension.id, "month", "days").agg(
        *_measure_aggregates()
    )
    return _aggregate_months(histogram.repartition(dimension.id), dimension)


def preference_counts(
    orders: DataFrame,
    group_keys: Sequence[str] = ("customer_id",),
    partner_col: str = "craftsman_id",
) -> DataFrame:
    """Count each group's ``orders`` per category and, separately, per ``partner_col`` in one pass.

    Rows with a non-null partner id hold partner counts; the rest hold ``product_type`` counts.
    """
    grouping_sets = [[*group_keys, "product_type"], [*group_keys, partner_col]]
    grouped = orders.groupingSets(
        grouping_sets, *group_keys, "product_type", partner_col
    )
    return grouped.agg(F.count("*").alias("orders"))


def candidate_rows(warehouse: Warehouse) -> DataFrame:
    """Build one unvalidated row per customer and period, with ``member_load_dttm`` but no id.

    Undated orders form a row with a null period. Favourites cover the customer's full history.
    """
    return union_all(_candidate_parts(warehouse))


def changed_candidate_rows(warehouse: Warehouse, mark: date) -> DataFrame:
    """Build :func:`candidate_rows` for customers with orders changed since the watermark ``mark``.

    Each row includes its changed order count (``delta_orders``) and the latest dimension load time
    of those orders (``delta_load_dttm``).
    """
    # If the customer record changed, all of the customer's orders count as changed.
    customer_changed = F.col(LOAD_TIME) > timestamp_literal(mark)
    latest_load = F.when(
        F.col("delta_orders") > 0, F.greatest(DELTA_LOAD_TIME, LOAD_TIME)
    )
    delta_cols = {
        "delta_orders": F.when(customer_changed, F.col("count_order")).otherwise(
            F.col("delta_orders")
        ),
        DELTA_LOAD_TIME: F.when(customer_changed, F.col(MEMBER_LOAD_TIME)).otherwise(
            latest_load
        ),
    }
    return union_all(
        df.withColumns(delta_cols)
        .withColumn(
            "_changes", F.sum("delta_orders").over(Window.partitionBy(CUSTOMER.id))
        )
        .where("_changes > 0")
        .drop("_changes")
        for df in _candidate_parts(warehouse, mark)
    )


def rows_from_counts(counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build :func:`candidate_rows` from the :func:`order_counts` of ``customers``."""
    return _join_customers(monthly_metrics_with_favourites(counts, CUSTOMER), customers)


def _candidate_parts(
    warehouse: Warehouse, mark: date | None = None
) -> Iterator[DataFrame]:
    """Yield candidate rows for regular and hot customers separately, partitioned by customer."""
    customers = warehouse.dimensions[CUSTOMER]
    fact_counts = warehouse.superset().facts.groupBy(CUSTOMER.id).count().dropna()
    hot_customers = fact_counts.where(F.col("count") > MAX_COLLECTED_ORDERS).take(
        MAX_LISTED_CUSTOMERS + 1
    )
    if not hot_customers:
        yield _join_customers(
            _aggregate_months_single_shuffle(warehouse, mark), customers
        )
    elif len(hot_customers) > MAX_LISTED_CUSTOMERS:
        yield rows_from_counts(order_counts(warehouse, CUSTOMER, mark=mark), customers)
    else:
        is_hot = F.col(CUSTOMER.id).isin([row[CUSTOMER.id] for row in hot_customers])
        yield _join_customers(
            _aggregate_months_single_shuffle(warehouse.where(~is_hot), mark), customers
        )
        counts = order_counts(warehouse.where(is_hot), CUSTOMER, mark=mark)
        yield rows_from_counts(counts, customers.where(is_hot))


def _aggregate_months_single_shuffle(
    warehouse: Warehouse, mark: date | None
) -> DataFrame:
    """Compute monthly metrics and favourites with a single shuffle of the orders by customer."""
    key = CUSTOMER.id
    orders = (
        _orders(warehouse, CUSTOMER)
        .select(key, *_aggregation_input_columns(CUSTOMER, mark))
        .repartition(key)
    )
    # As in select_once, prevent column pruning so the three aggregations reuse the shuffle.
    orders = orders.select(key, F.inline(F.array(F.struct(*orders.columns[1:]))))
    monthly_df = _aggregate_months(
        orders.groupBy(key, "month", "days").agg(*_measure_aggregates(mark)), CUSTOMER
    )
    for preference_col, output_col in zip(
        _PREFERENCE_COLUMNS, ("top_product_category", "top_partner")
    ):
        counts = orders.groupBy(key, preference_col).count()
        favourites = counts.groupBy(key).agg(
            most_frequent(preference_col, "count").alias(output_col)
        )
        monthly_df = monthly_df.join(favourites, key)
    return monthly_df


def _join_customers(monthly_df: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        monthly_df.join(customers, CUSTOMER.id)
        .withColumnsRenamed(
            {"turnover": "customer_money_spend", "top_partner": "top_craftsman"}
        )
        .withColumn("report_period", report_period())
        .withColumn(MEMBER_LOAD_TIME, F.greatest(MEMBER_LOAD_TIME, LOAD_TIME))
        .drop("month", "partners")
    )


def _orders(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    latest_other_load = F.greatest(
        *(spec.load_time for spec in DIMENSIONS if spec != dimension)
    )
    derived_cols = {
        "month": order_month(),
        "days": lead_days(),
        MEMBER_LOAD_TIME: latest_other_load,
    }
    return warehouse.orders(without=dimension).withColumns(derived_cols)


def _aggregation_input_columns(
    dimension: Dimension, mark: date | None
) -> list[Column | str]:
    """Return the order columns needed to compute measures and favourites."""
    columns = [
        "month",
        "days",
        "product_price",
        "order_status",
        MEMBER_LOAD_TIME,
        "product_type",
    ]
    if mark:
        columns.append(
            (F.greatest(LOAD_TIME, MEMBER_LOAD_TIME) > timestamp_literal(mark)).alias(
                "changed"
            )
        )
    return [*columns, F.col(_PARTNER_DIMENSIONS[dimension].id).alias("partner")]


def _measure_aggregates(mark: date | None = None) -> list[Column]:
    measures = [
        F.sum("product_price").alias("turnover"),
        F.count("product_price").alias("priced"),
        F.count("*").alias("count_order"),
        *status_counts(),
        F.max(MEMBER_LOAD_TIME).alias(MEMBER_LOAD_TIME),
    ]
    if mark:
        latest_load = F.max(F.when(F.col("changed"), F.col(MEMBER_LOAD_TIME)))
        measures += [
            F.count_if("changed").alias("delta_orders"),
            latest_load.alias(DELTA_LOAD_TIME),
        ]
    return measures


def _rollup_aggregates(counts: DataFrame, group_keys: Sequence[str]) -> list[Column]:
    """Return aggregates for the non-key columns: max for load times, sum for the rest."""
    return [
        F.expr(
            f"CAST({'max' if name.endswith(LOAD_TIME) else 'sum'}({name}) AS {dtype}) AS {name}"
        )
        for name, dtype in counts.dtypes
        if name not in group_keys
    ]


def _aggregate_months(histogram: DataFrame, dimension: Dimension) -> DataFrame:
    """Roll up ``histogram`` by month. It is partitioned by id only, which later joins reuse."""
    group_keys = [dimension.id, "month"]
    totals = _rollup_aggregates(histogram, [*group_keys, "days"])
    metric_cols = {
        "platform_money": platform_revenue(F.col("turnover")),
        "avg_price_order": mean_price(F.col("turnover"), F.col("priced")),
        "median_time_order_completed": F.col("median").cast(DAYS),
    }
    monthly_df = histogram_median(histogram, group_keys, "days", "count_order", *totals)
    return monthly_df.withColumns(metric_cols).drop("median", "priced")
