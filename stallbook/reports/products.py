"""Product reports: revenue rollup, bestsellers, category co-occurrence and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import order_month, report_period
from stallbook.functions.keys import complete
from stallbook.functions.money import platform_revenue, share, total
from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import running_totals
from stallbook.operators.ranking import top_per_group
from stallbook.schemas import CUSTOMER, MONEY_TOTAL, PRODUCT
from stallbook.scratch import materialize, materialize_in_small_tasks
from stallbook.sources.warehouse import Warehouse


def compute_revenue_rollup(warehouse: Warehouse) -> DataFrame:
    """Aggregate orders, distinct customers and craftsmen, and revenue by month and category.

    Includes subtotals and a grand total. A cube with two distinct counts would expand every order
    into twelve rows. Instead, orders are pre-aggregated per person, month and category, and each
    person's first row in each group is flagged. This makes the distinct counts additive.
    """
    group_cols = ["month", "product_type"]
    person_cols = ["customer_id", "craftsman_id"]
    person_window = Window.partitionBy(*person_cols).orderBy("month")
    person_category_window = Window.partitionBy(*person_cols, "product_type").orderBy(
        "month"
    )
    first_row_flags = {
        "month_category": F.lit(True),
        "month": ~F.equal_null("month", F.lag("month").over(person_window)),
        "category": F.row_number().over(person_category_window) == 1,
        "total": F.row_number().over(person_window) == 1,
    }
    person_totals = (
        warehouse.dated()
        .orders()
        .withColumn("month", order_month())
        .groupingSets(
            [[*group_cols, column] for column in person_cols], *group_cols, *person_cols
        )
        .agg(F.count("*").alias("orders"), total().alias("turnover"))
        .repartition(*person_cols)
        .withColumns(
            {f"first_in_{level}": flag for level, flag in first_row_flags.items()}
        )
    )

    # Every order appears in both grouping sets; sum only customer rows to avoid double counting.
    is_customer = F.isnotnull("customer_id")
    level_counts = (
        F.struct(
            F.lit(level).alias("level"),
            F.count_if(F.col(f"first_in_{level}") & is_customer).alias("customers"),
            F.count_if(F.col(f"first_in_{level}") & ~is_customer).alias("craftsmen"),
        )
        for level in first_row_flags
    )
    subtotals = person_totals.groupBy(*group_cols).agg(
        F.sum(F.when(is_customer, F.col("orders"))).alias("orders"),
        total(F.when(is_customer, F.col("turnover"))).alias("turnover"),
        F.array(*level_counts).alias("levels"),
    )
    level = F.col("level")
    return materialize_in_small_tasks(
        subtotals.select("*", F.inline("levels"))
        .groupBy(
            level,
            F.when(level.contains("month"), report_period()).alias("report_period"),
            F.when(level.contains("category"), F.col("product_type")).alias(
                "product_type"
            ),
        )
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("orders", "customers", "craftsmen")
            ),
            total("turnover").alias("turnover"),
            platform_revenue(total("turnover")).alias("platform_money"),
        )
    )


def get_bestsellers(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most ordered products per year and category, breaking ties by higher turnover."""
    sales = warehouse.dated().per_member(
        PRODUCT,
        [F.year("order_created_date").alias("order_year")],
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    turnover = (F.col("orders") * F.coalesce("product_price", F.lit(0))).cast(
        MONEY_TOTAL
    )
    categorized = sales.where(F.isnotnull("product_type")).withColumn(
        "turnover", turnover
    )
    group_cols = ["order_year", "product_type"]
    bestsellers = top_per_group(
        categorized,
        group_cols,
        [F.desc("orders"), F.desc("turnover"), "product_id"],
        limit,
    )
    return bestsellers.select(
        *group_cols,
        "position",
        "product_id",
        "product_name",
        "orders",
        "customers",
        "turnover",
    )


def compute_category_cooccurrence(warehouse: Warehouse) -> DataFrame:
    """Compute basket co-occurrence counts and lift for category pairs.

    A basket is the set of categories a customer orders from in a month. A ``lift`` above 1 means
    the pair co-occurs more often than expected by chance. Identical baskets are aggregated first,
    so pairs are generated once per distinct basket rather than once per customer.
    """
    categories = F.sort_array(F.collect_set("product_type")).alias("types")
    baskets = materialize(
        warehouse.dated()
        .per_member(CUSTOMER, [order_month()], categories)
        .where(F.size("types") > 0)
        .groupBy("types")
        .count()
    )

    def count_baskets_by_category(side: str) -> DataFrame:
        exploded = baskets.select(F.explode("types").alias(f"type_{side}"), "count")
        return exploded.groupBy(f"type_{side}").agg(
            F.sum("count").alias(f"baskets_{side}")
        )

    remaining_categories = F.slice("types", F.col("place") + 2, F.size("types"))
    pair_counts = (
        baskets.select("*", F.posexplode("types").alias("place", "type_a"))
        .select("type_a", F.explode(remaining_categories).alias("type_b"), "count")
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("baskets_both"))
    )
    confidence = share(F.col("baskets_both"), F.col("baskets_a"))
    support_b = share(F.col("baskets_b"), baskets.agg(F.sum("count")).scalar())
    return (
        pair_counts.join(count_baskets_by_category("a"), "type_a")
        .join(count_baskets_by_category("b"), "type_b")
        .select(
            "type_a",
            "type_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            (confidence / support_b).alias("lift"),
        )
    )


def build_price_history(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the prices each listing has sold at, numbered by first order date.

    A listing is identified by product name and description. The number of prices per listing is
    unbounded, so they are numbered without a window over the whole listing.
    """
    listing_key = ["product_name", "product_description"]
    sort_cols = ["first_order_date", "product_price"]
    sales = (
        facts.where(F.isnotnull("order_created_date"))
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first_order_date"),
            F.max("order_created_date").alias("last_order_date"),
            F.count("*").alias("orders"),
        )
    )
    prices = materialize(
        sales.join(products.where(complete(PRODUCT.business_key)), "product_id")
        .groupBy(*PRODUCT.business_key)
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("orders").alias("orders"),
        )
    )
    listings = prices.groupBy(*listing_key).agg(
        F.min_by("product_id", F.struct(*sort_cols)).alias("listing_id")
    )
    listing_prices = lookup_join(prices, listings, listing_key).drop(
        "product_description"
    )
    numbered = running_totals(
        listing_prices, sort_cols, {"price_no": F.lit(1)}, ["listing_id"]
    )
    previous_prices = numbered.select(
        "listing_id",
        (F.col("price_no") + 1).alias("price_no"),
        F.col("product_price").alias("previous_price"),
    )
    return numbered.join(previous_prices, ["listing_id", "price_no"], "left").select(
        "product_id",
        "listing_id",
        "product_name",
        F.col("price_no").cast("int"),
        "product_price",
        "previous_price",
        "first_order_date",
        "last_order_date",
        "orders",
    )
