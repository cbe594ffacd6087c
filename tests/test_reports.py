"""Test each exact (non-approximate) report against hand-computed results."""

from datetime import date

import pytest

from stallbook.reports import queries
from tests.samples import (
    craftsman,
    customer,
    fact,
    normalized_values,
    product,
    write_tables,
)

MEMBERS = {
    "d_craftsman": [craftsman(craftsman_id) for craftsman_id in range(1, 6)],
    "d_customer": [
        customer(1),
        customer(2, birthday=date(2000, 2, 29)),
        customer(3, birthday=None),
        *map(customer, range(4, 13)),
    ],
    "d_product": [
        product(1, "10.00"),
        product(2, "5.05", type="soap"),
        product(3, "20.00", type=None),
        product(4, None),
    ],
}
FACTS = [
    fact(1, "2024-01-10", "2024-01-12", "done"),
    fact(2, "2024-01-10", "2024-01-15", "done", product_id=2),
    fact(3, "2024-02-05", None, "delivery"),
    fact(4, "2024-05-01", "2024-04-30", "done", product_id=3, craftsman_id=2),
    fact(5, "2024-01-20", "2024-01-30", "Done", customer_id=2, craftsman_id=2),
    fact(6, "2024-01-31", None, "created", customer_id=2, product_id=4),
    fact(
        7, "2024-02-29", None, "cancelled", customer_id=3, product_id=2, craftsman_id=2
    ),
    # Facts with a null creation date or no matching customer are excluded.
    fact(8, None),
    fact(9, "2024-01-10", customer_id=99),
]

EXPECTED = {
    queries.customer_spend_trend: [
        (1, "2024-01", 15.05, 0, 15.05, 15.05, None),
        (1, "2024-02", 10, 15.05, 25.05, 25.05, 1),
        (1, "2024-05", 20, 0, 20, 45.05, 3),
        (2, "2024-01", 10, 0, 10, 10, None),
        (3, "2024-02", 5.05, 0, 5.05, 5.05, None),
    ],
    queries.customer_cohort_retention: [
        ("2024-01", 0, 2, 2, 1, 25.05),
        ("2024-01", 1, 2, 1, 0.5, 10),
        ("2024-01", 4, 2, 1, 0.5, 20),
        ("2024-02", 0, 1, 1, 1, 5.05),
    ],
    queries.customer_lifecycle_flows: [
        ("2024-01", 2, 0, 0, 0),
        ("2024-02", 1, 1, 0, 1),
        ("2024-03", 0, 0, 0, 2),
        ("2024-05", 0, 0, 1, 0),
        ("2024-06", 0, 0, 0, 1),
    ],
    queries.customer_rfm_scores: [
        (1, 245, 4, 45.05, 4, 4, 4),
        (2, 336, 2, 10, 1, 2, 2),
        (3, 307, 1, 5.05, 2, 1, 1),
    ],
    queries.top_customers_monthly: [
        ("2024-01", 1, 1, "customer 1", 2, 15.05, 0.600798),
        ("2024-01", 2, 2, "customer 2", 2, 10, 0.399202),
        ("2024-02", 1, 1, "customer 1", 1, 10, 0.664452),
        ("2024-02", 2, 3, "customer 3", 1, 5.05, 0.335548),
        ("2024-05", 1, 1, "customer 1", 1, 20, 1),
    ],
    queries.customer_age_band_spend: [
        ("0-24", "toys", 2, 1, 10, 10),
        ("25-34", None, 1, 1, 20, 20),
        ("25-34", "soap", 1, 1, 5.05, 5.05),
        ("25-34", "toys", 2, 1, 20, 10),
        ("unknown", "soap", 1, 1, 5.05, 5.05),
    ],
    queries.craftsman_month_report: [
        (1, "2024-01", "craftsman 1", 13.54, 1.51, 3, 2, 3.5, "toys", 1, 0, 0, 2, 1),
        (1, "2024-02", "craftsman 1", 9, 1, 1, 1, None, "toys", 0, 0, 1, 0, 1),
        (2, "2024-01", "craftsman 2", 9, 1, 1, 1, 10, "toys", 0, 0, 0, 0, 1),
        (2, "2024-02", "craftsman 2", 4.54, 0.51, 1, 1, None, "soap", 0, 0, 0, 0, 1),
        (2, "2024-05", "craftsman 2", 18, 2, 1, 1, -1, None, 0, 0, 0, 1, 0),
    ],
    queries.craftsman_loyalty: [(1, 2, 1, 26, 2), (2, 3, 0, None, 1)],
    queries.platform_revenue_rollup: [
        ("category", None, None, 1, 1, 1, 20, 2),
        ("category", None, "soap", 2, 2, 2, 10.10, 1.01),
        ("category", None, "toys", 4, 2, 2, 30, 3),
        ("month", "2024-01", None, 4, 2, 2, 25.05, 2.51),
        ("month", "2024-02", None, 2, 2, 2, 15.05, 1.51),
        ("month", "2024-05", None, 1, 1, 1, 20, 2),
        ("month_category", "2024-01", "soap", 1, 1, 1, 5.05, 0.51),
        ("month_category", "2024-01", "toys", 3, 2, 2, 20, 2),
        ("month_category", "2024-02", "soap", 1, 1, 1, 5.05, 0.51),
        ("month_category", "2024-02", "toys", 1, 1, 1, 10, 1),
        ("month_category", "2024-05", None, 1, 1, 1, 20, 2),
        ("total", None, None, 7, 3, 2, 60.10, 6.01),
    ],
    queries.category_bestsellers: [
        (2024, "soap", 1, 2, "product 2", 2, 2, 10.10),
        (2024, "toys", 1, 1, "product 1", 3, 2, 30),
        (2024, "toys", 2, 4, "product 4", 1, 1, 0),
    ],
    queries.category_affinity: [("soap", "toys", 1, 2, 3, 0.666667)],
    queries.lead_time_percentiles: [
        ("2024-01", "soap", 1, 1, 5, 5, 5, 5),
        ("2024-01", "toys", 3, 2, 6, 9.2, 9.92, 10),
        ("2024-02", "soap", 1, 0, None, None, None, None),
        ("2024-02", "toys", 1, 0, None, None, None, None),
        ("2024-05", None, 1, 1, -1, -1, -1, -1),
    ],
    queries.overdue_open_orders: [
        (3, 1, 1, "toys", "delivery", 331, 10),
        (6, 1, 2, "toys", "created", 336, 10),
    ],
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report over the given facts."""

    def run_report(query, facts, **dimension_overrides):
        data_dir = write_tables(
            tmp_path, f_order=facts, **MEMBERS | dimension_overrides
        )
        return normalized_values(query(spark, data_dir))

    return run_report


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(report, query):
    assert report(query, FACTS) == EXPECTED[query]


def test_revenue_class_ends_when_preceding_cumulative_share_reaches_threshold(report):
    prices = ["40.00", "40.00", "15.00", "5.00", "0.00"]
    products = [
        product(product_id, price) for product_id, price in enumerate(prices, 1)
    ]
    facts = [fact(n, None, craftsman_id=n, product_id=n) for n in range(1, 6)]
    assert report(queries.craftsman_revenue_classes, facts, d_product=products) == [
        (1, 40, 1, 0.4, "A"),
        (2, 40, 2, 0.8, "A"),
        (3, 15, 3, 0.95, "B"),
        (4, 5, 4, 1, "C"),
    ]


def test_tied_customers_share_lower_rfm_score(report):
    facts = [fact(n, "2024-12-31", customer_id=min(n, 5)) for n in range(1, 7)]
    assert report(queries.customer_rfm_scores, [*facts, fact(7, "2025-01-01")]) == [
        *((customer_id, 1, 1, 10, 1, 1, 1) for customer_id in range(1, 5)),
        (5, 1, 2, 20, 1, 5, 5),
    ]


def test_top_ten_customers_breaks_ties_by_customer_id(report):
    rows = report(
        queries.top_customers_monthly, [fact(n, customer_id=n) for n in range(1, 13)]
    )
    assert rows == [
        ("2024-01", n, n, f"customer {n}", 1, 10, 0.083333) for n in range(1, 11)
    ]


def test_leap_day_birthday_increments_age_on_march_first(report):
    facts = [fact(1, "2025-02-28", customer_id=2), fact(2, "2025-03-01", customer_id=2)]
    rows = report(queries.customer_age_band_spend, facts)
    assert rows == [("0-24", "toys", 1, 1, 10, 10), ("25-34", "toys", 1, 1, 10, 10)]


def test_influence_rank_weights_edges_by_order_count(report):
    facts = [fact(1), fact(2), fact(3), fact(4, craftsman_id=2)]
    assert report(queries.craftsman_influence_rank, facts) == [
        (1, 1, 1.148247),
        (2, 1, 0.482749),
    ]


def test_price_history_is_ordered_by_first_order_date_then_price(report):
    prices = ["10.00", "12.00", "12.00", "8.00"]
    products = [
        product(product_id, price, name="bowl")
        for product_id, price in enumerate(prices, 1)
    ]
    sales = [(1, "01-01"), (1, "04-01"), (2, "03-05"), (3, "03-01"), (4, "03-01")]
    facts = [
        fact(n, f"2024-{day}", product_id=product_id)
        for n, (product_id, day) in enumerate(sales)
    ]
    assert report(queries.product_price_history, facts, d_product=products) == [
        (1, 1, "bowl", 1, 10, None, "2024-01-01", "2024-04-01", 2),
        (2, 1, "bowl", 3, 12, 8, "2024-03-01", "2024-03-05", 2),
        (4, 1, "bowl", 2, 8, 10, "2024-03-01", "2024-03-01", 1),
    ]


def test_backlog_includes_creation_date_and_excludes_completion_date(report):
    facts = [
        fact(1, "2021-12-30", "2022-01-03"),
        fact(2, "2023-06-01", "2023-06-01"),
        fact(3, "2024-12-30"),
        fact(4, "2024-12-31", product_id=4),
    ]
    assert report(queries.open_order_backlog, facts) == [
        ("2022-01-01", "toys", 1, 10),
        ("2022-01-02", "toys", 1, 10),
        ("2024-12-30", "toys", 1, 10),
        ("2024-12-31", "toys", 2, 10),
    ]
