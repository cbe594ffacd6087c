"""Test each data quality check against hand-computed results on synthetic bad data."""

import pytest

from stallbook.identity.queries import customer_address_history
from stallbook.plans.queries import load_change_log
from stallbook.quality import queries
from tests.samples import (
    craftsman,
    customer,
    fact,
    feed_row,
    normalized_values,
    product,
    write_tables,
)

CRAFTSMAN_KEY = ("craftsman 1", "craftsman1@mail.example")
CUSTOMER_KEY = ("customer 1", "customer1@mail.example")

TABLES = {
    "d_craftsman": [craftsman()],
    "d_product": [product()],
    "d_customer": [
        customer(1),
        customer(2),
        customer(1, address="Old Lane") | {"customer_id": 5},
        customer(6, email=None),
    ],
    "f_order": [
        fact(1),
        fact(2, status="done"),
        fact(3, None, status=None, customer_id=9),
        fact(4, "2024-02-10", "2024-02-09", "Done"),
    ],
    "s1_orders": [
        feed_row(1),
        feed_row(1),
        feed_row(2, "2024-01-01", "2024-01-09", "done", customer_address="2 Row"),
        feed_row(3, None),
        feed_row(4, "2024-03-01", **customer(2) | {"customer_id": 1}),
    ],
    "s2_orders": [feed_row(1), feed_row(7, product_id=None)],
    "s2_products": [craftsman() | product(), craftsman() | product(type="soap")],
    "s3_orders": [feed_row(8, craftsman_id=4, customer_id=4)] * 2,
    "s3_craftsmen": [craftsman()] * 2,
    "s3_customers": [customer(None)] * 2,
    "s4_orders": [
        feed_row(9, "2024-01-20", **product(2, "7.50")),
        feed_row(10, "2025-01-01"),
    ],
    "s4_customers": [
        customer(),
        customer(3, name=" é ", address=""),
        customer(4, name=None, address="", birthday=None),
    ],
}

EXPECTED = {
    queries.source_reconciliation: [
        (1, 5, 0, 5, 4, 1, 2),
        (2, 2, 1, 2, 2, 0, 1),
        (3, 2, 2, 0, 0, 0, 0),
        (4, 2, 0, 2, 2, 0, 2),
    ],
    queries.feed_orphan_orders: [
        (2, 7, "2024-01-01", 1, None, 1, "s2_products"),
        *[(3, 8, "2024-01-01", 4, 1, 4, "s3_craftsmen,s3_customers")] * 2,
    ],
    queries.lookup_key_conflicts: [
        ("s2_products", 1, 1, None, 2, 2, 1),
        ("s3_craftsmen", None, 1, None, 2, 1, 0),
    ],
    queries.dimension_conflicts: [
        ("customer", *CUSTOMER_KEY, None, 2, 6, "2025-01-01"),
        ("product", "product 1", "plain", 10, 2, 6, "2025-01-01"),
    ],
    queries.fact_key_collisions: [
        (
            *CRAFTSMAN_KEY,
            "product 1",
            "plain",
            10,
            *CUSTOMER_KEY,
            "2024-01-01",
            3,
            2,
            2,
            "2024-01-09",
            "done",
        )
    ],
    queries.source_overlap: [("1", 1, 10, 0), ("1+2", 1, 10, 1), ("4", 2, 17.5, 0)],
    queries.source_id_crosswalk: [
        (1, "craftsman", 1, 1, 4, False),
        (1, "customer", 1, 1, 3, True),
        (1, "customer", 1, 2, 1, True),
        (1, "product", 1, 1, 4, False),
        (2, "craftsman", 1, 1, 2, False),
        (2, "customer", 1, 1, 2, False),
        (2, "product", 1, 1, 2, False),
        (4, "craftsman", 1, 1, 2, False),
        (4, "customer", 1, 1, 2, False),
        (4, "product", 1, 1, 1, False),
        (4, "product", 2, None, 1, False),
    ],
    queries.order_status_transitions: [
        (False, "created", "done", 1, 1),
        (False, "done", "done", 1, 1),
        (True, None, "created", 3, 0),
    ],
    queries.late_arriving_orders: [("2024-01", 1, 7.5, 1, 2), ("2024-03", 1, 10, 1, 0)],
    queries.warehouse_integrity_audit: [
        ("d_craftsman", "incomplete_key", 0, 1),
        ("d_craftsman", "repeated_key", 0, 1),
        ("d_craftsman", "unused", 0, 1),
        ("d_customer", "incomplete_key", 1, 4),
        ("d_customer", "repeated_key", 1, 4),
        ("d_customer", "unused", 3, 4),
        ("d_product", "incomplete_key", 0, 1),
        ("d_product", "repeated_key", 0, 1),
        ("d_product", "unused", 0, 1),
        ("f_order", "completed_before_created", 1, 4),
        ("f_order", "done_without_date", 1, 4),
        ("f_order", "orphan", 1, 4),
        ("f_order", "repeated_key", 1, 4),
        ("f_order", "undated", 1, 4),
        ("f_order", "unknown_status", 2, 4),
    ],
    load_change_log: [
        ("d_customer", 5, "customer_address", "Old Lane", "1 Quay"),
        ("f_order", 1, "order_completion_date", None, "2024-01-09"),
        ("f_order", 1, "order_status", "created", "done"),
        ("f_order", 2, "order_completion_date", None, "2024-01-09"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("flawed"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_quality_check_returns_expected_rows(spark, folder, query):
    assert normalized_values(query(spark, folder)) == EXPECTED[query]


def test_distinct_queries_deduplicate_member_versions(spark, folder):
    def collect_rows(query):
        df = query(spark, folder)
        return normalized_values(df.select(sorted(df.columns)))

    assert collect_rows(queries.distinct_craftsmen) == [
        ("1 Quay", "1990-01-01", *CRAFTSMAN_KEY[::-1])
    ]
    assert collect_rows(queries.distinct_products) == [
        ("plain", "product 1", 10, "soap"),
        ("plain", "product 1", 10, "toys"),
        ("plain", "product 2", 7.5, "toys"),
    ]
    assert collect_rows(queries.distinct_customers) == [
        ("1 Quay", "1990-01-01", *CUSTOMER_KEY[::-1]),
        ("1 Quay", "1990-01-01", "customer2@mail.example", "customer 2"),
        ("2 Row", "1990-01-01", *CUSTOMER_KEY[::-1]),
    ]


def test_column_profile_distinguishes_null_empty_and_padded_values(spark, folder):
    profile_df = queries.feed_column_profile(spark, folder).where(
        "table_name = 's4_customers'"
    )
    assert normalized_values(profile_df.drop("table_name")) == [
        ("customer_address", 3, 0, 2, 0, 2, 6),
        ("customer_birthday", 3, 1, 1, None, None, None),
        ("customer_email", 3, 0, 3, 0, 0, 22),
        ("customer_id", 3, 0, 3, None, None, None),
        ("customer_name", 3, 1, 2, 1, 0, 10),
    ]


def test_price_exactly_ten_deviations_from_median_is_not_an_outlier(spark, tmp_path):
    prices = ["110.01", "110", "101", "101", "100", "100", "99", "99", "99", None]
    products = [
        product(product_id, price) for product_id, price in enumerate(prices, 1)
    ]
    products.append(product(0, "0", type=None))
    data_dir = write_tables(tmp_path, d_product=products, f_order=[fact(1), fact(2)])
    assert normalized_values(queries.product_price_outliers(spark, data_dir)) == [
        (0, None, 0, 0, 0, "not_positive", 0, 0),
        (1, "toys", 110.01, 100, 1, "far_from_median", 2, 220.02),
    ]


def test_returning_to_previous_address_creates_new_version(spark, tmp_path):
    addresses = [
        ("01-01", "A"),
        ("01-05", "A"),
        ("02-01", "B"),
        ("02-01", "A"),
        ("03-01", "A"),
    ]
    addresses.append(("04-01", None))
    orders = [
        feed_row(1, f"2024-{day}", customer_address=address)
        for day, address in addresses
    ]
    history_df = customer_address_history(
        spark, write_tables(tmp_path, s1_orders=orders)
    )
    assert normalized_values(history_df) == [
        (*CUSTOMER_KEY, 1, "A", "2024-01-01", "2024-02-01"),
        (*CUSTOMER_KEY, 2, "B", "2024-02-01", "2024-03-01"),
        (*CUSTOMER_KEY, 3, "A", "2024-03-01", None),
    ]
