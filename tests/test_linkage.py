"""Tests for record linkage of customers whose name or email has changed."""

import random
from datetime import date, timedelta

import numpy as np

from stallbook.identity.linkage import FIELDS, link_customers, count_pairs_per_pattern
from stallbook.identity.queries import customer_record_linkage
from stallbook.schemas import CUSTOMER, FEED
from stallbook.statements import expand_references
from tests.comparison import assert_matches_sql
from tests.samples import customer, make_df, values


def test_exact_pattern_counts_are_recovered_from_superset_sums():
    patterns = range(2 ** len(FIELDS))
    exact_counts = np.random.default_rng(0).integers(0, 50, len(patterns))
    superset_sums = [
        sum(exact_counts[p] for p in patterns if p & mask == mask) for mask in patterns
    ]
    assert list(count_pairs_per_pattern(np.array(superset_sums))) == list(exact_counts)


def test_links_changed_customers_but_not_unrelated_ones(spark):
    rng = random.Random(3)

    def make_random_customer(customer_id):
        return customer(
            customer_id,
            name=f"Zoë{rng.randrange(40)} Family{rng.randrange(60)}",
            address=f"{rng.randrange(5000)} Quay",
            birthday=date(1960, 1, 1) + timedelta(rng.randrange(9000)),
        )

    # These typos and changes are synthetic test data.
    mutations = [
        lambda row: {"customer_email": "new." + row["customer_email"]},
        lambda row: {
            "customer_name": row["customer_name"] + "x",
            "customer_address": None,
        },
        lambda row: {
            "customer_name": " " + row["customer_name"].replace("ë", "e\u0308").upper()
        },
    ]
    existing = [make_random_customer(customer_id) for customer_id in range(400)]
    changed = [{**row, **mutations[n % 3](row)} for n, row in enumerate(existing[:90])]
    unrelated = [make_random_customer(customer_id) for customer_id in range(1000, 1100)]
    feed_df = make_df(
        spark, FEED, [*changed, *changed, *unrelated, *existing[200:], {}]
    )

    links_df = link_customers(feed_df, make_df(spark, CUSTOMER, existing))
    assert links_df.count() == len(changed) + len(unrelated) + 1
    assert values(
        links_df.where("match_probability > 0.5"), "customer_id", "customer_email"
    ) == [(row["customer_id"], row["customer_email"]) for row in changed]
    assert links_df.where(
        "customer_id = 2 AND match_probability > 0.5"
    ).first().agreeing_fields == (",".join(FIELDS))


def test_every_unmatched_edge_case_customer_gets_one_match_probability(spark, odd_dir):
    links_df = customer_record_linkage(spark, odd_dir)
    unmatched_sql = """
        FROM $distinct_customers ANTI JOIN d_customer USING (customer_name, customer_email)
    """
    records_df = links_df.select(*CUSTOMER.business_key, *CUSTOMER.attributes)
    assert_matches_sql(records_df, odd_dir, expand_references(unmatched_sql))
    assert all(
        0 <= probability <= 1
        for (probability,) in values(links_df, "match_probability")
    )
