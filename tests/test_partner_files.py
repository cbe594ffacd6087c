"""Tests for partner CSV ingestion: lossless round trips and quarantining of malformed records."""

import itertools
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stallbook.schemas import S4_CUSTOMERS, S4_ORDERS
from stallbook.sources.feeds import PARTNER_SOURCE, conform
from stallbook.sources.partner_files import ingest_partner_files, write_csv
from tests.samples import customer, make_extracts, feed_row, make_df, product, values

EDGE_CASE_TEXTS = [
    *(
        None,
        "null",
        "\\N",
        "NaN",
        "#no comment",
        "\ufeffmark",
        "\u2028\x85",
        "long " * 5000,
    ),
    "Zoë Zoe\u0308 Жанна \U0001f381",
    *(
        "".join(chars)
        for n in range(4)
        for chars in itertools.product('a ",\\\t\r\n\0', repeat=n)
    ),
]
HEADER = ",".join(S4_CUSTOMERS.columns)


def write_with_carriage_returns(rows, path):
    """Write a CSV file with CRLF line endings, as a partner on Windows would."""

    def format_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = (
        ",".join(map(format_field, row)) + "\r\n"
        for row in (rows.columns, *rows.collect())
    )
    Path(path).mkdir(parents=True)
    Path(path, "delivery.csv").write_bytes("".join(lines).encode())


@pytest.mark.parametrize(
    ("write", "line_end"), [(write_csv, "\n"), (write_with_carriage_returns, "\r\n")]
)
def test_csv_round_trip_preserves_all_values(spark, tmp_path, write, line_end):
    orders = [
        feed_row(n, "0001-01-01", "9999-12-31", text, customer_id=n)
        | product(n, "-0.01", name=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    orders += [feed_row(-(2**63), None, **product(None, "9999999999999.99")), {}]
    customers = [
        customer(n, address=text, email=text, birthday=date(1582, 10, 10))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extracts = make_extracts(spark, s4_orders=orders, s4_customers=customers)
    for spec in PARTNER_SOURCE.tables:
        write(extracts[spec.name], f"{tmp_path}/in/{spec.name}")

    ingested_df = ingest_partner_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", line_end
    )
    assert values(ingested_df) == values(conform(extracts, PARTNER_SOURCE))
    assert spark.read.parquet(f"{tmp_path}/out/*_malformed/*").isEmpty()


@pytest.fixture
def ingest_with_customers(spark, tmp_path):
    def ingest(*lines):
        orders_df = make_df(
            spark, S4_ORDERS, [feed_row(n, customer_id=n) for n in range(1, 6)]
        )
        write_csv(orders_df, f"{tmp_path}/{S4_ORDERS.name}")
        (tmp_path / S4_CUSTOMERS.name).mkdir()
        (tmp_path / S4_CUSTOMERS.name / "monday.csv").write_text(
            "\n".join(lines) + "\n"
        )
        return ingest_partner_files(spark, str(tmp_path), f"{tmp_path}/out")

    return ingest


def test_malformed_records_are_quarantined(spark, tmp_path, ingest_with_customers):
    # These synthetic records are intentionally malformed.
    malformed = [
        "2,Bo,Row,yesterday,b",
        "3,Cy,Row",
        "4,Di,Row,1990-01-01,d,extra",
        "five,Ed,Row,,e",
    ]
    ingested_df = ingest_with_customers(HEADER, "1,Al,Row,1990-01-01,a", *malformed)
    assert values(ingested_df, "customer_name") == [("Al",)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/s4_customers_malformed/*")
    assert values(quarantine_df, "raw_record") == [(record,) for record in malformed]
    assert quarantine_df.first().file.endswith("monday.csv")


def test_file_with_mismatched_header_is_rejected(ingest_with_customers):
    bad_header = HEADER.replace(
        "customer_name,customer_address", "customer_address,customer_name"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="monday.csv"):
        ingest_with_customers(bad_header, "1,Row,Al,1990-01-01,a")
