"""Schema and key definitions for the source extracts, the warehouse and the customer mart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
DAYS = DecimalType(10, 1)

LOAD_TIME = "load_dttm"

Fields = tuple[StructField, ...]


def optional(**types: DataType) -> Fields:
    """Build nullable fields in the given order."""
    return tuple(StructField(name, data_type) for name, data_type in types.items())


def required(**types: DataType) -> Fields:
    """Build non-nullable fields in the given order."""
    return tuple(
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and keys.

    A merge replaces existing rows by ``merge_key``, which is never null. Incoming rows are matched
    on ``business_key``, which need not be unique in the table. Compaction sorts rows by
    ``clustered_by`` and the merge key to enable file skipping on those columns. ``ids`` lists the
    table's surrogate key, whose values are never reused, and its foreign keys.
    """

    name: str
    fields: Fields
    merge_key: tuple[str, ...] = ()
    business_key: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        """The surrogate key column, for tables that have one."""
        return self.fields[0].name

    @property
    def attributes(self) -> list[str]:
        """The columns that a merge overwrites, in tie-breaking order."""
        excluded_cols = {*self.merge_key, *self.business_key, LOAD_TIME}
        return [column for column in self.columns if column not in excluded_cols]


class Dimension(TableSpec):
    """A craftsman, product or customer dimension table; its rows are called members."""

    @property
    def member(self) -> str:
        """The entity name: 'craftsman', 'product' or 'customer'."""
        return self.name.removeprefix("d_")

    @property
    def load_time(self) -> str:
        """The alias of the dimension's load timestamp column when joined to the fact table."""
        return f"{self.member}_{LOAD_TIME}"


_ORDER_ATTRIBUTES = optional(
    order_created_date=DATE, order_completion_date=DATE, order_status=TEXT
)
_CRAFTSMAN_ATTRIBUTES = optional(
    craftsman_name=TEXT,
    craftsman_address=TEXT,
    craftsman_birthday=DATE,
    craftsman_email=TEXT,
)
_PRODUCT_ATTRIBUTES = optional(
    product_name=TEXT, product_description=TEXT, product_type=TEXT, product_price=MONEY
)
_CUSTOMER_ATTRIBUTES = optional(
    customer_name=TEXT,
    customer_address=TEXT,
    customer_birthday=DATE,
    customer_email=TEXT,
)

# Source extracts. IDs are local to each source, and all columns are nullable.
_ORDER_ROW = optional(order_id=BIGINT) + _ORDER_ATTRIBUTES
_CRAFTSMAN_ID = optional(craftsman_id=BIGINT)
_PRODUCT_ID = optional(product_id=BIGINT)
_CUSTOMER_ID = optional(customer_id=BIGINT)
_CRAFTSMAN_ROW = _CRAFTSMAN_ID + _CRAFTSMAN_ATTRIBUTES
_PRODUCT_ROW = _PRODUCT_ID + _PRODUCT_ATTRIBUTES
_CUSTOMER_ROW = _CUSTOMER_ID + _CUSTOMER_ATTRIBUTES

FEED = TableSpec(
    "unified_orders", _ORDER_ROW + _CRAFTSMAN_ROW + _PRODUCT_ROW + _CUSTOMER_ROW
)
ACCEPTED_ORDERS = TableSpec("accepted_orders", FEED.fields)
REJECTED_ORDERS = TableSpec(
    "rejected_orders", FEED.fields + required(null_columns=TEXT)
)

S1_ORDERS = TableSpec("s1_orders", FEED.fields)
S2_ORDERS = TableSpec(
    "s2_orders", _ORDER_ROW + _CRAFTSMAN_ID + _PRODUCT_ID + _CUSTOMER_ROW
)
S2_PRODUCTS = TableSpec(
    "s2_products",
    _CRAFTSMAN_ROW + _PRODUCT_ROW,
    business_key=("product_id", "craftsman_id"),
)
S3_ORDERS = TableSpec(
    "s3_orders", _ORDER_ROW + _CRAFTSMAN_ID + _PRODUCT_ROW + _CUSTOMER_ID
)
S3_CRAFTSMEN = TableSpec("s3_craftsmen", _CRAFTSMAN_ROW, business_key=("craftsman_id",))
S3_CUSTOMERS = TableSpec("s3_customers", _CUSTOMER_ROW, business_key=("customer_id",))
S4_ORDERS = TableSpec(
    "s4_orders", _ORDER_ROW + _CRAFTSMAN_ROW + _PRODUCT_ROW + _CUSTOMER_ID
)
S4_CUSTOMERS = TableSpec("s4_customers", _CUSTOMER_ROW, business_key=("customer_id",))

# Order status events sent by source 1 between extracts. Not read by any load.
STATUS_LOG = TableSpec(
    "s1_status_log",
    optional(
        order_id=BIGINT, order_status=TEXT, status_dttm=TIMESTAMP, sent_dttm=TIMESTAMP
    ),
)

# Warehouse.
_AUDIT_FIELDS = required(load_dttm=TIMESTAMP)

CRAFTSMAN = Dimension(
    "d_craftsman",
    required(craftsman_id=BIGINT) + _CRAFTSMAN_ATTRIBUTES + _AUDIT_FIELDS,
    merge_key=("craftsman_id",),
    business_key=("craftsman_name", "craftsman_email"),
    ids=("craftsman_id",),
)
PRODUCT = Dimension(
    "d_product",
    required(product_id=BIGINT) + _PRODUCT_ATTRIBUTES + _AUDIT_FIELDS,
    merge_key=("product_id",),
    business_key=("product_name", "product_description", "product_price"),
    ids=("product_id",),
)
CUSTOMER = Dimension(
    "d_customer",
    required(customer_id=BIGINT) + _CUSTOMER_ATTRIBUTES + _AUDIT_FIELDS,
    merge_key=("customer_id",),
    business_key=("customer_name", "customer_email"),
    ids=("customer_id",),
)
FACT = TableSpec(
    "f_order",
    required(
        order_id=BIGINT, product_id=BIGINT, craftsman_id=BIGINT, customer_id=BIGINT
    )
    + _ORDER_ATTRIBUTES
    + _AUDIT_FIELDS,
    merge_key=("order_id",),
    business_key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    clustered_by=("order_created_date",),
    ids=("order_id", "product_id", "craftsman_id", "customer_id"),
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT)

# Audit log per warehouse table: the values that a load overwrote in a given table ``version``.
CHANGE_LOGS = {
    spec: TableSpec(
        f"{spec.name}_changes",
        required(table_name=TEXT, row_id=BIGINT, column_name=TEXT)
        + optional(old_value=TEXT, new_value=TEXT)
        + required(version=BIGINT)
        + _AUDIT_FIELDS,
        merge_key=("version",),
        clustered_by=("row_id",),
    )
    for spec in WAREHOUSE_TABLES
}

# Business keys that identify an order in the feed, before surrogate keys are resolved.
MEMBER_KEYS = tuple(
    column for dimension in DIMENSIONS for column in dimension.business_key
)
ORDER_KEY = (*MEMBER_KEYS, "order_created_date")

# Customer mart. Top category and top craftsman are computed across all of a customer's months,
# so that customer's rows are replaced together.
MART = TableSpec(
    "customer_mart",
    required(
        id=BIGINT,
        customer_id=BIGINT,
        customer_name=TEXT,
        customer_address=TEXT,
        customer_birthday=DATE,
        customer_email=TEXT,
        customer_money_spend=MONEY,
        platform_money=MONEY,
        count_order=BIGINT,
        avg_price_order=MONEY,
    )
    + optional(median_time_order_completed=DAYS)
    + required(
        top_product_category=TEXT,
        top_craftsman=BIGINT,
        count_order_created=BIGINT,
        count_order_in_progress=BIGINT,
        count_order_delivery=BIGINT,
        count_order_done=BIGINT,
        count_order_not_done=BIGINT,
        report_period=TEXT,
    ),
    merge_key=("customer_id",),
    business_key=("customer_id", "report_period"),
    ids=("id",),
)
STATUS_COUNTS = tuple(
    column for column in MART.columns if column.startswith("count_order_")
)
# The quarantine table holds rows that fail mart validation, so it allows nulls and wider decimals.
MART_QUARANTINE = TableSpec(
    "customer_mart_quarantine",
    tuple(
        StructField(
            field.name, MONEY_TOTAL if field.dataType == MONEY else field.dataType
        )
        for field in MART.fields
        if field.name != MART.id
    )
    + required(broken_rules=TEXT),
    merge_key=MART.merge_key,
)
LOAD_LOG = TableSpec("customer_mart_loads", required(id=BIGINT, load_dttm=DATE))
