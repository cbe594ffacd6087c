"""The mart's declared constraints. Parquet enforces none, so they are checked before writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import concat_matching_names
from stallbook.schemas import MONEY

PERIOD_LENGTH = 7
IS_VALID = "broken_rules = ''"

# Required columns that need a null check. Counts and ids are never null, and the other amounts
# can only be null or out of range when the spend is too.
_REQUIRED_COLUMNS = (
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
    "customer_money_spend",
    "top_product_category",
    "report_period",
)


def rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a candidate row violates it."""
    return {
        **{column: F.isnull(column) for column in _REQUIRED_COLUMNS},
        "money_range": F.abs("customer_money_spend")
        >= 10 ** (MONEY.precision - MONEY.scale),
        "period_length": F.length("report_period") > PERIOD_LENGTH,
    }


def check_constraints(candidates: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules each row violates; see :data:`IS_VALID`."""
    return candidates.withColumn("broken_rules", concat_matching_names(rules()))


def split_valid(checked_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`check_constraints` into valid and invalid rows."""
    return checked_rows.where(IS_VALID), checked_rows.where(f"NOT ({IS_VALID})")


def count_violations(candidates: DataFrame) -> DataFrame:
    """Count the violating rows, affected customers and total candidate rows for each rule."""
    checks = rules()
    customer_counts = candidates.groupBy("customer_id").agg(
        F.count("*").alias("candidates"),
        *(
            F.count_if(is_violated).alias(f"_{name}")
            for name, is_violated in checks.items()
        ),
    )
    rule_counts = (
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(f"_{name}"), F.lit(0)).alias("bad_rows"),
            F.count_if(F.col(f"_{name}") > 0).alias("bad_customers"),
            F.coalesce(F.sum("candidates"), F.lit(0)).alias("candidate_rows"),
        )
        for name in checks
    )
    return customer_counts.agg(F.array(*rule_counts).alias("rules")).select(
        F.inline("rules")
    )
