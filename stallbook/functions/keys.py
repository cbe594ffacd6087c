"""Null checks, hashing and normalization for key columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.schemas import MONEY, Dimension

# Sentinel value that the source systems use for an unknown birthday.
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)

# Shared column layout that can hold the business key of any dimension.
GENERIC_KEY_COLUMNS = ("name", "detail", "price")


def complete(columns: Sequence[str]) -> Column:
    """Return true if all ``columns`` are non-null. Empty strings count as non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def null_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null."""
    return concat_matching_names({column: F.isnull(column) for column in columns})


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 hash of ``columns``, truncated to 16 bytes."""
    return F.unhex(F.left(F.sha2(F.to_json(F.struct(*columns)), 256), F.lit(32)))


def business_key_hash(dimension: Dimension) -> Column:
    """Return the SHA-256 hash of a business key's exact bytes, truncated to 16 bytes.

    The result is null if any key column is null.
    """
    parts = []
    for column in dimension.business_key:
        text = F.col(column).cast(dimension.schema[column].dataType).cast("string")
        parts += [F.octet_length(text).cast("string"), F.lit(":"), text]
    return F.unhex(F.left(F.sha2(F.concat(*parts), 256), F.lit(32)))


def generic_key_columns(dimension: Dimension) -> list[Column]:
    """Map a business key to :data:`GENERIC_KEY_COLUMNS`. ``detail`` is an email or description."""
    parts = [*map(F.col, dimension.business_key), F.lit(None).cast(MONEY)]
    return [part.alias(name) for part, name in zip(parts, GENERIC_KEY_COLUMNS)]


def folded(text: Column | str) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def nullify_placeholder_birthday(birthday_col: str) -> Column:
    """Replace the placeholder birthday with null."""
    return F.nullif(F.col(birthday_col), F.lit(PLACEHOLDER_BIRTHDAY))
