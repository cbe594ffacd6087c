"""A projection that acts as an optimizer barrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, evaluating each exactly once per row.

    Spark neither re-evaluates them in downstream filters nor defers them into a later explode.
    Column pruning is also blocked, so multiple consumers of the result have identical upstream
    shuffles and can reuse them.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
