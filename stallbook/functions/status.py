"""Order status expressions. Comparisons are exact and case-sensitive: 'Done' is not 'done'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle sequence.
STATUSES = ("created", "in progress", "delivery", "done")
*UNFINISHED, DONE = STATUSES


def status_conditions() -> dict[str, Column]:
    """Return the condition for each status count column in a report. A null status matches none."""
    status = F.col("order_status")
    conditions = {
        f"count_order_{name.replace(' ', '_')}": status == name for name in STATUSES
    }
    return {**conditions, "count_order_not_done": status != DONE}


def status_counts() -> list[Column]:
    """Return aggregates that count the orders in each status and the orders that are not done."""
    return [
        F.count_if(condition).alias(name)
        for name, condition in status_conditions().items()
    ]


def progress(status: Column | str = "order_status") -> Column:
    """Return the status's lifecycle rank: -1 if null, 0 if unknown, or 1 (created) to 4 (done)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.array_position(F.lit(list(STATUSES)), status), F.lit(-1))
