"""Tests for tables derived for downstream consumers: the flat export and order milestones."""

from datetime import datetime
from stallbook.plans.milestones import compute_milestones
from stallbook.schemas import STATUS_LOG
from tests.samples import make_df, normalized_values, values


def test_milestones_sum_repeated_status_durations_and_break_ties_by_lifecycle_order(
    spark,
):
    # In the session time zone, daylight saving time skips 02:00 on 29 September.
    status_events = [
        (1, "created", "09-28 20:00"),
        (1, "created", "09-28 20:00"),
        (1, "in progress", "09-29 02:00"),
        (1, "done", "09-29 14:00"),
        (1, "in progress", "09-30 00:00"),
        (1, "delivery", "10-01 00:00"),
        (2, "done", "09-29 00:00"),
        (2, "on hold", "09-29 00:00"),
        (2, "delivery", "09-29 00:00"),
        (3, None, "09-29 00:00"),
    ]
    status_log = [
        dict(
            zip(
                STATUS_LOG.columns,
                (order_id, status, datetime.fromisoformat(f"2024-{time}")),
            )
        )
        for order_id, status, time in status_events
    ]

    first, second = normalized_values(
        compute_milestones(
            make_df(spark, STATUS_LOG, status_log), datetime(2024, 10, 1)
        )
    )

    assert first[1:5] == (
        "2024-09-28 20:00:00",
        "2024-09-29 02:00:00",
        None,
        "2024-09-29 14:00:00",
    )
    assert first[5:] == ("in progress", 0.25, 1.5, 0, True)
    assert second[5:] == ("done", 0, 0, 0, False)
