"""Default business dates for the built-in queries."""

from datetime import date, datetime

# Timestamp of the next load, which will process the current extracts.
NEXT_LOAD_TIME = datetime(2025, 2, 1, 3)

# The status log is complete up to this timestamp.
STATUS_LOG_END = datetime(2025, 2, 1)

# Customers with no orders on or after this date are dormant.
DORMANCY_CUTOFF = date(2023, 1, 1)

# Watermark of the last mart refresh, and the date of the next refresh.
LAST_WATERMARK = date(2024, 12, 25)
REFRESH_DATE = date(2025, 1, 2)

# Refresh dates for a mart backfill.
BACKFILL_DATES = (date(2024, 10, 1), date(2024, 12, 1), date(2025, 2, 1))

# Reports cover HISTORY_START (inclusive) to REPORT_DATE (exclusive).
HISTORY_START = date(2022, 1, 1)
REPORT_DATE = date(2025, 1, 1)

# Models train on data before their cutoff, so later data can be held out for evaluation.
TRAINING_CUTOFF = date(2024, 7, 1)
CHURN_CUTOFF = date(2024, 10, 1)
FORECAST_CUTOFF = date(2024, 11, 1)
