"""Default reporting period for jobs called from Python without explicit dates.

Results never depend on the system clock, so calls are reproducible. The CLI does not use these
values: it defaults to the current date and time instead.
"""

from datetime import date, datetime, timezone

FIRST_DAY = date(2025, 1, 22)
LAST_DAY = date(2025, 3, 7)
PERIOD_END = datetime(2025, 3, 8, tzinfo=timezone.utc)

# Train/test split: models train on earlier days and are evaluated on the week starting here.
LAST_WEEK_START = date(2025, 3, 1)
