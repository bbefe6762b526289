"""Default dates for jobs and reports. They are fixed so that no result depends on the system clock."""

from __future__ import annotations

from datetime import date

# Initial range of the date dimension, and the last year it can be extended to.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_FIRST_END_YEAR = 2026
CALENDAR_LAST_YEAR = 2100

# Run dates for the initial load and two subsequent loads.
FIRST_RUN_DATE = date(2026, 1, 1)
SECOND_RUN_DATE = date(2026, 7, 1)
THIRD_RUN_DATE = date(2027, 2, 1)

# As-of date for member segmentation and forecasts.
REPORT_DATE = date(2026, 8, 1)
