"""Defaults shared by the jobs."""

from __future__ import annotations

from suiro.functions.timefn import utc

# The instant the reports are computed for, and the report parameters.
AS_OF = utc("2024-03-31T18:00:00Z")
POINT_IN_TIME = utc("2024-03-01T00:00:00Z")
NEWS_SPLIT = utc("2024-03-01T00:00:00Z")
N_DAYS_AGO = 3
N_HITS = 3
REPORT_TZ = "Asia/Tokyo"
