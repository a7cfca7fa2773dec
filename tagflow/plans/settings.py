"""Default job settings.

These mirror the service's shipped configuration: a 25 s flush period, a
120 s refresh period that doubles as the history retention, a 7-day
inventory retention and a 10 s smoothing lookback.  ``AS_OF`` is the refresh
time jobs use when the caller gives none.
"""

AS_OF = "2026-03-03T00:00:00Z"
BATCH_ORIGIN = "2026-03-02T00:00:00Z"
FLUSH_SECONDS = 25
HISTORY_TTL_SECONDS = 120
INVENTORY_TTL_SECONDS = 7 * 86400
MISSING_PERIOD_SECONDS = 24 * 3600
LOOKBACK_SECONDS = 10
# Allowed lateness of streaming event times.
STREAM_LATENESS = "2 days"
REFRESH_SECONDS = 120
