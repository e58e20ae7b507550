"""Default parameters of the named jobs."""

import datetime as dt

AS_OF = dt.date(2024, 12, 31)
WINDOW_START = dt.date(2024, 1, 1)
PRESET = "Last Year"
ENTRY_LIMIT = "1000.00"
SEED = 42
TEST_SHARE = 0.2
