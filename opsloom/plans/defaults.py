"""Default dates and timestamps for job parameters.

Jobs never read the system clock, so reruns are deterministic. The CLI does not use these defaults:
it passes the current time as `now` and `today`, and requires all other date and time arguments.
"""

from datetime import UTC, datetime

NOW = datetime(2024, 4, 8, tzinfo=UTC)
TODAY = NOW.date()
NIGHTLY_BACKUP_TIME = NOW.replace(hour=2)
ONE_WEEK_AGO = datetime(2024, 4, 1, tzinfo=UTC)
TWO_WEEKS_AGO = datetime(2024, 3, 25, tzinfo=UTC)
FIRST_OF_MONTH = TODAY.replace(day=1)
STATUS_CHECK_TIME = datetime(2024, 4, 4, 16, 10, tzinfo=UTC)
