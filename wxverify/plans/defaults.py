"""Standard parameters of the report jobs.

The period is the span the stored readings and snapshots cover; a
deployment passes its own values.
"""

PERIOD_START = "2026-02-26"  # first UTC date of the scoring period
PERIOD_END = "2026-03-13"  # last UTC date of the scoring period (inclusive)
SCORE_DAY = "2026-03-08"  # target day of the single-day scoring job
DRILL_ZONE = "HQXW"  # zone of the error drill-down
FIT_SPLIT_DAY = "2026-03-08"  # bias correction: fit before this date, test on or after it
DRIFT_TARGET = "2026-03-10 18:00:00"  # target hour of the drift view (UTC)
FRESHNESS_AS_OF = "2026-03-14 00:00:00"  # moment the feed age is measured at (UTC)
FRESHNESS_LIMIT_MIN = 90  # a feed older than this many minutes is stale
TRAILING_AS_OF = "2026-02-28"  # last day of the trailing-MAE window
TRAILING_DAYS = 7
TRAILING_SOURCE = "noaa"
TRAILING_BUCKET = "24-48h"
HEAD_TO_HEAD_BUCKET = "24-48h"
DEFAULT_ZONE = "DCA"  # preferred zone shown first in the overview
