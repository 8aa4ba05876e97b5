"""Default parameters of the jobs.

The daily run happens at 06:12 local time; reports cover the span of days
the source tables hold.
"""

import datetime as dt

RUN_DATE = dt.date(2025, 4, 14)
RUN_TS = dt.datetime(2025, 4, 14, 6, 12, 0)
# First day of the reporting span and the day after its last.
SPAN_START = dt.date(2025, 3, 3)
SPAN_END = dt.date(2025, 4, 14)
AS_OF_DATE = dt.date(2025, 4, 13)
AS_OF_TS = dt.datetime(2025, 4, 13, 23, 59, 59)
