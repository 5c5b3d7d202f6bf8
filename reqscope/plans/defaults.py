"""Default evaluation moment and dashboard range of the jobs.

Jobs evaluate look-backs at a fixed moment rather than the wall clock, so that
a run can be repeated and compared. The defaults are the end of the March 2025
reporting period and the two middle weeks of it; every job takes them as
parameters.
"""

AS_OF = "2025-03-31 00:00:00"
RANGE_START = "2025-03-08 00:00:00"
RANGE_END = "2025-03-22 00:00:00"
