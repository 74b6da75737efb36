"""Standard parameters of the jobs (all local times are server-local wall clock)."""

# Reporting window over stored history, and the run date shown in mail subjects.
REPORT_START = "2025-09-01 00:00:00"
REPORT_END = "2025-10-04 00:00:00"
RUN_DATE = "2025-10-04"
# The time (UTC) of a scheduled ingest run.
NOW_UTC = "2025-12-06 00:00:00"
# The times (UTC) of two runs of the scheduled job.
JOB_RUN_TIMES = ("2025-11-14 15:00:00", "2025-12-05 15:00:00")
# The period (UTC) for which history and the records overlap.
RECONCILE_START = "2025-10-01 00:00:00"
RECONCILE_END = "2025-10-03 00:00:00"
# Days whose scheduled runs are replayed.
REPLAY_FIRST_DAY = "2025-10-01"
REPLAY_LAST_DAY = "2025-12-05"
# Stored timeouts up to this local time are folded into the archive.
ARCHIVE_CUTOFF = "2025-09-15 00:00:00"
# Period searched for lasting changes.
SHIFT_FIRST_DAY = "2025-10-01"
SHIFT_LAST_DAY = "2025-11-30"
TOP_N = 10
TOP_N_PER_DATABASE = 5
MIN_SERVERS = 5
MIN_GAP_HOURS = 24
ALERT_CANDIDATES = (0, 5, 10, 25, 50, 100)
