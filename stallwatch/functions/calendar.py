"""The report calendar: which scheduled report first covers an event.

Reports run on chosen weekdays at fixed local times (by default Monday to
Friday at 06:00 and 16:00).  An event belongs to the first report time at or
after it; Friday 16:00:01 and weekend events wait for Monday 06:00.  Computed
per row, so labelling needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO weekdays (1 = Monday .. 7 = Sunday) and times of day of the default schedule.
DEFAULT_WEEKDAYS = (1, 2, 3, 4, 5)
DEFAULT_TIMES = ("06:00:00", "16:00:00")


def _seconds(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return h * 3600 + m * 60 + s


def iso_weekday(date_col: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(date_col) + 5) % 7) + 1


def next_report_time(ts: str | Column, weekdays=DEFAULT_WEEKDAYS, times=DEFAULT_TIMES) -> Column:
    """First scheduled report time at or after ``ts`` (``timestamp_ntz``); NULL stays NULL."""
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(t)
    wanted = F.array(*[F.lit(w) for w in sorted(set(weekdays))])
    candidates = []
    for offset in range(8):
        d = F.date_add(day, offset)
        start = d.cast("timestamp_ntz")
        for hms in sorted(times, key=_seconds):
            cand = F.timestamp_add("SECOND", F.lit(_seconds(hms)), start)
            candidates.append(F.when(F.array_contains(wanted, iso_weekday(d)) & (cand >= t), cand))
    # Candidates ascend, so the first that fits is the earliest and the later ones are not worked out.
    return F.when(t.isNotNull(), F.coalesce(*candidates, F.lit(None)))


def run_times_between(first_day: str, last_day: str, weekdays=DEFAULT_WEEKDAYS,
                      times=DEFAULT_TIMES) -> Column:
    """Array of every scheduled time on days ``first_day``..``last_day`` (inclusive)."""
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    wanted = F.array(*[F.lit(w) for w in sorted(set(weekdays))])
    secs = F.array(*[F.lit(_seconds(h)) for h in sorted(times, key=_seconds)])
    per_day = F.transform(
        F.filter(days, lambda d: F.array_contains(wanted, iso_weekday(d))),
        lambda d: F.transform(secs, lambda s: F.timestamp_add("SECOND", s, d.cast("timestamp_ntz"))))
    return F.flatten(per_day)
