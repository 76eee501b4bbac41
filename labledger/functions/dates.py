"""Date and time functions. Timestamps stay ``timestamp_ntz`` to avoid time zone conversions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    from_json,
    hour,
    lit,
    lpad,
    make_dt_interval,
    monthname,
    regexp_replace,
    struct,
    to_json,
    trunc,
)

from labledger.config import Period, TimeRange

# Matches day, month and year with a consistent separator, followed by an optional time. Any other
# string matches the last alternative, which leaves the capture groups empty.
_DAY_FIRST_PATTERN = (
    r"(?s)^(?:(\d\d?)([-/])(\d\d?)\2(?!0000)(\d{4})( \d\d?:\d\d(?::\d\d)?)?\z|.+)"
)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_day_first(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Read texts like ``09-12-2025 23:59:59`` or ``9/12/2025 8:05``; others give null.

    The parts are put in year-first order and cast, which also rejects impossible dates and
    is several times faster than a datetime pattern. ``extra_formats`` are such patterns,
    tried in turn on the rest.
    """
    parsed = regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1$5").try_cast(
        "timestamp_ntz"
    )
    return coalesce(
        parsed, *(_parse_pattern(text, pattern) for pattern in extra_formats)
    )


def may_be_in_range(text: Column, time_range: TimeRange) -> Column:
    """Build a prefilter that accepts every day-first string in ``time_range`` without parsing.

    False positives are possible. For a range within a single month, the predicate is a substring
    match on the month and year, which can be pushed down to the scan.
    """
    start, end = time_range
    if (
        start is None
        or end is None
        or (start.year, start.month) != (end.year, end.month)
    ):
        return text.isNotNull()
    month, year = start.month, f"{start.year:04d}"
    return text.contains(f"{month}-{year}") | text.contains(f"{month}/{year}")


def in_month(ts: Column, period: Period) -> Column:
    """Check whether ``ts`` is in the period's calendar month, using a range to allow pushdown."""
    return (ts >= timestamp_literal(period.month_start)) & (
        ts < timestamp_literal(period.next_month_start)
    )


def within_bounds(
    ts: Column, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether a timestamp is non-null and within the given inclusive bounds."""
    if start is None:
        return ts.isNotNull() if end is None else ts <= timestamp_literal(end)
    return (
        ts >= timestamp_literal(start)
        if end is None
        else ts.between(timestamp_literal(start), timestamp_literal(end))
    )


def final_date(accession_ts: Column, order_ts: Column) -> Column:
    """Return a sample's registration time: the accession time, falling back to the order time."""
    return coalesce(accession_ts, order_ts)


def format_date(ts: Column) -> Column:
    """Format a timestamp as a date string like ``09-Dec-2025``.

    Avoids ``date_format``, which is affected by the session time zone and its DST transitions.
    """
    date_col = ts.cast("date")
    dash = lit("-")
    return concat(
        lpad(day(date_col), 2, "0"),
        dash,
        monthname(date_col),
        dash,
        lpad(F.year(date_col), 4, "0"),
    )


def truncate_to_month(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(ts.cast("date"), "month")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def _parse_pattern(text: Column, pattern: str) -> Column:
    """Parse with the JSON reader, which unlike ``try_to_timestamp`` ignores the session time zone."""
    options = {"timestampNTZFormat": pattern}
    return from_json(
        to_json(struct(text.alias("time"))), "time timestamp_ntz", options
    ).time
