"""Reconciliation configuration: the reporting period and the business rules."""

from __future__ import annotations

import calendar
import json
from dataclasses import dataclass, fields
from datetime import date, datetime, time, timedelta
from typing import NamedTuple


class TimeRange(NamedTuple):
    """An inclusive range of order timestamps; ``None`` means unbounded on that side."""

    first: datetime | None = None
    last: datetime | None = None

    @classmethod
    def before(cls, day: date) -> TimeRange:
        """Return the range of all timestamps before the start of ``day``."""
        return cls(last=datetime.combine(day, time.min) - timedelta.resolution)


ALL_TIME = TimeRange()


@dataclass(frozen=True)
class Period:
    """A reporting month with its inclusive cutoff day and the run's as-of date.

    ``as_of`` is used instead of the system clock, so rerunning later produces
    the same result.
    """

    year: int
    month: int
    cutoff_day: int
    as_of: date

    def __post_init__(self) -> None:
        if not 1 <= self.cutoff_day <= self.days_in_month:
            raise ValueError(
                f"{self.year}-{self.month:02d} has no day {self.cutoff_day}"
            )

    @classmethod
    def whole_month(cls, year: int, month: int, as_of: date) -> Period:
        """Return a period whose cutoff is the last day of the month."""
        return cls(year, month, calendar.monthrange(year, month)[1], as_of)

    @property
    def days_in_month(self) -> int:
        return calendar.monthrange(self.year, self.month)[1]

    @property
    def month_start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    @property
    def next_month_start(self) -> datetime:
        return self.month_start + timedelta(days=self.days_in_month)

    @property
    def cutoff(self) -> datetime:
        """The latest order timestamp included in the period."""
        return datetime(self.year, self.month, self.cutoff_day, 23, 59, 59)

    @property
    def up_to_cutoff(self) -> TimeRange:
        return TimeRange(last=self.cutoff)

    @property
    def month_to_cutoff(self) -> TimeRange:
        return TimeRange(self.month_start, self.cutoff)

    @property
    def earlier_months(self) -> TimeRange:
        return TimeRange.before(self.month_start)


@dataclass(frozen=True)
class Rules:
    """Rule lists that determine which orders are billable. All values are matched exactly.

    The default facilities and accounts are examples; each laboratory supplies its own.
    ``extra_date_formats`` are fallback Spark datetime patterns for dates that are not in the
    default day-first format.
    """

    # Countries billed as international, including every spelling variant seen in order entry.
    international_countries: tuple[str, ...] = (
        "Egypt",
        "EGYPT",
        "EGPYT",
        "Jordan",
        "Malaysia",
        "Malyasia",
        "Nepal",
        "Turkey",
        "Türkiye",
        "TÃ¼rkiye",
        "UAE",
        "Uzbekistan",
    )
    non_service_facilities: tuple[str, ...] = ("Institute X",)
    bot_accounts: tuple[str, ...] = ("bot@example.com",)
    internal_foc_users: tuple[str, ...] = (
        "staff@example.com",
        "staff2@example.com",
        "staff3@example.com",
        "staff4@example.com",
        "staff5@example.com",
    )
    billable_payment_types: tuple[str, ...] = ("B2B", "B2C", "Other")
    extra_date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for field in fields(self):
            values = getattr(self, field.name)
            if not isinstance(values, list | tuple) or not all(
                isinstance(v, str) for v in values
            ):
                raise ValueError(f"rule list {field.name!r} must be a list of texts")
            object.__setattr__(self, field.name, tuple(values))

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object of lists; omitted lists keep their defaults."""
        overrides = json.loads(text)
        field_names = [field.name for field in fields(cls)]
        for name in overrides:
            if name not in field_names:
                raise ValueError(
                    f"unknown rule list {name!r}; expected one of {field_names}"
                )
        return cls(**overrides)


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Options:
    """Options passed to a named query in addition to its data directory.

    Queries that persist tables write them under ``output``. If it is unset, they use a temporary
    directory that exists for the lifetime of the application.
    """

    period: Period = Period(year=2025, month=12, cutoff_day=9, as_of=date(2026, 1, 22))
    rules: Rules = DEFAULT_RULES
    output: str | None = None


DEFAULT_OPTIONS = Options()

# Placeholder values used by order entry when the patient or referring physician is unknown.
PLACEHOLDER_PATIENT = "Anonymous Patient"
PLACEHOLDER_PHYSICIAN = "Self Referral"
