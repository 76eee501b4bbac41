"""Monthly reconciliation, exposing each intermediate and final result by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labledger.config import (
    DEFAULT_RULES,
    DEFAULT_OPTIONS,
    Options,
    Period,
    Rules,
    TimeRange,
)
from labledger.operators import audits, enrich, reports, revenue
from labledger.operators.cohorts import (
    ACCESSIONED,
    COHORTS,
    ORDERED,
    in_cohort,
    assign_status_cohorts,
    get_cohort_statuses,
)
from labledger.schema import CREATOR_COLUMNS, validate_dump_schema, require_columns
from labledger.sources.tables import TableCatalog
from labledger.storage.scratch import materialize

REPORT_DATASETS = (*COHORTS, "raw_dump", "enriched", "cancelled")


@dataclass(frozen=True)
class Reconciliation:
    """The inputs of a reconciliation run, with results built lazily on first access.

    ``cancelled`` must have a ``patient_name`` column; if it is omitted, no patient is cancelled.
    Call ``shared()`` before accessing multiple results so common intermediates are computed once.
    """

    dump: DataFrame
    creators: DataFrame
    physicians: DataFrame
    period: Period
    rules: Rules = DEFAULT_RULES
    cancelled: DataFrame | None = None
    shares_work: bool = False

    def __post_init__(self) -> None:
        validate_dump_schema(self.dump)
        require_columns(self.creators, CREATOR_COLUMNS, "the creator lookup")
        require_columns(self.physicians, ["physician_name"], "the physician lookup")
        require_columns(self.cancellations, audits.PATIENT_KEY, "the cancellation list")

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
    ) -> Reconciliation:
        """Create a run from the tables in ``data_dir``."""
        catalog = TableCatalog(spark, data_dir)
        lookups = catalog.creators, catalog.physicians
        return cls(
            catalog.dump, *lookups, options.period, options.rules, catalog.cancelled
        )

    def shared(self) -> Reconciliation:
        """Return an equivalent run that materializes shared intermediates to scratch tables."""
        return self if self.shares_work else replace(self, shares_work=True)

    def on(self, dump: DataFrame) -> Reconciliation:
        """Return a copy of this run with a different dump."""
        return replace(self, dump=dump)

    @cached_property
    def cancellations(self) -> DataFrame:
        if self.cancelled is not None:
            return self.cancelled
        return self.dump.sparkSession.range(0).selectExpr(
            "string(NULL) AS patient_name"
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_orders(
            self.dump, self.creators, self.physicians, self.rules
        )

    def billable_in(
        self,
        time_range: TimeRange,
        statuses: Iterable[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return billable orders in ``time_range``, optionally limited to some statuses and columns."""
        lookups = self.creators, self.physicians
        return enrich.billable_orders(
            self.dump, *lookups, time_range, self.rules, statuses, columns
        )

    def patient_history(self, time_range: TimeRange) -> DataFrame:
        """Return the patient, timestamp and amount of each billable order in ``time_range``."""
        return self.billable_in(
            time_range, columns=[*audits.PATIENT_AMOUNT_KEY, "order_ts"]
        )

    @cached_property
    def billable(self) -> DataFrame:
        """Billable orders for all months up to the cutoff."""
        return self.billable_in(self.period.up_to_cutoff)

    @cached_property
    def current_month(self) -> DataFrame:
        return self._share(self.billable_in(self.period.month_to_cutoff), "month")

    @cached_property
    def prior_months(self) -> DataFrame:
        return self.billable_in(self.period.earlier_months)

    @cached_property
    def cohorts(self) -> DataFrame:
        if self.shares_work:
            return assign_status_cohorts(self.current_month, self.period.as_of)
        return self._scan_cohorts(*COHORTS)

    def in_cohorts(self, *names: str) -> DataFrame:
        """Return the rows in the given cohorts."""
        if self.shares_work:
            return self.cohorts.filter(in_cohort(*names))
        return self._scan_cohorts(*names)

    def cohort(self, name: str) -> DataFrame:
        return self.in_cohorts(name).drop("cohort")

    @cached_property
    def audited(self) -> DataFrame:
        """Accessioned and open rows, the input to all audits and totals."""
        return self.in_cohorts(*audits.AUDITED_COHORTS)

    @cached_property
    def lines(self) -> DataFrame:
        """The month's audit lines, always materialized because most audits read them twice."""
        return materialize(audits.audit_lines(self.audited), "audit-lines")

    @cached_property
    def matched_patient_lines(self) -> DataFrame:
        return audits.matched_patient_lines(self.lines)

    @cached_property
    def ordered_duplicates(self) -> DataFrame:
        return audits.find_duplicate_lines(self.lines, ORDERED)

    @cached_property
    def accessioned_duplicates(self) -> DataFrame:
        return audits.find_duplicate_lines(self.lines, ACCESSIONED)

    @cached_property
    def cancelled_in_ordered(self) -> DataFrame:
        return audits.cancelled_in_ordered(self.lines, self.cancellations)

    @cached_property
    def repeat_patients(self) -> DataFrame:
        """Patients billed both this month and in a prior month.

        This is the only audit that needs the full history; that scan skips the lookups and remarks.
        """
        current, prior = (
            enrich.filter_billable_rows(self.dump, time_range, self.rules)
            for time_range in (self.period.month_to_cutoff, self.period.earlier_months)
        )
        if self.shares_work:
            current = self.current_month
        repeats = audits.repeat_patients(
            current, prior, self.dump.select(*audits.PATIENT_KEY)
        )
        return self._share(repeats, "repeat-patients")

    @cached_property
    def repeat_in_accessioned(self) -> DataFrame:
        return audits.get_repeat_patient_amounts(
            self.lines, ACCESSIONED, self.repeat_patients
        )

    @cached_property
    def repeat_in_ordered(self) -> DataFrame:
        return audits.get_repeat_patient_amounts(
            self.lines, ORDERED, self.repeat_patients
        )

    @cached_property
    def audit_lists(self) -> dict[str, DataFrame]:
        """The seven audit results, keyed by audit name."""
        return {name: getattr(self, name) for name in audits.AUDIT_NAMES}

    @cached_property
    def summary(self) -> DataFrame:
        """A single row with the seven revenue measures."""
        lines = self.lines if self.shares_work else audits.audit_lines(self.audited)
        return revenue.revenue_summary(lines, self.cancellations)

    def report(self, name: str) -> DataFrame:
        """Return the named report, which must be one of ``REPORT_DATASETS``."""
        if name == "raw_dump":
            return self.dump
        if name == "enriched":
            return reports.build_enriched_report(self.enriched)
        if name == "cancelled":
            return self.cancelled_in_ordered
        return reports.build_cohort_report(self.cohort(name), name)

    def _scan_cohorts(self, *names: str) -> DataFrame:
        month_orders = self.billable_in(
            self.period.month_to_cutoff, get_cohort_statuses(*names)
        )
        return assign_status_cohorts(month_orders, self.period.as_of)

    def _share(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self.shares_work else df
