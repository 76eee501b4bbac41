"""The command line: reconcile a month from files, run a named query, or list the queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql.functions import col

from labledger.catalog import discover_queries
from labledger.config import DEFAULT_RULES, DEFAULT_OPTIONS, Options, Period, Rules
from labledger.operators.audits import AUDIT_NAMES, count_audit_findings
from labledger.operators.revenue import revenue_statement
from labledger.plans.publish import (
    REJECTED_EXPORTS,
    REJECTED_SHEETS,
    SUMMARY,
    reconcile_dump_files,
)
from labledger.plans.sheets import SHEET_NAMES, publish_sheets
from labledger.quality.date_checks import ORDER_DATE_CHECKS, print_date_findings
from labledger.session import build_session
from labledger.sources.csv_files import BROKEN_QUOTING, is_data_record
from labledger.sources.lookups import read_cancellations
from labledger.storage.store import CURRENT, Store

_OUTPUT_FORMATS = ("parquet", "csv", "json", "orc")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder for the results")
    common_parser.add_argument("--format", choices=_OUTPUT_FORMATS, default="parquet")
    common_parser.add_argument(
        "--cutoff-day", type=int, help="default: the last day of the month"
    )
    common_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="YYYY-MM-DD; default: today"
    )
    common_parser.add_argument(
        "--rules", type=_load_rules_file, default=DEFAULT_RULES, help="JSON rule lists"
    )

    reconcile = subparsers.add_parser(
        "reconcile", parents=[common_parser], help="reconcile a month from files"
    )
    reconcile.add_argument("--month", type=_month, required=True, help="YYYY-MM")
    reconcile.add_argument("--dump", nargs="+", required=True, help="CSV order exports")
    reconcile.add_argument(
        "--creators", nargs="+", required=True, help="territories by account"
    )
    reconcile.add_argument(
        "--physicians", nargs="+", required=True, help="fallback territories"
    )
    reconcile.add_argument(
        "--cancelled", help="text file with one patient name per line"
    )
    reconcile.add_argument(
        "--sheets", help="folder for a copy of the reports as CSV sheets"
    )
    reconcile.set_defaults(command=_run_reconcile_command)

    query = subparsers.add_parser(
        "query", parents=[common_parser], help="run a named query"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of Parquet input tables")
    query.add_argument(
        "--month", type=_month, help="YYYY-MM; default: the example period"
    )
    query.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_reconcile_command(args: argparse.Namespace) -> None:
    """Publish the month's reports, then print totals and findings without any patient names."""
    spark = build_session()
    cancellations = (
        read_cancellations(spark, args.cancelled) if args.cancelled else None
    )
    input_paths = args.dump, args.creators, args.physicians
    store = reconcile_dump_files(
        spark,
        *input_paths,
        args.output,
        _resolve_period(args),
        args.rules,
        cancellations,
        args.format,
    )
    if args.sheets:
        reports = {name: store.read(name) for name in SHEET_NAMES if name in store}
        publish_sheets(spark, reports, args.sheets)
    for line in revenue_statement(store.read(SUMMARY)).collect():
        print(f"{line.measure:<24}{line.total_text:>24}")
    audit_tables = (*AUDIT_NAMES, REJECTED_EXPORTS, REJECTED_SHEETS)
    for finding in count_audit_findings(
        {name: store.read(name) for name in audit_tables}
    ).collect():
        print(f"{finding.audit_name:<24}{finding.n_rows:>19,} rows")
    n_undated_files = print_date_findings(store.read(ORDER_DATE_CHECKS))
    print(f"published in {store.root.path_of(CURRENT)}")
    is_fatal = ~is_data_record() | (col("reason") == BROKEN_QUOTING)
    for name in (REJECTED_EXPORTS, REJECTED_SHEETS):
        if not store.read(name).filter(is_fatal).isEmpty():
            raise SystemExit(
                f"files or parts of them were left out of these figures; see {name}"
            )
    if n_undated_files:
        raise SystemExit(
            f"whole files count for nothing in these figures; see {ORDER_DATE_CHECKS}"
        )


def _run_query_command(args: argparse.Namespace) -> None:
    """Run a query, writing its output to ``result`` and any tables it persists to ``tables``."""
    spark = build_session()
    query = discover_queries()[args.name]
    options = Options(_resolve_period(args), args.rules, f"{args.output}/tables")
    accepts_options = "options" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, options) if accepts_options else query(spark, args.data)
    )
    store = Store(spark, f"{args.output}/result")
    with store.release() as draft:
        draft.replace(args.name, result, args.format)
    print(store.paths(args.name)[0])


def _run_list_command(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _resolve_period(args: argparse.Namespace) -> Period:
    period = DEFAULT_OPTIONS.period
    if args.month:
        period = Period.whole_month(args.month.year, args.month.month, date.today())
    overrides = {"cutoff_day": args.cutoff_day, "as_of": args.as_of}
    return replace(
        period,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
