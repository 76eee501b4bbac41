"""Reconciliation of a diagnostic laboratory's orders and revenue on Apache Spark."""

from labledger.config import Options, Period, Rules
from labledger.plans.publish import reconcile_dump_files, reconcile_month
from labledger.plans.reconciliation import Reconciliation
from labledger.schema import SchemaError
from labledger.storage.store import Store

__all__ = [
    "Options",
    "Period",
    "Reconciliation",
    "Rules",
    "SchemaError",
    "Store",
    "reconcile_dump_files",
    "reconcile_month",
]
