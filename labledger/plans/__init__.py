"""End-to-end jobs built from the operators: monthly reconciliation, publishing and backfills."""
