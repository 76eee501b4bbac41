"""Data quality checks for records the reconciliation would silently drop, miscount or misclassify."""
