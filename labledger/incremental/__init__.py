"""Incremental maintenance of stored tables from batches of order updates and revised sheets."""
