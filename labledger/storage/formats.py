"""Reader and writer options for lossless round trips in each file format."""

from __future__ import annotations

# Escape quotes by doubling them rather than with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_MAX_ROWS_PER_CSV_FILE = 100_000


def write_options(fmt: str) -> dict[str, str]:
    return (
        {**_CSV_OPTIONS, "maxRecordsPerFile": str(_MAX_ROWS_PER_CSV_FILE)}
        if fmt == "csv"
        else {}
    )


def read_options(fmt: str) -> dict[str, str]:
    return {**_CSV_OPTIONS, "multiLine": "true"} if fmt == "csv" else {}
