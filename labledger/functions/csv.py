"""Column expressions for parsing CSV text stored in a string column.

Spark's CSV reader applies one header to all files and does not expose a record's field count.
Exports whose schema varies between files are parsed with these expressions instead.

A quote starts a quoted field only at the beginning of the field; elsewhere it is a literal. The
quoted section ends at the next unescaped (not doubled) quote, or at end of file if there is none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

# Tokens that spreadsheets and DataFrame libraries write for missing values.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\A\ufeff|\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)
_VALID_FIELD_PATTERN = (
    rf'(?:{_QUOTED_PREFIX_PATTERN}"(?![^,])|(?:"(?:[^"\n]++|"")*+"|(?!"))[^,]*+)'
)
_VALID_RECORD_PATTERN = rf"\A(?:{_VALID_FIELD_PATTERN},)*+{_VALID_FIELD_PATTERN}\z"


def first_record(content: Column) -> Column:
    """Extract a file's header record without the byte-order mark, or null if there is none."""
    return regexp_substr(content, lit(_RECORD_PATTERN))


def split_records(content: Column) -> Column:
    """Split file content into records, header first. Quoted line breaks do not end a record."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def has_malformed_quoting(record: Column) -> Column:
    """Check for an unterminated quoted field, which may have consumed subsequent records.

    Such a field extends to the end of the file, or across a line break to a quote that is not at
    the end of the field.
    """
    return record.contains('"') & ~record.rlike(_VALID_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def null_if_missing(value: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~value.isin(*MISSING_VALUE_TOKENS), value)


def parse_fields(record: Column) -> Column:
    """Split a data record into fields, converting missing-value tokens to null."""
    return transform(split_fields(record), null_if_missing)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
