"""Parallel reading of a large CSV file whose quoted fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes, so it scans its lines for
both possible start states: 0 (outside quotes) and 1 (inside). Each line defines a state
transition, as does each whole split. Composing a file's split transitions in order gives the
actual start state of every split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from labledger.functions.csv import has_unclosed_quote
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize

_QUOTE_STATES = (0, 1)
_SPLIT_KEY = ["file_name", "split"]
_RECORD_KEY = ["file_name", "record_no"]


def assemble_records(
    scan: DataFrame, file_name: Column, max_record_bytes: int
) -> DataFrame:
    """Assemble scanned lines into ``file_name``, ``record_no`` (0 for a header) and ``record``.

    A record larger than ``max_record_bytes`` yields one row per line, with a 0-based
    ``line_offset``. All other records have a ``line_offset`` of 0.
    """
    lines = materialize(_scan_quote_states(scan, file_name), "lines")
    resolved = lines.join(
        materialize(_resolve_split_start_states(lines), "splits"), _SPLIT_KEY
    )
    text = col("record")
    state_before = _select_by_state("before", col("start"))
    starts_record = state_before == 0
    ends_record = _select_by_state("after", state_before) == 0
    without_cr = when(ends_record & text.endswith("\r"), left(text, length(text) - 1))
    numbered = resolved.filter(~starts_record | _is_non_empty(text)).select(
        *_SPLIT_KEY,
        "line",
        (col("n_earlier") + _select_by_state("n_opened", col("start")) - 1).alias(
            "record_no"
        ),
        without_cr.otherwise(text).alias("record"),
        starts_record.alias("opens"),
        ends_record.alias("closes"),
    )
    multiline = _merge_record_lines(
        numbered.filter("NOT (opens AND closes)"), max_record_bytes
    )
    single_line = numbered.filter("opens AND closes").withColumn("line_offset", lit(0))
    return single_line.select(*multiline.columns).union(multiline)


def _scan_quote_states(scan: DataFrame, file_name: Column) -> DataFrame:
    """Compute each line's quote state and running record count for both split start states."""
    text = col("value")
    from_outside = when(text.contains('"'), has_unclosed_quote(text)).otherwise(False)
    from_inside = when(
        text.contains('"'), has_unclosed_quote(concat(lit('"'), text))
    ).otherwise(True)
    lines = scan.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        text.alias("record"),
        from_outside.cast("int").alias("after0"),
        from_inside.cast("int").alias("after1"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    starts_record = {
        s: (col(f"before{s}") == 0) & _is_non_empty(col("record"))
        for s in _QUOTE_STATES
    }
    counts = {
        f"n_opened{s}": count_if(starts_record[s]).over(split_window)
        for s in _QUOTE_STATES
    }
    return _compose_state_transitions(lines, split_window).withColumns(counts)


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's ``start`` state and the number of records that begin before it."""
    final_values = {
        f"after{s}": _select_by_state("after", col(f"before{s}")) for s in _QUOTE_STATES
    }
    final_values |= {f"n_opened{s}": col(f"n_opened{s}") for s in _QUOTE_STATES}
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *(max_by(v, "line").alias(n) for n, v in final_values.items())
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    start = col("before0")
    n_preceding = F.sum(_select_by_state("n_opened", start)).over(
        file_window
    ) - _select_by_state("n_opened", start)
    start_states = _compose_state_transitions(splits, file_window).select(
        *_SPLIT_KEY, start, n_preceding
    )
    return start_states.toDF(*_SPLIT_KEY, "start", "n_earlier")


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before0`` and ``before1``: the state before each transition, for each start state.

    A transition preserves the state, toggles it, or resets it to a constant. The state is
    therefore the value of the last reset (or the start state if there is none), toggled once
    for each toggle since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    after0 = col("after0")
    after1 = col("after1")
    n_toggles = col("swaps")
    last_reset = last(
        when(after0 == after1, after0 - n_toggles), ignorenulls=True
    ).over(preceding)
    return (
        transitions.withColumn("swaps", count_if(after0 > after1).over(preceding))
        .withColumns(
            {
                f"before{s}": (coalesce(last_reset, lit(s)) + n_toggles) % 2
                for s in _QUOTE_STATES
            }
        )
        .drop("swaps")
    )


def _select_by_state(prefix: str, state: Column) -> Column:
    return when(state == 1, col(f"{prefix}1")).otherwise(col(f"{prefix}0"))


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _merge_record_lines(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate each record's lines, unless it is overlong (e.g. due to an unclosed quote)."""
    overlong_offsets = materialize(
        _overlong_record_offsets(lines, max_record_bytes), "endless"
    )
    with_offsets = join_lookup(lines, overlong_offsets, [*_RECORD_KEY, "split"])
    sorted_lines = sort_array(collect_list(struct("split", "line", "record")))
    grouped = with_offsets.filter("shift IS NULL").groupBy(*_RECORD_KEY)
    merged = grouped.agg(array_join(sorted_lines["record"], "\n").alias("record"))
    unmerged = with_offsets.filter("shift IS NOT NULL").selectExpr(
        *_RECORD_KEY, "record", "line + shift"
    )
    return merged.withColumn("line_offset", lit(0)).union(unmerged)


def _overlong_record_offsets(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return the ``shift`` from ``line`` to its in-record offset, per overlong record and split."""
    segments = lines.groupBy(*_RECORD_KEY, "split").agg(
        F.sum(octet_length("record") + 1).alias("n_bytes"),
        count("*").alias("n_lines"),
        F.min("line").alias("first_line"),
    )
    record_window = Window.partitionBy(*_RECORD_KEY)
    is_overlong = F.sum("n_bytes").over(record_window) - 1 > max_record_bytes
    n_preceding = F.sum("n_lines").over(record_window.orderBy("split")) - col("n_lines")
    new_columns = {"is_endless": is_overlong, "shift": n_preceding - col("first_line")}
    return (
        segments.withColumns(new_columns)
        .filter("is_endless")
        .select(*_RECORD_KEY, "split", "shift")
    )
