"""Data quality checks for the order dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from labledger.config import DEFAULT_RULES, Rules
from labledger.functions.money import count_and_total_aggs
from labledger.functions.text import UNICODE_WHITESPACE, in_list, strip
from labledger.operators.classify import (
    EXACT_MATCH,
    NORMALIZED_MATCH,
    business_line,
    payment_type,
)
from labledger.operators.cohorts import COHORTS, get_cohort_statuses
from labledger.operators.columns import column, with_columns_no_pushdown, union_by_name
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import parse_order_time, status_clean, with_timestamps
from labledger.operators.joins import join_lookup
from labledger.operators.sizing import repartition_if_needed
from labledger.schema import TIMESTAMP_SOURCE_COLUMNS, validate_dump_schema
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

KNOWN_STATUSES = (*get_cohort_statuses(*COHORTS), "Reported", "Cancelled")
SUSPECT_ORDERS = "suspect_orders"
VALID_ORDERS = "sound_orders"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus blank, padding and length stats for strings.

    Rows are pre-aggregated by value, so each distinct string is inspected only once.
    """
    name, value = col("column_name"), col("value")
    is_string = name.isin([name for name, dtype in df.dtypes if dtype == "string"])
    stripped = strip(value, UNICODE_WHITESPACE)

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    names = lit(df.columns)
    row_map = map_from_arrays(
        names, array(*(column(c).cast("string") for c in df.columns))
    )
    counts = (
        df.select(explode(row_map).alias("column_name", "value"))
        .groupBy(name, value)
        .count()
    )
    all_columns = df.sparkSession.range(1).select(explode(names).alias("column_name"))
    return (
        union_by_name([counts, all_columns])
        .groupBy(name)
        .agg(
            count_where(value.isNull()).alias("n_null"),
            count(value).alias("n_distinct"),
            when(is_string, count_where(stripped == "")).alias("n_blank"),
            when(is_string, count_where((stripped != "") & (stripped != value))).alias(
                "n_padded"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )


def with_failure_reasons(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``reasons``: each row's failed checks joined by ``|``, or an empty string if all pass."""
    validate_dump_schema(dump)
    order_ts = col("order_ts")
    accession_ts = col("accession_ts")
    failure_conditions = {
        "no_order_number": isnull("order_number"),
        "no_patient_name": isnull("patient_name"),
        "no_amount": isnull("amount"),
        "negative_amount": col("amount") < 0,
        "bad_order_date": order_ts.isNull(),
        "bad_accession_date": isnotnull("accession_raw") & accession_ts.isNull(),
        "accession_before_order": accession_ts.cast("date") < order_ts.cast("date"),
        "no_payment_type": payment_type() == "",
        "unknown_status": ~in_list(status_clean(), KNOWN_STATUSES),
    }
    reasons = concat_ws(
        "|", *(when(failed, name) for name, failed in failure_conditions.items())
    )
    checked = with_columns_no_pushdown(
        with_timestamps(repartition_if_needed(dump), rules), reasons=reasons
    )
    return checked.drop(*TIMESTAMP_SOURCE_COLUMNS)


def quarantine_suspect_orders(
    dump: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> None:
    """Write suspect rows, with their failure reasons, and valid rows to separate tables."""
    checked = with_failure_reasons(dump, rules)
    is_valid = col("reasons") == ""
    with store.draft() as draft:
        draft.replace(SUSPECT_ORDERS, checked.filter(~is_valid))
        draft.replace(VALID_ORDERS, checked.filter(is_valid).drop("reasons"))


def order_number_conflicts(dump: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return order numbers that are used for more than one patient or order time.

    Conflicts are detected by comparing min and max, which needs only one aggregate row per
    order number. Distinct counts are then computed for the conflicting order numbers only.
    """
    orders = dump.filter(isnotnull("order_number")).withColumn(
        "order_ts", parse_order_time(rules)
    )
    ranges = orders.groupBy("order_number").agg(
        count("*").alias("n_rows"),
        (F.min("patient_name") != F.max("patient_name")).alias("names_differ"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    conflicts = ranges.filter("names_differ OR first_order_ts != last_order_ts")
    conflicts = materialize(conflicts, "conflicts")
    affected = join_lookup(
        orders, conflicts.select("order_number"), ["order_number"], "left_semi"
    )
    count_columns = {"n_patients": "patient_name", "n_order_times": "order_ts"}
    for alias, source_column in count_columns.items():
        distinct_values = affected.select("order_number", source_column).distinct()
        counts = distinct_values.groupBy("order_number").agg(
            count(source_column).alias(alias)
        )
        conflicts = conflicts.join(counts, "order_number")
    return conflicts.select(
        "order_number", "n_rows", *count_columns, "first_order_ts", "last_order_ts"
    )


def compute_rule_change_impact(
    dump: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate rows and amounts by current labels and by labels that ignore case and padding."""
    labels = [
        label
        for version, match in {"old": EXACT_MATCH, "new": NORMALIZED_MATCH}.items()
        for label in (
            business_line(rules, match).alias(f"{version}_business"),
            payment_type(match).alias(f"{version}_payment_type"),
        )
    ]
    labelled = select_per_distinct_row(dump, *labels, "amount")
    return labelled.groupBy(*labelled.drop("amount").columns).agg(
        *count_and_total_aggs()
    )
