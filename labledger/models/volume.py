"""Top-down forecast of daily order volume per test.

A single test's daily counts are mostly noise. The trend and weekly seasonality are therefore
fitted on the laboratory's total, which is then allocated to tests by their recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_diff, lit, posexplode, zeroifnull

from labledger.config import DEFAULT_RULES, Rules
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import parse_order_time
from labledger.storage.scratch import materialize

# Half-lives of the exponential decay weights for the trend fit and the per-test shares.
TREND_HALF_LIFE_DAYS = 56
SHARE_HALF_LIFE_DAYS = 28


def forecast_test_volume(
    dump: DataFrame, start_date: date, n_days: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return forecast and actual row counts per test for ``n_days`` from ``start_date``.

    The forecast is fitted only on days before ``start_date``.
    """
    day, count = col("day"), col("count")
    offset = date_diff(parse_order_time(rules).cast("date"), lit(start_date))
    orders = select_per_distinct_row(dump, "test_ordered", offset.alias("day"))
    counts = materialize(
        orders.groupBy("test_ordered", day).count(), "daily-volume"
    ).dropna()
    history = counts.filter(day < 0)

    # Safe to collect: there is at most one row per calendar day.
    totals = lit(
        _forecast_daily_totals(
            dict(history.groupBy(day).agg(F.sum(count)).collect()), n_days
        )
    )
    weighted_count = F.sum(count * F.pow(2.0, day / SHARE_HALF_LIFE_DAYS))
    share = weighted_count / (history.agg(weighted_count).first()[0] or 1.0)
    return (
        history.groupBy("test_ordered")
        .agg(share.alias("share"))
        .select("*", posexplode(totals).alias("day", "total"))
        .join(
            counts.filter(day.between(0, n_days - 1)), ["test_ordered", "day"], "left"
        )
        .select(
            "test_ordered",
            date_add(lit(start_date), day).alias("forecast_date"),
            zeroifnull(count).alias("actual_rows"),
            (col("share") * col("total")).alias("forecast_rows"),
        )
    )


def _forecast_daily_totals(totals: dict[int, int], n_days: int) -> list[float]:
    """Extrapolate the daily totals before day 0 using a weekly trend and day-of-week effects.

    Every week with orders is used, with recent weeks weighted most. The fit minimises absolute
    error, so it is robust to a campaign or holiday lasting a week or two.
    """
    if not totals:
        return [0.0] * n_days
    days = np.array(
        [7 * week + i for week in sorted({d // 7 for d in totals}) for i in range(7)]
    )

    def build_design_matrix(days: np.ndarray) -> np.ndarray:
        return np.column_stack([np.eye(7)[days % 7], days // 7 - max(totals) // 7])

    design_matrix = build_design_matrix(days)
    log_totals = np.log1p([totals.get(day, 0) for day in days])
    recency_weights = 2.0 ** ((days - days.max()) / TREND_HALF_LIFE_DAYS)
    residuals = 1.0
    for _ in range(30):
        sqrt_weights = np.sqrt(recency_weights / np.maximum(residuals, 0.01))
        coefs = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], log_totals * sqrt_weights
        )[0]
        residuals = np.abs(design_matrix @ coefs - log_totals)
    # Clip so that extrapolating across a long data gap cannot far exceed the observed maximum.
    log_forecast = np.clip(
        build_design_matrix(np.arange(n_days)) @ coefs, 0, log_totals.max() + 1
    )
    return np.expm1(log_forecast).tolist()
