"""Physician segmentation by order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_diff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from labledger.config import DEFAULT_RULES, Rules, TimeRange
from labledger.functions.money import count_and_total_aggs
from labledger.operators.dedup import select_per_distinct_row
from labledger.operators.enrich import filter_by_order_time
from labledger.storage.scratch import materialize

_MEASURES = ("n_rows", "amount_total", "idle_days")


def physician_segments(
    dump: DataFrame, as_of: date, n_segments: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each physician's RFM metrics and k-means ``segment``.

    The metrics are long-tailed, so they are log-transformed and standardised before clustering.
    """
    priced = dump.filter(isnotnull("physician_name") & (col("amount") > 0))
    orders = filter_by_order_time(priced, TimeRange.before(as_of), rules)
    idle_days = date_diff(lit(as_of), F.max("order_ts").cast("date")).alias("idle_days")
    profiles = (
        select_per_distinct_row(orders, "physician_name", "order_ts", "amount")
        .groupBy("physician_name")
        .agg(*count_and_total_aggs(), idle_days)
    )
    profiles = materialize(profiles, "physician-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    log_cols = [log1p(name) for name in _MEASURES]
    stats = profiles.agg(*(struct(avg(x), stddev_pop(x)) for x in log_cols)).first()
    z_scores = [
        (x - mean) / sd if sd > 1e-12 else lit(0.0)
        for x, (mean, sd) in zip(log_cols, stats)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=1e-3, solver="row").fit(
        features
    )
    return (
        model.transform(features)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )
