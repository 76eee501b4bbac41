"""Linear models with one coefficient (effect) per value of each categorical feature.

Orders are first aggregated to one weighted row per combination of feature values. Effects are
stored in tables that grow with feature cardinality and are joined to those rows. They are fitted
one feature at a time on the residuals of the others (backfitting) and regularized towards zero.
Unseen and null values have an effect of zero.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, first, greatest, lit, zeroifnull

from labledger.operators.columns import column, union_by_name
from labledger.operators.joins import join_lookup
from labledger.storage.scratch import materialize
from labledger.storage.store import Store

_NUM_BACKFIT_ITERATIONS = 4
_BASELINE_FEATURE = "baseline"


@dataclass(frozen=True)
class EffectsModel:
    """A model persisted as the table ``name``, with columns ``feature``, ``value`` and ``effect``.

    ``shrinkage`` is the strength of the ridge penalty, measured in orders: roughly the number at
    which a value's effect is half its unregularized estimate. With ``predicts_chance``, the
    model is a logistic regression that trains on 0/1 labels and outputs probabilities.
    """

    name: str
    features: Mapping[str, Column]
    shrinkage: float
    predicts_chance: bool = False

    def train(self, orders: DataFrame, label: Column, store: Store) -> None:
        """Fit the model to ``label`` on ``orders`` and save it to ``store``."""
        aggregated = orders.withColumns(self._texts()).groupBy(*self.features)
        aggregated = aggregated.agg(
            F.sum(label.cast("double")).alias("observed"), count("*").alias("n")
        )
        aggregated = materialize(aggregated, "training-cells")
        baseline = self._baseline(
            *aggregated.agg(F.sum("observed"), F.sum("n")).fillna(0).first()
        )
        effects: dict[str, DataFrame] = {}
        for feature in list(self.features) * _NUM_BACKFIT_ITERATIONS:
            updated_effects = self._improved(
                self._scored(aggregated, baseline, effects), feature
            )
            effects[feature] = materialize(updated_effects, "effects")

        effects[_BASELINE_FEATURE] = store.spark.range(1).select(
            lit(baseline).alias("effect")
        )
        effect_tables = [
            table.withColumn("feature", lit(name)) for name, table in effects.items()
        ]
        with store.draft() as draft:
            draft.replace(
                self.name,
                union_by_name(effect_tables).select("feature", "value", "effect"),
            )

    def score(self, orders: DataFrame, store: Store) -> DataFrame:
        """Add the stored model's ``score`` to ``orders``."""
        model = store.read(self.name)
        baseline = model.filter(col("feature") == _BASELINE_FEATURE).first().effect
        effects = {name: model.filter(col("feature") == name) for name in self.features}
        scored = self._scored(orders.withColumns(self._texts()), baseline, effects)
        return scored.select(*map(column, orders.columns), "score")

    def _texts(self) -> dict[str, Column]:
        return {name: expr.cast("string") for name, expr in self.features.items()}

    def _baseline(self, label_sum: float, n_orders: int) -> float:
        if self.predicts_chance:
            return math.log((label_sum + 0.5) / (n_orders - label_sum + 0.5))
        return label_sum / max(n_orders, 1)

    def _scored(
        self, df: DataFrame, baseline: float, effects: dict[str, DataFrame]
    ) -> DataFrame:
        """Add each feature's effect (zero if not yet fitted) and the resulting ``score``."""
        joined = df.withColumns({f"{name}_effect": lit(0.0) for name in self.features})
        for name, table in effects.items():
            lookup = table.select("value", "effect").toDF(name, "effect")
            joined = join_lookup(joined, lookup, [name], key_sample=df.select(name))
            joined = joined.withColumn(f"{name}_effect", zeroifnull("effect")).drop(
                "effect"
            )
        linear_predictor = sum(
            (col(f"{name}_effect") for name in self.features), lit(baseline)
        )
        score = (
            1 / (1 + exp(-linear_predictor))
            if self.predicts_chance
            else linear_predictor
        )
        return joined.withColumn("score", score)

    def _improved(self, scored: DataFrame, feature: str) -> DataFrame:
        """Apply one Newton step to a feature's effects, clipping log-odds steps to [-1, 1]."""
        score = col("score")
        n = col("n")
        effect = first(f"{feature}_effect")
        gradient = F.sum(col("observed") - n * score) - self.shrinkage * effect
        hessian = (
            F.sum(n * score * (1 - score) if self.predicts_chance else n)
            + self.shrinkage
        )
        step = gradient / (
            greatest(hessian, F.abs(gradient)) if self.predicts_chance else hessian
        )
        grouped = scored.dropna(subset=feature).groupBy(col(feature).alias("value"))
        return grouped.agg((effect + step).alias("effect"))
