"""Mix sources to target weights by hierarchical budget allocation, using only built-in functions.

A token budget is allocated top-down over a tree of domains, languages and sources. A node's
shortfall is redistributed to its siblings by weight, and only their combined shortfall propagates
to the parent level. Each leaf then takes documents in seeded order, epoch by epoch, until its
budget is met. Texts are never shuffled: they are only joined to small per-leaf broadcast tables.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from labledger.llm.batches import text_or_empty
from labledger.llm.columns import PassthroughColumns
from labledger.operators.ordered import SortedSlices
from labledger.storage.scratch import materialize

# Matches any source or language not listed in the mixture config, including null.
WILDCARD = "*"

_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")
_LEVELS = ("domain", "language", "origin")
_LEAF_FIELDS = ", ".join(
    f"{level}: string, {level}_weight: double" for level in _LEVELS
)


@dataclass(frozen=True)
class DomainWeights:
    """A domain's weight relative to other domains, and the weights of its languages and sources."""

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class MixtureConfig:
    """The target mixture. ``total_tokens`` defaults to the token count of the corpus.

    Weights are relative to their siblings. Each document is used at most ``max_epochs`` times.
    """

    domains: Mapping[str, DomainWeights]
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if len(set(self.sources)) < len(self.sources):
            raise ValueError("a source may belong to one domain only")
        for domain in self.domains.values():
            weights = (
                domain.weight,
                *domain.languages.values(),
                *domain.sources.values(),
            )
            if not all(0 <= weight < math.inf for weight in weights):
                raise ValueError("weights must be finite and not negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and total_tokens not negative"
            )

    @property
    def sources(self) -> list[str]:
        return [source for domain in self.domains.values() for source in domain.sources]

    @property
    def languages(self) -> list[str]:
        return sorted(
            {name for domain in self.domains.values() for name in domain.languages}
        )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: str | None = None
) -> DataFrame:
    """Return each row once per epoch that samples it, adding ``domain``, ``epoch`` and ``n_tokens``.

    Rows are assigned to a leaf by ``source`` and ``lang``. Null or unlisted values map to
    ``WILDCARD``, and their rows are dropped if the config has no such leaf. Token counts come from
    the column named by ``tokens``, or else the word count plus an end-of-document marker. Null and
    empty texts count as 1 token, which is also the minimum for any row.

    Documents are never truncated, so a leaf may exceed its budget by less than its last document.
    Rows with the same id and text are selected or dropped together. If the corpus cannot fill the
    budget, all of it is used ``max_epochs`` times. The result is independent of partitioning.
    Existing columns with the output names are replaced, and empty input gives empty output.
    """
    passthrough = PassthroughColumns(docs, *_INPUT_COLUMNS)
    return passthrough.restored(
        _sample_documents(passthrough, config, tokens), "domain", "epoch", "n_tokens"
    )


def sample_mixture_rows(
    docs: DataFrame, config: MixtureConfig, tokens: str | None = None
) -> DataFrame:
    """Return the same rows as ``mix_sources``, with the input columns unchanged."""
    passthrough = PassthroughColumns(docs, *_INPUT_COLUMNS)
    return passthrough.restored(_sample_documents(passthrough, config, tokens))


def _sample_documents(
    docs: PassthroughColumns, config: MixtureConfig, tokens: str | None
) -> DataFrame:
    token_count = (
        docs.column(tokens)
        if tokens
        else regexp_count(text_or_empty(), lit(r"\S+")) + 1
    )
    df = docs.rows.withColumn("n_tokens", greatest(token_count.cast("long"), lit(1)))
    leaf_lookup = _build_leaf_lookup(df.sparkSession, config)
    df = _assign_leaves(df, config, leaf_lookup.select("lang_key", "origin", "leaf"))
    df = df.withColumn("identity", xxhash64("doc_id", "text"))

    doc_metadata = materialize(df.select("leaf", "identity", "n_tokens"), "outlines")
    leaf_totals = doc_metadata.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
    leaves = materialize(
        leaf_totals.join(leaf_lookup.drop("lang_key").distinct(), "leaf"), "leaves"
    )
    quotas = _allocate_leaf_budgets(leaves, config).selectExpr(
        "leaf",
        "domain",
        "int(budget div supply) as whole_epochs",
        "budget % supply as rest",
    )
    quotas = broadcast(materialize(quotas, "quotas"))

    sort_key = xxhash64(lit(config.seed), "whole_epochs", "identity")
    cutoffs = _find_partial_epoch_cutoffs(
        doc_metadata.join(quotas, "leaf").withColumn("place", sort_key)
    )
    joined_df = df.join(quotas, "leaf").join(
        broadcast(materialize(cutoffs, "cuts")), "leaf", "left"
    )
    n_epochs = col("whole_epochs") + when(sort_key <= col("last_place"), 1).otherwise(0)
    exploded_df = joined_df.select("*", posexplode(array_repeat(lit(0), n_epochs)))
    return exploded_df.withColumnRenamed("pos", "epoch")


def _allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer token ``budget`` to each leaf, given its ``supply`` and per-level weights."""
    # The config bounds the number of leaves, so all windows can run in a single partition.
    tree = leaves.coalesce(1).withColumn("capacity", col("supply") * config.max_epochs)
    has_positive_weights = least(*(f"{level}_weight" for level in _LEVELS)) > 0
    corpus_tokens = F.sum("supply").over(Window.partitionBy())
    total_budget = (
        corpus_tokens if config.total_tokens is None else lit(config.total_tokens)
    )
    tree = tree.withColumn("budget", total_budget.cast("double")).filter(
        has_positive_weights
    )
    for depth, level in enumerate(_LEVELS):
        tree = _distribute_budget(tree, _LEVELS[:depth], level)
    return tree.withColumn("budget", F.round("budget").cast("long"))


def _distribute_budget(
    tree: DataFrame, parent_cols: tuple[str, ...], level: str
) -> DataFrame:
    """Replace the parent node's ``budget`` on each leaf row with that of its node at ``level``.

    Uses weighted water-filling: siblings get the same tokens per unit of weight until they reach
    capacity. Treating the first k to saturate as full, the remaining budget divided by the
    remaining weight is a lower bound on that rate, and the largest such bound is the rate itself.
    The ``speaks`` column flags one representative leaf per node, so each node is counted once.
    """
    node_window = Window.partitionBy(*parent_cols, level)
    sibling_window = Window.partitionBy(*parent_cols)
    weight = col(f"{level}_weight")
    capacity = col("node_capacity")
    tree = tree.withColumns(
        {
            "node_capacity": F.sum("capacity").over(node_window),
            "speaks": col("leaf") == F.min("leaf").over(node_window),
        }
    )
    saturation_window = sibling_window.orderBy(
        try_divide(capacity, weight), level, "leaf"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = saturation_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    saturated_tokens = zeroifnull(
        F.sum(when(col("speaks"), capacity)).over(preceding_window)
    )
    remaining_weight = F.sum(when(col("speaks"), weight)).over(remaining_window)
    rate_bound = when(
        col("speaks"), (col("budget") - saturated_tokens) / remaining_weight
    )
    budget = least(capacity, weight * F.max("bound").over(sibling_window))
    return tree.withColumn("bound", rate_bound).withColumn("budget", budget)


def _find_partial_epoch_cutoffs(doc_metadata: DataFrame) -> DataFrame:
    """Return, per leaf, the sort key at which the partial epoch reaches its ``rest`` token budget."""
    partial_epoch_df = doc_metadata.filter("rest > 0").select(
        "leaf", "place", "n_tokens", "rest"
    )
    slices = SortedSlices.of(partial_epoch_df, ["leaf"], ["place"])
    cumulative_df = slices.with_running_total("through", col("n_tokens")).rows
    selected_df = cumulative_df.filter(col("through") - col("n_tokens") < col("rest"))
    return selected_df.groupBy("leaf").agg(F.max("place").alias("last_place"))


def _build_leaf_lookup(spark: SparkSession, config: MixtureConfig) -> DataFrame:
    """Build a lookup table from each configured source and language to its leaf, path and weights."""
    leaf_ids: dict[tuple[str, str], int] = {}
    records = []
    for domain_name, domain in config.domains.items():
        for lang_key in config.languages:
            language = lang_key if lang_key in domain.languages else WILDCARD
            for source in domain.sources if language in domain.languages else ():
                record = {
                    "lang_key": lang_key,
                    "leaf": leaf_ids.setdefault((language, source), len(leaf_ids)),
                    "domain": domain_name,
                    "domain_weight": domain.weight,
                    "language": language,
                    "language_weight": domain.languages[language],
                    "origin": source,
                    "origin_weight": domain.sources[source],
                }
                records.append(record)
    schema = f"array<struct<lang_key: string, leaf: int, {_LEAF_FIELDS}>>"
    inlined_records = inline(from_json(lit(json.dumps(records)), schema))
    return spark.range(1, numPartitions=1).select(inlined_records)


def _assign_leaves(
    df: DataFrame, config: MixtureConfig, leaf_lookup: DataFrame
) -> DataFrame:
    def to_join_key(column: str, known_values: list[str]) -> Column:
        value = col(column).cast("string")
        return when(value.isin(known_values), value).otherwise(WILDCARD)

    join_keys = {
        "lang_key": to_join_key("lang", config.languages),
        "origin": to_join_key("source", config.sources),
    }
    return df.withColumns(join_keys).join(broadcast(leaf_lookup), list(join_keys))
