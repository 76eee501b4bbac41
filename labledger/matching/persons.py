"""Probabilistic record linkage of visits to persons, with a hand-typed name as the only identifier.

Visit pairs are scored following Fellegi and Sunter (1969). The prior match odds depend on name
frequency and are updated by comparing physicians, facilities and dates. Training is unsupervised:
random pairs give the non-match distribution (u-probabilities), and the excess agreement among
same-name pairs gives the match distribution (m-probabilities).

Each visit is compared only with its predecessor under each of a few blocking keys, and accepted
links are merged into connected components, so cost is linear in visits and no block is truncated.

Visits are partitioned by name, place or person, so each key is processed in one task after a
single shuffle. Hot keys that are too large for one task use a slower path with the same result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    collect_set,
    concat_ws,
    count_if,
    date_diff,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log10,
    lower,
    map_from_arrays,
    min_by,
    nullif,
    shiftright,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from labledger.config import (
    DEFAULT_RULES,
    PLACEHOLDER_PATIENT,
    PLACEHOLDER_PHYSICIAN,
    Rules,
)
from labledger.functions.text import bare_form, loose_form
from labledger.matching.edits import (
    find_one_edit_edges,
    explode_deletion_variants,
    explode_two_thirds_keys,
)
from labledger.matching.graph import connected_components, assign_unique_ids
from labledger.operators.audits import distinct_cancelled_names
from labledger.operators.classify import first_match
from labledger.operators.columns import union_by_name
from labledger.operators.dedup import first_row_per_key, row_digest
from labledger.operators.enrich import parse_order_time
from labledger.operators.joins import (
    semi_join,
    hot_key_condition,
    join_lookup,
    split_hot_keys,
)
from labledger.operators.ordered import SortedSlices
from labledger.operators.sizing import estimate_partition_count
from labledger.storage.scratch import materialize

VISIT_KEY = (
    "order_number",
    "patient_name",
    "physician_name",
    "facility_name",
    "order_date",
)
KNOWN_PLACEHOLDERS = (PLACEHOLDER_PATIENT, "Unknown", "Test")

# A name seen at more facilities than this per expected person is also treated as a placeholder.
_MAX_FACILITIES_PER_PERSON = 20
# A person is assumed to revisit at most this many facilities; each extra one implies a namesake.
_TYPICAL_FACILITIES_PER_PERSON = 2
# With fewer expected namesakes than this, the name alone outweighs any difference in place or time.
_UNIQUE_NAME_THRESHOLD = 0.001
# Pseudocount of other people assumed to share a first or last name that occurs in no other name.
_NAME_COUNT_SMOOTHING = 0.1
# Approximate number of likely typos per name: a deleted, repeated or substituted letter.
_TYPO_VARIANTS_PER_NAME = 100
# Approximate ratio of in-memory to stored size while visits are sorted and paired.
_DECOMPRESSION_FACTOR = 16

_COMPARISON_FEATURES = ("place", "gap")
_VISIT_ATTRIBUTES = ("form", "physician", "facility", "order_date")
_COMPARISON_COLUMNS = ("id", "namesakes", *_VISIT_ATTRIBUTES)
_VISIT_SORT_COLUMNS = ("order_date", "physician", "facility", "id")
_PLACE_BLOCKING_KEYS = (("physician",), ("facility",), ("physician", "facility"))


@dataclass(frozen=True)
class LinkageModel:
    """Fitted linkage parameters: the likelihood ratio (m/u) per feature value and the typo rate."""

    ratios: dict[str, dict[str, float]]
    slip_rate: float

    @classmethod
    def learn(cls, comparisons: DataFrame) -> LinkageModel:
        """Fit the model from the counts of the few hundred possible comparison patterns."""
        frequency_bucket = floor(log10("namesakes")).alias("commonness")
        patterns = (
            comparisons.groupBy("origin", frequency_bucket, *_COMPARISON_FEATURES)
            .count()
            .collect()
        )
        u_probs = _compute_smoothed_frequencies(
            patterns,
            [pattern["count"] * (pattern.origin == "chance") for pattern in patterns],
        )
        m_probs = _estimate_match_probabilities(patterns, u_probs)
        ratios = {
            feature: {
                value: m_probs[feature][value] / u_probs[feature][value]
                for value in u_probs[feature]
            }
            for feature in _COMPARISON_FEATURES
        }
        origin_counts = Counter()
        for pattern in patterns:
            origin_counts[pattern.origin] += pattern["count"]
        n_typos = origin_counts["slip"] / len(_PLACE_BLOCKING_KEYS)
        return cls(ratios, (n_typos + 1) / (n_typos + origin_counts["name"] + 2))

    def odds(self) -> Column:
        """Return the odds that the two visits in a comparison belong to the same person."""
        typo_factor = when(
            F.col("origin") == "slip", self.slip_rate / _TYPO_VARIANTS_PER_NAME
        ).otherwise(1.0)
        odds = typo_factor / F.col("namesakes")
        for feature, ratios in self.ratios.items():
            ratio_map = map_from_arrays(
                lit(["", *ratios]), lit([1.0, *ratios.values()])
            )
            odds *= ratio_map[F.col(feature)]
        return odds


def link_patient_records(
    dump: DataFrame,
    rules: Rules = DEFAULT_RULES,
    placeholders: Sequence[str] = KNOWN_PLACEHOLDERS,
    min_odds: float = 4.0,
) -> DataFrame:
    """Return one row per visit with the person it is linked to.

    A visit is a distinct order number, patient, physician, facility and date. ``person_name`` is
    the person's most frequent spelling, and ``person_id`` is a digest of their first visit, so it
    is stable as later orders arrive. Each visit with a placeholder name is a separate person.
    """
    visits = _build_visits(dump, rules)
    is_known_placeholder = F.col("form").isin(
        "", *(bare_form(lit(name)) for name in placeholders)
    )
    name_profiles = materialize(
        _profile_names(visits.filter(~is_known_placeholder)), "judged-names"
    )
    inferred_placeholders = materialize(
        name_profiles.filter("is_placeholder").drop("namesakes"), "placeholders"
    )
    if inferred_placeholders.isEmpty():
        visits = visits.withColumn("is_placeholder", lit(None).cast("boolean"))
    else:
        visits = join_lookup(visits, inferred_placeholders, ["form"])
    linkable_visits = visits.filter(
        ~is_known_placeholder & isnull("is_placeholder")
    ).select("id", *_VISIT_ATTRIBUTES)
    is_placeholder = coalesce("is_placeholder", is_known_placeholder, lit(True)).alias(
        "is_placeholder"
    )
    visits = visits.select("id", *VISIT_KEY, is_placeholder)

    comparisons = materialize(
        _build_comparisons(linkable_visits, name_profiles.drop("is_placeholder")),
        "comparisons",
    )
    edges = comparisons.filter(F.col("origin") != "chance")
    edges = edges.filter(LinkageModel.learn(comparisons).odds() >= min_odds)
    linked_visits = _add_person_attributes(visits, connected_components(edges))
    return linked_visits.select(
        *VISIT_KEY, "person_id", "person_name", "n_visits", "is_placeholder"
    )


def replace_patient_with_person_id(
    orders: DataFrame, linked_visits: DataFrame
) -> DataFrame:
    """Replace each order's patient name with its ``person_id`` for use in the audits."""
    dated_orders = orders.withColumn("order_date", F.col("order_ts").cast("date"))
    order_dates = materialize(
        dated_orders.select("order_date").distinct(), "order-days"
    )
    visits_on_order_dates = join_lookup(
        linked_visits, order_dates, ["order_date"], "left_semi"
    )
    joined = join_lookup(
        dated_orders, visits_on_order_dates.select(*VISIT_KEY, "person_id"), VISIT_KEY
    )
    return joined.withColumn("patient_name", F.col("person_id")).drop(
        "order_date", "person_id"
    )


def resolve_cancelled_persons(
    cancellations: DataFrame, linked_visits: DataFrame
) -> DataFrame:
    """Return a cancellation list with the ``person_id`` of everyone who used a cancelled name."""
    matched_visits = semi_join(
        linked_visits, distinct_cancelled_names(cancellations), ["patient_name"]
    )
    return matched_visits.select(F.col("person_id").alias("patient_name"))


def _build_visits(dump: DataFrame, rules: Rules) -> DataFrame:
    """Return distinct visits with an ``id`` and normalized comparison columns.

    Rows are clustered by patient name, so they compress well and get adjacent ids.
    """

    def hash_or_null(col: Column) -> Column:
        return when(col.isNotNull(), xxhash64(col))

    orders = dump.withColumn("order_date", parse_order_time(rules).cast("date"))
    is_hot_key = hot_key_condition(dump.select("patient_name"))
    salt = lit(0) if is_hot_key is None else when(is_hot_key, F.hash(*VISIT_KEY))
    orders = orders.select(*VISIT_KEY, salt.alias("salt"))
    orders = orders.repartition(
        estimate_partition_count(dump, _DECOMPRESSION_FACTOR), "patient_name", "salt"
    )
    visits = (
        orders.distinct().drop("salt").sortWithinPartitions("patient_name", *VISIT_KEY)
    )
    physician = nullif("physician_name", lit(PLACEHOLDER_PHYSICIAN))
    normalized_cols = {
        "form": bare_form(F.col("patient_name")),
        "physician": hash_or_null(loose_form(physician)),
        "facility": hash_or_null(F.col("facility_name")),
    }
    return assign_unique_ids(visits.withColumns(normalized_cols), "visits")


def _profile_names(visits: DataFrame) -> DataFrame:
    """Return each ``form`` with its expected ``namesakes`` and an inferred ``is_placeholder``."""
    max_facilities = _MAX_FACILITIES_PER_PERSON * (1 + F.col("namesakes"))
    return _estimate_namesakes(visits).select(
        "form",
        (F.col("own") > max_facilities).alias("is_placeholder"),
        greatest("namesakes", F.col("homes") - _TYPICAL_FACILITIES_PER_PERSON).alias(
            "namesakes"
        ),
    )


def _estimate_namesakes(visits: DataFrame) -> DataFrame:
    """Estimate how many other people share each name, assuming independent first and last names.

    Facility counts are a proxy for people: ``own`` is the number of facilities where the name
    occurs, and ``homes`` is the number where it occurs more than once.
    """
    facility_counts = F.count("*").alias("own"), count_if(F.col("count") > 1).alias(
        "homes"
    )
    name_counts = (
        visits.groupBy("form", "facility").count().groupBy("form").agg(*facility_counts)
    )
    name_parts = {
        "first": substring_index("form", " ", 1),
        "last": substring_index("form", " ", -1),
    }
    name_counts = enriched = materialize(name_counts, "names")
    namesakes = lit(1 / (name_counts.agg(F.sum("own")).first()[0] or 1))
    for part, part_expr in name_parts.items():
        part_counts = name_counts.select(part_expr.alias(part), "own")
        part_totals = materialize(
            part_counts.groupBy(part).agg(F.sum("own").alias(f"{part}_bearers")), part
        )
        enriched = enriched.withColumn(part, part_expr)
        enriched = join_lookup(
            enriched, part_totals, [part], "inner", part_counts.select(part)
        )
        namesakes *= F.col(f"{part}_bearers") - F.col("own") + _NAME_COUNT_SMOOTHING
    return enriched.select("form", "own", "homes", namesakes.alias("namesakes"))


def _build_comparisons(visits: DataFrame, name_profiles: DataFrame) -> DataFrame:
    """Compute comparison features for same-name, one-edit and random visit pairs."""
    regular_visits, skewed_visits = split_hot_keys(visits, visits.select("form"))
    pairs = [
        _pair_same_name_visits(regular_visits, name_profiles),
        _pair_typo_visits(visits, name_profiles),
    ]
    visit_attributes = regular_visits.select(*_VISIT_ATTRIBUTES)
    if skewed_visits is not None:
        pairs.append(
            _pair_skewed_name_visits(
                join_lookup(skewed_visits, name_profiles, ["form"], "inner")
            )
        )
        visit_attributes = visit_attributes.union(
            skewed_visits.select(*_VISIT_ATTRIBUTES).distinct()
        )
    return union_by_name(
        map(
            _compute_comparison_features,
            [*pairs, _pair_random_visits(visit_attributes)],
        )
    )


def _pair_same_name_visits(visits: DataFrame, name_profiles: DataFrame) -> DataFrame:
    """Pair each visit with the previous visit that has the same name.

    Where namesakes' visits may be interleaved, also pair it with the previous same-name visit
    under each place blocking key.
    """
    visit = struct(*_COMPARISON_COLUMNS)

    def previous_visit(place_cols: Sequence[str]) -> Column:
        previous = lag(visit).over(
            Window.partitionBy("form", *place_cols).orderBy(*_VISIT_SORT_COLUMNS)
        )
        for col_name in place_cols:
            previous = when(
                (F.col("namesakes") > _UNIQUE_NAME_THRESHOLD) & isnotnull(col_name),
                previous,
            )
        return struct(
            lit("place" if place_cols else "name").alias("origin"), previous.alias("a")
        )

    # Repartition by name once so the join and all four windows reuse the same shuffle.
    n_partitions = estimate_partition_count(visits, _DECOMPRESSION_FACTOR)
    visits, name_profiles = (
        df.repartition(n_partitions, "form") for df in (visits, name_profiles)
    )
    visits = visits.join(name_profiles.hint("merge"), "form")
    predecessors = array(*map(previous_visit, [(), *_PLACE_BLOCKING_KEYS])).alias(
        "neighbours"
    )
    pairs = visits.select(predecessors, visit.alias("b")).select(
        inline("neighbours"), "b"
    )
    return pairs.filter(isnotnull("a"))


def _pair_skewed_name_visits(visits: DataFrame) -> DataFrame:
    """Build the same pairs as ``_pair_same_name_visits`` for names too frequent for one task."""

    def add_blocking_key(
        df: DataFrame, origin: str, key_cols: Sequence[str]
    ) -> DataFrame:
        return df.dropna(subset=key_cols).select(
            lit(origin).alias("origin"),
            xxhash64(lit(",".join(key_cols)), *key_cols).alias("block"),
            *_COMPARISON_COLUMNS,
        )

    ambiguous_visits = visits.filter(F.col("namesakes") > _UNIQUE_NAME_THRESHOLD)
    blocks = [
        add_blocking_key(visits, "name", ["form"]),
        *(
            add_blocking_key(ambiguous_visits, "place", ["form", *place_cols])
            for place_cols in _PLACE_BLOCKING_KEYS
        ),
    ]
    pairs = (
        SortedSlices.of(union_by_name(blocks), ["block"], _VISIT_SORT_COLUMNS)
        .with_previous("a", _COMPARISON_COLUMNS)
        .rows
    )
    return pairs.filter("a.form = form").select(
        "origin", "a", struct(*_COMPARISON_COLUMNS).alias("b")
    )


def _pair_random_visits(visit_attributes: DataFrame) -> DataFrame:
    """Pair each visit with its predecessor in hash order, keeping pairs with different names.

    The leading hash bits define equal-width buckets, and visits are also paired across bucket
    boundaries. These pairs are only counted, so they need neither ids nor real namesake counts.
    """
    visit_hash = xxhash64(*_VISIT_ATTRIBUTES)
    n_partitions = estimate_partition_count(visit_attributes, _DECOMPRESSION_FACTOR)
    visit_attributes = visit_attributes.withColumn(
        "stretch", shiftright(visit_hash, 64 - (16 * n_partitions).bit_length())
    )
    dummy_cols = lit(None).cast("long").alias("id"), lit(1.0).alias("namesakes")
    visit = struct(visit_hash.alias("position"), *_VISIT_ATTRIBUTES, *dummy_cols)

    previous = lag("b").over(Window.partitionBy("stretch").orderBy("b.position"))
    visits = visit_attributes.repartition(n_partitions, "stretch").withColumn(
        "b", visit
    )
    in_bucket_pairs = visits.select(previous.alias("a"), "b")
    bucket_bounds = visits.groupBy("stretch").agg(
        F.min("b").alias("b"), F.max("b").alias("last")
    )
    boundary_pairs = bucket_bounds.select(
        lag("last").over(Window.orderBy("stretch")).alias("a"), "b"
    )
    return (
        union_by_name([in_bucket_pairs, boundary_pairs])
        .filter("a.form != b.form")
        .withColumn("origin", lit("chance"))
    )


def _pair_typo_visits(visits: DataFrame, name_profiles: DataFrame) -> DataFrame:
    """Pair the first visits of names that are one edit apart and share a physician or facility."""
    candidates = union_by_name(
        _find_typo_candidates(visits, place_col).withColumn("kind", lit(place_col))
        for place_col in ("physician", "facility")
    )
    candidates = candidates.groupBy("id", *_VISIT_ATTRIBUTES).agg(
        collect_set("kind").alias("kinds")
    )
    candidates = join_lookup(
        candidates, name_profiles, ["form"], "inner", visits.select("form")
    )
    candidates = materialize(candidates, "suspect-spellings")

    visit = struct(*_COMPARISON_COLUMNS)
    spellings = union_by_name(
        candidates.filter(array_contains("kinds", place_cols[0]))
        .dropna(subset=list(place_cols))
        .groupBy(
            xxhash64(lit(",".join(place_cols)), *place_cols).alias("place"), "form"
        )
        .agg(min_by("id", struct(*_VISIT_SORT_COLUMNS)).alias("id"))
        for place_cols in _PLACE_BLOCKING_KEYS
    )
    return (
        find_one_edit_edges(spellings, ["place"])
        .join(candidates.select(F.col("id").alias("left"), visit.alias("a")), "left")
        .join(candidates.select(F.col("id").alias("right"), visit.alias("b")), "right")
        .select(lit("slip").alias("origin"), "a", "b")
    )


def _find_typo_candidates(visits: DataFrame, place_col: str) -> DataFrame:
    """Return candidate visits for typo matching, blocked on ``place_col``.

    The result is a superset of the first visits of names that are one edit away from another
    name in the same block.
    """

    def filter_multi_name_blocks(df: DataFrame, *keys: str) -> DataFrame:
        block_window = Window.partitionBy(*keys, place_col)
        has_multiple_names = F.min("form").over(block_window) != F.max("form").over(
            block_window
        )
        return df.withColumn("is_shared", has_multiple_names).filter("is_shared")

    def filter_shared_variants(keyed_visits: DataFrame) -> DataFrame:
        return filter_multi_name_blocks(
            explode_deletion_variants(filter_multi_name_blocks(keyed_visits, "key")),
            "key",
            "remainder",
        )

    visits = visits.dropna(subset=[place_col])
    regular_visits, skewed_visits = split_hot_keys(visits, visits.select(place_col))
    regular_visits = regular_visits.repartition(
        estimate_partition_count(visits, _DECOMPRESSION_FACTOR), place_col
    )
    candidate_dfs = [filter_shared_variants(explode_two_thirds_keys(regular_visits))]
    if skewed_visits is not None:
        first_visits = first_row_per_key(
            skewed_visits, ["form", "physician", "facility"], *_VISIT_SORT_COLUMNS
        )
        keyed_visits = explode_two_thirds_keys(
            materialize(first_visits, "first-visits")
        )
        regular_keyed, skewed_keyed = split_hot_keys(
            keyed_visits, keyed_visits.select("key", place_col)
        )
        candidate_dfs += (
            [filter_shared_variants(regular_keyed)]
            if skewed_keyed is None
            else [filter_shared_variants(regular_keyed), skewed_keyed]
        )
    return union_by_name(df.select(visits.columns) for df in candidate_dfs)


def _add_person_attributes(visits: DataFrame, components: DataFrame) -> DataFrame:
    """Add person-level columns to each visit; a visit in no component is a separate person."""
    # Use a sort-merge join: there are nearly as many nodes as visits, so a broadcast won't help.
    linked_visits = visits.join(
        components.toDF("id", "component").hint("merge"), "id", "left"
    )
    linked_visits = linked_visits.withColumn(
        "component", coalesce("component", "id")
    ).drop("id")
    regular_visits, skewed_visits = split_hot_keys(
        linked_visits, components.select("component")
    )

    visit_sort_key = struct(
        isnull("order_date"), "order_date", row_digest(VISIT_KEY).alias("digest")
    )
    person_aggs = {
        "first_visit": F.min("first_use"),
        "person_name": min_by("patient_name", struct(-F.col("uses"), "patient_name")),
    }
    person_window = Window.partitionBy("component")
    spelling_key = ["component", "patient_name"]
    spelling_count = F.count("*").over(Window.partitionBy(*spelling_key))
    enriched = (
        regular_visits.repartition(
            estimate_partition_count(visits, _DECOMPRESSION_FACTOR), "component"
        )
        .withColumn("uses", spelling_count)
        .withColumn("first_use", visit_sort_key)
        .withColumn("n_visits", F.count("*").over(person_window))
        .withColumns(
            {name: agg.over(person_window) for name, agg in person_aggs.items()}
        )
    )
    if skewed_visits is not None:
        skewed_visits = materialize(skewed_visits, "linked-visits")
        persons = (
            skewed_visits.groupBy(*spelling_key)
            .agg(F.count("*").alias("uses"), F.min(visit_sort_key).alias("first_use"))
            .groupBy("component")
            .agg(
                F.sum("uses").alias("n_visits"),
                *(agg.alias(name) for name, agg in person_aggs.items()),
            )
        )
        persons = materialize(persons, "crowded-persons")
        enriched = union_by_name(
            [enriched, join_lookup(skewed_visits, persons, ["component"], "inner")]
        )
    person_id = lower(F.hex(substring("first_visit.digest", 1, 16)))
    return enriched.withColumn("person_id", person_id)


def _compute_comparison_features(pairs: DataFrame) -> DataFrame:
    """Compute the place agreement and date gap features for each pair of visits."""

    def agreement_level(col_name: str) -> Column:
        is_equal = F.col(f"a.{col_name}") == F.col(f"b.{col_name}")
        return first_match(
            [(is_equal, f"same {col_name}"), (~is_equal, f"other {col_name}")],
            f"unknown {col_name}",
        )

    gap_days = F.abs(date_diff("a.order_date", "b.order_date"))
    gap_buckets = [
        (gap_days <= 30, "days"),
        (gap_days <= 180, "months"),
        (gap_days > 180, "long"),
    ]
    return pairs.select(
        "origin",
        F.col("a.id").alias("left"),
        F.col("b.id").alias("right"),
        least("a.namesakes", "b.namesakes").alias("namesakes"),
        concat_ws(
            ", ", agreement_level("physician"), agreement_level("facility")
        ).alias("place"),
        first_match(gap_buckets, "unknown").alias("gap"),
    )


def _estimate_match_probabilities(
    patterns: list[Row], u_probs: dict[str, dict[str, float]]
) -> dict[str, dict[str, float]]:
    """Estimate the m-probabilities by expectation maximisation.

    Same-name pairs are modelled as a mixture of matches and non-matches. The match rate is
    estimated per order of magnitude of namesakes, so no rare names are needed to initialize it.
    """
    counts = [pattern["count"] * (pattern.origin == "name") for pattern in patterns]
    expected_matches = [
        n / (1 + 10.0**pattern.commonness) for pattern, n in zip(patterns, counts)
    ]
    for _ in range(50):
        m_probs, match_totals, non_match_totals = (
            _compute_smoothed_frequencies(patterns, expected_matches),
            Counter(),
            Counter(),
        )
        for pattern, n, n_matches in zip(patterns, counts, expected_matches):
            match_totals[pattern.commonness] += n_matches
            non_match_totals[pattern.commonness] += n - n_matches
        for i, pattern in enumerate(patterns):
            odds = (match_totals[pattern.commonness] + 0.5) / (
                non_match_totals[pattern.commonness] + 0.5
            )
            odds *= math.prod(
                m_probs[feature][pattern[feature]] / u_probs[feature][pattern[feature]]
                for feature in _COMPARISON_FEATURES
            )
            expected_matches[i] = counts[i] * odds / (1 + odds)
    return _compute_smoothed_frequencies(patterns, expected_matches)


def _compute_smoothed_frequencies(
    patterns: list[Row], weights: list[float]
) -> dict[str, dict[str, float]]:
    """Return the relative frequency of each feature value, smoothed to avoid zero probabilities."""
    frequencies = {}
    for feature in _COMPARISON_FEATURES:
        counts = Counter({pattern[feature]: 0.5 for pattern in patterns})
        for pattern, weight in zip(patterns, weights):
            counts[pattern[feature]] += weight
        frequencies[feature] = {
            value: count / counts.total() for value, count in counts.items()
        }
    return frequencies
