"""Exact edit distance joins that find typo variants without comparing all pairs.

An edit inserts, deletes or substitutes one character. Two strings k edits apart become equal after
deleting at most k characters from each, so only strings that share a deletion variant are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from labledger.operators.columns import union_by_name
from labledger.operators.joins import join_lookup
from labledger.operators.sizing import repartition_if_needed
from labledger.storage.scratch import materialize

# A string has about length^2 / 2 two-deletion variants. Strings longer than this are blocked on
# their thirds instead, since two edits leave at least one third intact.
_MAX_DELETION_LENGTH = 64
# A third shared by more than this many strings on both sides is a hot key. It is removed from
# those strings, and the rest is split again until it is no longer than the length below.
_CROWDED = 16
_MAX_REST_DELETION_LENGTH = 12


def find_one_edit_edges(texts: DataFrame, block_cols: Sequence[str] = ()) -> DataFrame:
    """Return edges between the ``id`` values of distinct ``form`` strings one edit apart.

    Within each block of ``block_cols``, the connected components match those of the full one-edit
    graph, but strings that are all one edit from each other link to one representative rather than
    pairwise. The alphabet size bounds how many strings share a deletion variant, so window
    partitions do not grow with block size.
    """
    position = col("position")
    variants = explode_deletion_variants(repartition_if_needed(texts, growth=20))
    # Two 64-bit hashes are cheap to shuffle, and together make collisions negligible.
    hash_cols = [
        xxhash64(lit(n), *block_cols, "remainder").alias(f"cell{n}") for n in (1, 2)
    ]

    variant_window = Window.partitionBy("cell1", "cell2")
    full_text_id = F.min(when(position == 0, col("id"))).over(variant_window)
    same_position_id = F.min("id").over(
        variant_window.orderBy(position).rangeBetween(0, 0)
    )
    edges = variants.select("id", position, *hash_cols).select(
        col("id").alias("left"), coalesce(full_text_id, same_position_id).alias("right")
    )
    return edges.filter("left != right")


def explode_deletion_variants(texts: DataFrame) -> DataFrame:
    """Explode ``form`` into the ``remainder`` after deleting each ``position`` (0 deletes none)."""
    position = col("position")
    remainder = when(position == 0, col("form")).otherwise(
        _delete_char("form", position)
    )
    exploded = texts.withColumn("position", _explode_range(0, F.length("form")))
    return exploded.withColumn("remainder", remainder)


def explode_two_thirds_keys(texts: DataFrame) -> DataFrame:
    """Explode each row into about four blocking keys; forms one edit apart share a ``key``.

    One edit leaves two thirds of a string intact, measured from its ends. The shorter string in a
    pair determines the length of a third.
    """
    length = F.length("form")
    third_length = col("_third")
    n_leading = col("_n_leading")
    affixes = F.left("form", third_length * n_leading), F.right(
        "form", third_length * (2 - n_leading)
    )
    return (
        texts.withColumn(
            "_third",
            _explode_range(((length - 1) / 3).cast("int"), (length / 3).cast("int")),
        )
        .withColumn("_n_leading", _explode_range(0, 2))
        .select(*texts.columns, xxhash64(n_leading, *affixes).alias("key"))
    )


def find_pairs_within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all left and right ``form`` pairs within two edits, with their ``distance``."""
    distance = levenshtein("left_form", "right_form", 2).alias("distance")
    return (
        generate_candidate_pairs(left, right)
        .select("*", distance)
        .filter("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a ``left_form``, ``right_form`` row for each blocking key match between two strings.

    ``size`` is the right string's length, so left strings are expanded to every size within two.
    """
    initial_cols = {"rest": col("form"), "key": lit(0).cast("long")}
    length = F.length("form")
    sides = [
        side.select("form")
        .distinct()
        .withColumns(initial_cols | {"is_left": lit(tolerance > 0)})
        .withColumn("size", _explode_range(length - tolerance, length + tolerance))
        for side, tolerance in ((left, 2), (right, 0))
    ]
    keys = union_by_name(
        part.select("is_left", "form", "key")
        for part in _generate_blocking_keys(union_by_name(sides))
    )
    left_keys = keys.filter("is_left").select(col("form").alias("left_form"), "key")
    right_keys = keys.filter("NOT is_left").select(
        col("form").alias("right_form"), "key"
    )
    # Force a sort-merge join: Spark would size the keys from their input and broadcast them.
    return left_keys.join(right_keys.hint("merge"), "key").drop("key")


def _generate_blocking_keys(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield blocking keys that cover every close pair, splitting hot keys from common substrings."""
    texts = materialize(texts, "forms")
    max_length = _MAX_DELETION_LENGTH
    while True:
        yield _generate_deletion_keys(texts.filter(col("size") <= max_length))
        long_texts = texts.filter(col("size") > max_length)
        if long_texts.isEmpty():
            return
        thirds = materialize(_move_thirds_to_key(long_texts), "thirds")
        min_side_count = least(count_if("is_left"), count_if(~col("is_left"))).alias(
            "n_each"
        )
        hot_keys = (
            thirds.groupBy("key").agg(min_side_count).filter(col("n_each") > _CROWDED)
        )
        hot_keys = materialize(hot_keys.select("key"), "crowded")
        yield join_lookup(thirds, hot_keys, ["key"], "left_anti")
        texts = materialize(
            join_lookup(thirds, hot_keys, ["key"], "left_semi"), "rests"
        )
        max_length = _MAX_REST_DELETION_LENGTH


def _generate_deletion_keys(texts: DataFrame) -> DataFrame:
    """Generate a key per deletion of up to two characters. Deleting past the end is a no-op."""
    end = F.length("rest") + 1
    one_deletion = repartition_if_needed(
        texts.drop("size").distinct(), growth=100
    ).withColumn("first", _explode_range(1, end))
    one_deletion = one_deletion.withColumn(
        "shorter", _delete_char("rest", col("first"))
    )
    two_deletions = one_deletion.withColumn("second", _explode_range(col("first"), end))
    return two_deletions.withColumn(
        "key", xxhash64("key", _delete_char("shorter", col("second")))
    )


def _move_thirds_to_key(texts: DataFrame) -> DataFrame:
    """Move each third of ``rest`` into the key, allowing a shift of up to two in left strings.

    Removing an intact third from both strings of a pair does not increase their edit distance.
    """
    size = col("size")
    third = col("third")
    max_shift = when(col("is_left"), 2).otherwise(0)
    start = (size * third / 3).cast("int")
    end = (size * (third + 1) / 3).cast("int")
    position = start + col("offset") + 1
    width = end - start
    updated_cols = {
        "key": xxhash64("key", size, third, substring("rest", position, width)),
        "rest": overlay("rest", lit(""), position, width),
        "size": size - width,
    }
    return (
        texts.withColumn("third", _explode_range(0, 2))
        .withColumn("offset", _explode_range(-max_shift, max_shift))
        .filter(position.between(1, F.length("rest") - width + 1))
        .withColumns(updated_cols)
        .select(texts.columns)
        .distinct()
    )


def _explode_range(first: int | Column, last: int | Column) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _delete_char(col_name: str, position: Column) -> Column:
    return overlay(col_name, lit(""), position, 1)
