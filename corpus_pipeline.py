"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Outputs are checkpointed to Parquet, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns,
whatever their names. Every stage processes texts of any length without truncation, accepts null
and duplicate ids, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labledger.llm.exact_dedup import drop_exact_duplicates
from labledger.llm.language import fit_language_model, filter_by_language_score
from labledger.llm.mixing import sample_mixture_rows
from labledger.llm.queries import DEFAULT_MIXTURE, build_packing_manifest
from labledger.llm.simhash import drop_near_duplicates
from labledger.sources.tables import TableCatalog
from labledger.storage.scratch import ScratchTable


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled rows, relabel all rows, and drop unclassified ones.

    Texts that are null, empty or contain no letters are dropped, as are ties between languages.
    Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Identical rows collapse to one, and null
    texts are treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of similar SimHash fingerprints.

    Keeps the smallest id. Identical rows collapse to one, and null and empty texts form a single
    cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that the sources match the mixture weights.

    A null language or source is grouped with those the mixture does not list, and a null or empty
    text counts as one token. Duplicate rows get the same sampling decision.
    """
    return sample_mixture_rows(docs, DEFAULT_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a training sequence.

    A null or empty text contributes only its end-of-document token. Duplicate rows are packed
    separately.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    (name, stage), *remaining_stages = STAGES
    checkpoint = ScratchTable(
        stage(spark, TableCatalog(spark, sf_dir).read("documents"), sf_dir), name
    )
    for name, stage in remaining_stages:
        checkpoint = checkpoint.replaced_by(stage(spark, checkpoint.rows, sf_dir), name)
    return checkpoint.rows
