"""Queries that run the corpus operators with production parameters on a data directory's tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``quality`` and
``toxic`` for a subset of documents; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from labledger.llm.backoff import score_leave_one_out
from labledger.llm.batches import text_or_empty
from labledger.llm.embedding_dedup import find_embedding_components
from labledger.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from labledger.llm.groups import DEDUP_COLUMNS
from labledger.llm.language import fit_language_model, identify_languages
from labledger.llm.mixing import WILDCARD, DomainWeights, MixtureConfig, mix_sources
from labledger.llm.packing import split_into_pieces, pack_pieces
from labledger.llm.quality import fit_quality_model, score_quality
from labledger.llm.simhash import find_simhash_components
from labledger.llm.token_counts import LINE_PATTERN, count_by_pattern
from labledger.llm.toxicity import fit_toxicity_model, score_toxicity
from labledger.sources.tables import TableCatalog

SEQUENCE_TOKENS = 1024

# Targets the corpus's token count, upweighting lower-resource languages and curated sources.
DEFAULT_MIXTURE = MixtureConfig(
    {
        "web": DomainWeights(
            0.5,
            languages={"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.12, WILDCARD: 0.03},
            sources={"src0": 4, **{f"src{n}": 1 for n in range(1, 10)}, WILDCARD: 1},
        ),
        "books": DomainWeights(
            0.3,
            languages={"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.19, WILDCARD: 0.01},
            sources={f"src{n}": 1 for n in range(10, 16)},
        ),
        "science": DomainWeights(
            0.2,
            languages={"en": 0.7, "de": 0.1, "fr": 0.1, "es": 0.09, WILDCARD: 0.01},
            sources={"src16": 4, "src17": 2, "src18": 1, "src19": 1},
        ),
    },
    max_epochs=2,
    seed=42,
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and connected component within its label."""
    vectors = TableCatalog(spark, data_dir).read("embeddings")
    return find_embedding_components(vectors, min_cosine=0.98, within="label")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _load_documents(spark, data_dir)
    model = fit_quality_model(docs, _load_training_labels(spark, data_dir, "quality"))
    return _apply_threshold(score_quality(docs, model), threshold=0.5)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_leave_one_out(_load_documents(spark, data_dir), order=3, backoff=0.4)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line, tokenizing each document as a whole."""
    return count_by_pattern(
        _load_documents(spark, data_dir), LINE_PATTERN, rule="majority"
    ).drop("name")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by ``DEFAULT_MIXTURE``, with one row per document and epoch."""
    return mix_sources(_load_documents(spark, data_dir), DEFAULT_MIXTURE)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    return mark_exact_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id", *DEDUP_COLUMNS, digest
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    is_held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _load_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _apply_threshold(score_toxicity(docs, model), threshold=0.7)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    components = find_simhash_components(
        _load_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return build_packing_manifest(_load_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with a CRC32 checksum."""
    pieces = split_into_pieces(docs, SEQUENCE_TOKENS, end_id=0)
    checksummed_df = pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).read("documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = (
        TableCatalog(spark, data_dir).read("labels").filter(~_in_fold(1, n_folds=3))
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(1, n_folds=3).alias("held_out"), "score", predicted
    )
