"""Test the named corpus queries and the pipeline on the sample tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from labledger.definitions import sql_definition
from labledger.llm import queries
from labledger.storage.scratch import materialize
from tests.helpers import assert_same_table, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

QUERIES = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.backoff_scores,
    queries.line_token_counts,
    queries.mixed_corpus,
    queries.simhash_duplicates,
    queries.packed_pieces,
    queries.embedding_duplicates,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run all queries concurrently, joining results that have a ``doc_id`` to the labelled documents."""
    docs, labels = (
        pd.read_parquet(folder / f"{name}.parquet") for name in ("documents", "labels")
    )
    labelled_docs = docs.merge(labels, how="left")

    def run_query(query):
        df = query(spark.newSession(), str(folder)).toArrow().to_pandas()
        return df.merge(labelled_docs, how="left") if "doc_id" in df else df

    with ThreadPoolExecutor(3) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES)))


def held_out(df, fold, n_folds):
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in df.doc_id
    ]
    assert df.held_out.tolist() == is_held_out and df.score.between(0, 1).all()
    assert df.doc_id.is_unique and len(df) == 10_000
    return df[df.held_out]


def test_held_out_quality_accuracy_per_class(results):
    df = held_out(results[queries.quality_scores], 1, 3).dropna(subset="quality")
    assert (df.predicted == df.quality).groupby(df.quality).mean().min() >= 0.97


def test_held_out_toxicity_recall_and_false_positive_rate(results):
    df = held_out(results[queries.toxicity_scores], 1, 3).dropna(subset="toxic")
    flagged_rate = df.groupby("toxic").predicted.mean()
    assert flagged_rate[1] >= 0.9 and flagged_rate[0] <= 0.005


def test_held_out_language_accuracy(results):
    df = held_out(results[queries.language_predictions], 2, 4)
    assert (df.lang_pred == df.lang).mean() >= 0.995


def test_duplicated_texts_have_lower_perplexity(results):
    df = results[queries.backoff_scores]
    median_perplexity = df.groupby(df.text.duplicated(keep=False)).perplexity.median()
    assert (
        len(df) == 10_000
        and median_perplexity[True] < 10 < 100 < median_perplexity[False]
    )


def test_line_token_counts_match_packed_pieces(results, encode):
    lines = results[queries.line_token_counts]
    pieces = results[queries.packed_pieces]
    tokens_per_doc = pieces.groupby("doc_id").length.sum()
    assert (lines.groupby("doc_id").n_tokens.sum() + 1).equals(tokens_per_doc)
    assert tokens_per_doc.sum() > 0.995 * 1024 * pieces.sequence_id.nunique()
    for piece in pieces.sample(100, random_state=0).itertuples():
        ids = [*encode(piece.text).ids, 0][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_mixture_matches_configured_domain_weights(results):
    tokens_per_domain = results[queries.mixed_corpus].groupby("domain").n_tokens.sum()
    expected = {
        name: domain.weight for name, domain in queries.DEFAULT_MIXTURE.domains.items()
    }
    assert dict(tokens_per_domain / tokens_per_domain.sum()) == pytest.approx(
        expected, abs=0.01
    )


def test_duplicate_texts_share_a_component_and_every_vector_is_assigned_one(results):
    df = results[queries.simhash_duplicates]
    assert df.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (df.groupby("text").component_id.nunique() == 1).all()
    vectors = results[queries.embedding_duplicates]
    assert len(vectors) == 2000 and (vectors.component_id <= vectors.vec_id).all()


def test_exact_duplicates_match_sql_definition(spark, folder):
    expected = run_sql(sql_definition("exact_duplicates"), folder)
    assert_same_table(queries.exact_duplicates(spark, str(folder)), expected)


def test_each_pipeline_stage_outputs_expected_documents(spark, data_root):
    folder = data_root / "sf0.001"
    sample = pd.read_parquet(folder / "documents.parquet").drop(columns="n_chars")
    text = max(sample.text, key=len)
    injected_duplicates = [
        (801, text.replace(" ", "\n"), "en", "a"),
        (802, f"{text} more", "en", "a"),
    ]
    rows = [*sample.itertuples(index=False), *injected_duplicates, *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows))
    ids_by_stage = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(folder)), name)
        ids_by_stage.append(
            collect_rows(
                docs.where("start = 0") if name == "packing" else docs, "doc_id"
            )
        )

    identified, exact_deduped, near_deduped, mixed, packed = ids_by_stage
    assert {(doc_id,) for doc_id in [*sample.doc_id, 801, 802]} <= identified.keys()
    assert not {(901,), (902,), (903,), (906,)} & identified.keys()
    assert (
        (801,) in identified - exact_deduped
        and (802,) in exact_deduped - near_deduped
        and near_deduped <= exact_deduped <= identified
    )
    assert (
        mixed.keys() <= near_deduped.keys()
        and max(mixed.values()) == 2
        and packed == mixed
    )


def test_pipeline_handles_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
