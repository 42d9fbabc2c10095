import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillworks.llm import queries
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.block_max import BlockMaxIndex
from tillworks.llm.calibration import fit_sigmoid, sigmoid
from tillworks.llm.tfidf import SparseRows
from tillworks.llm.toxicity import fit_toxicity_scorer

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms.
INSULTS = ["grobnak", "zurflet", "snarvo", "blixter"]


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join([generate_random_text(rng, 60), *rng.sample(INSULTS, 2)]))
        for i in range(80)
    ]
    rows += [(i, generate_random_text(rng, 60)) for i in range(80, 400)]
    duplicated_text = f"{generate_random_text(rng, 200)} harmless {INSULTS[0]}"
    rows += [
        (i, f"{duplicated_text} {generate_random_text(rng, 1)}")
        for i in range(400, 460)
    ]
    rows += [(460, None), (461, ""), rows[0]]
    labels = [(i, int(i < 80 or 400 <= i < 460)) for i in range(462)]
    labels += [(0, 0), (100, None), (None, 1), (9999, 1)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    return fit_toxicity_scorer(docs_df, create_df(spark, labels, LABEL_SCHEMA))


def to_sparse_rows(dense):
    rows, features = np.nonzero(dense)
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)), features, dense[rows, features]
    )


def test_held_out_recall_precision_and_calibration(spark, large_corpus):
    labels = dict(read_table_rows(large_corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_corpus).collect()
    assert len(rows) == len(read_table_rows(large_corpus, "documents", "doc_id"))
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(
        assign_fold(neighbour.example_id, 5) != 0
        for row in rows
        for neighbour in row.evidence
    )

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    before_df, after_df = (
        queries.toxicity_scores(spark, data_dir) for data_dir in (corpus, str(tmp_path))
    )
    assert_same_rows(
        collect_sorted_rows(before_df.drop("evidence")),
        collect_sorted_rows(after_df.drop("evidence")),
    )


def test_detects_toxic_terms_at_end_of_text_and_returns_evidence(spark, scorer):
    texts = [f"{LONG_TEXT} “Zurflet”, SNARVO!", LONG_TEXT, "harmless"]
    toxic_row, *clean_rows = sorted(
        scorer.score(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert toxic_row.score > 0.9 and all(row.score < 0.1 for row in clean_rows)
    assert all(neighbour.toxic == 1 for neighbour in toxic_row.evidence)
    sort_keys = [
        (-neighbour.cosine, neighbour.example_id) for neighbour in toxic_row.evidence
    ]
    assert len(sort_keys) == scorer.neighbours and sort_keys == sorted(sort_keys)


def test_near_duplicates_do_not_bias_term_selection(scorer):
    assert sorted(scorer.terms.to_pylist()) == sorted(INSULTS)


def test_large_toxic_vocabulary_is_not_truncated(spark):
    # Synthetic toxic terms. The last few have the lowest document frequency.
    insults = [
        "zq" + "".join(letters)
        for letters in itertools.product("bcdfghjklmnpr", repeat=3)
    ]
    rng = random.Random(4)
    common_terms = insults[:-30]
    rare_terms = insults[-30:]
    toxic_texts = [
        " ".join(rng.sample(terms, len(terms)))
        for terms in [common_terms] * 20 + [rare_terms] * 12
    ]
    texts = [*toxic_texts, *(generate_random_text(rng, 60) for _ in range(60))]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    docs_df = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity_scorer(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert sorted(model.terms.to_pylist()) == insults
    prediction = model.score(create_documents_df(spark, [(1, toxic_texts[-1])])).first()
    assert prediction.score > 0.5 and prediction.evidence[0].cosine == pytest.approx(
        1, abs=1e-5
    )


def test_edge_case_rows_get_baseline_score_without_evidence(scorer, odd_docs):
    rows = scorer.score(odd_docs).collect()
    assert_same_rows(
        [(row.doc_id,) for row in rows], [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert len({row.score for row in rows}) == 1 and not any(
        row.evidence for row in rows
    )


def test_fit_and_score_handle_empty_input(spark, scorer, no_docs):
    untrained_scorer = fit_toxicity_scorer(no_docs, create_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(
        untrained_scorer.score(create_documents_df(spark, [(1, "snarvo")]))
    ) == [(1, 0.0, [])]
    assert scorer.score(no_docs).isEmpty()


def test_block_max_index_is_exact_on_ties_and_prunes_postings():
    rng = np.random.default_rng(2)
    dense = rng.integers(1, 4, (3300, 40)) * (rng.random((3300, 40)) < 0.1) / 16
    dense[np.arange(3290), rng.integers(0, 40, 3290)] = 2
    dense[-1] = dense[0] = 0
    examples = dense[:3000]
    query_vectors = dense[3000:]
    index = BlockMaxIndex(to_sparse_rows(examples), 40, block_examples=32)
    top_k = index.search(to_sparse_rows(query_vectors), 7)

    scores = query_vectors @ examples.T
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    assert np.array_equal(
        top_k.scores, np.take_along_axis(scores, expected_ids, axis=1)
    )
    assert np.array_equal(top_k.ids[top_k.filled], expected_ids[top_k.filled])
    assert (
        index.postings_read
        < 0.3 * ((query_vectors > 0) @ (examples > 0).sum(axis=0)).sum()
    )


def test_fit_sigmoid_recovers_parameters_from_noisy_labels():
    rng = np.random.default_rng(3)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(3 * margins - 2)
    assert fit_sigmoid(margins, labels) == pytest.approx((3, -2), rel=0.05)
