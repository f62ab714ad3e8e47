"""Test the positive-unlabelled quality classifier against held-out labels."""

import zlib
from statistics import fmean

import pytest

from salesops.llm.quality import score_quality, train_quality_model
from salesops.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_ROWS, read_column_by_id, documents
from tests.support import values


def test_held_out_recall_is_high_for_both_classes(spark, sample_data):
    sample = str(sample_data / "sf0.1")
    labels = read_column_by_id(sample, "labels", "quality")
    rows = quality_scores(spark, sample).collect()
    assert len(rows) == len(read_column_by_id(sample))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(predicted == label for predicted in predictions) >= 0.98


def test_estimates_positive_class_prior(spark, sample):
    labels = read_column_by_id(sample, "labels", "quality")
    texts = read_column_by_id(sample)
    positives = [texts[doc_id] for doc_id, label in labels.items() if label]
    # Deliberately corrupt the positive texts to create negative examples.
    negatives = [" ## ".join(text.upper().split()) for text in positives]
    docs = documents(spark, enumerate(positives + negatives))
    model = train_quality_model(
        docs, docs.where(f"doc_id < {len(positives)} AND doc_id % 2 = 0")
    )
    assert model.prior == pytest.approx(0.5, abs=0.04)
    accuracy_df = score_quality(docs, model).selectExpr(
        f"avg(int((score >= 0.5) = (doc_id < {len(positives)})))"
    )
    assert accuracy_df.first()[0] > 0.97


def test_scores_edge_case_rows_from_text_only(spark, odd_docs):
    trusted_df = spark.createDataFrame([(6,), (6,), (None,), (404,)], "doc_id long")
    scores = score_quality(
        odd_docs, train_quality_model(odd_docs, trusted_df, prior=0.25)
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[1] == pytest.approx(score_by_id[2]) and score_by_id[
        6
    ] == pytest.approx(score_by_id[7])
    assert score_by_id[8] < 0.5 < score_by_id[7]


def test_scores_are_neutral_without_trusted_documents(odd_docs, no_docs):
    model = train_quality_model(no_docs, no_docs)
    assert set(values(score_quality(odd_docs, model), "score")) == {0.5}
    assert score_quality(no_docs, model).isEmpty()
