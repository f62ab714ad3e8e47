"""Test lattice scores against a brute-force enumeration of all segmentations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from salesops.llm import lm_scoring
from salesops.llm.lattice import END, Lattice, Vocabulary
from salesops.llm.lm_scoring import score_documents
from salesops.llm.queries import SUBWORD_VOCABULARY, document_likelihoods
from salesops.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, read_column_by_id, documents, words_of


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(SUBWORD_VOCABULARY))


def enumerate_segmentations(data, piece_probs):
    """Yield every segmentation of `data` into vocabulary pieces, with its probability."""
    if not data:
        yield [], 1.0
    for end in range(1, len(data) + 1):
        if data[:end] in piece_probs:
            for pieces, prob in enumerate_segmentations(data[end:], piece_probs):
                yield [data[:end], *pieces], piece_probs[data[:end]] * prob


def compute_marginal_probability(word, piece_probs):
    return sum(
        prob for _, prob in enumerate_segmentations(f" {word}".encode(), piece_probs)
    )


def expected_uses(words, piece_probs):
    counts = Counter()
    for word in words:
        total = compute_marginal_probability(word, piece_probs)
        for pieces, prob in enumerate_segmentations(f" {word}".encode(), piece_probs):
            for piece in pieces:
                counts[piece] += prob / total
    return np.array([counts[piece] for piece in piece_probs])


def test_forward_backward_sums_over_all_segmentations(vocabulary):
    words = ["a", "unhappier", "größe", "日本", "\U0001f9ea", "x\x00y", END]
    piece_probs = dict(zip(vocabulary.pieces, vocabulary.probabilities))
    lattice = Lattice(pa.array(words), vocabulary, np.log(vocabulary.probabilities))
    assert lattice.log_likelihoods() == pytest.approx(
        [math.log(compute_marginal_probability(w, piece_probs)) for w in words]
    )
    assert np.allclose(
        lattice.expected_uses(np.ones(len(words))), expected_uses(words, piece_probs)
    )
    assert sum(piece_probs.values()) == pytest.approx(1)


def test_model_is_fitted_on_training_documents_only(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BROADCAST_WORDS", 2)
    texts = {1: "The cat sat", 2: "the cats\nthe end", 3: None, 4: "unseen cat"}
    tokens = {doc_id: [*words_of(text), END] for doc_id, text in texts.items()}
    initial_probs = dict(zip(vocabulary.pieces, vocabulary.probabilities))
    piece_counts = expected_uses(tokens[1] + tokens[2] + tokens[3], initial_probs)
    piece_counts += lm_scoring.PRIOR_PIECES * vocabulary.probabilities
    fitted_probs = dict(zip(initial_probs, piece_counts / piece_counts.sum()))
    expected = {
        doc_id: sum(
            math.log10(compute_marginal_probability(t, fitted_probs))
            for t in doc_tokens
        )
        for doc_id, doc_tokens in tokens.items()
    }
    result_df = score_documents(
        documents(spark, texts.items()), vocabulary, col("doc_id") == 4, 1
    )
    assert dict(result_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


def test_sample_token_counts_baseline_score_and_gain_from_fitting(
    spark, sample, vocabulary, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_WORDS", 1000)
    tokens = {
        doc_id: [*words_of(text), END]
        for doc_id, text in read_column_by_id(sample).items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = train_counts.total()
    smoothed_total = total + 0.1 * (len(train_counts) + 1)
    rows = document_likelihoods(spark, sample).collect()
    assert len(rows) == len(tokens)
    for doc_id, *counts, baseline, _ in rows:
        assert counts == [
            doc_id in held_out_ids,
            len(tokens[doc_id]),
            sum(t in train_counts for t in tokens[doc_id]),
            total,
        ]
        assert baseline == pytest.approx(
            sum(
                math.log10((train_counts[t] + 0.1) / smoothed_total)
                for t in tokens[doc_id]
            )
        )

    held_out_tokens = pa.array(
        token for doc_id in held_out_ids for token in tokens[doc_id]
    )
    unfitted_log_likelihood = (
        Lattice(held_out_tokens, vocabulary, np.log(vocabulary.probabilities))
        .log_likelihoods()
        .sum()
    )
    assert sum(
        row.score for row in rows if row.held_out
    ) > 0.7 * unfitted_log_likelihood / math.log(10)


def test_handles_edge_case_rows_without_training_data_and_empty_input(
    odd_docs, no_docs, vocabulary
):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(words_of(text)) + 1
    rows = score_documents(odd_docs, vocabulary, lit(True)).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert all(
        row.n_known == row.train_tokens == 0 and -math.inf < row.score < 0
        for row in rows
    )
    assert score_documents(no_docs, vocabulary, lit(None)).isEmpty()
