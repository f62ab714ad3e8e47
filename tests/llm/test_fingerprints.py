"""Test fingerprint estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from salesops.llm import fingerprints
from salesops.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_shingles, words_of
from tests.support import get_formatted_plan


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def compute_sketch_estimates(spark, first, second, k=fingerprints.SKETCH_SIZE):
    pair_df = spark.createDataFrame([(first, second)], "a string, b string")
    a, b = col("a"), col("b")
    sketches_df = pair_df.select(
        fingerprint(a, k).alias("a"), fingerprint(b, k).alias("b")
    )
    return sketches_df.select(
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_shingles(
            fingerprints.merge_sketches(a, b, k), k
        ),
    ).first()


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (
            make_numbered_words(0, 24),
            make_numbered_words(10, 44).upper(),
            (10 / 40, 10 / 20, 40),
        ),
        (None, " ", (1, 1, 0)),
        ("", "word", (0, 1, 1)),
        ("word", None, (0, 0, 1)),
        ("a bc", "ab c", (0, 0, 2)),
    ],
)
def test_estimates_are_exact_for_small_texts(spark, first, second, expected):
    assert compute_sketch_estimates(spark, first, second) == expected


def test_estimates_are_within_tolerance_for_large_texts(spark):
    actual = compute_sketch_estimates(
        spark, make_numbered_words(0, 10_004), make_numbered_words(4000, 20_004), k=1024
    )
    assert tuple(actual) == pytest.approx((0.3, 0.6, 20_000), rel=0.12)
    assert (
        compute_sketch_estimates(
            spark, "one tiny part", make_numbered_words(0, 20_000)
        )[1]
        is None
    )


def test_merging_overlapping_chunks_matches_full_text_fingerprint(spark):
    chunks = [
        (1, make_numbered_words(start, start + 504)) for start in range(0, 2000, 500)
    ] * 2
    sketches_df = fingerprint_documents(documents(spark, [*chunks, (None, None)]))
    full_fingerprint = (
        fingerprint_documents(documents(spark, [(1, make_numbered_words(0, 2004))]))
        .first()
        .fingerprint
    )
    merged_df = merge_fingerprints(
        sketches_df.withColumnRenamed("doc_id", "hash"), ["hash"]
    )
    assert dict(merged_df.collect()) == {1: full_fingerprint, None: []}
    assert len(full_fingerprint) == fingerprints.SKETCH_SIZE


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(odd_docs, no_docs):
    result_df = fingerprint_documents(odd_docs)
    assert not {"Python", "Arrow", "Exchange"} & set(
        get_formatted_plan(result_df).split()
    )
    shingle_counts = {
        doc_id: len(make_shingles(words_of(text), 5)) for doc_id, text in EDGE_CASE_ROWS
    }
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.n_shingles for row in rows} == pytest.approx(
        shingle_counts, rel=0.25
    )
    assert fingerprint_documents(no_docs).isEmpty()
