"""Test the n-gram Jaccard similarity join against brute force and its reference SQL."""

import random

import duckdb
import pytest

from salesops.llm.jaccard_join import drop_near_duplicates, similar_documents
from salesops.llm.queries import SIMILAR_DOCUMENT_GROUPS_SQL, similar_document_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    brute_force_neighbors,
    generate_random_words,
    make_shingles,
    label_connected_components,
    words_of,
)
from tests.support import to_multiset


def brute_force_jaccard_join(rows, width, threshold_pct):
    shingle_sets = {
        doc_id: make_shingles(words_of(text), width)
        for doc_id, text in rows
        if doc_id is not None
    }
    neighbors = brute_force_neighbors(
        shingle_sets, lambda a, b: 0 < threshold_pct * len(a | b) <= 100 * len(a & b)
    )
    labels = label_connected_components(neighbors)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def corpus():
    """Near-threshold clusters, a transitive chain, duplicates, a shared passage and short texts."""
    rng = random.Random(1)
    passage = generate_random_words(rng, 30)
    texts = []
    for size in (20, 60, 150):
        base = passage + generate_random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 3))[: -rng.randint(1, 9)]
            for _ in range(40)
        ]
    chain = generate_random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        passage + generate_random_words(rng, rng.randint(0, 8)) for _ in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randint(0, 7)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_links_and_components_match_brute_force_with_small_tiles(
    spark, corpus, small_blocks
):
    result_df = similar_documents(documents(spark, corpus), width=4, threshold=0.85)
    assert sorted(result_df.collect()) == brute_force_jaccard_join(corpus, 4, 85)


def test_components_match_brute_force_without_link_counting(
    spark, corpus, small_blocks
):
    result_df = similar_documents(documents(spark, corpus), count_links=False)
    assert sorted(result_df.collect()) == [
        row[:3] for row in brute_force_jaccard_join(corpus, 5, 80)
    ]


def test_clusters_many_templated_pages_without_pairwise_comparison(spark):
    long_template, short_template = (
        " ".join(f"w{size}.{n}" for n in range(size)) for size in (30, 9)
    )
    pages_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        f"concat(IF(id % 2 = 0, '{long_template}', '{short_template}'), ' page', id) AS text",
    )
    actual = (
        similar_documents(pages_df)
        .selectExpr("n_links", "component_id = doc_id")
        .collect()
    )
    assert to_multiset(actual) == {
        (19_999, True): 1,
        (19_999, False): 19_999,
        (0, True): 20_000,
    }


def test_sample_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = connection.sql(SIMILAR_DOCUMENT_GROUPS_SQL).fetchall()
    assert to_multiset(similar_document_groups(spark, sample).collect()) == to_multiset(
        expected
    )


def test_handles_edge_case_rows_and_inclusive_threshold(spark, odd_docs):
    boundary_rows = [
        (100 + size, " ".join(map(str, range(size)))) for size in (17, 20, 24)
    ]
    actual = similar_documents(
        odd_docs.unionByName(documents(spark, boundary_rows), True), 1, 0.85
    ).collect()
    assert sorted(actual) == brute_force_jaccard_join(
        EDGE_CASE_ROWS + boundary_rows, 1, 85
    )
    assert {
        (117, 17, 117, 1),
        (120, 20, 117, 1),
        (124, 24, 124, 0),
        (2, 0, 2, 0),
    } < set(actual)


def test_dedup_keeps_first_document_per_component_and_all_columns(odd_docs):
    expected_df = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (5, 7)")
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and to_multiset(
        deduped_df.collect()
    ) == to_multiset(expected_df.collect())


def test_handles_empty_input_and_rejects_invalid_threshold(no_docs):
    assert similar_documents(no_docs).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        similar_documents(no_docs, threshold=0)
