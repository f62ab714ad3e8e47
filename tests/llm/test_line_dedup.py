"""Test line deduplication against a brute-force pairwise comparison."""

import random

from salesops.llm.line_dedup import (
    LineSimilarityConfig,
    drop_duplicate_lines,
    surviving_lines,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    brute_force_neighbors,
    generate_random_words,
    make_shingles,
    label_connected_components,
)
from tests.support import to_multiset


def test_keeps_first_line_of_each_component(spark, small_blocks):
    rng = random.Random(2)
    lines = ["", "  ", "ab", "AB ", "abc", "Ünïcode \U0001f600"] * 5
    for size in (8, 20, 40):
        base = generate_random_words(rng, size)
        lines += [
            " ".join(apply_random_edits(rng, base, rng.randint(0, 3)))
            for _ in range(60)
        ]
    chain = generate_random_words(rng, 90)
    lines += [" ".join(chain[start : start + 30]) for start in range(0, 60, 2)]
    rng.shuffle(lines)
    lines_by_doc = {
        doc_id: lines[i::40] for i, doc_id in enumerate(rng.sample(range(-99, 99), 40))
    }

    shingle_sets = {
        (doc_id, line_number): make_shingles(line.strip().lower(), 5)
        for doc_id, doc_lines in lines_by_doc.items()
        for line_number, line in enumerate(doc_lines)
        if line.strip()
    }
    neighbors = brute_force_neighbors(
        shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    docs = documents(
        spark,
        ((doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()),
    )
    result_df = surviving_lines(docs, LineSimilarityConfig(bands=40, hashes_in_band=4))
    assert sorted(result_df.collect()) == sorted(
        set(label_connected_components(neighbors).values())
    )


def test_default_bands_find_pairs_at_threshold_and_verification_rejects_pairs_below(
    spark,
):
    rng = random.Random(3)
    rows = []
    for doc_id in range(1000):
        line = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 104)))
        rows.append((doc_id, f"{line}\n{line[: 84 if doc_id < 500 else 83]}"))
    removed_counts = dict(
        drop_duplicate_lines(documents(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert LineSimilarityConfig().recall(0.8) > 0.99
    assert sum(removed_counts[doc_id] for doc_id in range(500)) >= 0.975 * 500
    assert not any(removed_counts[doc_id] for doc_id in range(500, 1000))


def test_preserves_columns_and_duplicate_free_text_for_edge_case_rows(spark, odd_docs):
    mixed_df = documents(spark, [(9, "first\r\n\n one \nlast\nfirst\n")])
    deduped_df = drop_duplicate_lines(
        odd_docs.unionByName(mixed_df, allowMissingColumns=True)
    )
    expected = [
        (
            (doc_id, "", 1, 1)
            if doc_id in (5, 7)
            else (doc_id, text, len(text.split("\n")), 0)
        )
        for doc_id, text in EDGE_CASE_ROWS[1:]
    ]
    expected += [(1, None, 0, 0), (9, "first\r\n\nlast\n", 6, 2)]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    ) == to_multiset(expected)
    assert deduped_df.columns == [*odd_docs.columns, "n_removed"]
    assert deduped_df.where("doc_id = 4").select("kept", "after").first() == (
        "own",
        "own",
    )


def test_handles_empty_input(no_docs):
    assert drop_duplicate_lines(no_docs).isEmpty()
