"""Test sequence packing against full-text tokenization and a brute-force placement rule."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesops.llm import packing, vocabularies
from salesops.llm.queries import PACKING_TOKENIZER, packed_pieces
from salesops.llm.vocabularies import CachedWordEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, read_column_by_id, documents
from tests.support import to_multiset


def build_expected_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_sequence_lengths(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its token count."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_sample_packs_into_near_minimal_sequence_count(spark, sample):
    chunks = packed_pieces(spark, sample).collect()
    expected = build_expected_chunks(
        read_column_by_id(sample).items(), PACKING_TOKENIZER, 2048
    )
    assert to_multiset(row[:5] for row in chunks) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    lengths = check_sequence_lengths(chunks, 2048)
    assert len(lengths) <= sum(lengths.values()) // 2048 + 2


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_edge_case_and_random_texts_across_shards(
    spark, odd_docs, monkeypatch, name
):
    monkeypatch.setattr(packing, "SHARD_TEXT_BYTES", 100_000)
    rng = random.Random(5)
    fragments = [*"   \n\x0b\x1c\x85 'sStTAzéΣİ́̇09..,,!\U0001f600", "'ll", "<|", "The"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 60))))
        for n in range(100, 1100)
    ]
    docs = odd_docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    packed_df = packing.pack_documents(docs, resolve_tokenizer_path(name), capacity=64)
    chunks = packed_df.collect()
    assert to_multiset(row[:5] for row in chunks) == to_multiset(
        build_expected_chunks(EDGE_CASE_ROWS + rows, name, 64)
    )
    assert (
        len({sequence_id >> 32 for sequence_id in check_sequence_lengths(chunks, 64)})
        > 3
    )
    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(6)
    packer = packing.SumOfSquaresPacker(20)
    free_space = {}
    for length in (rng.randint(1, 20) for _ in range(500)):

        def placement_cost(candidate):
            gap_counts = Counter(
                gap - length * (sequence_id == candidate)
                for sequence_id, gap in free_space.items()
            )
            return (
                sum(count**2 for gap, count in gap_counts.items() if gap),
                free_space[candidate],
            )

        candidates = [
            sequence_id for sequence_id, gap in free_space.items() if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert (
            placement_cost(sequence_id) == min(map(placement_cost, candidates))
            if candidates
            else sequence_id not in free_space
        )
        assert offset == 20 - free_space.get(sequence_id, 20)
        free_space[sequence_id] = 20 - offset - length


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "MOST_REMEMBERED_BYTES", 100)
    encoder = CachedWordEncoder(
        lambda words: [struct.pack("<i", int(word)) for word in words]
    )
    for start in range(5):
        token_ids = [list(range(start, start + 9)), [], [0, 0]]
        words = pa.array(token_ids).cast(pa.list_(pa.string()))
        assert encoder.of_texts(words).to_lists().to_pylist() == token_ids


def test_handles_empty_input(no_docs):
    assert packing.pack_documents(
        no_docs, resolve_tokenizer_path(PACKING_TOKENIZER)
    ).isEmpty()
