"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random

import pytest
import tiktoken

from salesops.llm import byte_bpe
from salesops.llm.queries import BYTE_RANKS, token_round_trip
from salesops.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, read_column_by_id, documents, sha256_hex
from tests.support import to_multiset


def load_reference_encoder(rank_file):
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_tokens(rank_file))}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, odd_docs, name
):
    rng = random.Random(4)
    fragments = [
        *"   \n\t\r\x1c\x85 　'sStaaé0٣½.=_▁\x00\U0001f600語",
        "'ll",
        " the",
        "<unk>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 60))))
        for doc_id in range(100, 1100)
    ]
    docs = odd_docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    encode = load_reference_encoder(resolve_tokenizer_path(name))
    encoded = byte_bpe.encode(docs, resolve_tokenizer_path(name))
    assert to_multiset(encoded.collect()) == to_multiset(
        (doc_id, encode(text or "")) for doc_id, text in EDGE_CASE_ROWS + rows
    )
    decoded = byte_bpe.decode(encoded, resolve_tokenizer_path(name)).collect()
    assert to_multiset(decoded) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS + rows
    )


def test_sample_data_digests_match_tiktoken(spark, sample):
    encode = load_reference_encoder(resolve_tokenizer_path(BYTE_RANKS))
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_column_by_id(sample).items()
        for token_ids in [encode(text)]
    ]
    assert sorted(token_round_trip(spark, sample).collect()) == sorted(expected)


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    actual = byte_bpe.encode(
        documents(spark, enumerate(["aaa", "xyz", "xyzz"])), tmp_path / "ranks"
    )
    assert dict(actual.collect()) == {0: [256, 97], 1: [257], 2: list(b"xyzz")}


def test_invalid_ids_decode_to_null_and_empty_input_encodes_to_no_rows(spark, no_docs):
    token_id_lists = [None, [], [None], [-1], [50256], [64, 127]]
    df = spark.createDataFrame(enumerate(token_id_lists), "doc_id long, ids array<int>")
    decoded = sorted(byte_bpe.decode(df, resolve_tokenizer_path(BYTE_RANKS)).collect())
    assert [content for _, content in decoded] == [
        None,
        b"",
        None,
        None,
        None,
        b"a\xc3",
    ]
    assert byte_bpe.encode(no_docs, resolve_tokenizer_path(BYTE_RANKS)).isEmpty()
