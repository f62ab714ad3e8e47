"""Byte-level BPE built on sentencepiece that produces the same token ids as tiktoken.

Both libraries merge the adjacent pair whose concatenation has the best rank, breaking ties by
leftmost position. A rank file can therefore be serialized directly into a sentencepiece model:
each byte maps to a distinct character, each token becomes a piece scored by its negative rank, and
normalization is the identity. No training is needed. Decoding maps piece characters back to bytes.
"""

import base64
import struct
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from salesops.llm.arrays import Ragged, chunk_slices
from salesops.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    rebatch_by_bytes,
    select_clean_text,
)
from salesops.llm.vocabularies import CachedWordEncoder

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_CHUNK_BYTES = 1024 * 1024
# Map bytes to code points starting at U+0100, none of which sentencepiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def encode(
    docs: DataFrame,
    rank_file: Path | str,
    pattern: str = SPLIT_PATTERN,
    decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, plus the decoded bytes if `decoded` is set.

    Each match of `pattern` is encoded independently, with no special tokens. Null or empty text
    yields no ids. Each input row produces one output row, even if its id is null or duplicated.
    """
    broadcast_model = _broadcast_model(docs, rank_file)

    def encode_batches(batches: Batches) -> Batches:
        codec = _Codec(broadcast_model.value)
        pre_tokenize = regex.compile(pattern).findall
        cached_encoder = CachedWordEncoder(codec.encode)
        for batch in rebatch_by_bytes(batches, _TEXT_CHUNK_BYTES):
            pre_tokens = [pre_tokenize(text) for text in batch["text"].to_pylist()]
            ids = cached_encoder.of_texts(pa.array(pre_tokens, pa.list_(pa.string())))
            columns = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if decoded else {})
            )

    schema = "doc_id long, ids array<int>" + ", decoded binary" * decoded
    return map_batches(select_clean_text(docs), encode_batches, schema)


def decode(encoded_df: DataFrame, rank_file: Path | str) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`, which may not be valid UTF-8.

    `decoded` is null if `ids` is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_model = _broadcast_model(encoded_df, rank_file)

    def decode_batches(batches: Batches) -> Batches:
        codec = _Codec(broadcast_model.value)
        for batch in batches:
            for chunk in chunk_slices(Ragged.of_lists(batch["ids"]).sizes, CHUNK_BYTES):
                ids = Ragged.of_lists(batch["ids"][chunk])
                in_vocab = (ids.values >= 0) & (ids.values < codec.size)
                is_valid = Ragged(~in_vocab, ids.offsets).sums() == 0
                decoded_bytes = pc.if_else(
                    is_valid, codec.decode(ids.where(in_vocab)), None
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "decoded": decoded_bytes}
                )

    ids_expr = (
        "transform(coalesce(ids, array(NULL)), id -> coalesce(bigint(id), -1L)) AS ids"
    )
    input_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", ids_expr)
    return map_batches(input_df, decode_batches, "doc_id long, decoded binary")


def read_tokens(rank_file: Path | str) -> list[bytes]:
    """Read a file with one base64 token and its rank per line, and return tokens in rank order."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    tokens = [token for _, token in ranked_tokens]
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"The ranks in {rank_file} do not count up from 0")
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(f"{rank_file} lacks a token for some byte")
    return tokens


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialized BPE model whose piece ids equal the token ranks.

    The numeric literals are field numbers and enum values from sentencepiece's `ModelProto`.
    """
    pieces = [
        # An empty token can never be produced, but keeps its id.
        _encode_proto_field(1, (_token_to_piece(token) or f"<{rank}>").encode())
        + _encode_proto_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, 2)
    trainer_spec = (
        _encode_proto_field(3, 2)
        + _encode_proto_field(4, len(tokens) + 1)
        + _encode_proto_field(40, len(tokens))
    )
    # Disable the dummy prefix, whitespace trimming and whitespace escaping.
    normalizer_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    serialized_pieces = b"".join(
        _encode_proto_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        serialized_pieces
        + _encode_proto_field(2, trainer_spec)
        + _encode_proto_field(3, normalizer_spec)
    )


class _Codec:
    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self.size = self._model.unk_id()
        pieces = self._model.id_to_piece(list(range(self.size)))
        self._ranks = {piece: [rank] for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [_piece_to_bytes(piece) for piece in pieces], pa.large_binary()
        )

    def encode(self, pre_tokens: list[bytes]) -> list[bytes]:
        pieces = list(map(_token_to_piece, pre_tokens))
        merged_ids = self._model.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        return [
            array("i", ids).tobytes()
            for ids in map(self._ranks.get, pieces, merged_ids)
        ]

    def decode(self, ids: Ragged) -> pa.Array:
        token_bytes, offsets = Ragged.of_bytes(
            self._tokens.take(ids.values.astype(np.int64))
        )
        return Ragged(token_bytes, offsets[ids.offsets]).to_bytes()


def _broadcast_model(df: DataFrame, rank_file: Path | str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        build_sentencepiece_model(read_tokens(rank_file))
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_bytes(piece: str) -> bytes:
    return b"" if piece.isascii() else piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
