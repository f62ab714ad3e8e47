"""Packing of tokenized documents into training sequences, splitting only oversized documents.

Placement uses the sum-of-squares heuristic (Csirik et al., "On the sum-of-squares algorithm for
bin packing", 2006): count the open sequences by gap (remaining capacity), and place each piece
so as to minimise the sum of the squared counts. That keeps many gap sizes available, so later
pieces tend to fit exactly. Pieces are placed longest first, and a new sequence is opened only when
no open one has room, because a batch, unlike an unbounded stream, has to end with full sequences.

Pieces are hash-partitioned into fixed-size shards that are packed independently. Each shard has
the corpus's length distribution, so sharding adds only about 0.05% more sequences.
"""

import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from tokenizers import AddedToken, Tokenizer

from salesops.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from salesops.llm.tasks import (
    Batches,
    map_batches,
    total_text_bytes,
    rebatch_by_bytes,
    select_clean_text,
)
from salesops.llm.vocabularies import CachedWordEncoder

SHARD_TEXT_BYTES = 8 * 1024 * 1024
_TEXT_BYTES_AT_ONCE = 4 * 1024 * 1024
_NO_ROOM = 1 << 40


def pack_documents(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and pack it into a sequence of `capacity` tokens.

    Longer documents are split into full-length pieces and a remainder. Returns one row per piece:
    `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids` (as
    little-endian int32), `sequence_id` and `offset`. Pieces in a sequence are contiguous from 0.

    A null or empty text yields only the EOS token, and special token strings are encoded as plain
    text. Every row is packed, even with a null or duplicate id. Ties go to the smallest gap, and
    pieces of equal length are ordered by id, so the result does not depend on the partitioning.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    job_id = uuid4().hex

    def tokenize_and_split(batches: Batches) -> Batches:
        tokenize = _build_encoder(definition_bc.value, job_id)
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_AT_ONCE):
            yield _pieces(batch["doc_id"], tokenize(batch["text"]), capacity, eos_id)

    def pack_shards(batches: Batches) -> Batches:
        _build_encoder.cache_clear()
        current_shard, packer = None, None
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_AT_ONCE, "ids"):
            placements = np.empty((2, len(batch)), np.int64)
            lengths = batch["length"].to_pylist()
            for row, shard in enumerate(batch["shard"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity, first_id=shard << 32)
                placements[:, row] = packer.place(lengths[row])
            batch = batch.drop_columns("shard").append_column(
                "sequence_id", pa.array(placements[0])
            )
            yield batch.append_column("offset", pa.array(placements[1]))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    num_shards = total_text_bytes(docs) // SHARD_TEXT_BYTES + 1
    pieces = map_batches(select_clean_text(docs), tokenize_and_split, schema)
    pieces = pieces.withColumn(
        "shard", expr(f"pmod(xxhash64(doc_id, piece, ids), {num_shards})")
    )
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions(
        "shard", desc("length"), "doc_id", "piece", "ids"
    )
    return map_batches(
        sorted_pieces, pack_shards, f"{schema}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class SumOfSquaresPacker:
    """Bin packer for one shard that indexes open sequences by their remaining capacity."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and its offset in that sequence."""
        source_counts = self._counts[length:]
        target_counts = self._counts[: self._capacity + 1 - length]
        cost_delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts + 1), _NO_ROOM
        )
        # An exact fit closes the sequence, so it adds no term to the sum of squares.
        cost_delta[0] -= 1
        gap = int(cost_delta.argmin()) + length
        if self._counts[gap]:
            self._counts[gap] -= 1
            sequence_id = self._with_gap[gap].pop()
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._counts[gap - length] += 1
            self._with_gap.setdefault(gap - length, []).append(sequence_id)
        return sequence_id, self._capacity - gap


def _pieces(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, eos_id: int
) -> pa.RecordBatch:
    sizes = tokens.sizes + 1
    counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), counts)
    piece_indices = concat_ranges(counts * 0, counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
    ids_with_eos = np.insert(tokens.values, tokens.offsets[1:], eos_id)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": Ragged(ids_with_eos, sizes_to_offsets(lengths)).to_bytes(),
        }
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str, job: str) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes texts to token ids, from a `tokenizers` JSON definition.

    A tokenizer that discards whitespace encodes each word independently. In that case it runs only
    on words the worker has not cached, which is much faster. Tasks of one `job` share the cache.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_full_texts(texts: pa.Array) -> Ragged:
        return Ragged.of_lists(
            pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))
        )

    if encode(f" a{string.whitespace}1 . b ") != [
        i for word in "a1.b" for i in encode(word)
    ]:
        return encode_full_texts
    ignores_case = encode(string.ascii_uppercase) == encode(string.ascii_lowercase)
    splits_punctuation = encode("the.end, xq.,") == encode("the .end , xq .,")
    # Add a separator token so that many words can be encoded in one call.
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    separator_id = tokenizer.token_to_id("\n")
    model = tokenizer.model

    def run_pipeline(words: list[bytes]) -> np.ndarray:
        ids = np.array(encode(b"\n".join([*words, b""]).decode()), "<i4")
        offsets = np.append(0, np.flatnonzero(ids == separator_id) + 1)
        return (
            Ragged(ids, offsets)
            .where(ids != separator_id)
            .to_bytes()
            .to_numpy(zero_copy_only=False)
        )

    def run_model(word: bytes) -> bytes:
        return array(
            "i", [token.id for token in model.tokenize(word.decode())]
        ).tobytes()

    # Normalisation and pre-tokenization cost more than the model, and are no-ops for a-z words.
    alphabet = string.ascii_lowercase.encode()
    can_skip_pipeline = (
        ignores_case and run_model(alphabet) == run_pipeline([alphabet])[0]
    )

    def encode_words(words: list[bytes]) -> list[bytes]:
        is_plain = [can_skip_pipeline and word.isalpha() for word in words]
        pipeline_ids = iter(
            run_pipeline([w for w, plain in zip(words, is_plain) if not plain])
        )
        return [
            run_model(w) if plain else next(pipeline_ids)
            for w, plain in zip(words, is_plain)
        ]

    cached_encoder = CachedWordEncoder(encode_words)

    def encode_by_word(texts: pa.Array) -> Ragged:
        texts = pc.ascii_lower(texts) if ignores_case else texts
        texts = _separate_punctuation(texts) if splits_punctuation else texts
        return cached_encoder.of_texts(pc.ascii_split_whitespace(texts))

    return encode_by_word


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a lowercase ASCII letter."""
    data, offsets = Ragged.of_bytes(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[data[positions - 1] - np.uint8(ord("a")) < 26]
    spaced = Ragged(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.to_bytes().view(pa.string())
