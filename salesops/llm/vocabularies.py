"""Tokenizer file lookup and caching of per-word token ids."""

import os
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesops.llm.arrays import Ragged, sizes_to_offsets, hash_spans

FOLDER_VARIABLE = "TOKENIZER_DIR"
MOST_REMEMBERED_BYTES = 64 * 1024 * 1024
_WORDS_AT_ONCE = 512


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory` (default: TOKENIZER_DIR). Only the driver reads it."""
    directory = directory or os.environ.get(FOLDER_VARIABLE)
    if not directory:
        raise ValueError(f"Set {FOLDER_VARIABLE} to the folder that holds {name}")
    return Path(directory) / name


class CachedWordEncoder:
    """Encodes texts word by word, calling `encode` only on cache misses.

    `encode` takes a list of words and returns each word's token ids as little-endian 32-bit
    integers. Lookups use a binary search on sorted hashes followed by an equality check, which is
    faster and uses less memory than a dict.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode = encode
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int64)

    def of_texts(self, words: pa.ListArray) -> Ragged:
        """Return the token ids for each list of words."""
        if self._words.nbytes + self._ids.nbytes > MOST_REMEMBERED_BYTES:
            self._forget_newer_half()
        dict_encoded = words.flatten().dictionary_encode()
        cache_rows = self._rows_of(dict_encoded.dictionary.cast(pa.large_binary()))
        token_ids, offsets = Ragged.of_bytes(
            self._ids.take(cache_rows).take(dict_encoded.indices), np.int32
        )
        return Ragged(
            token_ids, offsets[sizes_to_offsets(words.value_lengths().to_numpy())]
        )

    def _rows_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's row index in the cache, encoding and inserting any missing words."""
        word_bytes = Ragged.of_bytes(unique_words)
        hashes = hash_spans(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.sizes
        )
        order = np.argsort(hashes)
        unique_words = unique_words.take(order)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes, side="right")
        cache_rows = self._rows[positions - 1]
        is_new = pc.not_equal(self._words.take(cache_rows), unique_words).to_numpy(
            zero_copy_only=False
        )
        new_words = unique_words.filter(is_new)
        cache_rows[is_new] = len(self._words) + np.arange(len(new_words))

        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_AT_ONCE)
        new_ids = [
            token_ids for batch in batches for token_ids in self._encode(list(batch))
        ]
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.large_binary())])
        self._words = pa.concat_arrays([self._words, new_words])
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(self._rows, positions[is_new], cache_rows[is_new])
        return cache_rows[np.argsort(order)]

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        keep_count = (len(self._words) + 1) // 2
        self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        self._hashes, self._rows = (
            self._hashes[self._rows < keep_count],
            self._rows[self._rows < keep_count],
        )
