"""Surface-level text features that apply to any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from salesops.llm.arrays import (
    Ragged,
    run_start_mask,
    hash_shingles,
    hash_words,
    word_spans,
)

# Character classes by byte value. Any byte not listed here is classed as a symbol.
_CHAR_CLASSES = {
    "letter": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r\x0b\x0c",
    "line_end": b"\n",
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
}
_BYTE_TO_CHAR_CLASS = np.full(256, len(_CHAR_CLASSES), np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values()):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _number


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURE_COUNT` finite features per full text, all zeros if it is empty."""
    text_bytes = Ragged.of_bytes(texts)
    words = hash_words(texts)
    class_ids = _BYTE_TO_CHAR_CLASS[text_bytes.values]
    class_counts = {
        name: Ragged(class_ids == class_id, text_bytes.offsets).sums()
        for class_id, name in enumerate([*_CHAR_CLASSES, "symbol"])
    }
    _, word_lengths = word_spans(text_bytes)
    trigrams = hash_shingles(words, 3)

    def smoothed_ratio(
        counts: np.ndarray, totals: np.ndarray = words.sizes
    ) -> np.ndarray:
        # Ratios from very short texts are noisy, so shrink them towards zero.
        return np.minimum(counts / (totals + 5), 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return smoothed_ratio(Ragged(mask, words.offsets).sums())

    features = [
        np.log1p(words.sizes),
        np.log1p(text_bytes.sizes / (words.sizes + 1)),
        np.log1p(words.sizes / (class_counts["line_end"] + 1)),
        smoothed_ratio(
            class_counts["capital"], class_counts["capital"] + class_counts["letter"]
        ),
        smoothed_ratio(class_counts["digit"], text_bytes.sizes),
        *(
            smoothed_ratio(class_counts[name])
            for name in ("stop", "pause", "exclamation", "quote", "symbol")
        ),
        word_fraction(word_lengths == 1),
        word_fraction((word_lengths > 1) & (word_lengths < 4)),
        word_fraction(word_lengths > 20),
        word_fraction(~run_start_mask(words.values, words.rows())),
        smoothed_ratio(words.sizes - words.distinct().sizes),
        smoothed_ratio(trigrams.sizes - trigrams.distinct().sizes),
    ]
    return np.stack(features, axis=1).astype(np.float32)


FEATURE_COUNT = extract_text_features(pa.array([""])).shape[1]
