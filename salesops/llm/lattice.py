"""Lattice of all segmentations of words into the pieces of a subword vocabulary.

Computation is vectorized across words. An edge is a piece at a position in a word, and each step of
the forward algorithm processes all edges that end at the same offset within their words.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from salesops.llm.arrays import Ragged, run_start_mask

# End-of-text marker. It is whitespace, so it cannot occur inside a word.
END = "\n"
# Scores below this are too low to be trained log probabilities.
_MIN_LOG_PROBABILITY = -100


class Vocabulary:
    """Subword pieces, as bytes, and their probabilities. A leading space marks a word start."""

    def __init__(self, weights: dict[bytes, float]):
        self.pieces = list(weights)
        self.probabilities = np.array(list(weights.values())) / sum(weights.values())
        trie: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = trie.setdefault(node << 8 | byte, len(trie) + 1)
            terminal_nodes.append(node)
        transitions = [*sorted(trie.items()), (np.iinfo(np.int64).max, 0)]
        self._steps, self._targets = np.array(transitions).T.copy()
        self._piece_at = np.full(len(trie) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, model_file: Path | str) -> "Vocabulary":
        """Load a SentencePiece model, adding `END` and byte fallback so any word can be segmented.

        A unigram model's scores are log probabilities. A BPE model's scores only rank its pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if scores.min() >= _MIN_LOG_PROBABILITY:
            piece_weights = np.exp(scores)
        else:
            piece_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        weights = {bytes([byte]): piece_weights.min() for byte in range(256)} | dict(
            zip(pieces, piece_weights)
        )
        subword_weights = {
            p: w for p, w in weights.items() if p.split() == [p.removeprefix(b" ")]
        }
        return cls(
            subword_weights
            | {b" ": weights[b" "], f" {END}".encode(): piece_weights.mean()}
        )

    def matches(
        self, text_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and id of every piece occurrence in `text_bytes`."""
        results, length = [], 0
        starts = np.arange(len(text_bytes))
        nodes = np.zeros(len(text_bytes), np.int64)
        text_bytes = np.append(text_bytes, np.uint8(ord(" ")))
        while len(starts):
            transition_keys = nodes << 8 | text_bytes[starts + length]
            indices = np.searchsorted(self._steps, transition_keys)
            has_transition = self._steps[indices] == transition_keys
            starts = starts[has_transition]
            nodes = self._targets[indices[has_transition]]
            length = length + 1
            is_terminal = self._piece_at[nodes] >= 0
            results.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self._piece_at[nodes[is_terminal]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """All segmentations of a batch of words, weighted by the `log_probabilities` of the pieces."""

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
    ):
        word_bytes, offsets = Ragged.of_bytes(words)
        word_indices = np.arange(len(offsets))
        prefixed_words = Ragged(
            np.insert(word_bytes, offsets[:-1], ord(" ")), offsets + word_indices
        )
        starts, ends, self._pieces = vocabulary.matches(prefixed_words.values)
        self._words = prefixed_words.rows()[starts]
        # A word of n bytes has n + 1 states.
        self._starts, self._ends = starts + self._words, ends + self._words
        state_offsets = prefixed_words.offsets + word_indices
        self._firsts = state_offsets[:-1]
        self._lasts = state_offsets[1:] - 1
        self._weights = log_probabilities[self._pieces]
        self._piece_count = len(log_probabilities)
        depths = self._ends - self._firsts[self._words]
        self._forward = self._sums(self._firsts, self._starts, self._ends, depths)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        return self._forward[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given `word_counts`, using forward-backward."""
        depths = self._lasts[self._words] - self._starts
        backward = self._sums(self._lasts, self._ends, self._starts, depths)
        edge_log_probs = (
            self._forward[self._starts] + self._weights + backward[self._ends]
        )
        expected_counts = (
            np.exp(edge_log_probs - self.log_likelihoods()[self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, expected_counts, self._piece_count)

    def _sums(
        self,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Return, for each state, the log of the total path weight from its word's initial state."""
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[initial_states] = 0
        order = np.argsort(depths * len(log_sums) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        target_offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(order))
        depth_starts = np.flatnonzero(
            run_start_mask(depths[order[target_offsets[:-1]]])
        ).tolist()
        for low, high in pairwise([*depth_starts, len(target_offsets) - 1]):
            edges = slice(target_offsets[low], target_offsets[high])
            group_starts = target_offsets[low:high]
            incoming_scores = log_sums[sources[edges]] + weights[edges]
            log_sums[targets[group_starts]] = np.logaddexp.reduceat(
                incoming_scores, group_starts - edges.start
            )
        return log_sums
