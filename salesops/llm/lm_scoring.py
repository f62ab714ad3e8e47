"""Document scoring by marginal likelihood under a unigram subword language model.

A text's probability is the sum, over all segmentations into pieces of an existing vocabulary,
of the product of the piece probabilities. No piece spans whitespace, so that sum factorises
over words. The forward algorithm therefore runs once per distinct word in the corpus, and each
document's score is the sum of its word scores.

The vocabulary is fixed. Piece probabilities are initialised from the vocabulary's scores and
fitted to the training documents with a few iterations of expectation maximisation (EM).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log10

from salesops.llm.arrays import Ragged
from salesops.llm.frequent import most_frequent
from salesops.llm.lattice import END, Lattice, Vocabulary
from salesops.llm.tasks import Batches, map_batches, rebatch_by_bytes, select_clean_text
from salesops.operators.keyed import aggregate_by_key
from salesops.sources.scratch import (
    materialize,
    materialize_with_metrics,
    shuffles_released,
)

# Limits on the number and byte length of the frequent words that are broadcast. Broadcasting keeps
# hot keys out of the join that looks up the scores of all other words.
BROADCAST_WORDS = 200_000
BROADCAST_WORD_BYTES = 64
# Weight of the vocabulary's own scores as a prior, in pseudo-counts of training pieces.
PRIOR_PIECES = 10_000

_TEXT_BYTES_AT_ONCE = 8 * 1024 * 1024
_WORD_COUNTS = "word string, uses long, seen long"
_FIGURES = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_iterations: int = 2,
    base_smoothing: float = 0.1,
) -> DataFrame:
    """Score every document with a model trained on those that are not `held_out`.

    Text is ASCII-lowercased and split on ASCII whitespace, and one end token is appended.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` and `score`. `score` is the log10 probability of the tokens under the subword
    model, and `base_score` is the same under a word-level baseline with additive smoothing.
    If `em_iterations` is 0, the vocabulary's scores are used unchanged.

    A null or empty text has only the end token, and a null `held_out` is treated as false. Rows
    with the same id, including null, are treated as one document and their metrics are summed.
    """
    texts = select_clean_text(docs, held_out=coalesce(held_out, lit(False)))
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    with shuffles_released(docs.sparkSession):
        words, totals = materialize_with_metrics(
            _count_words(texts),
            tokens="coalesce(sum(seen), 0)",
            words="count_if(seen > 0)",
        )
    probabilities = vocabulary.probabilities
    for _ in range(em_iterations):
        piece_counts = _expected_piece_counts(
            words.where("seen > 0"), vocabulary_bc, probabilities
        )
        piece_counts += PRIOR_PIECES * vocabulary.probabilities
        probabilities = piece_counts / piece_counts.sum()

    smoothed_total = totals["tokens"] + base_smoothing * (totals["words"] + 1)
    word_scores = _score_words(words, vocabulary_bc, probabilities).select(
        "word",
        "uses",
        expr("double(seen > 0) AS n_known"),
        log10((col("seen") + base_smoothing) / smoothed_total).alias("base_score"),
        "score",
    )
    return _sum_by_document(texts, materialize(word_scores)).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "bigint(n_known) AS n_known",
        f"{totals['tokens']}L AS train_tokens",
        "base_score",
        "score",
    )


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded tokens of all texts and the row index of each token."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    row_indices = word_lists.value_parent_indices()
    is_word = pc.not_equal(words, "")
    tokens = pa.concat_arrays(
        [words.filter(is_word), pa.repeat(END, len(texts)).cast(words.type)]
    )
    return tokens.dictionary_encode(), np.append(
        row_indices.filter(is_word), np.arange(len(texts))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in the whole corpus (`uses`) and in the training set (`seen`)."""

    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_AT_ONCE):
            tokens, row_indices = _tokens(batch["text"])
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]
            words = tokens.dictionary
            word_ids = tokens.indices.to_numpy()
            train_counts = np.bincount(word_ids[is_train], minlength=len(words))
            yield pa.record_batch(
                {"word": words, "uses": np.bincount(word_ids), "seen": train_counts}
            )

    partial_counts = map_batches(texts, count_words, _WORD_COUNTS)
    return aggregate_by_key(
        partial_counts, ["word"], "sum(uses) AS uses", "sum(seen) AS seen"
    )


def _iter_lattices(
    batches: Batches, vocabulary_bc: Broadcast, probabilities: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    log_probs = np.log(probabilities)
    for batch in rebatch_by_bytes(batches, column="word"):
        yield batch, Lattice(batch["word"], vocabulary_bc.value, log_probs)


def _expected_piece_counts(
    words: DataFrame, vocabulary_bc: Broadcast, probabilities: np.ndarray
) -> np.ndarray:
    def count_pieces(batches: Batches) -> Batches:
        counts = np.zeros(len(probabilities))
        for batch, lattice in _iter_lattices(batches, vocabulary_bc, probabilities):
            counts += lattice.expected_uses(batch["seen"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_batches(words, count_pieces, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(probabilities))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _score_words(
    words: DataFrame, vocabulary_bc: Broadcast, probabilities: np.ndarray
) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        for batch, lattice in _iter_lattices(batches, vocabulary_bc, probabilities):
            yield batch.append_column(
                "score", pa.array(lattice.log_likelihoods() / np.log(10))
            )

    return map_batches(words, score_batches, f"{_WORD_COUNTS}, score double")


def _sum_by_document(texts: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Sum `word_scores` per document, via a broadcast for frequent words and a join for the rest."""
    short_words = word_scores.where(f"octet_length(word) <= {BROADCAST_WORD_BYTES}")
    frequent_words = most_frequent(
        short_words.where("uses > 1"), "uses", BROADCAST_WORDS
    )
    frequent_words_bc = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def sum_frequent_words(batches: Batches) -> Batches:
        lookup = frequent_words_bc.value
        metrics = {name: np.append(lookup[name].to_numpy(), 0.0) for name in _FIGURES}
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES_AT_ONCE):
            tokens, row_indices = _tokens(batch["text"])
            positions = pc.index_in(tokens.dictionary, lookup["word"]).fill_null(
                len(lookup)
            )
            positions = positions.take(tokens.indices).to_numpy()
            rare_indices = np.flatnonzero(positions == len(lookup))
            rare_indices = rare_indices[
                np.argsort(row_indices[rare_indices], kind="stable")
            ]
            offsets = np.searchsorted(
                row_indices[rare_indices], np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.bincount(row_indices),
                    **{
                        name: np.bincount(row_indices, values[positions])
                        for name, values in metrics.items()
                    },
                    "rare": Ragged(
                        tokens.take(rare_indices).dictionary_decode(), offsets
                    ).to_lists(),
                }
            )

    metric_fields = ", ".join(f"{name} double" for name in _FIGURES)
    schema = f"doc_id long, held_out boolean, n_tokens long, {metric_fields}, rare array<string>"
    # Keep a document's partial sums on its first rare word's row, or use a join key matching no word.
    exploded = map_batches(texts, sum_frequent_words, schema).selectExpr(
        "*", "posexplode_outer(rare) AS (place, rare_word)"
    )
    exploded = exploded.selectExpr(
        "doc_id",
        "held_out",
        "coalesce(rare_word, concat(' ', doc_id)) AS word",
        f"IF(place > 0, NULL, struct(n_tokens, {', '.join(_FIGURES)})) AS own",
    )
    return (
        exploded.join(word_scores, "word", "left")
        .groupBy("doc_id", "held_out")
        .agg(
            expr("sum(own.n_tokens) AS n_tokens"),
            *(
                expr(f"sum(own.{name}) + coalesce(sum({name}), 0) AS {name}")
                for name in _FIGURES
            ),
        )
    )
