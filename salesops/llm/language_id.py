"""Language identification by Bayesian fusion of the text with what surrounds it.

    P(language | evidence) ~ P(text | language) P(declared | language) P(language | host)

The text likelihood is naive Bayes over byte trigrams of letters. The declared language, as from
markup, is right with a given probability. The host's prior comes from the other documents of the
corpus, smoothed along host, domain, address suffix and corpus, and a country's suffix also speaks
for its language. So a long text decides by itself, and a short one leans on its neighbours.
"""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from salesops.llm.arrays import Ragged, matrix_to_ragged
from salesops.llm.columns import stash_columns, let, with_column_once, restore_columns
from salesops.llm.tasks import Batches, map_batches, ship_library, rebatch_by_bytes
from salesops.operators.keyed import aggregate_for_skew_join
from salesops.operators.skew import salted_join
from salesops.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code suffixes, by the language that prevails under them.
TLDS_BY_LANGUAGE = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
_TLD_LIKELIHOOD_RATIO = 20.0

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A language spreads this share evenly, so one strange word cannot rule it out.
_NOISE = 0.1
_CASE_FOLD_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 0
        for b in range(256)
    ],
    np.uint8,
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = (
    r"((?:^|(?<=\.))[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


class TrigramModel(NamedTuple):
    """For each language, how much likelier each trigram bucket is than in random letters."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def extract_visible_text(html: Column) -> Column:
    """A page without its tags, scripts, styles, comments and character references."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """The language that a page's `html` element names, or null."""
    return nullif(regexp_extract(html, _HTML_LANG_PATTERN, 1), lit(""))


def train_trigram_model(labelled: DataFrame, label: str = "lang") -> TrigramModel:
    """Count the trigrams of every `text` that has a label. A tag such as en-GB counts as en."""

    def count(batches: Batches) -> Batches:
        counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in rebatch_by_bytes(batches, 1024 * 1024):
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts[language] += np.bincount(
                    _trigram_buckets(texts).values, minlength=_NUM_BUCKETS
                )
        for language, seen in counts.items():
            buckets = np.flatnonzero(seen)
            names = pa.repeat(language, len(buckets))
            yield pa.record_batch(
                {"language": names, "bucket": buckets, "seen": seen[buckets]}
            )

    texts = labelled.select(_primary_subtag(col(label)).alias("language"), "text")
    texts = texts.where(col("language") != UNDETERMINED)
    totals = map_batches(texts, count, "language string, bucket long, seen long")
    totals = totals.groupBy("language", "bucket").agg(F.sum("seen").alias("seen"))
    profiles = totals.groupBy("language").agg(
        expr("collect_list(struct(bucket, seen)) AS all")
    )
    profiles = profiles.select("language", "all.bucket", "all.seen").orderBy("language")
    table = profiles.limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")
    shares = np.zeros((len(table), _NUM_BUCKETS), np.float32)
    for row, buckets, seen in zip(shares, table["bucket"], table["seen"]):
        row[buckets.values.to_numpy()] = (
            seen.values.to_numpy() / seen.values.to_numpy().sum()
        )
    ratios = (1 - _NOISE) * shares * _NUM_BUCKETS + _NOISE
    return TrigramModel(tuple(table["language"].to_pylist()), np.log(ratios))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None = None,
    declared: Column | None = None,
    declared_reliability: float = 0.9,
    smoothing: float = 10.0,
    least_confidence: float = 0.65,
) -> DataFrame:
    """`docs` with the likeliest `language`, its posterior `confidence`, and `accepted`.

    `address` is a URL or the plain name of a source. Each level of the prior takes the level
    above for `smoothing` documents. A text that fits none of the model's languages is "und". So is
    one that is null or has no letters, with confidence 0. Neither is accepted, nor is a document
    below `least_confidence`. A null declaration says nothing, null addresses count as one host,
    and ties go to the first language in the alphabet. Every row is returned, whatever its id.
    """
    classes = [*model.languages, UNDETERMINED]
    nothing = lit(None).cast("string")
    address = lower(coalesce(nothing if address is None else address, lit("")))
    located = stash_columns(
        docs,
        text=col("text"),
        spread=xxhash64("doc_id", address),
        host=regexp_extract(address, _HOST_PATTERN, 1),
        declared=_primary_subtag(nothing if declared is None else declared),
    )
    rows = located.withColumn(
        "from_text", _build_log_likelihood_udf(docs, model)("text")
    )
    rows = rows.withColumn(
        "evidence", _add_declared_language_evidence(classes, declared_reliability)
    )
    rows = rows.withColumn("vote", _softmax(col("evidence")))

    hosts = _compute_host_priors(
        rows.where("from_text IS NOT NULL"), classes, smoothing
    )
    rows = salted_join(rows, hosts, ["host"], "spread", "left", probe=located)
    prior = _leave_one_out_prior(
        col("host_votes"), col("vote"), col("domain_prior"), smoothing
    )
    posterior = _softmax(
        zip_with("evidence", prior, lambda own, before: own + F.log(before))
    )
    rows = with_column_once(rows, "posterior", posterior)

    confidence = coalesce(array_max("posterior"), lit(0.0))
    best = get(lit(classes), array_position("posterior", confidence).cast("int") - 1)
    language = coalesce(best, lit(UNDETERMINED))
    accepted = (language != UNDETERMINED) & (confidence >= least_confidence)
    return restore_columns(
        rows, language=language, confidence=confidence, accepted=accepted
    )


def _primary_subtag(tag: Column) -> Column:
    return nullif(regexp_extract(lower(tag), r"^\s*([^\s_-]*)", 1), lit(""))


def _trigram_buckets(texts: pa.Array) -> Ragged:
    """The bucket of the trigram around each byte of a letter. All else counts as a space."""
    content, offsets = Ragged.of_bytes(texts)
    letters = np.append(
        np.insert(_CASE_FOLD_TABLE[content], offsets, 0), np.uint8(0)
    ).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return Ragged(buckets, offsets + np.arange(len(offsets))).where(letters[1:-1] > 0)


def _build_log_likelihood_udf(
    docs: DataFrame, model: TrigramModel
) -> Callable[[str], Column]:
    """A function from a text to its log likelihood for each class, or null if it has no letters."""
    ship_library(docs.sparkSession)
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def of_portion(texts: pa.Array) -> pa.Array:
        buckets, offsets = _trigram_buckets(texts)
        buckets = buckets.astype(np.intp)
        sums = [
            Ragged(row.take(buckets), offsets).sums(np.float64)
            for row in log_ratios.value
        ]
        # Each byte lies in three trigrams, and is to count once.
        evidence = np.stack([*sums, np.zeros(len(texts))], axis=1) / 3
        return pc.if_else(
            np.diff(offsets) > 0, matrix_to_ragged(evidence).to_lists(), None
        )

    @arrow_udf("array<double>")
    def log_likelihoods(texts: pa.Array) -> pa.Array:
        parts = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays([of_portion(part["text"]) for part in parts])

    # Marked so, the function is run once, and not again for each filter on its result.
    return log_likelihoods.asNondeterministic()


def _add_declared_language_evidence(classes: list[str], reliability: float) -> Column:
    declared = col("declared")
    named = when(declared.isin(classes), declared).when(
        declared.isNotNull(), UNDETERMINED
    )
    gain = float(np.log(reliability * max(len(classes) - 1, 1) / (1 - reliability)))
    gains = transform(lit(classes), lambda name: when(name == named, gain).otherwise(0))
    return zip_with("from_text", gains, lambda own, more: own + more)


def _compute_host_priors(
    rows: DataFrame, classes: list[str], smoothing: float
) -> DataFrame:
    """For each `host`, the sum of its documents' votes, and the prior from outside the host."""

    def total(column: str, name: str) -> Column:
        sums = (
            coalesce(F.sum(col(column)[at]), lit(0.0)) for at in range(len(classes))
        )
        return array(*sums).alias(name)

    hosts = materialize(
        aggregate_for_skew_join(
            rows, ["host"], total("vote", "host_votes")
        ).withColumns(
            {
                "domain": coalesce(regexp_substr("host", lit(_DOMAIN_PATTERN)), "host"),
                "suffix": regexp_extract("host", r"\.([a-z]++)$", 1),
            }
        )
    )
    domains = aggregate_for_skew_join(
        hosts, ["suffix", "domain"], total("host_votes", "domain_votes")
    )
    suffixes = aggregate_for_skew_join(
        hosts, ["suffix"], total("host_votes", "suffix_votes")
    )
    all_votes = lit(hosts.agg(total("host_votes", "all")).first()[0])

    def by_suffix(share: Column, name: Column) -> Column:
        listed = [
            f"{own}.{end}" for own, ends in TLDS_BY_LANGUAGE.items() for end in ends
        ]
        is_at_home = concat_ws(".", name, "suffix").isin(listed)
        return share * when(is_at_home, _TLD_LIKELIHOOD_RATIO).otherwise(1.0)

    even = lit([1 / len(classes)] * len(classes))
    corpus_prior = _leave_one_out_prior(all_votes, col("suffix_votes"), even, smoothing)
    expected = _normalize(zip_with(corpus_prior, lit(classes), by_suffix))
    suffix_prior = _leave_one_out_prior(
        col("suffix_votes"), col("domain_votes"), expected, smoothing
    )
    domain_prior = _leave_one_out_prior(
        col("domain_votes"), col("host_votes"), suffix_prior, smoothing
    )
    levels = hosts.join(domains.join(suffixes, "suffix"), ["suffix", "domain"])
    return materialize(
        levels.select("host", "host_votes", domain_prior.alias("domain_prior"))
    )


def _leave_one_out_prior(
    votes: Column, own_votes: Column, above: Column, smoothing: float
) -> Column:
    """A level's shares without the votes of the part that asks, so that none counts twice."""
    others = zip_with(
        votes, own_votes, lambda level, own: greatest(level - own, lit(0.0))
    )
    return _normalize(
        zip_with(others, above, lambda seen, share: seen + smoothing * share)
    )


def _normalize(weights: Column) -> Column:
    def shares(each: Column) -> Column:
        total = aggregate(each, lit(0.0), lambda so_far, weight: so_far + weight)
        return let(total, lambda whole: transform(each, lambda weight: weight / whole))

    return let(weights, shares)


def _softmax(logs: Column) -> Column:
    def relative(each: Column) -> Column:
        return let(
            array_max(each), lambda top: transform(each, lambda log: exp(log - top))
        )

    return _normalize(let(logs, relative))
