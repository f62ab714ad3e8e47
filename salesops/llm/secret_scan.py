"""Secret detection and redaction using only built-in SQL functions.

A high-recall regex extracts candidates. Most are hashes, ids, names or placeholders, so a random
forest scores each one on its length, character transitions, dictionary coverage, document path
and surrounding words. The forest is trained with Spark ML on labelled findings and then compiled
to a SQL expression, so a scan is a single projection with no shuffle. Expressions are built as
SQL strings because constructing thousands of Column nodes individually is slow.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    when,
)

from salesops.llm.columns import stash_columns, with_column_once, restore_columns
from salesops.llm.frequent import most_frequent
from salesops.sources.scratch import discard, materialize_with_metrics, new_scratch_path

REDACTED = "[SECRET]"

# Known issuer-specific credential prefixes.
ISSUER_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "rk_live_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context keywords that indicate a credential, a benign identifier, or a placeholder.
SECRET_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw",
    "pwd",
    "secret",
    "token",
)
BENIGN_WORDS = (
    "base64",
    "build",
    "card",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "order",
    "public",
    "revision",
    "sha",
    "uuid",
    "version",
)
PLACEHOLDER_WORDS = (
    "change",
    "dummy",
    "example",
    "fake",
    "here",
    "insert",
    "placeholder",
    "redacted",
    "replace",
    "sample",
    "test",
    "your",
)
# Path keywords for files with fake or generated values, and for configuration files.
BENIGN_PATH_WORDS = ("doc", "example", "fixture", "lock", "mock", "sample", "test")
CONFIG_PATH_WORDS = ("conf", "credential", "deploy", "env", "secret", "setting")

_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_HEADER_PATTERN = (
    r"(?:DEK-Info|Proc-Type): [\w,-]++|(?:Comment|Version): [^\n\\]{0,80}+(?=[\n\\])"
)
# In JSON and source code, line breaks inside a key appear as escape sequences.
_PEM_SEPARATOR_PATTERN = r"(?:\s|\\[nr])*+"

_CANDIDATE_PATTERNS = (
    # A PEM private key: headers, full lines, then an optional short line, checksum and footer.
    rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:{_PEM_SEPARATOR_PATTERN}(?:{_PEM_HEADER_PATTERN}))*+"
    rf"(?:{_PEM_SEPARATOR_PATTERN}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:(?:{_PEM_SEPARATOR_PATTERN}[A-Za-z0-9+/=]++){{0,2}}{_PEM_SEPARATOR_PATTERN}-----END {_PEM_LABEL_PATTERN})?",
    # The password in a URL.
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)",
    # A value assigned to a credential-like name.
    r"""(?<=[:=][ "']{0,2})(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?)"""
    r"""[!#-%(-+\--:=?-~]{6,}+""",
    # Any long token that contains a digit or an interior uppercase letter.
    r"(?<![+/_-])(?=[A-Za-z0-9+/_-]{16})(?=[A-Za-z+/_-]*+[0-9]|[A-Z+/_-]*+[a-z][a-z+/_-]*+[A-Z])"
    r"[A-Za-z0-9+/_-]++(?:(?:\.[A-Za-z0-9_-]{8,}+){2})?={0,2}",
)
CANDIDATE_REGEX = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_CONTEXT_CHARS = 64
# Offsets are summed in chunks of this many candidates to avoid quadratic time on dense texts.
_CHUNK_SIZE = 256


class SecretModel(NamedTuple):
    """The dictionary for the coverage feature, and the forest as SQL over the feature array `x`."""

    dictionary: tuple[str, ...]
    forest: str


def build_dictionary(docs: DataFrame, max_words: int = 5000) -> tuple[str, ...]:
    """Return up to `max_words` of the most frequent words of 4 to 12 letters (a-z), sorted."""
    words = docs.select(explode(split(lower("text"), "[^a-z]+")).alias("word"))
    words = words.where(octet_length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
    top_words = most_frequent(words.groupBy("word").count(), "count", max_words)
    return tuple(sorted(top_words["word"].to_pylist()))


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    num_trees: int = 24,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on labelled findings.

    Each finding has a `value`, the text `before` and `after` it, a `path` and the `is_secret`
    label. Rows with no value or label are skipped; other nulls are treated as empty strings.
    """
    dictionary = tuple(
        sorted({*dictionary, *PLACEHOLDER_WORDS, *SECRET_WORDS, "password"})
    )
    context_exprs = (f"coalesce({name}, '')" for name in ("before", "after", "path"))
    training_df, metrics = materialize_with_metrics(
        findings.where("value <> '' AND is_secret IS NOT NULL").selectExpr(
            f"{_features_sql('value', *context_exprs, dictionary)} AS x",
            "double(is_secret) AS label",
        ),
        labels="coalesce(max(label) - min(label), 0)",
    )
    if not metrics["labels"]:
        raise ValueError("Training needs both true and false findings")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    forest = classifier.fit(
        training_df.select(array_to_vector("x").alias("features"), "label")
    )
    discard(training_df)
    # Spark only exposes a forest's nodes through the saved model.
    model_path = new_scratch_path(findings.sparkSession)
    forest.save(model_path)
    node_rows = findings.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    tree_scores = ", ".join(
        _tree_to_sql(nodes, tree_id, 0) for tree_id in range(num_trees)
    )
    mean_score = (
        f"aggregate(array({tree_scores}), 0D, (sum, one) -> sum + one) / {num_trees}"
    )
    return SecretModel(dictionary, mean_score)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in `text` with "[SECRET]", and add `n_candidates` and `secrets` columns.

    A secret is a candidate that scores at or above `threshold`. `secrets` lists each one's
    zero-based `start` and `length` in characters of the original text, and its `score`. `path` is
    the document's file name, URL or source; null is treated as empty. A null text stays null and
    has no candidates. Rows are scanned independently, regardless of their ids.
    """
    path = lit("") if path is None else coalesce(path, lit(""))
    df = stash_columns(docs, text=col("text"), path=path)
    pattern = lit(CANDIDATE_REGEX)
    df = with_column_once(
        df, "candidates", regexp_extract_all(coalesce("text", lit("")), pattern, 0)
    )
    df = with_column_once(
        df, "gaps", when(size("candidates") > 0, split("text", pattern))
    )
    features = _features_sql(
        "value", "gaps[at]", "gaps[at + 1]", "path", model.dictionary
    )
    scores = (
        f"transform(candidates, (value, at) -> {_let_sql('x', features, model.forest)})"
    )
    df = with_column_once(df, "scores", expr(scores))

    is_secret = f"scores[at] >= {float(threshold)!r}D"
    replacement = f"IF({is_secret}, '{REDACTED}', value)"
    redacted_parts = (
        f"transform(candidates, (value, at) -> {replacement} || gaps[at + 1])"
    )
    return restore_columns(
        df,
        text=expr(f"coalesce(gaps[0] || array_join({redacted_parts}, ''), text)"),
        n_candidates=size("candidates").cast("long"),
        secrets=expr(_secret_spans_sql(is_secret)),
    )


def _secret_spans_sql(is_secret: str) -> str:
    def array_sum(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0, (sum, one) -> sum + one)"

    offset_deltas = (
        "transform(candidates, (value, at) -> length(gaps[at]) + length(value))"
    )
    chunk_sum = array_sum(f"slice(steps, n * {_CHUNK_SIZE} + 1, {_CHUNK_SIZE})")
    chunk_sums = (
        f"transform(sequence(0, int(size(steps) DIV {_CHUNK_SIZE})), n -> {chunk_sum})"
    )
    end = array_sum(f"slice(stretches, 1, int(at DIV {_CHUNK_SIZE}))") + " + "
    end += array_sum(
        f"slice(steps, at - at % {_CHUNK_SIZE} + 1, at % {_CHUNK_SIZE} + 1)"
    )
    length = "length(candidates[at])"
    span = f"named_struct('start', {end} - {length}, 'length', {length}, 'score', scores[at])"
    secret_indices = f"filter(transform(scores, (score, at) -> at), at -> {is_secret})"
    spans = f"transform({secret_indices}, at -> {span})"
    return _let_sql("steps", offset_deltas, _let_sql("stretches", chunk_sums, spans))


def _features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """Build SQL for a candidate's feature array. The first four arguments are SQL expressions."""
    length = f"length({value})"
    before, after = (
        f"right({before}, {_CONTEXT_CHARS})",
        f"left({after}, {_CONTEXT_CHARS})",
    )

    def match_rate(pattern: str) -> str:
        return f"regexp_count({value}, {_sql_literal(pattern)}) / {length}"

    def matches(text: str, pattern: str) -> str:
        return f"{text} RLIKE {_sql_literal(pattern)}"

    def any_of(patterns: Sequence[str]) -> str:
        return f"(?i:{'|'.join(patterns)})"

    def preceded_by(keywords: Sequence[str], max_gap_words: int) -> str:
        gap_pattern = rf"(?:[^\p{{L}}\n]+\p{{L}}+){{0,{max_gap_words}}}"
        return matches(
            before,
            rf"{any_of(keywords)}[A-Za-z0-9]{{0,9}}{gap_pattern}[^\p{{L}}\d\n]*\z",
        )

    alphabets = (string.ascii_lowercase, string.digits)
    sequential_pairs = [
        f"{a}(?={b})" for chars in alphabets for a, b in zip(chars, chars[1:])
    ]
    features = [
        length,
        match_rate("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        match_rate(r"(.)(?=\1)"),
        match_rate(any_of(sequential_pairs)),
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[^A-Za-z0-9]"),
        matches(value, r"\A[0-9A-Fa-f-]++\z"),
        matches(value, rf"\A(?:{'|'.join(ISSUER_PREFIXES)})"),
        matches(value, r"\A[$%]|[(\[{]"),
        f"{_covered_bytes_sql(value, dictionary)} / octet_length({value})",
        matches(path, any_of(BENIGN_PATH_WORDS)),
        matches(path, any_of(CONFIG_PATH_WORDS)),
        preceded_by(SECRET_WORDS, 0),
        preceded_by(SECRET_WORDS, 2),
        preceded_by([rf"(?<!\p{{L}}){word}" for word in BENIGN_WORDS], 1),
        matches(before, r"""[:=] ?["']?\z"""),
        matches(before, r"://[^\s:/@]+:\z"),
        matches(after, rf"\A[^\n]{{0,24}}{any_of(PLACEHOLDER_WORDS)}"),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _covered_bytes_sql(value: str, dictionary: Sequence[str]) -> str:
    """Build SQL that counts the bytes of `value` covered by at least one dictionary word."""
    is_word = f"string(substring(letters, start, n)) IN ({', '.join(map(_sql_literal, dictionary))})"
    is_match = f"start + n <= length(letters) + 1 AND {is_word}"
    longest_match = f"array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> {is_match}))"
    match_lengths = f"transform(sequence(1, length(letters)), start -> coalesce({longest_match}, 0))"
    merge = (
        "named_struct('ahead', greatest(seen.ahead, word, 1) - 1,"
        " 'covered', seen.covered + IF(seen.ahead + word > 0, 1, 0))"
    )
    coverage = f"aggregate({match_lengths}, named_struct('ahead', 0, 'covered', 0), (seen, word) -> {merge})"
    return _let_sql("letters", f"binary(lower({value}))", f"{coverage}.covered")


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    condition = (
        f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    left, right = (
        _tree_to_sql(nodes, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    return f"IF({condition}, {left}, {right})"


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
