"""Small synthetic corpora and brute-force reference implementations of shared operator logic."""

import hashlib
import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DUPLICATE_TEXT = "The same row comes twice, with all of its eleven words."

LONG_TEXT = "\n".join(
    " ".join(f"w{n * 7919 % 100_003}" for n in range(start, start + 40))
    for start in range(0, 80_000, 40)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c\n"),
    (4, "one"),
    (5, "ONE"),
    (6, _DUPLICATE_TEXT),
    (6, _DUPLICATE_TEXT),
    (7, _DUPLICATE_TEXT),
    (None, "A row that has no id."),
    (
        -(2**63),
        "Ünïcode İ ΟΔΟΣ. é,   \x1c\x85 \U0001f600 日本語\x00 it's  <|endoftext|> ...",
    ),
    (2**63 - 1, LONG_TEXT),
    (8, "x" * 20_000),
]
CONFLICTING_COLUMN_NAMES = (
    "a.b `c`",
    "after",
    "candidates",
    "digest",
    "gaps",
    "held_out",
    "host",
    "id",
    "ids",
    "kept",
    "language",
    "n_lines",
    "path",
    "rank",
    "row",
    "score",
    "secrets",
    "trusted",
    "word",
    "x",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def read_column_by_id(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_shingles(tokens: Sequence[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for word in generate_random_words(rng, num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return edited_words


def brute_force_neighbors(
    items: Mapping, is_match: Callable[..., bool]
) -> dict[Hashable, set]:
    neighbors = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_match(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    return neighbors


def label_connected_components(neighbors: Mapping[Hashable, set]) -> dict:
    labels = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbors[node]
    return labels
