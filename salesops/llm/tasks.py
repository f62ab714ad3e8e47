"""Helpers for running vectorized NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from salesops.llm.arrays import chunk_slices, run_start_mask
from salesops.sources.files import SharedPath
from salesops.sources.scratch import new_scratch_path

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
CHUNK_BYTES = 256 * 1024
_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package to shared storage and make it importable on the executors.

    Also caps the Arrow batch size unless the caller has configured it, because several copies of
    each text batch are held in memory during transfer to Python.
    """
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, str(_BATCH_BYTES))
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark)}.zip"
    SharedPath(spark, zip_path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package available on the executors first."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, and allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Return each document's `doc_id` and the columns that `func` computes from its text."""

    def apply_to_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], **func(batch["text"])})

    return map_batches(
        select_clean_text(docs), apply_to_texts, f"doc_id long, {schema}"
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
    limit: int = CHUNK_BYTES,
    in_turn: bool = False,
) -> DataFrame:
    """Apply `func` to sorted batches of about `limit` bytes, never splitting a group.

    Unlike `applyInArrow`, this handles many small groups per call. Keys must be non-null integers,
    and the caller must keep each group small. For a single sequential key starting at 0, set
    `in_turn` to assign groups to partitions round-robin, which balances load better than hashing.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            chunk_rows = max(1, len(batch) * limit // max(batch.nbytes, 1))
            for chunk in (
                batch[start : start + chunk_rows]
                for start in range(0, len(batch), chunk_rows)
            ):
                buffer.append(chunk)
                buffered_bytes += chunk.nbytes
                if buffered_bytes >= limit:
                    combined = pa.concat_batches(buffer)
                    last_group_start = np.flatnonzero(
                        run_start_mask(*(combined[key].to_numpy() for key in keys))
                    )[-1]
                    if last_group_start:
                        yield func(combined[:last_group_start])
                    buffer = [combined[last_group_start:]]
                    buffered_bytes = 0
        if buffer:
            yield func(pa.concat_batches(buffer))

    if in_turn:
        partitioned = df.repartitionById(
            num_shuffle_partitions(df.sparkSession), col(*keys).cast("int")
        )
    else:
        partitioned = df.repartition(*keys)
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order), apply_to_groups, schema
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rebatch_by_bytes(
    batches: Batches, limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `limit` bytes in the string or binary `column`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_slices(sizes, limit))


def select_clean_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`.

    Null text becomes an empty string, and invalid UTF-8 sequences are replaced.
    """
    return docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("make_valid_utf8(coalesce(string(text), '')) AS text"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row. Jobs use it to partition work."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0) + count(*)").first()[0]
