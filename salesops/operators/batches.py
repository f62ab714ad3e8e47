"""Split rows into size-limited batches and deliver them to an external system through a writer."""

from collections.abc import Callable, Iterator, Sequence
from time import sleep
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SIZE = 50
RETRY_BATCH_SIZE = 20
MAX_RETRIES = 3

# If this struct column is present, the writer receives its fields instead of the top-level columns.
RECORD_COLUMN = "record"

_RESPONSE_SCHEMA = (
    "success BOOLEAN, status_code STRING, message STRING, returned_id STRING, "
    "batch_id STRING, batch_place INT, attempts INT"
)


class WriteResponse(NamedTuple):
    """The result of writing one row. A plain tuple of the leading fields is also accepted."""

    success: bool
    status_code: str | None = None
    message: str | None = None
    returned_id: str | None = None


Writer = Callable[[pa.Table], Sequence[WriteResponse]]
"""Sends one batch and returns responses in row order. Runs on executors, so must be picklable."""


def batch_id(prefix: str, batch_size: int) -> Column:
    """Return an id shared by at most `batch_size` consecutive rows, without a shuffle or sort.

    The id depends on partitioning and row order, so materialize the result before reusing it.
    """
    _validate_batch_size(batch_size)
    batch_number = expr(
        f"CAST(monotonically_increasing_id() DIV {batch_size} AS STRING)"
    )
    return concat(lit(f"{prefix}-"), batch_number)


def deliver_in_batches(
    df: DataFrame,
    writer: Writer,
    prefix: str,
    batch_size: int = BATCH_SIZE,
    max_retries: int = MAX_RETRIES,
    retryable_errors: tuple[type[Exception], ...] = (ConnectionError, TimeoutError),
    backoff_seconds: float = 0.0,
) -> DataFrame:
    """Send `df` to `writer` in batches, adding each row's response, batch id, position and attempts.

    Batch ids start with `prefix`. On `retryable_errors`, a batch is retried up to `max_retries`
    times with exponential backoff starting at `backoff_seconds`. Exhausted retries or any other
    error fail the task. `RECORD_COLUMN` is only passed to the writer and is not returned.

    Every evaluation of the result resends the rows, so write it once and read it back, as
    `salesops.jobs.delivery.validate_and_send` does. Spark may also rerun a lost task, so delivery
    is at-least-once and the writer must be idempotent by key.
    """
    _validate_batch_size(batch_size)
    response_schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_response_schema = to_arrow_schema(response_schema)

    # These functions are nested so that executors can run them without this package installed.
    def write_with_retries(batch: pa.Table) -> tuple[Sequence[tuple], int]:
        for attempt in range(max_retries):
            try:
                return writer(batch), attempt + 1
            except retryable_errors:
                sleep(backoff_seconds * 2**attempt)
        return writer(batch), max_retries + 1

    def align_to_batch_size(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        remainder: list[pa.RecordBatch] = []
        for chunk in chunks:
            table = pa.Table.from_batches([*remainder, chunk])
            aligned_count = table.num_rows - table.num_rows % batch_size
            remainder = table.slice(aligned_count).to_batches()
            yield table.slice(0, aligned_count)
        if remainder:
            yield pa.Table.from_batches(remainder)

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_count = 0
        for table in filter(len, align_to_batch_size(chunks)):
            results, records = [], table
            if RECORD_COLUMN in table.column_names:
                records = pa.Table.from_struct_array(table[RECORD_COLUMN])
                table = table.drop(RECORD_COLUMN)
            for offset in range(0, table.num_rows, batch_size):
                batch = records.slice(offset, batch_size)
                responses, attempts = write_with_retries(batch)
                if len(responses) != batch.num_rows:
                    raise ValueError(
                        f"Got {len(responses)} replies to {batch.num_rows} rows"
                    )
                batch_count += 1
                current_batch_id = f"{prefix}-{partition_id}-{batch_count}"
                padded_responses = (
                    (*response, None, None, None)[:4] for response in responses
                )
                results += [
                    (*response, current_batch_id, position, attempts)
                    for position, response in enumerate(padded_responses, 1)
                ]
            for field, values in zip(arrow_response_schema, zip(*results), strict=True):
                table = table.append_column(field, pa.array(values, field.type))
            yield from table.combine_chunks().to_batches()

    return df.mapInArrow(
        send_partition, StructType([*df.drop(RECORD_COLUMN).schema, *response_schema])
    )


def _validate_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"A batch must hold at least one row, not {batch_size}")
