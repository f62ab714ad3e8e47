"""Run streaming queries with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesops.sources.scratch import discarded_afterwards
from salesops.sources.store import Run, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and terminates. `clock` supplies the timestamp written to changed rows.
    """

    interval: str | None = None
    clock: Callable[[], datetime] = datetime.now


def start(
    store: Store,
    name: str,
    df: DataFrame,
    process_batch: Callable[[Run, DataFrame], object],
    config: TriggerConfig,
) -> StreamingQuery:
    """Start the query `name`, calling `process_batch` on each micro-batch of new or updated rows.

    The batch ID is committed together with the output of `process_batch`, so a batch that Spark
    replays after a restart is detected and skipped.
    """

    def process_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_run(name).batch_id:
            with discarded_afterwards(), store.run(name, batch_id=batch_id) as run:
                process_batch(run, batch)
        else:
            # A streaming aggregation only commits its state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
        .foreachBatch(process_once)
        .trigger(**trigger)
        .start()
    )
