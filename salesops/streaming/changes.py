"""Streaming queries over the change feed and the merge queue."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesops.functions.dates import parse_date
from salesops.jobs.corrections import apply_requests
from salesops.jobs.intake import take_in_days, take_in_newer
from salesops.jobs.merges import push_statuses, unpublished_requests
from salesops.operators.batches import Writer
from salesops.operators.keyed import latest_by_key, deduplicate_with_counts
from salesops.plans import corrections
from salesops.sources.store import Run, Store
from salesops.sources.tables import CHANGES, MERGE_QUEUE, Table
from salesops.streaming.batches import TriggerConfig, start

DISTINCT_CHANGES = Table("distinct_change", key=("change_seq",))


def deduplicate_changes(
    store: Store, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append the first occurrence of each change to `DISTINCT_CHANGES`, however late it arrives."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        new_changes = deduplicate_with_counts(batch, "change_seq").drop("copies")
        if store.has(DISTINCT_CHANGES):
            # Sequence numbers increase, so this lower bound lets the scan skip most older files.
            (min_seq,) = batch.selectExpr("coalesce(min(change_seq), 0)").first()
            new_changes = store.unseen(
                new_changes, DISTINCT_CHANGES, where=f"change_seq >= {min_seq}"
            )
        run.append(DISTINCT_CHANGES, new_changes)

    return start(
        store, "stream_change_dedup", store.source.stream(CHANGES), process_batch, pace
    )


def correct_accounts(
    store: Store, pace: TriggerConfig = TriggerConfig(), load_id: int = 0
) -> StreamingQuery:
    """Apply incoming account corrections of both kinds to orders and line items exactly once."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        now = pace.clock()
        take_in_days(
            run, batch.select(parse_date("business_dt").alias("business_day")), now
        )
        apply_requests(run, batch, now, load_id, corrections.BOTH_KINDS)

    requests = corrections.requests_in(store.source.stream(CHANGES))
    return start(store, "stream_account_corrections", requests, process_batch, pace)


def publish_merge_statuses(
    store: Store, pace: TriggerConfig = TriggerConfig(), writer: Writer | None = None
) -> StreamingQuery:
    """Publish the status of each merge request that arrives in the source queue.

    As in the batch job, the status is read from the stored queue after upserting newer incoming
    rows, so a stale row never reverts a status set by a later row or a merge run. Rows that jobs
    write to the queue never appear in the source and are published with the next micro-batch.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        pending_keys = batch.select("merge_seq")
        if store.has(MERGE_QUEUE):
            pending_keys = pending_keys.union(unpublished_requests(store))
        take_in_newer(run, MERGE_QUEUE, batch)
        requests = run.read(MERGE_QUEUE).join(pending_keys, "merge_seq", "left_semi")
        push_statuses(
            run,
            latest_by_key(requests, ["merge_seq"], *MERGE_QUEUE.stamp),
            pace.clock(),
            writer,
        )

    return start(
        store,
        "stream_merge_status_sync",
        store.source.stream(MERGE_QUEUE),
        process_batch,
        pace,
    )
