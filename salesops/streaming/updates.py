"""Apply out-of-order updates to orders and merge requests.

Versions are ranked by update time, then version number, then update sequence. The stream tracks
four ranks per key: `floor` (the baseline row found in the store), `newest` (the latest row seen),
`tried` (the highest version submitted to the CRM) and `sent` (the highest version it accepted).
With these, a micro-batch does only the work needed for the CRM to reach the same state as if the
updates had arrived in order.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from salesops.jobs import merges, sales
from salesops.jobs.delivery import update_error_ledger
from salesops.operators.batches import BATCH_SIZE, Writer
from salesops.operators.keyed import (
    distinct_keys,
    latest_by_key,
    deduplicate_with_counts,
    aggregate_for_skew_join,
)
from salesops.operators.sizes import prune_by_keys
from salesops.operators.skew import hide_partitioning
from salesops.plans.sales import get_catering_sales
from salesops.sources.scratch import materialize
from salesops.sources.store import Run, Store
from salesops.sources.tables import (
    MERGE_QUEUE,
    ORDER_ID,
    ORDER_UPDATES,
    ORDERS,
    REQUEST_UPDATES,
    Table,
)
from salesops.streaming.batches import TriggerConfig, start
from salesops.threads import side_by_side

ORDER_PROGRESS = Table("order_update_progress", key=ORDERS.key)
REQUEST_PROGRESS = Table("request_update_progress", key=MERGE_QUEUE.key)
UPDATE_WRITE_RESULTS = Table("order_update_reply")

_RANK_EXPR = "struct(update_dttm, version, update_seq)"
_NULL_RANK_EXPR = "CAST(NULL AS STRUCT<update_dttm: TIMESTAMP_NTZ, version: BIGINT, update_seq: BIGINT>)"


def follow_updates(
    store: Store,
    pace: TriggerConfig = TriggerConfig(),
    sale_writer: Writer | None = None,
    status_writer: Writer | None = None,
) -> StreamingQuery:
    """Sync the orders, the merge queue and their CRM records from the two update feeds.

    Updates older than the baseline stored row are never sent. Orders that the CRM rejects go to
    the error ledger. Rejected and non-catering orders leave the existing CRM values unchanged.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        now = pace.clock()
        feeds = (
            (
                ORDERS,
                ORDER_PROGRESS,
                partial(_push_order_updates, run, now, sale_writer),
            ),
            (
                MERGE_QUEUE,
                REQUEST_PROGRESS,
                partial(_push_request_updates, run, now, status_writer),
            ),
        )
        side_by_side(
            store.spark, (partial(_apply_updates, run, batch, *feed) for feed in feeds)
        )

    orders = store.source.stream(ORDER_UPDATES)
    requests = store.source.stream(REQUEST_UPDATES)
    all_updates = orders.unionByName(requests, allowMissingColumns=True)
    return start(store, "stream_source_updates", all_updates, process_batch, pace)


def _apply_updates(
    run: Run,
    batch: DataFrame,
    table: Table,
    progress: Table,
    push: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert one feed's updates into `table`, push them to the CRM and record progress.

    `push` sends a subset of the updates it receives. For each one sent, it returns the key,
    `rank`, `success` and `shown` (the values the CRM would hold if it accepted the update).
    """
    (key,) = table.key
    stored_df = run.read(table)
    updates = batch.where(f"{key} IS NOT NULL").select("update_seq", *stored_df.columns)
    updates = materialize(
        deduplicate_with_counts(updates, "update_seq").selectExpr(
            "*", f"{_RANK_EXPR} AS rank"
        )
    )
    current_ranks = materialize(_get_current_ranks(run, updates, stored_df, progress))
    ranked_updates = updates.join(current_ranks.drop("shown"), key)

    latest_updates = latest_by_key(ranked_updates.where("rank > newest"), [key], "rank")
    run.amend(table, latest_updates.select(*stored_df.columns))
    responses = push(ranked_updates.where("rank > greatest(floor, sent)"))

    update_ranks = aggregate_for_skew_join(updates, [key], "max(rank) AS arrived")
    response_ranks = aggregate_for_skew_join(
        responses,
        [key],
        "max(rank) AS answered",
        "max(IF(success, struct(rank, shown), NULL)) AS accepted",
    )
    previous_values_expr = "shown" if "shown" in current_ranks.columns else "NULL"
    new_progress = current_ranks.join(update_ranks, key).join(
        response_ranks, key, "left"
    )
    new_progress = new_progress.selectExpr(
        key,
        "floor",
        "greatest(newest, arrived) AS newest",
        "greatest(tried, answered) AS tried",
        "coalesce(accepted.rank, sent) AS sent",
        f"IF(accepted IS NULL, {previous_values_expr}, accepted.shown) AS shown",
    )
    run.amend(progress, new_progress)


def _get_current_ranks(
    run: Run, updates: DataFrame, stored_df: DataFrame, progress: Table
) -> DataFrame:
    """Return each updated key's ranks, resetting `floor` and `newest` if a job changed the row."""
    (key,) = progress.key
    stored_versions = prune_by_keys(
        stored_df.select(key, "update_dttm", "version"), updates, [key]
    )
    key_state = distinct_keys(updates, key).join(stored_versions, key, "left")
    if run.store.has(progress):
        key_state = key_state.join(
            prune_by_keys(run.read(progress), updates, [key]), key, "left"
        )
    else:
        rank_columns = ("floor", "newest", "tried", "sent")
        key_state = key_state.withColumns(
            dict.fromkeys(rank_columns, expr(_NULL_RANK_EXPR))
        )
    stored_rank = expr(
        "struct(update_dttm, version, CAST(NULL AS BIGINT) AS update_seq)"
    )
    is_unchanged = expr("update_dttm = newest.update_dttm AND version = newest.version")
    rank_columns = {
        name: when(is_unchanged, col(name)).otherwise(stored_rank)
        for name in ("floor", "newest")
    }
    return key_state.withColumns(rank_columns).drop("update_dttm", "version")


def _push_order_updates(
    run: Run, now: datetime, writer: Writer | None, updates: DataFrame
) -> DataFrame:
    """Send each order's latest sale version, plus its latest with a known CRM cafe if different."""
    catering_sales = get_catering_sales(updates, run.store.dimensions())
    payloads = sales.as_payloads(
        catering_sales, writer is not None, ORDER_ID, "rank", "tried"
    )
    enriched_payloads = sales.with_crm_cafes(run, payloads).selectExpr(
        "*", "isnull(parent_id) AS is_lost"
    )
    latest_payloads = hide_partitioning(
        latest_by_key(enriched_payloads, [ORDER_ID, "is_lost"], "rank")
    )
    responses, _ = sales.send_sales(
        run, UPDATE_WRITE_RESULTS, latest_payloads, now, writer, [BATCH_SIZE]
    )
    latest_responses = latest_by_key(
        responses.where("tried IS NULL OR rank > tried"), ["record_key"], "rank"
    )
    update_error_ledger(run, "SALE", latest_responses, now)
    return responses.selectExpr(
        ORDER_ID, "rank", "success", "struct(cust_acct, amount) AS shown"
    )


def _push_request_updates(
    run: Run, now: datetime, writer: Writer | None, updates: DataFrame
) -> DataFrame:
    latest_updates = latest_by_key(updates, ["merge_seq"], "rank")
    responses, _ = merges.push_statuses(run, latest_updates, now, writer)
    results = responses.selectExpr(
        "external_id AS merge_seq", "success", "struct(status) AS shown"
    )
    return latest_updates.select("merge_seq", "rank").join(results, "merge_seq")
