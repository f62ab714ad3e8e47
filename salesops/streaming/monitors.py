"""Streaming CRM monitors for cafes without sales, failing records and write failure rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from salesops.operators.keyed import aggregate_for_skew_join
from salesops.plans import ledger
from salesops.sources.scratch import materialize_with_metrics
from salesops.sources.store import MOST_PARTS, Run, Store, build_partition_predicate
from salesops.sources.tables import CRM_SALES, CRM_WRITE_RESULTS, Table
from salesops.streaming.batches import TriggerConfig, start

LATEST_SALES = Table("cafe_latest_sale", key=("cafe_id",))
FAILURE_RATES = Table("delivery_failure_rate", key=("entity", "window_start"))
LAST_SUCCESSES = Table("last_success", part_column="bucket")
OPEN_FAILURES = Table("open_failure", part_column="bucket")
FAILING_RECORDS = Table("failing_record", part_column="bucket")

_KEY_BUCKET = f"pmod(xxhash64(entity, record_key), {MOST_PARTS // 4})"


def watch_cafe_sales(
    store: Store, pace: TriggerConfig = TriggerConfig(), until: date | None = None
) -> StreamingQuery:
    """Maintain each cafe's `sale_count` and `last_sale_day` for `no_sales.silence_alerts`.

    Sales that close after `until` are excluded. The state holds one row per cafe.
    """
    sales = store.source.stream(CRM_SALES).where(
        "parent_id IS NOT NULL AND close_date IS NOT NULL"
    )
    if until is not None:
        sales = sales.where(f"close_date <= DATE '{until}'")
    cafe_metrics = sales.groupBy(expr("parent_id AS cafe_id")).agg(
        expr("count(*) AS sale_count"), expr("max(close_date) AS last_sale_day")
    )
    return _start_upsert_stream(
        store, "stream_cafe_silence", cafe_metrics, LATEST_SALES, pace
    )


def watch_failure_rates(
    store: Store, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain `FAILURE_RATES`. The state holds one row per entity and 15-minute window."""
    rates = ledger.compute_failure_rates(store.source.stream(CRM_WRITE_RESULTS))
    return _start_upsert_stream(
        store, "stream_delivery_failure_rate", rates, FAILURE_RATES, pace
    )


def watch_failing_records(
    store: Store, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain `FAILING_RECORDS`, the records that have failed since their last successful write.

    Responses arrive out of order. Each key's last success is stored so that a late failure cannot
    reopen it, and open failures are stored individually because a late success may resolve only
    some of them. A micro-batch overwrites only the buckets that contain its keys.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        batch = batch.withColumn("bucket", expr(_KEY_BUCKET))
        batch, metrics = materialize_with_metrics(batch, buckets="collect_set(bucket)")
        buckets = metrics["buckets"]

        def union_with_stored(table: Table, df: DataFrame) -> DataFrame:
            if not store.has(table):
                return df
            return df.unionByName(
                store.read(table).where(build_partition_predicate(table, buckets))
            )

        key_columns = [*ledger.LEDGER_KEY, "bucket"]
        successes = batch.where("success").selectExpr(
            *key_columns, "result_seq AS last_success"
        )
        successes = union_with_stored(LAST_SUCCESSES, successes)
        max_success_seqs = aggregate_for_skew_join(
            successes, key_columns, "max(last_success) AS last_success"
        )
        last_successes = (
            run.replace(LAST_SUCCESSES, max_success_seqs, buckets).rows().drop("bucket")
        )
        open_failures = ledger.get_open_failures(
            union_with_stored(OPEN_FAILURES, batch), last_successes
        )
        failing_records = ledger.summarize_failing_records(
            run.replace(OPEN_FAILURES, open_failures, buckets).rows()
        )
        run.replace(
            FAILING_RECORDS,
            failing_records.withColumn("bucket", expr(_KEY_BUCKET)),
            buckets,
        )

    responses = ledger.filter_actionable_responses(
        store.source.stream(CRM_WRITE_RESULTS)
    )
    return start(store, "stream_error_ledger", responses, process_batch, pace)


def _start_upsert_stream(
    store: Store, name: str, aggregated_df: DataFrame, table: Table, pace: TriggerConfig
) -> StreamingQuery:
    return start(
        store, name, aggregated_df, lambda run, batch: run.amend(table, batch), pace
    )
