"""Nightly pipeline that runs all jobs against the same tables in dependency order."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from salesops.functions.dates import DateRange, timestamp_ntz_lit
from salesops.functions.money import total
from salesops.jobs import (
    activities,
    audit,
    bonus,
    cafes,
    clients,
    corrections,
    delivery,
    discounts,
    exports,
    intake,
    merges,
    replay,
    sales,
)
from salesops.operators.batches import Writer
from salesops.plans.audit import MERGE_INTAKE_JOB, MERGE_JOB
from salesops.plans.changes import KIND_ACCOUNT_BY_ORDER, KIND_ACCOUNT_BY_POS
from salesops.plans.corrections import BOTH_KINDS
from salesops.sources.scratch import discarded_afterwards
from salesops.sources.store import Store
from salesops.sources.tables import (
    CHANGES,
    CRM_TABLES,
    LINES,
    MEMBER_ID,
    MEMBERS,
    MERGE_QUEUE,
    ORDERS,
    MEMBER_XREF_ID,
    Table,
)
from salesops.threads import side_by_side

logger = logging.getLogger(__name__)

# Jobs within a stage run concurrently: none writes a table that another job in the stage uses.
# Merges run before corrections, which may reassign a sale to any account. Cafes and orders are
# finalized before sales are sent. The backfill runs after the sync, whose sales still reference
# the placeholder, and discounts run after all jobs that update line timestamps.
STAGES = (
    (intake.SOURCE_JOB, intake.FEED_JOB),
    (MERGE_INTAKE_JOB, cafes.SYNC_JOB, bonus.PERIOD_JOB, bonus.LOG_JOB),
    (MERGE_JOB, cafes.PURGE_JOB, clients.SYNC_JOB, *exports.EXPORT_JOBS.values()),
    (corrections.job_name(BOTH_KINDS), activities.SYNC_JOB, merges.STATUS_JOB),
    (sales.SYNC_JOB, clients.FLAG_JOB, audit.AUDIT_JOB, corrections.REASSIGNMENT_JOB),
    (sales.BACKFILL_JOB,),
    (discounts.SYNC_JOB, cafes.REPORT_JOB),
)


@dataclass(frozen=True)
class NightlyPipeline:
    """A nightly run, configured with a run time, business days to sync and report recipients.

    If `days` is None, changes for all business days are synced. `writers` maps job names to
    writers for jobs that also write to a live CRM. `feeds` lists the `intake.LATER_FEEDS` that
    have arrived.
    """

    store: Store
    now: datetime
    load_id: int
    recipients: Sequence[str] = ()
    days: DateRange | None = None
    feeds: Sequence[Table] = ()
    writers: Mapping[str, Writer] = field(default_factory=dict)

    def run(self) -> DataFrame:
        """Run all jobs not yet completed for this run time and return a summary of their writes.

        A job's completion is committed together with its tables, so calling this again after an
        interruption at any point resumes with exactly the remaining jobs.
        """
        jobs = self.jobs()
        jobs[bonus.PERIOD_JOB] = partial(_run_logging_rejection, jobs[bonus.PERIOD_JOB])
        for stage in STAGES:
            pending_jobs = [
                name for name in stage if not self.store.has_run(name, self.now)
            ]
            logger.info(
                "Running %s", ", ".join(pending_jobs) or "nothing in this stage"
            )
            with discarded_afterwards():
                side_by_side(self.store.spark, (jobs[name] for name in pending_jobs))
        return self.summary()

    def jobs(self) -> dict[str, Callable[[], object]]:
        """Return all jobs by name, bound to this config. Those not in `STAGES` run on demand."""
        store = self.store
        now = self.now
        today = self.now.date()
        load_id = self.load_id

        def bind_store(
            job: Callable[..., object], *args: object
        ) -> Callable[..., object]:
            return partial(job, store, *args)

        def bind_change_feed(
            job: Callable[..., object], *args: object
        ) -> Callable[..., object]:
            return lambda **kwargs: job(store, self._changes(), *args, **kwargs)

        jobs = {
            intake.SOURCE_JOB: bind_store(intake.take_in_source, now, self.feeds),
            intake.FEED_JOB: bind_store(intake.take_in_changes, now, self.feeds),
            intake.LOAD_JOB: bind_store(intake.load_warehouse, now),
            MERGE_INTAKE_JOB: bind_change_feed(merges.take_in_requests, now, load_id),
            MERGE_JOB: bind_store(merges.merge_customers, now, load_id),
            merges.STATUS_JOB: bind_store(merges.publish_statuses, now),
            corrections.REASSIGNMENT_JOB: self._hand_on_reassignments,
            cafes.SYNC_JOB: bind_store(cafes.sync_cafes, now),
            cafes.PURGE_JOB: bind_store(cafes.purge_dead_cafes, now),
            cafes.REPORT_JOB: bind_store(
                cafes.report_cafes_without_sales, today, self.recipients
            ),
            sales.BACKFILL_JOB: bind_store(
                sales.backfill_member_numbers, now, self.days
            ),
            sales.SYNC_JOB: bind_store(sales.sync_sales, now, self.days),
            sales.RETRY_JOB: bind_store(sales.retry_failed_sales, now),
            sales.REFILL_JOB: bind_store(sales.settle_and_replay, now),
            replay.REPLAY_JOB: bind_store(replay.replay_clients, now),
            discounts.SYNC_JOB: self._sync_discounts,
            clients.SYNC_JOB: bind_change_feed(clients.sync_clients, now),
            clients.FLAG_JOB: self._reset_flags,
            clients.ID_JOB: bind_change_feed(clients.backfill_generated_ids, now),
            activities.SYNC_JOB: bind_change_feed(activities.sync_activities, now),
            bonus.PERIOD_JOB: bind_change_feed(bonus.update_periods, now),
            bonus.LOG_JOB: bind_change_feed(bonus.purge_logs, now),
            delivery.RECONCILE_JOB: bind_store(delivery.settle_replies, now),
            audit.AUDIT_JOB: bind_store(audit.record_load, now, load_id),
        }
        for kinds in ([KIND_ACCOUNT_BY_POS], [KIND_ACCOUNT_BY_ORDER], BOTH_KINDS):
            name = corrections.job_name(kinds)
            jobs[name] = bind_change_feed(
                corrections.correct_accounts, kinds, now, load_id
            )
        for export, name in exports.EXPORT_JOBS.items():
            jobs[name] = bind_store(exports.export_changed, export, today)
        for name, writer in self.writers.items():
            jobs[name] = partial(jobs[name], writer=writer)
        return jobs

    def summary(self) -> DataFrame:
        """Return `rows_written` per job and table for each job's latest run."""
        rows = [
            {
                "stage": stage_number,
                "job_name": job,
                "table_name": table,
                "rows_written": count,
            }
            for stage_number, stage in enumerate(STAGES, 1)
            for job in stage
            for table, count in self.store.last_run(job).rows_written.items()
        ]
        return self.store.spark.createDataFrame(pa.Table.from_pylist(rows))

    def _changes(self) -> DataFrame:
        """Return the queued changes, or the raw change feed if ingestion has never run."""
        if self.store.has(intake.SORTED_CHANGES):
            return intake.queued_changes(self.store)
        return self.store.read(CHANGES)

    def _sync_discounts(self, writer: Writer | None = None) -> None:
        last_run = self.store.last_run(discounts.SYNC_JOB).time
        discounts.sync_discounts(
            self.store, last_run, self.now, self.days, writer=writer
        )

    def _hand_on_reassignments(self) -> None:
        corrections.hand_on_reassignments(self.store, self.now, self._changes())

    def _reset_flags(self, writer: Writer | None = None) -> None:
        """Reset flags only for clients synced since this job last ran.

        An older change must not clear a flag that has since been set in the CRM.
        """
        last_run = self.store.last_run(clients.FLAG_JOB).time
        recently_synced_df = clients.synced_after(self.store, self._changes(), last_run)
        clients.reset_flags(self.store, recently_synced_df, self.now, writer)


def compute_control_totals(store: Store) -> DataFrame:
    """Compute control totals by status for the warehouse, merge queue and each CRM object type.

    Totals include the row count, the sums of versions, customer ids and amounts, and the last run
    time of the object type's sync job.
    """
    warehouse_columns = {
        ORDERS: (f"{MEMBER_ID} AS customer", "tot_txn_usd_amt AS amount"),
        LINES: (f"{MEMBER_ID} AS customer", "disc_loc_amt AS amount"),
        MEMBERS: (f"{MEMBER_XREF_ID} AS customer",),
        MERGE_QUEUE: ("status",),
    }
    crm_columns = (
        "object_type AS table_name",
        "status",
        "ccd_account_number AS customer",
        "amount",
    )
    table_dfs = [store.read(table).selectExpr(*crm_columns) for table in CRM_TABLES]
    for table, columns in warehouse_columns.items():
        table_name_expr = f"'{table.name}' AS table_name"
        table_dfs.append(
            store.read(table).selectExpr(table_name_expr, "version", *columns)
        )
    sync_jobs = {
        "SALE": sales.SYNC_JOB,
        "DISCOUNT": discounts.SYNC_JOB,
        "MERGE": merges.STATUS_JOB,
    }
    last_run = expr("CAST(NULL AS TIMESTAMP_NTZ)")
    for object_type, job in sync_jobs.items():
        if run_time := store.last_run(job).time:
            last_run = when(
                col("table_name") == object_type, timestamp_ntz_lit(run_time)
            ).otherwise(last_run)
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    totals_df = combined_df.groupBy("table_name", "status").agg(
        expr("count(*) AS row_count"),
        expr("coalesce(sum(version), 0) AS version_sum"),
        expr("sum(CAST(coalesce(customer, 0) AS DECIMAL(38, 0))) AS customer_sum"),
        total("amount").alias("amount_sum"),
    )
    return totals_df.withColumn("last_run", last_run)


def _run_logging_rejection(update_bonus_periods: Callable[[], object]) -> None:
    """Update bonus periods, logging a rejected run instead of raising, as no job depends on it."""
    try:
        update_bonus_periods()
    except bonus.RejectedRunError as error:
        logger.warning("%s", error)
