"""Send rows to the CRM in batches and persist every response."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from salesops.functions.dates import timestamp_ntz_lit
from salesops.operators.batches import (
    BATCH_SIZE,
    RECORD_COLUMN,
    MAX_RETRIES,
    Writer,
    batch_id,
    deliver_in_batches,
)
from salesops.plans import ledger
from salesops.sources.store import Run, Store
from salesops.sources.tables import SYNC_ERRORS, CRM_WRITE_RESULTS, Table

logger = logging.getLogger(__name__)

DELIVERY_JOB = "batched_delivery"
RECONCILE_JOB = "reconcile_error_ledger"

MISSING_VALUE = "MISSING_VALUE"

RecordBuilder = Callable[[DataFrame], DataFrame]
"""Adds the `RECORD_COLUMN` struct, which is the payload passed to the writer."""


class ValidationRule(NamedTuple):
    """A CRM validation rule: a SQL predicate matching invalid rows, and the resulting error."""

    rejects: str
    status_code: str
    message: str


def make_record_builder(*columns: str) -> RecordBuilder:
    """Return a record builder whose payload contains only the given columns."""
    return lambda df: df.withColumn(RECORD_COLUMN, struct(*columns))


def validate_and_send(
    run: Run,
    log_table: Table,
    df: DataFrame,
    rules: Sequence[ValidationRule] = (),
    writer: Writer | None = None,
    batch_sizes: Sequence[int] = (BATCH_SIZE,),
    record_builder: RecordBuilder | None = None,
    skip_condition: str = "false",
) -> DataFrame:
    """Validate and send the rows, and return them with `WriteResponse` fields and `batch_id`.

    Rows that violate any of `rules` are rejected. Valid rows go to `writer` if the CRM tables
    mirror a live system, and are otherwise accepted directly. Each entry in `batch_sizes` after
    the first retries the rejected rows once. All responses are appended to `log_table`, with each
    row's last response marked `is_final`. The result is read back from that table, so evaluating
    it does not resend anything.

    `record_builder` builds the writer's payload just before sending; the payload is not logged.
    Valid rows matching the SQL predicate `skip_condition`, such as superseded changes, are
    accepted without calling the writer.
    """
    attempt_dfs = []
    for attempt, batch_size in enumerate(batch_sizes, 1):
        is_final = col("success") | lit(attempt == len(batch_sizes))
        responses_df = _get_responses(
            df,
            rules,
            writer,
            run.next_label(),
            batch_size,
            record_builder,
            skip_condition,
        )
        responses_df = responses_df.withColumn("is_final", is_final)
        write_result = run.append(
            log_table, responses_df, failed="count_if(NOT success)"
        )
        attempt_dfs.append(write_result.rows())
        logger.info(
            "%s: %d of %d rows failed",
            log_table.name,
            write_result.figure("failed"),
            write_result.count(),
        )
        if not write_result.figure("failed"):
            break
        df = write_result.rows().where("NOT is_final").select(*df.columns)
    return reduce(DataFrame.union, attempt_dfs).where("is_final")


def delete_records(
    run: Run,
    table: Table,
    log_table: Table,
    records_df: DataFrame,
    writer: Writer | None,
) -> DataFrame:
    """Send delete requests for the given records of a CRM table and return the responses.

    The table is rewritten without the successfully deleted records. Records that fail to delete
    remain in the table and are not stored for replay.
    """
    fields = "id", "object_type", "'delete' AS action", "name", "last_modified_date"
    responses_df = validate_and_send(
        run, log_table, records_df.selectExpr(*fields), writer=writer
    )
    run.replace(
        table, run.read(table).join(responses_df.where("success"), "id", "left_anti")
    )
    return responses_df


def update_error_ledger(
    run: Run,
    entity: str,
    responses_df: DataFrame,
    now: datetime,
    origin: str = ledger.ORIGIN_CRM,
) -> None:
    """Clear ledger entries for accepted rows and record the rejected rows.

    Expects one response per `record_key`. Only the entries for `entity` are rewritten. If the
    responses have an `in_ledger` column, most of them can be filtered out before the ledger join.
    """
    if "in_ledger" in responses_df.columns:
        responses_df = responses_df.where("in_ledger OR NOT success")
    outcomes_df = responses_df.withColumns(
        {"entity": lit(entity), "stored_dttm": timestamp_ntz_lit(now)}
    )
    run.replace(
        SYNC_ERRORS,
        ledger.apply_outcomes(run.read(SYNC_ERRORS), outcomes_df, origin, entity),
        [entity],
    )


def settle_replies(store: Store, now: datetime) -> DataFrame:
    """Reconcile the error ledger with the stored CRM responses and return the updated ledger."""
    with store.run(RECONCILE_JOB, now) as run:
        reconciled_df = ledger.reconcile_ledger(
            store.read(SYNC_ERRORS), store.read(CRM_WRITE_RESULTS)
        )
        return run.replace(SYNC_ERRORS, reconciled_df).rows()


def deliver_rows(
    store: Store,
    log_table: Table,
    df: DataFrame,
    writer: Writer,
    batch_size: int = BATCH_SIZE,
    retries: int = MAX_RETRIES,
    **retry_options: Any,
) -> DataFrame:
    """Send rows to `writer`, append them with their responses to `log_table`, and return them.

    `retry_options` (`transient` errors and `pause_seconds`) are passed to `deliver_in_batches`.
    """
    with store.run(DELIVERY_JOB) as run:
        responses_df = deliver_in_batches(
            df, writer, run.next_label(), batch_size, retries, **retry_options
        )
        return run.append(log_table, responses_df).rows()


def _get_responses(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    writer: Writer | None,
    batch_prefix: str,
    batch_size: int,
    record_builder: RecordBuilder | None,
    skip_condition: str,
) -> DataFrame:
    def get_first_violation(field: str) -> Column:
        violations = (when(expr(rule.rejects), getattr(rule, field)) for rule in rules)
        return coalesce(*violations, expr("string(NULL)"))

    validated_df = df.withColumns(
        {
            "success": get_first_violation("status_code").isNull(),
            "status_code": get_first_violation("status_code"),
            "message": get_first_violation("message"),
            "returned_id": expr("string(NULL)"),
            "batch_id": batch_id(batch_prefix, batch_size),
        }
    )
    if writer is None:
        return validated_df
    should_send = get_first_violation("status_code").isNull() & ~expr(skip_condition)
    outbound_df = (
        record_builder(df.where(should_send))
        if record_builder
        else df.where(should_send)
    )
    delivered_df = deliver_in_batches(
        outbound_df, writer, batch_prefix, batch_size
    ).select(*validated_df.columns)
    return validated_df.where(~should_send).unionByName(delivered_df)
