"""Streaming queries over incoming orders and line items.

Filters and projections are applied to the stream so they are pushed down to the file scan. Joins
run per micro-batch so they use current dimension data. Each order or line item arrives only once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from salesops.jobs.corrections import write_corrected_facts
from salesops.jobs.intake import take_in_days
from salesops.jobs.sales import as_payloads, push_sales
from salesops.operators.batches import BATCH_SIZE, Writer
from salesops.operators.sizes import prune_by_keys
from salesops.plans import corrections, discounts, lookups, placeholders
from salesops.plans.changes import KIND_ACCOUNT_BY_ORDER
from salesops.plans.sales import IN_CATERING_SEGMENT, get_catering_sales
from salesops.sources.readers import Dimensions
from salesops.sources.scratch import materialize, materialize_with_metrics
from salesops.sources.store import Run, Store, build_partition_predicate
from salesops.sources.tables import LINES, MEMBER_ID, ORDER_ID, ORDERS, Table
from salesops.streaming.batches import TriggerConfig, start

SALE_WRITE_RESULTS = Table("streamed_sale_reply")
SALE_OUTCOMES = Table("streamed_sale")

PLACEHOLDER_RESOLUTIONS = Table("placeholder_resolution")
PLACEHOLDER_CORRECTIONS = Table("placeholder_correction_request")
PLACEHOLDERS_TO_REVIEW = Table("placeholder_review")

PAIRING_EVENTS = Table("discount_pairing_arrival", part_column="update_day")
RELEASED_DISCOUNTS = Table("released_discount")

# Columns needed to determine whether an order is a catering sale.
_ORDER_ID_COLUMNS = (
    "cafe_ord_dw_id",
    "bus_segment_dw_id",
    "day_dw_id",
    "cafe_dw_id",
    "catering_member_dw_id",
    "ord_dest_dw_id",
    "ord_src_sys_dw_id",
    "std_ord_status_dw_id",
)


def sync_sales(
    store: Store, pace: TriggerConfig = TriggerConfig(), writer: Writer | None = None
) -> StreamingQuery:
    """Upsert incoming catering sales into the CRM and record rejections in the error ledger."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        payloads = as_payloads(
            get_catering_sales(batch, _get_batch_dimensions(store, batch)),
            writer is not None,
        )
        push_result = push_sales(
            run, SALE_WRITE_RESULTS, payloads, pace.clock(), writer, [BATCH_SIZE]
        )
        outcomes = push_result.outcomes().select(
            *payloads.columns, "parent_id", "outcome"
        )
        run.append(SALE_OUTCOMES, outcomes.drop("payload"))

    orders = _read_order_stream(store, "pos_orig_close_dttm", "tot_txn_usd_amt")
    if writer is not None:
        orders = store.source.stream(ORDERS).where(IN_CATERING_SEGMENT)
    return start(store, "stream_catering_sales_sync", orders, process_batch, pace)


def resolve_placeholders(
    store: Store, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Reassign placeholder sales that match exactly one hub member and queue the rest for review.

    Correction requests are stored with their result codes. A sale that has since been reassigned
    to another customer is left unchanged, and its request has a null result code.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        dims, now = store.dimensions(), pace.clock()
        sales = placeholders.hub_placeholder_sales(batch, dims)
        hub_ids = batch.withColumnRenamed("pos_cust_acct_id", "hub_cust_id")
        match_results = placeholders.resolutions(
            sales, prune_by_keys(dims.members, hub_ids, ["hub_cust_id"])
        )
        resolutions = run.append(PLACEHOLDER_RESOLUTIONS, match_results).rows()
        run.append(PLACEHOLDERS_TO_REVIEW, resolutions.where("state <> 'resolved'"))

        resolved_sales = resolutions.where("state = 'resolved'")
        requests = resolved_sales.selectExpr(
            "cafe_ord_dw_id AS change_seq",
            f"'{KIND_ACCOUNT_BY_ORDER}' AS kind",
            "CAST(business_day AS STRING) AS business_dt",
            "store_nbr",
            "cafe_ord_dw_id",
            "cust_acct AS ccd_account_number",
        )
        resolved_requests = corrections.resolve(requests, dims)
        resolved_requests, metrics = materialize_with_metrics(
            resolved_requests, days=corrections.NAMED_DAYS
        )
        take_in_days(run, resolved_sales, now)
        stored_orders = run.read(ORDERS).where(
            build_partition_predicate(ORDERS, metrics["days"])
        )
        unchanged_orders = stored_orders.join(batch, [ORDER_ID, MEMBER_ID], "left_semi")
        pending_requests = materialize(
            resolved_requests.join(unchanged_orders, ORDER_ID, "left_semi")
        )
        results = write_corrected_facts(
            run, pending_requests, metrics["days"], now, [KIND_ACCOUNT_BY_ORDER]
        )
        result_codes = results.select("change_seq", "result_code")
        run.append(
            PLACEHOLDER_CORRECTIONS, requests.join(result_codes, "change_seq", "left")
        )

    orders = _read_order_stream(store, "pos_cust_acct_id")
    return start(store, "stream_placeholder_resolution", orders, process_batch, pace)


def release_discounts(
    store: Store,
    pace: TriggerConfig = TriggerConfig(),
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Append each tracked discount to `RELEASED_DISCOUNTS` once its sale has also arrived.

    Either side can arrive first, so both are buffered in `PAIRING_EVENTS`, partitioned by update
    day. A micro-batch reads only the days within the join window of its own rows. By default,
    state is kept indefinitely to allow arbitrarily late rows. If `forget_after` is set, days older
    than that retention period, measured from `pace.clock()`, are evicted.
    """
    orders = _read_order_stream(store, "grs_loc_amt", "update_dttm")
    lines = store.source.stream(LINES).select(
        "cafe_ord_line_item_dw_id",
        "cafe_ord_dw_id",
        "std_line_dw_id",
        "std_ord_status_dw_id",
        "disc_loc_amt",
        "update_dttm",
    )

    def process_batch(run: Run, batch: DataFrame) -> None:
        dims = _get_batch_dimensions(store, batch)
        sales = get_catering_sales(
            batch.where("cafe_ord_line_item_dw_id IS NULL"), dims
        )
        valid_lines = discounts.valid_discount_lines(batch, dims.lookup)
        tracked_lines = discounts.with_codes(
            valid_lines, lookups.tracked_discount_codes(dims.lookup)
        )
        events = materialize(_union_sales_and_lines(sales, tracked_lines))
        days = store.parts_of(PAIRING_EVENTS, events)
        pairs = _join_discounts_to_sales(events, events)
        state = events
        if store.has(PAIRING_EVENTS):
            buffered = _filter_to_join_window(store.read(PAIRING_EVENTS), events)
            pairs = pairs.union(_join_discounts_to_sales(events, buffered)).union(
                _join_discounts_to_sales(buffered, events)
            )
            state = events.unionByName(
                store.read(PAIRING_EVENTS).where(
                    build_partition_predicate(PAIRING_EVENTS, days)
                )
            )
        run.append(RELEASED_DISCOUNTS, pairs)
        run.replace(PAIRING_EVENTS, state, days)
        if forget_after is not None:
            is_expired = col("update_day") < (pace.clock() - forget_after).date()
            stored_events = run.read(PAIRING_EVENTS)
            expired_days = store.parts_of(
                PAIRING_EVENTS, stored_events.where(is_expired)
            )
            retained = stored_events.where(
                build_partition_predicate(PAIRING_EVENTS, expired_days)
            ).where(~is_expired)
            run.replace(PAIRING_EVENTS, retained, expired_days)

    orders_and_lines = orders.unionByName(lines, allowMissingColumns=True)
    return start(
        store, "stream_discounts_with_sales", orders_and_lines, process_batch, pace
    )


def _read_order_stream(store: Store, *columns: str) -> DataFrame:
    return (
        store.source.stream(ORDERS)
        .where(IN_CATERING_SEGMENT)
        .select(*_ORDER_ID_COLUMNS, *columns)
    )


def _get_batch_dimensions(store: Store, batch: DataFrame) -> Dimensions:
    dims = store.dimensions()
    return dims._replace(
        members=prune_by_keys(dims.members, batch, ["catering_member_dw_id"])
    )


def _union_sales_and_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    common_columns = (
        "cafe_ord_dw_id",
        "update_dttm",
        "CAST(update_dttm AS DATE) AS update_day",
    )
    sales = sales.selectExpr(
        *common_columns, "'sale' AS side", "store_nbr", "grs_loc_amt"
    )
    lines = lines.selectExpr(
        *common_columns,
        "'line' AS side",
        "cafe_ord_line_item_dw_id",
        "discount_code",
        "disc_loc_amt",
    )
    return sales.unionByName(lines, allowMissingColumns=True)


def _join_discounts_to_sales(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    lines = left_events.where("side = 'line'").drop("store_nbr", "grs_loc_amt")
    return discounts.paired_with_sales(lines, right_events.where("side = 'sale'"))


def _filter_to_join_window(
    stored_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    min_day, max_day = new_events.selectExpr(
        "min(update_day)", "max(update_day)"
    ).first()
    if min_day is None:
        return stored_events.where("false")
    window_days = discounts.PAIRING_WINDOW.days
    return stored_events.where(
        f"update_day BETWEEN DATE '{min_day}' - {window_days} AND DATE '{max_day}' + {window_days}"
    )
