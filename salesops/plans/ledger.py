"""The ledger of failed writes, and write health metrics derived from CRM responses.

Entries are keyed by entity and record key. Record keys are compared with null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, window

from salesops.functions.dates import seconds_between
from salesops.operators.keyed import distinct_keys, aggregate_by_key, latest_by_key
from salesops.operators.ordering import running
from salesops.operators.skew import detect_hot_keys, hide_partitioning

LEDGER_KEY = ("entity", "record_key")
PAYLOAD_COLUMNS = ("store_nbr", "cust_acct", "transaction_dt", "amount", "payload")
# CRM responses report that a write failed, but do not include its payload.
HAS_PAYLOAD = "result_seq IS NULL"

# Error origins, and the only error type that is eligible for replay.
ORIGIN_CRM = "SF"
ORIGIN_WAREHOUSE = "EDW"
RECOVERABLE = "RECOVERABLE"

_HAS_ERROR_DETAIL = "coalesce(array_size(errors), 0) > 0"
_ID_STRIPES = 4096


def with_replays(fresh_df: DataFrame, ledger: DataFrame, entity: str) -> DataFrame:
    """Combine `fresh_df`, which is unique on `record_key`, with the stored failures of `entity`.

    Fresh rows take precedence over stored ones, whose payloads may be stale, and later entries
    over earlier ones. `origin` is `fresh` or `replay`, and `in_ledger` flags keys with an entry.
    Entries without a payload are not replayed.
    """
    payload_columns = [
        column for column in PAYLOAD_COLUMNS if column in fresh_df.columns
    ]
    latest_entries = aggregate_by_key(
        ledger.where(f"entity = '{entity}' AND record_key IS NOT NULL"),
        ["record_key"],
        f"max_by(struct({', '.join(payload_columns)}, {HAS_PAYLOAD} AS has_payload), error_id) AS entry",
    )
    joined = fresh_df.selectExpr("*", "true AS is_fresh").join(
        latest_entries, "record_key", "full"
    )
    return joined.where("is_fresh OR entry.has_payload").selectExpr(
        *(
            f"IF(is_fresh, {c}, entry.{c}) AS {c}" if c in payload_columns else c
            for c in fresh_df.columns
        ),
        "IF(is_fresh, 'fresh', 'replay') AS origin",
        "entry IS NOT NULL AS in_ledger",
    )


def get_latest_outcomes(
    responses: DataFrame, prior_responses: DataFrame | None
) -> DataFrame:
    """Return the response to the latest change of each `record_key`, preferring failures on ties.

    Successes in `prior_responses` are also considered for the keys in `responses`, so a late
    failure of an old change does not create an entry for a key that is already up to date.
    """
    fields = (
        "record_key",
        "change_seq",
        "success",
        "status_code",
        "message",
        "payload",
    )
    outcomes = responses.select(*(name for name in fields if name in responses.columns))
    outcomes = outcomes.withColumn("entity", lit(""))
    if prior_responses is not None:
        successes = prior_responses.where("success").selectExpr(
            "'' AS entity", *fields[:3]
        )
        matched = join_on_ledger_key(
            successes, distinct_keys(outcomes, *LEDGER_KEY), "left_semi"
        )
        outcomes = outcomes.unionByName(matched, allowMissingColumns=True)
    return latest_by_key(outcomes, LEDGER_KEY, "change_seq", "NOT success").drop(
        "entity"
    )


def apply_outcomes(
    ledger: DataFrame,
    outcomes: DataFrame,
    origin: str = ORIGIN_CRM,
    entity: str | None = None,
) -> DataFrame:
    """Apply `outcomes` to the ledger: a success deletes a key's entries, a failure upserts one.

    `outcomes` has at most one row per key, with `success`, `status_code`, `message` and
    `stored_dttm`. A replaced entry keeps its id and any payload column that `outcomes` lacks.
    If all outcomes belong to one `entity`, pass it to return only that entity's entries.
    """
    new_ids = _generate_entry_ids(ledger)
    ledger = ledger if entity is None else ledger.where(f"entity = '{entity}'")
    unchanged = join_on_ledger_key(
        ledger, hide_partitioning(outcomes.select(*LEDGER_KEY)), "left_anti"
    )
    inherited_columns = [
        column for column in PAYLOAD_COLUMNS if column not in outcomes.columns
    ]
    existing = latest_by_key(
        ledger.select(*LEDGER_KEY, "error_id", *inherited_columns),
        LEDGER_KEY,
        "error_id",
    )
    failures = outcomes.where("NOT success").drop("error_id")
    upserts = join_on_ledger_key(failures, existing, "left").withColumns(
        {
            "error_id": coalesce("error_id", new_ids),
            "origin": lit(origin),
            "error_type": lit(RECOVERABLE),
        }
    )
    return unchanged.unionByName(upserts.to(ledger.schema))


def filter_actionable_responses(responses: DataFrame) -> DataFrame:
    """Keep successes and failures that have error details, extracting the first error."""
    return responses.where(f"success OR {_HAS_ERROR_DETAIL}").selectExpr(
        *LEDGER_KEY,
        "result_seq",
        "success",
        "get(errors, 0).status_code AS status_code",
        "get(errors, 0).message AS message",
        "written_dttm AS stored_dttm",
    )


def reconcile_ledger(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate the ledger by key and apply each key's latest actionable CRM response."""
    outcomes = latest_by_key(
        filter_actionable_responses(responses), LEDGER_KEY, "result_seq"
    )
    return apply_outcomes(latest_by_key(ledger, LEDGER_KEY, "error_id"), outcomes)


def get_open_failures(
    actionable_responses: DataFrame, last_successes: DataFrame
) -> DataFrame:
    """Return the failures after each key's `last_success`, or all of them if it has none."""
    failures = join_on_ledger_key(
        actionable_responses.where("NOT success"), last_successes, "left"
    )
    open_failures = failures.where("last_success IS NULL OR result_seq > last_success")
    return open_failures.drop("last_success")


def summarize_failing_records(failures: DataFrame) -> DataFrame:
    """Return the number of open `failures` and the latest failure for each key."""
    latest_expr = (
        "max_by(struct(result_seq, status_code, stored_dttm), result_seq) AS last"
    )
    summary = aggregate_by_key(
        failures, LEDGER_KEY, "count(*) AS failure_count", latest_expr
    )
    return summary.selectExpr(*LEDGER_KEY, "failure_count", "last.*")


def summarize_batches(responses: DataFrame) -> DataFrame:
    """Count the successes and failures in each batch."""
    return responses.groupBy("entity", "batch_id").agg(
        expr("count_if(success) AS succeeded"),
        expr("count_if(NOT success) AS failed"),
        expr(
            f"count_if(NOT success AND NOT {_HAS_ERROR_DETAIL}) AS failed_without_detail"
        ),
        expr("max(written_dttm) AS last_written"),
    )


def compute_failure_rates(
    responses: DataFrame, min_responses: int = 20, alert_threshold: float = 0.5
) -> DataFrame:
    """Compute failure rates per entity in 1-hour windows sliding by 15 minutes. Supports streaming."""
    window_counts = responses.groupBy(
        "entity", window("written_dttm", "1 hour", "15 minutes")
    ).agg(
        expr("count(*) AS reply_count"), expr("count_if(NOT success) AS failure_count")
    )
    return window_counts.selectExpr(
        "entity",
        "window.start AS window_start",
        "reply_count",
        "failure_count",
        "failure_count / reply_count AS failure_rate",
        f"reply_count >= {min_responses} AND failure_rate > {alert_threshold} AS alert",
    )


def find_failure_episodes(responses: DataFrame) -> DataFrame:
    """Find each record's runs of consecutive failures and their time to recovery.

    Failures are grouped into episodes by the next success that follows them.
    """
    keyed_responses = responses.where("record_key IS NOT NULL").selectExpr(
        *LEDGER_KEY,
        "result_seq",
        "success",
        "written_dttm",
        "get(errors.status_code, 0) AS status_code",
    )
    success_expr = "IF(success, struct(result_seq, written_dttm), NULL)"
    newest_first = ["~result_seq"]
    with_recovery = running(
        keyed_responses,
        LEDGER_KEY,
        newest_first,
        detect_hot_keys(keyed_responses, LEDGER_KEY),
        recovery=("min", success_expr),
    )
    episodes = aggregate_by_key(
        with_recovery.where("NOT success"),
        [*LEDGER_KEY, "recovery"],
        "count(*) AS failure_count",
        "min(struct(result_seq, written_dttm, status_code)) AS first",
    )
    recovery_seconds = seconds_between("first.written_dttm", "recovery.written_dttm")
    return episodes.withColumn("waited", recovery_seconds).selectExpr(
        "first.result_seq AS first_result_seq",
        *LEDGER_KEY,
        "failure_count",
        "first.status_code AS first_status_code",
        "recovery IS NOT NULL AS recovered",
        "CAST(floor(waited) AS BIGINT) AS seconds_to_recover",
    )


def join_on_ledger_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join on the ledger key with null-safe equality, keeping the key columns of `left_df`."""
    key_aliases = {column: f"_other_{column}" for column in LEDGER_KEY}
    join_condition = expr(
        " AND ".join(f"{left} <=> {right}" for left, right in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _generate_entry_ids(ledger: DataFrame) -> Column:
    """Generate unique ids above the ledger's maximum, striped to avoid a single-partition window."""
    max_id = ledger.selectExpr("coalesce(max(error_id), 0)").scalar()
    stripe = f"pmod(hash(entity, record_key), {_ID_STRIPES})"
    row_index = (
        f"row_number() OVER (PARTITION BY {stripe} ORDER BY entity, record_key) - 1L"
    )
    return max_id + expr(f"({row_index}) * {_ID_STRIPES} + {stripe} + 1")
