"""Staff assignments and sales attribution based on effective-dated job and department spans."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from salesops.functions.dates import timestamp_ntz_lit
from salesops.functions.money import total
from salesops.operators.keyed import (
    distinct_keys,
    aggregate_by_key,
    aggregate_for_skew_join,
)
from salesops.operators.ordering import running
from salesops.operators.skew import detect_hot_keys
from salesops.sources.scratch import materialize, materialize_with_metrics

JOB_SPAN_TYPE = "JOB_CODE_DW_ID"
DEPARTMENT_SPAN_TYPE = "DEPT_DW_ID"

_IS_COORDINATOR_JOB = (
    f"span_type_code = '{JOB_SPAN_TYPE}' AND span_desc = 'Catering Coordinator'"
)
# A cafe's department codes start with its six-digit number.
_IS_CAFE_DEPARTMENT = (
    f"span_type_code = '{DEPARTMENT_SPAN_TYPE}' AND span_code RLIKE '^[0-9]{{6}}'"
)
_DEPT_CAFE_EXPR = "left(span_code, 6) AS dept_cafe"
_HAS_VALID_DATE_RANGE = "effective_start_date <= effective_end_date"


def get_assignments_as_of(spans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the spans of known jobs and departments effective at `as_of`, bounds inclusive."""
    is_known = f"span_type_code IN ('{JOB_SPAN_TYPE}', '{DEPARTMENT_SPAN_TYPE}') AND span_code IS NOT NULL"
    return spans.where(_is_effective_at(as_of)).where(is_known)


def build_coordinator_rosters(
    spans: DataFrame, as_of: datetime, cafes: DataFrame | None = None
) -> DataFrame:
    """List the sorted labels of current coordinators per `dept_cafe`, optionally only for `cafes`.

    A label appears once for each combination of a job span and a department span. Span counts
    are multiplied to avoid generating a row per combination.
    """
    current_spans = spans.where(_is_effective_at(as_of))
    label_expr = "concat_ws('', first_name, ' ', last_name, ' ', employee_nbr) AS label"
    jobs = aggregate_for_skew_join(
        current_spans.where(_IS_COORDINATOR_JOB),
        ["employee_dw_id", label_expr],
        "count(*) AS jobs",
    )
    departments = aggregate_for_skew_join(
        current_spans.where(_IS_CAFE_DEPARTMENT),
        ["employee_dw_id", _DEPT_CAFE_EXPR],
        "count(*) AS depts",
    )
    if cafes is not None:
        departments = departments.join(distinct_keys(cafes, "dept_cafe"), "dept_cafe")
    entries_expr = "repeat('|' || label, CAST(jobs * depts AS INT))"
    roster_expr = f"substring(listagg({entries_expr}) WITHIN GROUP (ORDER BY label), 2)"
    assignments = jobs.join(departments, "employee_dw_id")
    return aggregate_by_key(
        assignments, ["dept_cafe"], f"{roster_expr} AS catering_coordinators"
    )


def overlapping_spans(spans: DataFrame) -> DataFrame:
    """Find spans that duplicate or overlap another span of the same employee and type.

    A span overlaps all spans that start at or before its end, except itself and those that end
    before its start. Both are computed as running counts over time, which avoids a self-join.
    """
    keys = ["employee_dw_id", "span_type_code"]
    span_columns = ["effective_start_date", "effective_end_date", "span_value"]
    group_columns = [*keys, *span_columns, "copies"]
    distinct_spans = aggregate_by_key(
        spans.where(_HAS_VALID_DATE_RANGE), [*keys, *span_columns], "count(*) AS copies"
    )
    boundaries = distinct_spans.selectExpr(
        "*",
        "stack(2, effective_start_date, 0, effective_end_date, 1) AS (moment, is_end)",
    )
    aggregations = {"started": ("sum", "1 - is_end"), "ended": ("sum", "is_end")}
    order_by = ["moment", "is_end", *span_columns]
    running_counts = running(
        boundaries, keys, order_by, detect_hot_keys(spans, keys), **aggregations
    )
    overlap_count_expr = "sum(IF(is_end = 1, started, -ended)) - 1 AS overlapping_spans"
    return (
        aggregate_by_key(running_counts, group_columns, overlap_count_expr)
        .where("copies > 1 OR overlapping_spans > 0")
        .select(*keys, "span_value", *span_columns[:2], "copies", "overlapping_spans")
    )


def attribute_sales_to_coordinators(sales: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute monthly totals of the sales that closed at each coordinator's cafe during their tenure.

    To avoid joining sales to employees, running sales totals are computed per cafe, and each
    tenure is credited with the totals at its end minus those at its start.
    """
    sale_events = sales.where(
        "pos_orig_close_dttm IS NOT NULL AND store_nbr IS NOT NULL"
    ).selectExpr(
        "CAST(store_nbr AS STRING) AS dept_cafe",
        "pos_orig_close_dttm AS moment",
        "cafe_ord_dw_id AS sale",
        "tot_txn_usd_amt AS amount",
    )
    sale_events, metrics = materialize_with_metrics(
        sale_events, months="collect_set(trunc(CAST(moment AS DATE), 'month'))"
    )
    tenure_events = _build_tenure_events(spans, metrics["months"])
    return (
        tenure_events.join(
            _compute_running_totals_at_boundaries(sale_events, tenure_events),
            ["dept_cafe", "moment"],
        )
        .groupBy("employee_dw_id", "sale_month")
        .agg(
            expr("sum(-step * sales_before) AS sale_count"),
            expr("sum(-step * shared_before) AS shared_count"),
            total("IF(step < 0, amount_before, -amount_before)").alias("total_amt"),
        )
        .where("sale_count > 0")
    )


def _is_effective_at(as_of: datetime) -> Column:
    return timestamp_ntz_lit(as_of).between(
        col("effective_start_date"), col("effective_end_date")
    )


def _build_tenure_events(spans: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build the events where an employee starts (`step` 1) or stops (-1) coordinating a cafe.

    Tenures are split at the boundaries of `months` and never overlap for one employee and cafe.
    Overlapping spans are merged first. Each employee's job changes are then numbered in time
    order, so a cafe assignment joins only to the changes within its interval.
    """
    keys = ["employee_dw_id", "sale_month"]
    cafe_keys = [*keys, "dept_cafe"]
    is_hot = detect_hot_keys(spans, ["employee_dw_id"])
    boundaries_expr = "stack(2, opens, 1, closes, -1) AS (moment, step)"
    job_events = _split_spans_by_month(
        spans.where(_IS_COORDINATOR_JOB), months
    ).selectExpr(*keys, boundaries_expr)
    assignments = _split_spans_by_month(spans.where(_IS_CAFE_DEPARTMENT), months)
    events = assignments.selectExpr(
        *keys, _DEPT_CAFE_EXPR, boundaries_expr
    ).unionByName(job_events, allowMissingColumns=True)
    # Job changes have a null cafe, so they sort first among boundaries with the same timestamp.
    is_job_change = "CAST(dept_cafe IS NULL AS INT)"
    boundaries = _merge_interval_boundaries(events, cafe_keys, is_hot)
    boundaries = running(
        boundaries,
        keys,
        ["moment", "dept_cafe"],
        is_hot,
        changes=("sum", is_job_change),
    )
    boundaries = boundaries.fillna(0, "changes")
    boundaries = materialize(
        running(boundaries, cafe_keys, ["moment"], is_hot, last=("max", "changes"))
    )

    assignments = boundaries.where("dept_cafe IS NOT NULL")
    in_job_events = assignments.where("changes % 2 = 1").select(
        *cafe_keys, "moment", "step"
    )
    change_indexes = assignments.where("step < 0 AND last < changes").selectExpr(
        *cafe_keys, "explode(sequence(last, changes - 1)) AS changes"
    )
    job_changes = boundaries.where("dept_cafe IS NULL").drop("dept_cafe")
    deltas = in_job_events.union(
        change_indexes.join(job_changes, [*keys, "changes"]).select(
            *in_job_events.columns
        )
    )
    tenure_events = aggregate_by_key(
        deltas, [*cafe_keys, "moment"], "sum(step) AS step"
    )
    return materialize(tenure_events.where("step <> 0"))


def _split_spans_by_month(spans: DataFrame, months: Sequence[date]) -> DataFrame:
    """Split each span into a half-open interval [`opens`, `closes`) for each of `months` it overlaps."""
    overlapping_months = F.filter(
        lit(sorted(months)).cast("array<date>"),
        lambda month: month.between(
            expr("trunc(CAST(effective_start_date AS DATE), 'month')"),
            expr("CAST(effective_end_date AS DATE)"),
        ),
    )
    month_end = "CAST(add_months(sale_month, 1) AS TIMESTAMP_NTZ)"
    return (
        spans.where(_HAS_VALID_DATE_RANGE)
        .withColumn("sale_month", explode(overlapping_months))
        .selectExpr(
            "*",
            "greatest(effective_start_date, CAST(sale_month AS TIMESTAMP_NTZ)) AS opens",
            f"least(effective_end_date + INTERVAL 1 MICROSECOND, {month_end}) AS closes",
        )
    )


def _merge_interval_boundaries(
    events: DataFrame, keys: list[str], is_hot: Column | None
) -> DataFrame:
    """Reduce the start (+1) and end (-1) events of overlapping intervals to those of their union."""
    net_deltas = aggregate_by_key(events, [*keys, "moment"], "sum(step) AS step")
    depths = running(net_deltas, keys, ["moment"], is_hot, depth=("sum", "step"))
    boundary_expr = "CAST(depth + step > 0 AS INT) - CAST(depth > 0 AS INT) AS step"
    return (
        depths.fillna(0, ["depth"])
        .selectExpr(*keys, "moment", boundary_expr)
        .where("step <> 0")
    )


def _compute_running_totals_at_boundaries(
    sale_events: DataFrame, tenure_events: DataFrame
) -> DataFrame:
    """Compute each cafe's sale count, amount and shared sale count before each tenure boundary."""
    cafe_keys = ["dept_cafe"]
    boundaries = aggregate_by_key(
        tenure_events, [*cafe_keys, "moment"], "sum(step) AS step"
    )
    events = sale_events.unionByName(boundaries, allowMissingColumns=True)
    is_hot = detect_hot_keys(
        sale_events.select(*cafe_keys).union(tenure_events.select(*cafe_keys)),
        cafe_keys,
    )
    aggregations = {
        "sales_before": ("sum", "IF(sale IS NULL, 0, 1)"),
        "amount_before": ("sum", "amount"),
        "staff": ("sum", "step"),
    }
    # Boundaries have a null sale id, so they sort before sales with the same timestamp.
    running_totals = running(
        events, cafe_keys, ["moment", "sale"], is_hot, **aggregations
    )
    boundaries = materialize(
        running_totals.where("sale IS NULL").fillna(0, list(aggregations))
    )
    # An interval with multiple coordinators contributes the count at its end minus that at its start.
    interval_end_count = "IF(staff > 1, sales_before, 0)"
    shared_delta = f"{interval_end_count} - IF(staff + step > 1, sales_before, 0)"
    shared_totals = running(
        boundaries, cafe_keys, ["moment"], is_hot, settled=("sum", shared_delta)
    )
    return shared_totals.selectExpr(
        *cafe_keys,
        "moment",
        "sales_before",
        "amount_before",
        f"coalesce(settled, 0) + {interval_end_count} AS shared_before",
    )
