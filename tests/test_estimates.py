"""Tests comparing sketches with exact results and models with held-out ground truth."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from salesops.models.cafe_volume import forecast_daily_sales
from salesops.queries import estimates
from salesops.queries.catalog import discover_queries
from salesops.queries.defaults import SALES_CTE
from salesops.queries.estimates import COMING_DAYS, LEARNING_DAYS
from tests.support import (
    to_multiset,
    cafe,
    crm,
    member,
    merge,
    order,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, sample_data):
    return str(sample_data / request.param)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, q in discover_queries().items()
        if q.run.__module__ == estimates.__name__
    ],
)
def test_empty_tables_return_no_estimates(spark, tmp_path, name):
    assert getattr(estimates, name)(spark, write_tables(tmp_path)).isEmpty()


def test_no_sales_probability_beats_constant_baseline(spark, sample):
    cafe_days_with_sales = set(
        run_sql(
            sample,
            "SELECT parent_id, close_date FROM crm_record WHERE object_type = 'SALE'",
        ).fetchall()
    )
    cafes = run_sql(
        sample,
        """SELECT id FROM crm_record
           WHERE object_type = 'CAFE' AND close_date IS NULL AND open_date <= '2025-02-01'""",
    ).fetchall()
    training_days = [
        LEARNING_DAYS.first + timedelta(days=n) for n in range(LEARNING_DAYS.length)
    ]
    base_rate = fmean(
        (cafe_id, day) not in cafe_days_with_sales
        for (cafe_id,) in cafes
        for day in training_days
    )

    rows = estimates.no_sales_probability(spark, sample).collect()
    assert (
        len({row[:2] for row in rows}) == len(rows) == len(cafes) * COMING_DAYS.length
    )
    assert all(
        row.no_sales == (row[:2] not in cafe_days_with_sales)
        and 0 <= row.probability <= 1
        for row in rows
    )
    brier_score = fmean((row.probability - row.no_sales) ** 2 for row in rows)
    assert brier_score <= 0.85 * fmean((base_rate - row.no_sales) ** 2 for row in rows)


def test_sales_forecast_beats_seasonal_naive_baseline(spark, sample):
    sql = f"WITH {SALES_CTE} SELECT cafe_dw_id, business_day FROM sales WHERE business_day NOTNULL"
    sale_counts = to_multiset(run_sql(sample, sql).fetchall())
    cafes = {
        cafe_id
        for cafe_id, day in sale_counts
        if LEARNING_DAYS.first <= day <= LEARNING_DAYS.last
    }

    def predict_seasonal_naive(row):
        lag_weeks = (row.business_day - COMING_DAYS.first).days // 7 + 1
        return sale_counts[
            row.cafe_dw_id, row.business_day - timedelta(weeks=lag_weeks)
        ]

    rows = estimates.cafe_sales_forecast(spark, sample).collect()
    assert (
        len({row[:2] for row in rows}) == len(rows) == len(cafes) * COMING_DAYS.length
    )
    assert all(
        row.actual_count == sale_counts[row[:2]] and row.forecast_count >= 0
        for row in rows
    )
    mse = fmean((row.forecast_count - row.actual_count) ** 2 for row in rows)
    assert mse <= 0.8 * fmean(
        (predict_seasonal_naive(row) - row.actual_count) ** 2 for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_bulk_reload_outlier(spark):
    days = (
        LEARNING_DAYS.first + timedelta(days=n) for n in range(LEARNING_DAYS.length)
    )
    counts = {day: 40 for day in days if day.weekday() < 5} | {
        date(2025, 3, 12): 90_000
    }
    sales_df = spark.createDataFrame(counts.items(), "sale_day DATE, sale_count LONG")
    forecast_df = forecast_daily_sales(
        sales_df.selectExpr("*", "1 AS cafe_id"), LEARNING_DAYS, COMING_DAYS
    )
    for day, forecast, no_sales_prob in values(
        forecast_df, "sale_day", "forecast_count", "probability"
    ):
        expected = (40, 0) if day.weekday() < 5 else (0, 1)
        assert (forecast, no_sales_prob) == pytest.approx(expected, abs=0.01)


def test_duplicate_suggestions_recall_held_out_merges(spark, sample):
    sql = "SELECT ccd_account_number FROM crm_record WHERE object_type IN ('ACCOUNT', 'LEAD')"
    customers = {number for (number,) in run_sql(sample, sql).fetchall()} - {None}
    pairs_by_status = defaultdict(set)
    sql = """SELECT status, old_catering_cust_nbr, new_catering_cust_nbr
             FROM dim_catering_member_merge"""
    for status, *pair in run_sql(sample, sql).fetchall():
        if len(customers.intersection(pair)) == 2:
            pairs_by_status[status].add(tuple(sorted(pair)))

    rows = estimates.duplicate_customer_suggestions(spark, sample).collect()
    suggested_pairs = {row[:2] for row in rows}
    assert len(suggested_pairs) == len(rows) <= len(customers) / 2
    for a, b, score, already_merged in rows:
        assert (
            a < b
            and 0 <= score <= 1
            and already_merged == ((a, b) in pairs_by_status["LOADED"])
        )
    held_out_pairs = pairs_by_status["NEW"] | pairs_by_status["INWORK"]
    assert len(held_out_pairs & suggested_pairs) >= 0.75 * len(held_out_pairs)


def test_finds_true_duplicates_among_many_customers_with_same_name(spark, tmp_path):
    # The names are synthetic test data.
    crm_records = [
        crm(
            "LEAD",
            f"L{n}",
            ccd_account_number=n,
            first_name=" JO" if n % 2 else "jo\t",
            last_name="X",
        )
        for n in range(3000)
    ]
    addresses = {
        101: "Elm Row",
        102: "Elm Row",
        700: "Oak Way",
        2400: " oak way",
        5: "Ash Lane",
    }
    crm_records += [
        crm("ADDRESS", f"D{n}", parent_id=f"L{n}", name=name)
        for n, name in addresses.items()
    ]
    source_dir = write_tables(
        tmp_path, crm=crm_records, queue=[merge("M", 1, 2, status="LOADED")]
    )
    suggestions_df = estimates.duplicate_customer_suggestions(spark, source_dir)
    assert suggestions_df.count() == 1500
    assert values(suggestions_df.where("score > 0.5"), "cust_nbr_a", "cust_nbr_b") == [
        (101, 102),
        (700, 2400),
    ]


def test_customer_suggestions_beat_most_frequent_customer_baseline(spark, sample):
    ground_truth = run_sql(
        sample,
        f"""WITH {SALES_CTE}, regulars AS (
                SELECT cafe_dw_id, catering_member_dw_id AS regular FROM sales
                WHERE cust_acct IS DISTINCT FROM -1 GROUP BY 1, 2
                QUALIFY row_number() OVER (
                    PARTITION BY cafe_dw_id ORDER BY count(*) DESC, regular) = 1)
            SELECT cafe_ord_dw_id,
                   (SELECT IF(count(*) = 1, max(catering_member_dw_id), NULL)
                    FROM dim_catering_membership WHERE hub_cust_id = pos_cust_acct_id),
                   regular
            FROM sales LEFT JOIN regulars USING (cafe_dw_id) WHERE cust_acct = -1""",
    ).fetchall()
    rows = estimates.placeholder_customer_suggestions(spark, sample).collect()
    assert to_multiset((row[0], row[3]) for row in rows) == to_multiset(
        row[:2] for row in ground_truth
    )
    for _, suggested_id, score, _ in rows:
        assert score is None if suggested_id is None else 0 <= score <= 1
    hits = sum(
        actual_id is not None and suggested_id == actual_id
        for _, suggested_id, _, actual_id in rows
    )
    assert hits >= 1.2 * sum(
        actual_id is not None and actual_id == baseline_id
        for _, actual_id, baseline_id in ground_truth
    )


def test_customer_suggestions_prefer_loyalty_card_over_cafe_and_ignore_hub_id(
    spark, tmp_path
):
    card_fields = {"pos_loyalty_card_nbr": "0042"}
    source_dir = write_tables(
        tmp_path,
        cafes=[cafe(1), cafe(2)],
        members=[member(1, catering_cust_nbr=-1), member(2), member(3)],
        orders=[
            *(order(n, 2) for n in range(10, 15)),
            *(order(n, 3, **card_fields) for n in range(20, 24)),
            order(1, pos_cust_acct_id="H2", **card_fields),
            order(2, pos_cust_acct_id="H3"),
            order(3, cafe_dw_id=2),
        ],
    )
    suggestions_df = estimates.placeholder_customer_suggestions(spark, source_dir)
    columns = "cafe_ord_dw_id", "suggested_member_dw_id", "hub_member_dw_id"
    assert values(suggestions_df, *columns) == [(1, 3, 2), (2, 2, 3), (3, None, None)]
