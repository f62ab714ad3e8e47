"""Queries for cafes without sales: the daily report and analyses over a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesops.functions.dates import DateRange
from salesops.jobs.cafes import report_cafes_without_sales
from salesops.plans import no_sales
from salesops.queries.defaults import (
    ALL_DAYS,
    RECIPIENTS,
    SALES_CTE,
    TODAY,
    read_all_sales,
    create_store,
)
from salesops.sources.readers import FolderSource
from salesops.sources.tables import CRM_CAFES, CRM_SALES, SYNC_ERRORS

# Days with a full four weeks of sales history for the trailing average.
COMPARISON_DAYS = DateRange(date(2025, 3, 1), ALL_DAYS.last)

_NO_SALES_DAYS_CTE = """calendar AS (
    SELECT day::DATE AS sale_day
    FROM generate_series(DATE '2025-02-01', DATE '2025-04-30', INTERVAL 1 DAY) days(day)),
cafe_days AS (
    SELECT sale_day, c.id AS cafe_id, c.name, c.average_num_orders_ytd, c.open_date, c.external_id,
           (SELECT count(*) FROM crm_record s
            WHERE s.object_type = 'SALE' AND s.parent_id = c.id AND s.close_date = sale_day
           ) AS sale_count
    FROM crm_record c, calendar WHERE c.object_type = 'CAFE' AND c.close_date IS NULL),
silent AS (FROM cafe_days WHERE sale_count = 0 AND open_date <= sale_day + 1)"""


def cafes_without_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the no-sales report and return the open cafes that had no sales yesterday."""
    return report_cafes_without_sales(
        create_store(spark, data_dir), TODAY, RECIPIENTS
    ).cafes


CAFES_WITHOUT_SALES_JOB_SQL = f"""
WITH {_NO_SALES_DAYS_CTE}
SELECT cafe_id, name, average_num_orders_ytd, open_date,
       row_number() OVER (ORDER BY average_num_orders_ytd DESC NULLS FIRST, cafe_id)
       AS list_position
FROM silent WHERE sale_day = '2025-04-30'"""


def no_sales_report_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the no-sales report for yesterday and return its HTML outbox message."""
    report = report_cafes_without_sales(
        create_store(spark, data_dir), TODAY, RECIPIENTS
    )
    return report.message.select("subject", "recipients", "cafe_count", "body_html")


def daily_no_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open cafes without sales for each day in the date range."""
    return _get_no_sales_days(FolderSource(spark, data_dir)).drop("external_id")


DAILY_NO_SALES_SQL = f"""
WITH {_NO_SALES_DAYS_CTE} SELECT sale_day, cafe_id, name, average_num_orders_ytd FROM silent"""


def no_sales_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive days on which an open cafe had no sales."""
    source = FolderSource(spark, data_dir)
    return no_sales.silent_streaks(
        source.read(CRM_CAFES), source.read(CRM_SALES), ALL_DAYS
    )


NO_SALES_STREAKS_SQL = f"""
WITH {_NO_SALES_DAYS_CTE}
SELECT cafe_id, min(sale_day) AS first_day, max(sale_day) AS last_day, count(*)::INT AS day_count,
       max(sale_day) = '2025-04-30' AS ongoing
FROM (SELECT *, sale_day - (row_number() OVER (PARTITION BY cafe_id ORDER BY sale_day))::INT AS run
      FROM silent)
GROUP BY cafe_id, run HAVING count(*) >= 3"""


def no_sales_sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false positives: days on which a cafe has sales in the warehouse but not the CRM."""
    source = FolderSource(spark, data_dir)
    return no_sales.sync_gaps(
        _get_no_sales_days(source), read_all_sales(source), source.read(SYNC_ERRORS)
    )


NO_SALES_SYNC_GAPS_SQL = f"""
WITH {_NO_SALES_DAYS_CTE}, {SALES_CTE}
SELECT sale_day, cafe_id, count(*) AS warehouse_count,
       coalesce(sum(tot_txn_usd_amt), 0)::DECIMAL(28, 2) AS warehouse_amount,
       count(*) FILTER (cafe_ord_dw_id::VARCHAR IN (
           SELECT record_key FROM sync_error WHERE entity = 'SALE')) AS in_ledger_count
FROM silent JOIN sales ON external_id = store_nbr::VARCHAR AND pos_orig_close_dttm::DATE = sale_day
GROUP BY 1, 2"""


def low_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a cafe's sale count was below half its 28-day trailing average."""
    source = FolderSource(spark, data_dir)
    return no_sales.low_sales_days(
        source.read(CRM_CAFES), source.read(CRM_SALES), COMPARISON_DAYS
    )


LOW_SALES_DAYS_SQL = f"""
WITH {_NO_SALES_DAYS_CTE}
SELECT a.cafe_id, a.sale_day, a.sale_count, sum(b.sale_count)::DOUBLE / 28 AS trailing_average
FROM cafe_days a JOIN cafe_days b
  ON a.cafe_id = b.cafe_id AND b.sale_day BETWEEN a.sale_day - 28 AND a.sale_day - 1
WHERE a.sale_day >= '2025-03-01'
GROUP BY 1, 2, 3 HAVING trailing_average >= 1 AND a.sale_count < trailing_average / 2"""


def _get_no_sales_days(source: FolderSource) -> DataFrame:
    return no_sales.silent_days(
        source.read(CRM_CAFES), source.read(CRM_SALES), ALL_DAYS
    )
