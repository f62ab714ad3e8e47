"""Cafe and staff queries: directories, coordinator rosters and CRM sync jobs."""

from pyspark.sql import DataFrame, SparkSession

from salesops.jobs import cafes as jobs
from salesops.operators.records import apply_upserts
from salesops.plans import cafes, staff
from salesops.queries.defaults import (
    NOW,
    SALES_CTE,
    TODAY,
    read_all_sales,
    create_store,
)
from salesops.sources.readers import FolderSource
from salesops.sources.tables import ASSIGNMENTS, CAFES, CRM_CAFES, LOOKUP

_ROSTERS_CTE = """current_spans AS (
    FROM dim_assignment_span_wd
    WHERE TIMESTAMP '2025-05-01 06:00' BETWEEN effective_start_date AND effective_end_date),
rosters AS (
    SELECT dept_cafe, string_agg(label, '|' ORDER BY label) AS catering_coordinators
    FROM (SELECT d.span_code[:6] AS dept_cafe,
                 concat(j.first_name, ' ', j.last_name, ' ', j.employee_nbr) AS label
          FROM current_spans j JOIN current_spans d USING (employee_dw_id)
          WHERE j.span_type_code = 'JOB_CODE_DW_ID' AND j.span_desc = 'Catering Coordinator'
            AND d.span_type_code = 'DEPT_DW_ID' AND regexp_matches(d.span_code, '^[0-9]{6}'))
    GROUP BY 1)"""

_RECORDS_CTE = f"""{_ROSTERS_CTE},
records AS (
    SELECT cafe_dw_id, cafe_nbr, cafe_name, cafe_email, opened_date::VARCHAR AS opened_date,
           closed_date::VARCHAR AS closed_date, cafe_status, corporate_flag AS company, franchise,
           address, city, state_code, postal_code, n.label AS country_name, phone_nbr, region_name,
           market_name, district_mgrname, cafe_manager, catering_coordinators, price_tier_code,
           district_mgremail, update_dttm
    FROM dim_cafe
    LEFT JOIN dim_lookup n ON n.dim_name = 'country' AND n.dw_id = country_dw_id
    LEFT JOIN rosters ON dept_cafe = cafe_nbr::VARCHAR
    WHERE cafe_nbr > 0),
live AS (SELECT * EXCLUDE (update_dttm) FROM records WHERE NOT contains(cafe_status, 'Dead')),
dead AS (SELECT * EXCLUDE (update_dttm) FROM records
         WHERE contains(cafe_status, 'Dead') AND update_dttm >= '2025-04-24')"""


def assignments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job and department assignments effective as of `NOW`."""
    current = staff.get_assignments_as_of(
        FolderSource(spark, data_dir).read(ASSIGNMENTS), NOW
    )
    return current.drop("first_name", "last_name", "employee_nbr")


ASSIGNMENTS_AS_OF_SQL = f"""
WITH {_ROSTERS_CTE}
SELECT * EXCLUDE (first_name, last_name, employee_nbr) FROM current_spans
WHERE span_type_code IN ('JOB_CODE_DW_ID', 'DEPT_DW_ID') AND span_code IS NOT NULL"""


def cafe_coordinators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's roster of current catering coordinators."""
    return staff.build_coordinator_rosters(
        FolderSource(spark, data_dir).read(ASSIGNMENTS), NOW
    )


CAFE_COORDINATORS_SQL = f"WITH {_ROSTERS_CTE} SELECT * FROM rosters"


def cafe_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every live cafe, with its country and coordinators."""
    source = FolderSource(spark, data_dir)
    return _build_cafe_records(source, cafes.filter_live_cafes(source.read(CAFES)))


CAFE_DIRECTORY_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM live"


def recently_dead_cafes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cafes with a `Dead` status that were updated in the last week."""
    source = FolderSource(spark, data_dir)
    return _build_cafe_records(
        source, cafes.filter_recently_dead_cafes(source.read(CAFES), TODAY)
    )


RECENTLY_DEAD_CAFES_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM dead"


def cafe_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live cafes into the CRM and return the resulting CRM cafes."""
    store = create_store(spark, data_dir)
    return apply_upserts(store.read(CRM_CAFES), jobs.sync_cafes(store, NOW)).select(
        "old_id",
        "external_id",
        "name",
        "status",
        "open_date",
        "close_date",
        "catering_coordinators",
        "average_num_orders_ytd",
        "action",
    )


CAFE_SYNC_JOB_SQL = f"""
WITH {_RECORDS_CTE},
winners AS (FROM live QUALIFY cafe_dw_id = max(cafe_dw_id) OVER (PARTITION BY cafe_nbr)),
stored AS (FROM crm_record WHERE object_type = 'CAFE')
SELECT id AS old_id, cafe_nbr::VARCHAR AS external_id, cafe_name AS name, cafe_status AS status,
       opened_date::DATE AS open_date, closed_date::DATE AS close_date, catering_coordinators,
       average_num_orders_ytd, IF(id IS NULL, 'inserted', 'updated') AS action
FROM winners LEFT JOIN stored ON external_id = cafe_nbr::VARCHAR
UNION ALL
SELECT id, external_id, name, status, open_date, close_date, NULL, average_num_orders_ytd, 'kept'
FROM stored ANTI JOIN winners ON external_id = cafe_nbr::VARCHAR"""


def dead_cafe_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete recently dead cafes from the CRM and return every CRM cafe with a `deleted` flag."""
    purge_result = jobs.purge_dead_cafes(create_store(spark, data_dir), NOW)
    return purge_result.cafes.select("id", "external_id", "name", "deleted")


DEAD_CAFE_PURGE_JOB_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id, external_id, name, EXISTS (FROM dead WHERE cafe_nbr::VARCHAR = external_id) AS deleted
FROM crm_record WHERE object_type = 'CAFE'"""


def coordinator_sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by coordinator, using cafe assignments as of each sale's close."""
    source = FolderSource(spark, data_dir)
    return staff.attribute_sales_to_coordinators(
        read_all_sales(source), source.read(ASSIGNMENTS)
    )


COORDINATOR_SALES_CREDIT_SQL = f"""
WITH {SALES_CTE},
credits AS (
    SELECT DISTINCT d.employee_dw_id, cafe_ord_dw_id, pos_orig_close_dttm, tot_txn_usd_amt
    FROM sales
    JOIN dim_assignment_span_wd d ON d.span_code[:6] = store_nbr::VARCHAR
    JOIN dim_assignment_span_wd j ON j.employee_dw_id = d.employee_dw_id
    WHERE d.span_type_code = 'DEPT_DW_ID' AND regexp_matches(d.span_code, '^[0-9]{{6}}')
      AND j.span_type_code = 'JOB_CODE_DW_ID' AND j.span_desc = 'Catering Coordinator'
      AND pos_orig_close_dttm BETWEEN d.effective_start_date AND d.effective_end_date
      AND pos_orig_close_dttm BETWEEN j.effective_start_date AND j.effective_end_date)
SELECT employee_dw_id, date_trunc('month', pos_orig_close_dttm)::DATE AS sale_month,
       count(*) AS sale_count, count(*) FILTER (credited > 1) AS shared_count,
       coalesce(sum(tot_txn_usd_amt), 0)::DECIMAL(28, 2) AS total_amt
FROM (SELECT *, count(*) OVER (PARTITION BY cafe_ord_dw_id) AS credited FROM credits)
GROUP BY 1, 2"""


def assignment_span_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or overlapping staff assignments, which cause duplicate names on rosters."""
    return staff.overlapping_spans(FolderSource(spark, data_dir).read(ASSIGNMENTS))


ASSIGNMENT_SPAN_OVERLAPS_SQL = """
WITH spans AS (
    SELECT employee_dw_id, span_type_code, span_value, effective_start_date, effective_end_date,
           count(*) AS copies
    FROM dim_assignment_span_wd WHERE effective_start_date <= effective_end_date GROUP BY ALL)
SELECT a.*, count(*) - 1 AS overlapping_spans
FROM spans a JOIN spans b
  ON a.employee_dw_id = b.employee_dw_id AND a.span_type_code = b.span_type_code
 AND a.effective_start_date <= b.effective_end_date
 AND b.effective_start_date <= a.effective_end_date
GROUP BY 1, 2, 3, 4, 5, 6 HAVING a.copies > 1 OR count(*) > 1"""


def _build_cafe_records(source: FolderSource, filtered_cafes: DataFrame) -> DataFrame:
    return cafes.build_cafe_records(
        filtered_cafes, source.read(LOOKUP), source.read(ASSIGNMENTS), NOW
    )
