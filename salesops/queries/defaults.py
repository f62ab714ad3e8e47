"""Default query parameters, shared helpers and common CTEs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from salesops.functions.dates import DateRange
from salesops.plans.sales import get_catering_sales
from salesops.sources.readers import FolderSource, Reader
from salesops.sources.scratch import new_scratch_path
from salesops.sources.store import Store
from salesops.sources.tables import ORDERS

NOW = datetime(2025, 5, 1, 6)
TODAY = NOW.date()
LAST_RUN = datetime(2025, 3, 1, 6)
LOAD_ID = 1
SYNC_DAYS = DateRange(date(2025, 2, 15), date(2025, 4, 30))
ALL_DAYS = DateRange(date(2025, 2, 1), date(2025, 4, 30))
RECIPIENTS = ("support@chain.example", "operations@chain.example")


def create_store(spark: SparkSession, data_dir: str, *incremental_jobs: str) -> Store:
    """Create a fresh store over `data_dir`, setting each given job's watermark to `LAST_RUN`."""
    store = Store(FolderSource(spark, data_dir), new_scratch_path(spark))
    for job in incremental_jobs:
        store.set_last_run(job, LAST_RUN)
    return store


def read_all_sales(source: Reader) -> DataFrame:
    """Read all catering sales, with no date filter."""
    return get_catering_sales(source.read(ORDERS), source.dimensions())


SALES_CTE = """sales AS (
    SELECT o.*, d.day_date AS business_day, t.code AS destination_code, t.label AS pick_dlvry,
           y.label AS src_desc, c.cafe_nbr AS store_nbr, c.region_name, c.market_name,
           c.country_dw_id, m.catering_cust_nbr AS cust_acct
    FROM f_cafe_ord o
    JOIN dim_lookup d ON d.dim_name = 'day' AND d.dw_id = o.day_dw_id
    JOIN dim_lookup t ON t.dim_name = 'ord_dest' AND t.dw_id = o.ord_dest_dw_id
    JOIN dim_lookup y ON y.dim_name = 'ord_src_sys' AND y.dw_id = o.ord_src_sys_dw_id
    JOIN dim_lookup s ON s.dim_name = 'ord_status' AND s.dw_id = o.std_ord_status_dw_id
    JOIN dim_cafe c ON c.cafe_dw_id = o.cafe_dw_id
    JOIN dim_catering_membership m ON m.catering_member_dw_id = o.catering_member_dw_id
    WHERE o.bus_segment_dw_id = 3 AND t.code IN ('8', '64') AND s.label = 'Valid')"""

CHANGES_CTE = "changes AS (SELECT DISTINCT * FROM change_record)"
