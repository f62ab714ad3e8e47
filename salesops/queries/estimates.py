"""Approximate aggregates and model predictions. Tests check accuracy rather than exact equality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesops.functions.dates import DateRange
from salesops.models import cafe_volume, duplicates, likely_customers
from salesops.plans import estimates, no_sales
from salesops.queries.defaults import ALL_DAYS, read_all_sales
from salesops.sources.readers import FolderSource
from salesops.sources.tables import (
    CRM_ADDRESSES,
    CRM_CAFES,
    CRM_CLIENTS,
    CRM_SALES,
    LINES,
    LOOKUP,
    MEMBERS,
    MERGE_QUEUE,
    ORDERS,
)

LEARNING_DAYS = DateRange(ALL_DAYS.first, date(2025, 4, 16))
COMING_DAYS = DateRange(date(2025, 4, 17), ALL_DAYS.last)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct catering customers by region and month, and over the whole period."""
    return estimates.estimate_active_customers(
        read_all_sales(FolderSource(spark, data_dir))
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from order close to warehouse load for each source system."""
    source = FolderSource(spark, data_dir)
    return estimates.estimate_load_lag_quantiles(
        source.read(ORDERS), source.read(LOOKUP)
    )


def approx_heavy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members on roughly 0.5% or more of order lines, whose merges rewrite the most rows."""
    source = FolderSource(spark, data_dir)
    return estimates.find_heavy_hitter_members(source.read(LINES), source.read(MEMBERS))


def no_sales_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each established cafe's probability of zero sales on each of the last 14 days."""
    source = FolderSource(spark, data_dir)
    established_cafes = no_sales.open_cafes(source.read(CRM_CAFES), LEARNING_DAYS.first)
    counts = no_sales.daily_sale_counts(source.read(CRM_SALES), ALL_DAYS)
    forecast = cafe_volume.forecast_daily_sales(
        counts, LEARNING_DAYS, COMING_DAYS, established_cafes
    )
    return forecast.selectExpr(
        "cafe_id", "sale_day", "actual_count = 0 AS no_sales", "probability"
    )


def cafe_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily catering sale counts per cafe for the last 14 days."""
    sales = read_all_sales(FolderSource(spark, data_dir)).where(
        ALL_DAYS.holds("business_day")
    )
    keys = expr("cafe_dw_id AS cafe_id"), expr("business_day AS sale_day")
    counts = sales.groupBy(*keys).agg(expr("count(*) AS sale_count"))
    return cafe_volume.forecast_daily_sales(
        counts, LEARNING_DAYS, COMING_DAYS
    ).selectExpr(
        "cafe_id AS cafe_dw_id",
        "sale_day AS business_day",
        "actual_count",
        "forecast_count",
    )


def duplicate_customer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely duplicate CRM customer pairs, using a model trained on completed merges."""
    source = FolderSource(spark, data_dir)
    return duplicates.suggest_duplicates(
        *map(source.read, (CRM_CLIENTS, CRM_ADDRESSES, MERGE_QUEUE))
    )


def placeholder_customer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the likely customer for each placeholder sale from historical ordering patterns."""
    source = FolderSource(spark, data_dir)
    return likely_customers.suggest_customers(source.read(ORDERS), source.dimensions())
