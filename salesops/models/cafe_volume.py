"""Forecast each cafe's daily sales count and its probability of zero sales.

Chain-wide volume is modelled as weekly seasonality with a trend. Each cafe has a constant share of
that volume, estimated separately for workdays and weekends because many cafes close at weekends.
Shares are gamma-Poisson estimates, which shrink a low-volume cafe towards the average, and its
weekend share towards its workday share.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from salesops.functions.dates import DateRange
from salesops.operators.keyed import aggregate_by_key
from salesops.sources.scratch import materialize

# Prior strength as pseudo-counts: sales for a cafe's share, and days for its zero-sales rate.
_PRIOR_SALES = 1.0
_PRIOR_DAYS = 14.0
# Regularizes the trend as if this many extra days with no trend had been observed.
_PRIOR_TREND_DAYS = 28.0
# Lower and upper bounds on the trend multiplier applied to a day's volume.
_TREND_LIMITS = (0.5, 2.0)

_IS_WORKDAY = "weekday(sale_day) < 5"


class _ChainModel(NamedTuple):
    """Fitted chain-level parameters. Arrays are indexed by days since the first training day."""

    volumes: np.ndarray
    day_weights: np.ndarray
    typical_share: float


def forecast_daily_sales(
    daily_counts: DataFrame,
    train_range: DateRange,
    forecast_range: DateRange,
    cafes: DataFrame | None = None,
) -> DataFrame:
    """Return `forecast_count`, zero-sales `probability` and `actual_count` per cafe and day.

    `daily_counts` holds the `sale_count` for each `cafe_id` and `sale_day` with sales. Only days in
    `train_range` affect the estimates; days in `forecast_range` supply `actual_count`. `cafes`
    lists the `cafe_id` values to forecast, assumed open for the whole training period. It defaults
    to all cafes with a sale in that period, each assumed to have opened on its first sale date.
    """
    daily_counts = materialize(daily_counts)
    day_index = expr(f"datediff(sale_day, DATE '{train_range.first}')")
    history = daily_counts.where(train_range.holds("sale_day")).withColumn(
        "day", day_index
    )
    chain_model = _fit_chain_model(
        history,
        train_range.length,
        DateRange(train_range.first, forecast_range.last).length,
    )
    cafe_days = (
        _fit_cafe_stats(history, cafes, train_range, chain_model)
        .withColumn("sale_day", explode(forecast_range.as_array()))
        .withColumn("day", day_index)
        .selectExpr(
            "cafe_id",
            "sale_day",
            f"IF({_IS_WORKDAY}, workdays, weekends) AS past",
            f"{_array_literal_sql(chain_model.volumes)}[day] AS volume",
            "coalesce(try_divide(past.volume, past.days), volume) AS usual_volume",
            f"{_smoothed_share_sql('workdays', f'{chain_model.typical_share!r}D')} AS workday_share",
            f"{_smoothed_share_sql('weekends', 'workday_share')} AS weekend_share",
        )
    )
    share = f"IF({_IS_WORKDAY}, workday_share, weekend_share)"
    # Trading pauses make zero-sales days more common than Poisson predicts, so use observed ones too.
    zero_sales_days = "greatest(past.days - past.days_sold, 0)"
    zero_sales_rate = f"""({zero_sales_days} + {_PRIOR_DAYS}D * exp(-{share} * usual_volume))
                      / (past.days + {_PRIOR_DAYS}D)"""
    actuals = daily_counts.where(forecast_range.holds("sale_day"))
    return cafe_days.join(actuals, ["cafe_id", "sale_day"], "left").selectExpr(
        "cafe_id",
        "sale_day",
        "coalesce(sale_count, 0) AS actual_count",
        f"{share} * volume AS forecast_count",
        f"pow({zero_sales_rate}, coalesce(try_divide(volume, usual_volume), 1)) AS probability",
    )


def _fit_chain_model(
    history: DataFrame, num_train_days: int, num_total_days: int
) -> _ChainModel:
    """Fit chain-wide daily volume, collecting only one row per training day to the driver.

    All days are used, but high outliers, such as after a bulk reload, get near-zero weight.
    The trend is shrunk towards zero, more strongly when there are fewer training days.
    """
    daily_totals = aggregate_by_key(
        history, ["day"], "sum(sale_count)", "count(*)"
    ).collect()
    observed = np.zeros(num_train_days)
    days = np.arange(num_total_days)
    for day, sales, _ in daily_totals:
        observed[day] = sales
    weekday_medians = np.array(
        [np.median(observed[day % 7 :: 7]) for day in range(num_train_days)]
    )
    baseline = np.maximum(
        weekday_medians, np.median(observed[observed > 0]) if observed.any() else 1
    )
    weights = 1 / (1 + np.maximum(observed / baseline - 1, 0) ** 4)

    train_days = days[:num_train_days]
    weekday_totals = np.bincount(train_days % 7, weights * observed, 7)
    volumes = (
        weekday_totals / np.maximum(np.bincount(train_days % 7, weights, 7), 1e-9)
    )[days % 7]
    if observed.any():
        expected = volumes[:num_train_days]
        mean_day = np.average(train_days, weights=weights * expected)
        sum_squares = np.sum(weights * expected * (train_days - mean_day) ** 2)
        sum_squares += expected.mean() * _PRIOR_TREND_DAYS**3 / 12
        slope = (
            np.sum(weights * (observed - expected) * (train_days - mean_day))
            / sum_squares
        )
        volumes = volumes * np.clip(1 + slope * (days - mean_day), *_TREND_LIMITS)
    return _ChainModel(
        volumes,
        weights,
        1 / max((num_cafes for _, _, num_cafes in daily_totals), default=1),
    )


def _fit_cafe_stats(
    history: DataFrame,
    cafes: DataFrame | None,
    train_range: DateRange,
    chain_model: _ChainModel,
) -> DataFrame:
    """Compute each cafe's weighted `workdays` and `weekends` statistics since its opening day.

    Each struct holds the cafe's `sales` and `days_sold`, plus the number of `days` and the chain
    `volume` over the same period.
    """
    is_workday = (train_range.first.weekday() + np.arange(train_range.length)) % 7 < 5
    agg_exprs = ["min(day) AS start"]
    struct_exprs = []
    for day_type, day_mask in (("workdays", is_workday), ("weekends", ~is_workday)):
        weights = day_mask * chain_model.day_weights
        agg_exprs.append(
            f"sum({_array_literal_sql(weights)}[day] * sale_count) AS {day_type}_sales"
        )
        agg_exprs.append(f"sum({_array_literal_sql(weights)}[day]) AS {day_type}_sold")
        volumes = weights * chain_model.volumes[: train_range.length]
        struct_exprs.append(
            f"""
            struct(coalesce({day_type}_sales, 0) AS sales,
                   coalesce({day_type}_sold, 0) AS days_sold,
                   {_array_literal_sql(_reverse_cumsum(weights))}[start] AS days,
                   {_array_literal_sql(_reverse_cumsum(volumes))}[start] AS volume) AS {day_type}"""
        )
    totals = aggregate_by_key(history, ["cafe_id"], *agg_exprs)
    if cafes is not None:
        established_cafes = cafes.selectExpr("cafe_id", "0 AS start")
        totals = established_cafes.join(totals.drop("start"), "cafe_id", "left")
    return totals.selectExpr("cafe_id", *struct_exprs)


def _smoothed_share_sql(day_type: str, prior_share: str) -> str:
    return f"({day_type}.sales + {_PRIOR_SALES}D) / ({day_type}.volume + {_PRIOR_SALES}D / {prior_share})"


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _array_literal_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
