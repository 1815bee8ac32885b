"""Daily demand forecast per store.

The forecast is the product of the store's weekly level, its weekday share and the probability that it is still open:

* The level is an exponentially weighted average of past weeks. The half-life is selected by backtesting several
  candidates on the most recent weeks. High-volume chains do best with a short half-life, low-volume with a long one.
* The weekday shares are shrunk towards the chain-wide shares, with the store's own gaining weight as its history grows.
* A store that has had no sales for far longer than is usual for it has most likely closed.

Everything after the first aggregation works on one row per store and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    expm1,
    expr,
    get,
    lit,
    sequence,
    to_date,
    zeroifnull,
)

from millrace.operators.profile import single_value
from millrace.plans.retail import EXPECTED_QUANTITY_RANGE
from millrace.session import materialize

HALF_LIVES_IN_WEEKS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
DEFAULT_HALF_LIFE = 8.0
# Number of sales at which a store's own weekday shares have the same weight as the chain-wide prior.
SHARE_PRIOR_SALES = 1000
# Prior odds that a store has closed, before accounting for its inactivity.
CLOSURE_ODDS = 0.005


def daily_demand(sales: DataFrame) -> DataFrame:
    """Aggregate ``units`` and ``sales`` per ``store_id`` and ``day``. Days without valid sales are omitted."""
    valid_sales = sales.where(col("quantity").between(*EXPECTED_QUANTITY_RANGE)).dropna(
        subset=["store_id", "event_time"]
    )
    return valid_sales.groupBy("store_id", to_date("event_time").alias("day")).agg(
        F.sum("quantity").alias("units"), count("*").alias("sales")
    )


def forecast_demand(sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for ``days`` days from ``start``, fitting on earlier sales only."""
    daily = materialize(daily_demand(sales), "daily-demand")
    backtest = _join_actuals(
        _predict(daily, start - timedelta(days), days, HALF_LIVES_IN_WEEKS), daily
    )
    # Sum as decimal so that floating-point summation order can't affect which half-life is selected.
    squared_error = F.sum(
        F.pow(col("forecast_units") - col("actual_units"), 2).cast("decimal(38,6)")
    )
    ranking = (
        backtest.groupBy("half_life")
        .agg(squared_error.alias("error"))
        .orderBy("error", desc("half_life"))
    )
    best_half_life = single_value(ranking, DEFAULT_HALF_LIFE)
    forecast = _join_actuals(_predict(daily, start, days, [best_half_life]), daily)
    return forecast.select(
        "store_id", col("day").alias("forecast_date"), "actual_units", "forecast_units"
    )


def _predict(
    daily: DataFrame, start: date, days: int, half_lives: Sequence[float]
) -> DataFrame:
    """Predict ``forecast_units`` per store, day and half-life from the history before ``start``."""
    history = daily.withColumn("age", datediff(lit(start), "day")).where("age > 0")
    chain_shares = history.agg(_weekday_shares()).scalar()
    # Apply the decay per week, so that all weekdays within a week have the same weight.
    store_stats = (
        history.withColumn("half_life", explode(lit(list(half_lives))))
        .withColumn("fade", F.pow(0.5, 1 / col("half_life")))
        .groupBy("store_id", "half_life", "fade")
        .agg(
            expr("sum(units * pow(fade, (age - 1) DIV 7)) AS faded_units"),
            expr("ceil(max(age) / 7) AS weeks"),
            expr(
                "(min(age) - 1) * count(*) / (max(age) - min(age) + 7) AS selling_days_missed"
            ),
            (F.sum("sales") / (F.sum("sales") + SHARE_PRIOR_SALES)).alias("trust"),
            _weekday_shares().alias("own_shares"),
        )
    )
    level = expr("faded_units * (1 - fade) / (1 - pow(fade, weeks))")
    open_probability = 1 / (1 + CLOSURE_ODDS * expm1("selling_days_missed"))
    store_weight = col("trust")
    weekday = F.weekday("day")
    share = store_weight * get("own_shares", weekday) + (1 - store_weight) * get(
        chain_shares, weekday
    )
    forecast_dates = sequence(lit(start), lit(start + timedelta(days - 1)))
    return store_stats.withColumn("day", explode(forecast_dates)).select(
        "store_id",
        "day",
        "half_life",
        (level * share * open_probability).alias("forecast_units"),
    )


def _weekday_shares() -> Column:
    return array(
        *(
            expr(f"sum(IF(weekday(day) = {weekday}, units, 0)) / sum(units)")
            for weekday in range(7)
        )
    )


def _join_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    return forecast.join(daily, ["store_id", "day"], "left").withColumn(
        "actual_units", zeroifnull("units")
    )
