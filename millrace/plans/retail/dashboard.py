"""Sales dashboard metrics. Reports give the same results on the full mart and the condensed mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    median,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from millrace.functions import ColumnOrName
from millrace.functions.numbers import divide_half_even, safe_divide
from millrace.functions.text import state_code, trend_color, trend_label
from millrace.functions.timestamps import (
    calendar_fields,
    in_period,
    month_name,
    time_literal,
    weekday_name,
    weekday_number,
)
from millrace.operators.ordering import ROW_POSITION
from millrace.operators.reshape import union_all
from millrace.plans.retail.mart import COPIES_COLUMN
from millrace.session import materialize
from millrace.sources.tables import Target

_ADDITIVE_MEASURES = ("sale_rows", "quantity", "revenue_total", "revenue_rows")


def sale_revenue() -> Column:
    """Return quantity times unit price as a bigint, since mistyped prices can overflow a 32-bit integer."""
    return col("quantity").cast("bigint") * col("unit_price")


def build_extract(mart: DataFrame) -> DataFrame:
    """Sort the mart by event time and add calendar, revenue and state columns."""
    tie_breaker = [ROW_POSITION] if ROW_POSITION in mart.columns else []
    derived_columns = {
        "txn_date": to_date("event_time"),
        **calendar_fields("event_time"),
        "revenue": sale_revenue(),
        "state_code": state_code("location"),
    }
    return (
        mart.orderBy("event_time", "transaction_id", *tie_breaker)
        .drop(ROW_POSITION)
        .withColumns(derived_columns)
    )


def aggregate_totals(mart: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Compute the per-group counts and sums that the reports build on. They are additive, so they can be rolled up."""
    row_weight = col(COPIES_COLUMN) if COPIES_COLUMN in mart.columns else lit(1)
    revenue = sale_revenue()
    return mart.groupBy(*group_keys).agg(
        F.sum(row_weight).alias("sale_rows"),
        zeroifnull(F.sum(col("quantity") * row_weight)).alias("quantity"),
        # Sum as decimal: mistyped prices can be in the billions, and enough of them would overflow a bigint.
        F.sum(revenue.cast("decimal(20,0)") * row_weight).alias("revenue_total"),
        F.sum(when(revenue.isNotNull(), row_weight)).alias("revenue_rows"),
    )


def monthly_totals(mart: DataFrame, *group_keys: str) -> DataFrame:
    """Apply :func:`aggregate_totals` per ``year`` and ``month``, excluding sales with a null event time."""
    dated_sales = mart.where("event_time IS NOT NULL")
    return aggregate_totals(
        dated_sales,
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
        *group_keys,
    )


def category_revenue(mart: DataFrame) -> DataFrame:
    """Return the sale count and mean revenue, rounded to an integer, per month, location and category."""
    return _category_revenue(monthly_totals(mart, "location", "category"))


def quantity_change(mart: DataFrame) -> DataFrame:
    """Return units sold per month and location, and the relative change from its previous month with sales."""
    return _quantity_change(monthly_totals(mart, "location"))


def trend_panel(mart: DataFrame, year: int, month: int, scale: int = 1) -> DataFrame:
    """Return units sold per location in the given month, with a trend arrow and colour."""
    sales_to_date = mart.where(
        col("event_time") < time_literal(date(year + month // 12, month % 12 + 1, 1))
    )
    return _filter_month(quantity_change(sales_to_date), year, month).select(
        "location",
        "quantity",
        trend_label("pct_change", scale).alias("trend_label"),
        trend_color("pct_change").alias("trend_color"),
    )


def heatmap(mart: DataFrame, year: int) -> DataFrame:
    """Return mean revenue per month and location for ``year``, sorted by month. Null locations form their own group."""
    totals = monthly_totals(mart.where(in_period("event_time", year)), "location")
    return totals.select(
        "month", month_name("month").alias("month_name"), "location", _mean_revenue()
    ).orderBy("month")


def state_revenue(mart: DataFrame) -> DataFrame:
    """Return mean revenue per sale by month and state, for the map panel."""
    return _state_revenue(monthly_totals(mart, "location"))


def revenue_spread(by_state: DataFrame) -> DataFrame:
    """Return the min, median and max of the monthly state means, which set the map's colour scale."""
    return by_state.agg(
        count("mean_revenue").alias("group_count"),
        F.min("mean_revenue").alias("min_revenue"),
        median("mean_revenue").alias("median_revenue"),
        F.max("mean_revenue").alias("max_revenue"),
    )


def list_periods(mart: DataFrame) -> DataFrame:
    """List the distinct years and distinct month names that have sales, each numbered in calendar order."""
    periods = mart.where("event_time IS NOT NULL").selectExpr(
        "stack(2, 'year', year(event_time), 'month', month(event_time)) AS (period_kind, number)"
    )
    label = when(col("period_kind") == "month", month_name("number")).otherwise(
        col("number").cast("string")
    )
    sort_order = row_number().over(Window.partitionBy("period_kind").orderBy("number"))
    return periods.distinct().select(
        "period_kind", label.alias("period_label"), sort_order.alias("sort_order")
    )


def category_ranking(mart: DataFrame, year: int, month: int) -> DataFrame:
    """Rank a month's categories by mean revenue within each location, adding the month's maximum for chart scaling."""
    revenues = category_revenue(
        mart.where(in_period("event_time", year, month))
    ).select("location", "category", "revenue")
    rank = row_number().over(
        Window.partitionBy("location").orderBy(desc_nulls_last("revenue"), "category")
    )
    ranked = revenues.withColumn("category_rank", rank).orderBy(
        "location", "category_rank"
    )
    return ranked.withColumn("period_peak", revenues.agg(F.max("revenue")).scalar())


def weekday_profile(mart: DataFrame) -> DataFrame:
    """Return the sale count, units sold and mean revenue per location and weekday, starting with Monday."""
    valid_sales = mart.where("location IS NOT NULL AND event_time IS NOT NULL")
    by_weekday = aggregate_totals(
        valid_sales, "location", weekday_number("event_time").alias("dow_order")
    )
    return by_weekday.select(
        "location",
        weekday_name("dow_order").alias("dow"),
        "dow_order",
        "sale_rows",
        "quantity",
        _mean_revenue(),
    ).orderBy("location", "dow_order")


def publish(mart: DataFrame, year: int, month: int, target: Target) -> None:
    """Overwrite ``target`` with the data for all dashboard panels for the given month.

    The mart is read once and all panels are replaced in a single write, so they always reflect the same snapshot.
    """
    by_category = materialize(
        monthly_totals(mart, "location", "category"), "monthly-totals"
    )
    by_location = _roll_up_monthly(by_category, "location")
    changes = _filter_month(_quantity_change(by_location), year, month)
    panels = [
        _to_panel_rows("quantity", changes, "quantity"),
        _to_panel_rows("change", changes, "pct_change"),
        _to_panel_rows(
            "categories",
            _filter_month(_category_revenue(by_category), year, month),
            "revenue",
            category="category",
        ),
        _to_panel_rows(
            "heatmap",
            by_location.where(col("year") == year).select("*", _mean_revenue()),
            "mean_revenue",
        ),
        _to_panel_rows(
            "states", _state_revenue(by_category), "mean_revenue", place="state_code"
        ),
    ]
    target.replace(union_all(panels))


def _category_revenue(by_category: DataFrame) -> DataFrame:
    revenue = divide_half_even("revenue_total", "revenue_rows").alias("revenue")
    valid_totals = by_category.where("location IS NOT NULL AND category IS NOT NULL")
    return valid_totals.select(
        "year", "month", "location", "category", "sale_rows", revenue
    )


def _quantity_change(by_location: DataFrame) -> DataFrame:
    prev_quantity = lag("quantity").over(
        Window.partitionBy("location").orderBy("year", "month")
    )
    monthly = by_location.where("location IS NOT NULL").select(
        "year", "month", "location", "quantity", prev_quantity.alias("prev_quantity")
    )
    return monthly.withColumn(
        "pct_change",
        safe_divide(col("quantity") - col("prev_quantity"), "prev_quantity"),
    )


def _state_revenue(monthly: DataFrame) -> DataFrame:
    by_state = _roll_up_monthly(monthly, state_code("location").alias("state_code"))
    return by_state.where("state_code IS NOT NULL").select(
        "year", "month", "state_code", _mean_revenue()
    )


def _roll_up_monthly(monthly: DataFrame, place: ColumnOrName) -> DataFrame:
    return monthly.groupBy("year", "month", place).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES)
    )


def _filter_month(monthly: DataFrame, year: int, month: int) -> DataFrame:
    return monthly.where((col("year") == year) & (col("month") == month))


def _mean_revenue() -> Column:
    return safe_divide("revenue_total", "revenue_rows").alias("mean_revenue")


def _to_panel_rows(
    panel_name: str,
    df: DataFrame,
    metric: str,
    place: str = "location",
    category: str | None = None,
) -> DataFrame:
    return df.select(
        lit(panel_name).alias("panel"),
        "year",
        "month",
        col(place).alias("place"),
        (col(category) if category else lit(None).cast("string")).alias("category"),
        col(metric).cast("double").alias("figure"),
    )
