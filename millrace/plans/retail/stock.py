"""Stock transformations: sales-derived movements, running balances, monthly flow and the stock valuation mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from millrace.functions.numbers import safe_add, safe_divide, safe_subtract
from millrace.functions.timestamps import month_start
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import SlicedWindow, running_sum
from millrace.operators.series import densify
from millrace.session import materialize
from millrace.sources.tables import Target

MOVEMENT_COLUMNS = ("product_id", "store_id", "event_time", "quantity_change")


def derive_stock_movements(sales: DataFrame) -> DataFrame:
    """Convert each sale to a stock movement that deducts the quantity sold."""
    quantity_change = -col("quantity").cast("bigint")
    return sales.withColumn("quantity_change", quantity_change).select(
        "transaction_id", *MOVEMENT_COLUMNS
    )


def missing_movements(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the distinct sales-derived movements missing from the inventory, excluding rows with nulls.

    A single inventory row matches all movements with the same values.
    """
    recorded = inventory.select(*MOVEMENT_COLUMNS).distinct()
    return lookup_join(
        derive_stock_movements(sales).dropna(), recorded, MOVEMENT_COLUMNS, "left_anti"
    ).distinct()


def running_balance(inventory: DataFrame) -> DataFrame:
    """Return the net change and running balance per product and event time across all stores, ignoring duplicates."""
    movements = inventory.dropna(subset=["product_id", "event_time", "quantity_change"])
    changes = (
        movements.distinct()
        .groupBy("product_id", "event_time")
        .agg(F.sum("quantity_change").alias("net_change"))
    )
    return SlicedWindow(movements, ["product_id"], ["event_time"]).add(
        changes, balance=running_sum("net_change")
    )


def monthly_flow(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return units sold and delivered per store and month, with their sum, difference and ratios."""
    sold_df = sales.selectExpr("store_id", "event_time", "quantity AS sold")
    delivered_df = inventory.selectExpr(
        "store_id",
        "event_time",
        "IF(quantity_change > 0, quantity_change, NULL) delivered",
    )
    monthly_df = (
        sold_df.unionByName(delivered_df, allowMissingColumns=True)
        .where("store_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("store_id", month_start("event_time").alias("month_start"))
        .agg(F.sum("sold").alias("sold"), F.sum("delivered").alias("delivered"))
    )
    return monthly_df.withColumns(
        {
            "units_handled": safe_add("delivered", "sold"),
            "net_units": safe_subtract("delivered", "sold"),
            "sell_through": safe_divide("sold", "delivered"),
            "cover_ratio": safe_divide("delivered", "sold"),
        }
    )


def build_stock_mart(
    inventory: DataFrame,
    products: DataFrame,
    target: Target,
    first_month: date,
    last_month: date,
) -> None:
    """Overwrite the target with opening stock, closing stock and closing value per store, category and month.

    Movements are deduplicated. Duplicate products use the price and category of the row with the highest base price.
    A closing value that overflows BIGINT is null.
    """
    max_price_row = F.max(struct("base_price", "category")).alias("listing")
    prices = (
        products.groupBy("product_id")
        .agg(max_price_row)
        .select("product_id", "listing.*")
    )
    movements = lookup_join(
        inventory.dropna(subset=["event_time", "quantity_change"]).distinct(),
        prices,
        ["product_id"],
    )

    first, last = (lit(month.replace(day=1)) for month in (first_month, last_month))
    change = col("quantity_change").cast("bigint")
    # Clamp earlier history to the month before the range, so window partition size is bounded by the number of months.
    month = least(
        greatest(month_start("event_time"), add_months(first, -1)), add_months(last, 1)
    )
    flows = movements.select(
        "store_id",
        "category",
        month.alias("month_start"),
        greatest(change, lit(0)).alias("units_in"),
        greatest(-change, lit(0)).alias("units_out"),
        (change.cast("decimal(10)") * col("base_price")).alias("value"),
    )
    aggs = [F.sum(name).alias(name) for name in ("units_in", "units_out", "value")]
    monthly_df = materialize(
        flows.groupBy("store_id", "category", "month_start").agg(*aggs), "stock-flows"
    )
    date_spine = sequence(add_months(first, -1), last, expr("INTERVAL 1 MONTH"))
    dense_df = densify(
        monthly_df, monthly_df.select("store_id", "category"), "month_start", date_spine
    )

    window = Window.partitionBy("store_id", "category").orderBy("month_start")
    net_units = expr("units_in - units_out")
    mart = dense_df.select(
        "store_id",
        "category",
        "month_start",
        (F.sum(net_units).over(window) - net_units).alias("opening_units"),
        "units_in",
        "units_out",
        F.sum(net_units).over(window).alias("closing_units"),
        F.sum("value").over(window).try_cast("bigint").alias("closing_value"),
    )
    target.replace(mart.where(col("month_start") >= first))
