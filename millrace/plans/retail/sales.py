"""Sales transformations: deduplication, ordering, sequence numbers, weekly totals, percentiles and supplier rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    get,
    lit,
    percentile_approx,
    sequence,
    when,
)

from millrace.functions.timestamps import month_start, shift_time, time_literal
from millrace.operators.dedup import greatest_per_key
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import (
    ROW_POSITION,
    SlicedWindow,
    ensure_row_position,
    previous,
    row_number,
    running_sum,
)
from millrace.operators.reshape import group_by_first_columns
from millrace.operators.series import densify
from millrace.plans.retail.dashboard import sale_revenue
from millrace.session import materialize, observe_metrics
from millrace.sources.tables import Table, WriteId

# Initial values for a new sequence.
FIRST_SEQUENCE_NO = 1_000_000
FIRST_SEQUENCE_TIME = datetime(2024, 1, 1)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def get_latest_versions(sales: DataFrame) -> DataFrame:
    """Return the latest record for each transaction. The remaining columns break ties deterministically."""
    order_by = ["event_time", "unit_price", "quantity", "product_id", "store_id"]
    return greatest_per_key(sales, ["transaction_id"], order_by)


def with_previous_quantity(
    mart: DataFrame, guide: DataFrame | None = None
) -> DataFrame:
    """Return each row's ID, event time and quantity, plus the previous row's quantity in time order across all stores.

    See :class:`SlicedWindow` for ``guide``; the pre-join sales DataFrame is a good choice.
    """
    order_by = ["event_time", "transaction_id", "quantity", ROW_POSITION]
    df = ensure_row_position(
        mart.select(*(name for name in order_by if name in mart.columns))
    )
    lagged_df = SlicedWindow(df if guide is None else guide, [], order_by).add(
        df, prev_quantity=previous("quantity")
    )
    return lagged_df.select("transaction_id", "event_time", "quantity", "prev_quantity")


def append_to_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    gap_seconds_col: str,
    sequence_table: Table,
    write_id: WriteId | None = None,
    first_no: int = FIRST_SEQUENCE_NO,
    first_time: datetime = FIRST_SEQUENCE_TIME,
) -> None:
    """Append ``df``, giving each row the next ``sequence_no`` and an ``assigned_time`` advanced by its gap in seconds.

    The next sequence number and last timestamp are committed with the rows, so a failed run advances neither.
    """
    state = sequence_table.notes()
    next_no = state.get("next_no", first_no)
    last_time = (
        datetime.fromisoformat(state["last_time"])
        if "last_time" in state
        else first_time
    )

    df = ensure_row_position(df)
    window = SlicedWindow(df, [], [*order_by, ROW_POSITION])
    numbered_df, get_metrics = observe_metrics(
        window.add(df, _place=row_number(), _elapsed=running_sum(gap_seconds_col)),
        rows=count("*"),
        seconds=F.sum(gap_seconds_col),
    )
    sequenced_df = numbered_df.select(
        (col("_place") + (next_no - 1)).alias("sequence_no"),
        *(name for name in df.columns if name != ROW_POSITION),
        shift_time(time_literal(last_time), col("_elapsed"), "second").alias(
            "assigned_time"
        ),
    )

    def get_next_state() -> dict:
        metrics = get_metrics()
        end_time = last_time + timedelta(seconds=metrics.get("seconds", 0))
        return {
            "next_no": next_no + metrics.get("rows", 0),
            "last_time": end_time.isoformat(),
        }

    sequence_table.append(sequenced_df, write_id, get_next_state)


def weekly_sales(
    sales: DataFrame, stores: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Return the sale count and units per store and week from ``first_week``, zero-filling weeks without sales."""
    end = first_week + timedelta(weeks=num_weeks)
    event_time = col("event_time")
    week_start = date_sub(event_time, datediff(event_time, lit(first_week)) % 7)
    sales_in_range = sales.where(
        (event_time >= time_literal(first_week)) & (event_time < time_literal(end))
    ).select(
        "store_id", week_start.alias("date_week"), lit(1).alias("sale_rows"), "quantity"
    )
    date_spine = sequence(
        lit(first_week), lit(end - timedelta(days=1)), expr("INTERVAL 7 DAYS")
    )
    return densify(
        sales_in_range, stores.select("store_id").dropna(), "date_week", date_spine
    )


def revenue_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of revenue per sale by store. Unlike the mean, they are robust to mistyped prices.

    The sketch stores doubles, which lose precision above 2^53, so such estimates are mapped back to an actual revenue.
    """
    revenues = sales.select("store_id", sale_revenue().alias("revenue")).dropna()
    revenue_double = col("revenue").cast("double")
    estimates = percentile_approx(
        revenue_double, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    store_stats = revenues.groupBy("store_id").agg(
        count("*").alias("sale_rows"), estimates.alias("estimates")
    )
    large_revenues = revenues.where(F.abs("revenue") > 2**53)

    def to_actual_revenue(estimate: Column) -> Column:
        return coalesce(
            F.min(when(revenue_double == estimate, col("revenue"))),
            estimate.cast("bigint"),
        )

    aggs = [
        to_actual_revenue(get("estimates", i)).alias(f"p{p}")
        for i, p in enumerate(percentiles)
    ]
    return (
        store_stats.join(large_revenues, "store_id", "left")
        .groupBy(*store_stats.columns)
        .agg(*aggs)
        .drop("estimates")
    )


def supplier_summary(
    sales: DataFrame, products: DataFrame, levels: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Roll up sale count, distinct products, units and revenue by supplier (level 1), category (2) and month (3).

    Sales are counted twice for a product that appears twice in the dimension. Both sides are pre-aggregated, so a
    hot product key contributes only one row per month to the join.
    """
    monthly_sales = sales.groupBy(
        "product_id", month_start("event_time").alias("month_start")
    ).agg(
        count("*").alias("sale_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum(sale_revenue()).alias("revenue"),
    )
    product_counts = products.groupBy("product_id", "supplier_id", "category").count()
    keys = ["supplier_id", "category", "month_start"]
    joined_df = lookup_join(
        monthly_sales, product_counts, ["product_id"], "inner"
    ).select(*keys, *monthly_sales.drop("month_start").columns, "count")
    joined_df = materialize(joined_df, "supplier-sales")
    sum_cols = ("sale_rows", "quantity", "revenue")
    sale_rows, *other_sums = (
        F.sum(col(name) * col("count")).alias(name) for name in sum_cols
    )
    aggs = sale_rows, count_distinct("product_id").alias("product_count"), *other_sums
    rollups = [
        group_by_first_columns(joined_df, level, *aggs).withColumn(
            "group_level", lit(level)
        )
        for level in levels
    ]
    summary = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        rollups,
        joined_df.select(*keys).limit(0),
    )
    return summary.select(
        "group_level", *keys, "sale_rows", "product_count", "quantity", "revenue"
    )
