"""Retail jobs and reports over a dataset directory. Jobs write to a new namespace in the cluster's shared directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators import reshape
from millrace.operators.joins import assign_random_candidate
from millrace.operators.messages import format_envelopes
from millrace.operators.ordering import ROW_POSITION, with_row_position
from millrace.operators.profile import top_values
from millrace.plans.retail import (
    dashboard,
    flow,
    forecast,
    ingest,
    live_totals,
    mart,
    sales,
    stock,
)
from millrace.schemas import ENVELOPE, INVENTORY, PRODUCT, SALES, STORE, EventSpec
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Namespace
from millrace.sources.topics import TableBackedTopic
from millrace.streaming.runner import AVAILABLE_NOW

# Default reporting period for the dashboard.
YEAR, MONTH = 2024, 3


def retail_events_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales and inventory files and return the formatted envelopes from both topics."""
    scratch = Namespace.scratch(spark, "retail-publish")
    folders, topics = _create_folders_and_topics(Dataset(spark, data_dir), scratch)
    ingest.publish_events(folders, topics, scratch.path("checkpoint"), AVAILABLE_NOW)
    return reshape.union_all(
        format_envelopes(topic.read(), name) for name, topic in topics.items()
    )


def retail_sales_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales topic and return the warehouse table."""
    return _land_and_read_events(Dataset(spark, data_dir), SALES)


def retail_inventory_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inventory topic and return the warehouse table."""
    return _land_and_read_events(Dataset(spark, data_dir), INVENTORY)


def retail_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales topic into a copy of the ingested sales and return the merged table."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "retail-merge")
    history = dataset.read("retail_transactions")
    return ingest.merge_sales(
        history,
        dataset.envelopes("sales"),
        scratch.path("sales"),
        scratch.path("checkpoint"),
    ).read()


def retail_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product export and return the dimension table."""
    return _load_and_read_dimension(Dataset(spark, data_dir), "products", PRODUCT)


def retail_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store export and return the dimension table."""
    return _load_and_read_dimension(Dataset(spark, data_dir), "stores", STORE)


def retail_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging tables and the mart, and return the stored mart."""
    return mart.build_mart(
        Dataset(spark, data_dir), Namespace.scratch(spark, "retail-mart")
    ).read()


def retail_files_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the event files and return sales and mean revenue per month, location and category."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "retail-flow")
    metrics = flow.files_to_metrics(
        *_create_folders_and_topics(dataset, scratch),
        products=dataset.read("retail_products"),
        stores=dataset.read("retail_stores"),
        warehouse=scratch.namespace("warehouse"),
        marts=scratch.namespace("marts"),
        checkpoint=scratch.path("checkpoint"),
    )
    return metrics.read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested sales and return the hourly totals per location."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "retail-hourly")
    sales_stream = dataset.stream("retail_transactions")
    stores = dataset.read("retail_stores")
    return live_totals.update_hourly_totals(
        sales_stream, stores, scratch, scratch.path("checkpoint")
    ).read()


def retail_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mart row with calendar fields, revenue and state, ordered by time."""
    transactions, products, stores = mart.read_mart_inputs(Dataset(spark, data_dir))
    return dashboard.build_extract(
        mart.sales_mart(with_row_position(transactions), products, stores, ROW_POSITION)
    )


def retail_dashboard_publish(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Write and return the metrics of all dashboard panels for one month."""
    metrics_table = Namespace.scratch(spark, "retail-dashboard").table(
        "figures", partition_by=["panel"]
    )
    dashboard.publish(_report_mart(spark, data_dir), year, month, metrics_table)
    return metrics_table.read()


def revenue_by_location_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue per sale by month, location and category."""
    return dashboard.category_revenue(_report_mart(spark, data_dir)).drop("sale_rows")


def monthly_quantity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per month and location, with the change from the previous month that had sales."""
    return dashboard.quantity_change(_report_mart(spark, data_dir))


def monthly_trend_panel(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Return units sold per location for one month, with a trend label and colour."""
    return dashboard.trend_panel(_report_mart(spark, data_dir), year, month)


def revenue_heatmap(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the mean revenue per sale by month and location for one year."""
    return dashboard.heatmap(_report_mart(spark, data_dir), year)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue per sale by month and state."""
    return dashboard.state_revenue(_report_mart(spark, data_dir))


def state_revenue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum of the monthly state revenue means."""
    return dashboard.revenue_spread(revenue_by_state(spark, data_dir))


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years and month names that can be selected in the dashboard."""
    return dashboard.list_periods(_report_mart(spark, data_dir))


def top_categories(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Rank all categories by mean revenue within each location for one month."""
    return dashboard.category_ranking(_report_mart(spark, data_dir), year, month)


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, units sold and mean revenue per location and weekday."""
    return dashboard.weekday_profile(_report_mart(spark, data_dir))


def previous_sale_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mart row with the previous row's quantity in event-time order."""
    transactions, products, stores = mart.read_mart_inputs(Dataset(spark, data_dir))
    transactions = with_row_position(transactions)
    return sales.with_previous_quantity(
        mart.sales_mart(transactions, products, stores, ROW_POSITION),
        guide=transactions,
    )


def weekly_sales_spine(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2022, 12, 26),
    weeks: int = 79,
) -> DataFrame:
    """Return weekly sales per store on a complete date spine, by default up to July 2024."""
    dataset = Dataset(spark, data_dir)
    return sales.weekly_sales(
        dataset.read("retail_transactions"),
        dataset.read("retail_stores"),
        first_week,
        weeks,
    )


def most_sold_products(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top products by sale count, excluding returns."""
    top = top_values(
        Dataset(spark, data_dir).read("retail_transactions"),
        "product_id",
        limit,
        where="quantity > 0",
    )
    return top.withColumnRenamed("score", "sale_rows")


def sales_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction."""
    return sales.get_latest_versions(
        Dataset(spark, data_dir).read("retail_transactions")
    )


def sales_random_store_draw(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign each transaction a uniformly sampled store. The result is deterministic for a given seed."""
    dataset = Dataset(spark, data_dir)
    transactions = (
        dataset.read("retail_transactions").select("transaction_id").distinct()
    )
    candidates = (
        dataset.read("retail_stores").selectExpr("store_id AS drawn_store_id").dropna()
    )
    return assign_random_candidate(transactions, candidates, "transaction_id", seed)


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of revenue per sale for each store."""
    return sales.revenue_percentiles(
        Dataset(spark, data_dir).read("retail_transactions")
    )


def store_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 6, 3)
) -> DataFrame:
    """Return forecast and actual units per store for the four weeks from ``start``."""
    return forecast.forecast_demand(
        Dataset(spark, data_dir).read("retail_transactions"), start
    )


def product_attributes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the product dimension to one row per attribute."""
    products = Dataset(spark, data_dir).read("retail_products")
    return reshape.unpivot(
        products, ids=["product_id"], remove=["supplier_id"], value_name="field_value"
    )


def products_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product dimension, dropping the supplier column and converting empty strings to null."""
    products = Dataset(spark, data_dir).read("retail_products")
    return reshape.empty_to_null(
        reshape.select_except(products, ["SUPPLIER_ID"], prefix="stg_")
    )


def retail_events_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales and stock movements that have a non-null event time."""
    dataset = Dataset(spark, data_dir)
    return reshape.union_tables(
        {name: dataset.read(name) for name in ingest.EVENT_TABLES.values()},
        types={"quantity": "bigint", "quantity_change": "bigint"},
        where="event_time IS NOT NULL",
    )


def inventory_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales-derived stock movements that are missing from the inventory."""
    dataset = Dataset(spark, data_dir)
    backfill = Namespace.scratch(spark, "retail-backfill").table("missing_movements")
    backfill.replace(
        stock.missing_movements(
            dataset.read("retail_transactions"), dataset.read("retail_inventory")
        )
    )
    return backfill.read()


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running stock balance per product at each movement timestamp."""
    return stock.running_balance(Dataset(spark, data_dir).read("retail_inventory"))


def store_stock_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold with units delivered per store and month."""
    dataset = Dataset(spark, data_dir)
    return stock.monthly_flow(
        dataset.read("retail_transactions"), dataset.read("retail_inventory")
    )


def retail_inventory_mart(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Write and return the opening and closing stock per store, category and month, valued at base price."""
    dataset = Dataset(spark, data_dir)
    target = Namespace.scratch(spark, "retail-stock").table("stock_mart")
    stock.build_stock_mart(
        dataset.read("retail_inventory"),
        dataset.read("retail_products"),
        target,
        first_month,
        last_month,
    )
    return target.read()


def supplier_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by supplier, category and month."""
    dataset = Dataset(spark, data_dir)
    return sales.supplier_summary(
        dataset.read("retail_transactions"), dataset.read("retail_products")
    )


def _create_folders_and_topics(
    dataset: Dataset, scratch: Namespace
) -> tuple[dict, dict]:
    folders = {name: dataset.lines(name) for name in ingest.EVENT_KINDS}
    topics = {
        name: TableBackedTopic(scratch.spark, scratch.path(f"topics/{name}"), ENVELOPE)
        for name in ingest.EVENT_KINDS
    }
    return folders, topics


def _land_and_read_events(dataset: Dataset, spec: EventSpec) -> DataFrame:
    scratch = Namespace.scratch(dataset.spark, "retail-land")
    table = ingest.event_table(dataset.spark, scratch.path(spec.name), spec)
    ingest.land_events(
        spec,
        dataset.envelopes(spec.name),
        table,
        scratch.path("checkpoint"),
        AVAILABLE_NOW,
    )
    return table.read()


def _load_and_read_dimension(
    dataset: Dataset, folder: str, schema: StructType
) -> DataFrame:
    scratch = Namespace.scratch(dataset.spark, "retail-load")
    ingest.load_dimension(
        dataset.lines(folder),
        schema,
        scratch.table(folder),
        scratch.table("quarantine"),
    )
    return scratch.read(folder)


def _report_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.condensed_mart(*mart.read_mart_inputs(Dataset(spark, data_dir)))
