"""Data quality checks on a dataset directory. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, regexp_extract

from millrace.functions.timestamps import month_start
from millrace.operators import checks
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import ROW_POSITION, with_row_position
from millrace.operators.reshape import pivot, unpivot
from millrace.plans.quality import gate
from millrace.plans.retail import EXPECTED_QUANTITY_RANGE
from millrace.plans.retail.mart import read_mart_inputs
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Namespace

FORBIDDEN_STATUSES = ("Test", "Unknown", "")
# A transaction ID is "T" followed by a sequence number.
SALE_NUMBER_PATTERN = r"\AT(\d{1,18})\z"


def retail_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on the mart's three inputs, store the results, and return the report."""
    results = Namespace.scratch(spark, "quality-gate")
    gate.run_quality_gate(
        gate.build_mart_checks(*read_mart_inputs(Dataset(spark, data_dir))), results
    )
    return results.read(gate.REPORT_TABLE)


def check_store_recency(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 7, 1),
    days: int = 1,
) -> DataFrame:
    """Return stores whose latest sale is more than ``days`` days old."""
    sales = Dataset(spark, data_dir).read("retail_transactions")
    return checks.recency(sales, "event_time", now, days, "day", by=["store_id"])


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each product and month has one outbound movement per sale and fewer deliveries than sales."""
    dataset = Dataset(spark, data_dir)
    # Label each row with the count it contributes to, so both checks share a single scan of each table.
    label_expr = "CASE WHEN quantity_change < 0 THEN 'equal_rowcount' WHEN quantity_change > 0 THEN 'fewer_rows_than' END"
    sales = dataset.read("retail_transactions").selectExpr(
        "product_id", "event_time", "'sale_rows' AS label"
    )
    movements = dataset.read("retail_inventory").selectExpr(
        "product_id", "event_time", f"{label_expr} AS label"
    )
    group_keys = ["product_id", month_start("event_time").alias("month_start")]
    counts = pivot(
        sales.unionByName(movements),
        group_keys,
        "label",
        ["sale_rows", "equal_rowcount", "fewer_rows_than"],
    )
    id_columns = ["product_id", "month_start", "sale_rows"]
    counts_by_test = unpivot(
        counts,
        id_columns,
        cast_to="bigint",
        field_name="test_name",
        value_name="movement_rows",
    )
    rule = "IF(test_name = 'equal_rowcount', movement_rows = sale_rows, movement_rows < sale_rows)"
    return checks.expression_is_true(counts_by_test, rule).select(
        "test_name", *id_columns, "movement_rows"
    )


def check_sales_equal_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and outbound stock movements that don't match one-to-one."""
    dataset = Dataset(spark, data_dir)
    key_columns = ["product_id", "store_id", "event_time"]
    sales = dataset.read("retail_transactions").selectExpr(
        *key_columns, "bigint(quantity) AS units"
    )
    outbound = dataset.read("retail_inventory").where("quantity_change < 0")
    mismatches = checks.equality(
        sales, outbound.selectExpr(*key_columns, "-bigint(quantity_change) AS units")
    )
    return mismatches.withColumnsRenamed(
        {"left_rows": "sale_rows", "right_rows": "movement_rows"}
    )


def check_booking_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings without a positive price, or with the same origin and destination."""
    bookings = Dataset(spark, data_dir).read("bookings")
    return checks.expression_is_true(
        bookings, "price > 0 AND origin != destination", where="booking_id IS NOT NULL"
    )


def check_dead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose sales have an all-null or constant column."""
    sales = Dataset(spark, data_dir).read("retail_transactions")
    return checks.null_or_constant_columns(
        sales, ["product_id", "quantity", "unit_price"], by=["store_id"]
    )


def check_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose name or category is empty or contains only spaces."""
    versions = (
        Dataset(spark, data_dir)
        .read("product_feed")
        .select("id", "last_update", "name", "category")
    )
    unpivoted = unpivot(versions, ids=["id", "last_update"], field_name="column_name")
    return (
        checks.not_empty_string(unpivoted, "value")
        .withColumn("raw_length", length("value"))
        .drop("value")
    )


def check_booking_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking IDs whose row counts differ between bookings and payments."""
    dataset = Dataset(spark, data_dir)
    mismatches = checks.cardinality_equality(
        dataset.read("bookings"), "booking_id", dataset.read("payments"), "booking_id"
    )
    return mismatches.withColumnsRenamed(
        {"left_rows": "booking_rows", "right_rows": "payment_rows"}
    )


def check_filled_share(
    spark: SparkSession, data_dir: str, at_least: float = 0.95
) -> DataFrame:
    """Return stores where the proportion of sales with a non-null ``product_id`` is below ``at_least``."""
    sales = Dataset(spark, data_dir).read("retail_transactions")
    return checks.not_null_proportion(sales, "product_id", at_least, by=["store_id"])


def check_forbidden_statuses(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = FORBIDDEN_STATUSES
) -> DataFrame:
    """Check that no payment has a forbidden status."""
    return checks.not_accepted_values(
        Dataset(spark, data_dir).read("payments"), "payment_status", statuses
    )


def check_payment_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every settled payment references a booking with a non-null price."""
    dataset = Dataset(spark, data_dir)
    return checks.relationships_where(
        dataset.read("payments"),
        "booking_id",
        dataset.read("bookings"),
        "booking_id",
        where="payment_status = 'Settled'",
        parent_where="price IS NOT NULL",
    )


def check_checkout_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout intervals (booking to last payment) that are empty or overlap the customer's next checkout."""
    dataset = Dataset(spark, data_dir)
    bookings = (
        dataset.read("bookings")
        .selectExpr("customer_id", "booking_id", "booking_time AS range_start")
        .dropna()
    )
    starts = bookings.groupBy("customer_id", "booking_id").agg(
        F.min("range_start").alias("range_start")
    )
    payments = dataset.read("payments").where("payment_time IS NOT NULL")
    ends = payments.groupBy("booking_id").agg(F.max("payment_time").alias("range_end"))
    checkouts = lookup_join(starts, ends, ["booking_id"], "inner")
    return checks.mutually_exclusive_ranges(
        checkouts,
        "range_start",
        "range_end",
        by=["customer_id"],
        tie_breakers=["booking_id"],
        guide=bookings,
    )


def check_sale_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and duplicate sales by finding transaction numbers that don't increment by one."""
    sales = with_row_position(Dataset(spark, data_dir).read("retail_transactions"))
    sale_number = regexp_extract("transaction_id", SALE_NUMBER_PATTERN, 1).try_cast(
        "bigint"
    )
    violations = checks.sequential_values(
        sales.select(sale_number.alias("sale_number"), ROW_POSITION), "sale_number"
    )
    return violations.toDF("sale_number", "previous_number").withColumn(
        "step_size", expr("sale_number - previous_number")
    )


def check_unique_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated sales with the number of distinct versions of each."""
    sales = Dataset(spark, data_dir).read("retail_transactions")
    return checks.unique_combination(
        sales, ["transaction_id", "event_time"], count_versions=True
    )


def check_sale_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with an out-of-range quantity, or a price that is negative or above the product's base price."""
    dataset = Dataset(spark, data_dir)
    base_prices = (
        dataset.read("retail_products")
        .groupBy("product_id")
        .agg(F.max("base_price").alias("base_price"))
    )
    sales = lookup_join(
        dataset.read("retail_transactions"), base_prices, ["product_id"]
    )
    bounds = {"quantity": EXPECTED_QUANTITY_RANGE, "unit_price": (0, col("base_price"))}
    return checks.accepted_ranges(
        sales, bounds, keep=["transaction_id"], cast_to="bigint"
    )
