"""The sales mart: sales joined to the product and store dimensions.

No cleaning is applied. The inner joins drop sales without a matching product or store, and duplicate dimension keys
fan out into duplicate rows; the quality gate reports both.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from millrace.schemas import PRODUCT, SALES, STORE
from millrace.session import run_in_parallel
from millrace.sources.catalog import CatalogNamespace, CatalogTable, refresh_if_stale
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Namespace, Table

MART_TABLE = "sales_mart"
MART_COLUMNS = "transaction_id quantity unit_price event_time name category location size manager".split()
# Maps each staging table to its warehouse source table and the columns to select.
STAGING_TABLES = {
    "stg_transactions": ("retail_transactions", SALES.schema.names),
    "stg_products": ("retail_products", PRODUCT.names),
    "stg_stores": ("retail_stores", STORE.names),
}
REFRESH_INTERVAL = timedelta(minutes=240)
# Row weight in the condensed mart: the number of full mart rows that each row represents.
COPIES_COLUMN = "copies"


def read_mart_inputs(source: Dataset | Namespace | CatalogNamespace) -> list[DataFrame]:
    """Read the sales, products and stores tables from the warehouse."""
    return [source.read(table) for table, _ in STAGING_TABLES.values()]


def sales_mart(
    sales: DataFrame, products: DataFrame, stores: DataFrame, *also: str
) -> DataFrame:
    """Join sales to products and stores, selecting the mart columns followed by the extra columns in ``also``."""
    return (
        sales.join(products, "product_id")
        .join(stores, "store_id")
        .select(*MART_COLUMNS, *also)
    )


def condensed_mart(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the mart columns that reports need, with duplicate products and stores collapsed into a ``copies`` weight.

    Reports give the same results as on the full mart, without the join fan-out from heavily duplicated dimension rows.
    """
    categories = products.groupBy("product_id", "category").agg(
        count("*").alias("product_rows")
    )
    locations = stores.groupBy("store_id", "location").agg(
        count("*").alias("store_rows")
    )
    return (
        sales.join(categories, "product_id")
        .join(locations, "store_id")
        .withColumn(COPIES_COLUMN, col("product_rows") * col("store_rows"))
        .select(
            "event_time",
            "quantity",
            "unit_price",
            "category",
            "location",
            COPIES_COLUMN,
        )
    )


def build_mart(
    source: Dataset | Namespace | CatalogNamespace, target: Namespace | CatalogNamespace
) -> Table | CatalogTable:
    """Rebuild the staging tables from the warehouse, then rebuild the mart from them.

    Each stored table is replaced atomically; for catalog tables, atomicity depends on the table format.
    """
    staging_tasks = [
        partial(target.table(name).replace, source.read(table).select(*columns))
        for name, (table, columns) in STAGING_TABLES.items()
    ]
    run_in_parallel(target.spark, staging_tasks)
    mart = target.table(MART_TABLE)
    mart.replace(sales_mart(*map(target.read, STAGING_TABLES)))
    return mart


def refresh_mart(
    mart: Table | CatalogTable,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    now: datetime,
    interval: timedelta = REFRESH_INTERVAL,
    force: bool = False,
) -> bool:
    """Rebuild the mart if it is missing, at least ``interval`` old, or ``force`` is set. Return True if rebuilt."""
    return refresh_if_stale(
        mart, lambda: sales_mart(sales, products, stores), now, interval, force
    )
