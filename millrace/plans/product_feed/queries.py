"""Product feed jobs over a dataset directory. Jobs write to a new namespace in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.history import build_validity_periods
from millrace.plans.product_feed import feed, load
from millrace.sources.connectors import (
    JdbcTable,
    embedded_database_url,
    quantile_partition_predicates,
)
from millrace.sources.datasets import Dataset
from millrace.sources.tables import Namespace
from millrace.sources.topics import TableBackedTopic


def product_feed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product version CSV files and return the typed table."""
    scratch = Namespace.scratch(spark, "feed-load")
    load.load_csv(
        Dataset(spark, data_dir).lines("product_feed"),
        scratch.table("products"),
        scratch.table("quarantine"),
    )
    return scratch.read("products")


def product_feed_database_copy(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "product_versions",
    num_partitions: int = 8,
) -> DataFrame:
    """Overwrite a JDBC table with the product versions and read it back in ``num_partitions`` balanced partitions.

    Without a ``url``, an embedded database is used, which only works when Spark runs in a single process.
    """
    versions = Dataset(spark, data_dir).read("product_feed")
    jdbc_table = JdbcTable(
        spark,
        url or embedded_database_url(spark),
        table,
        parts=quantile_partition_predicates(versions, "id", num_partitions),
    )
    jdbc_table.replace(versions)
    return jdbc_table.read()


def product_feed_avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product versions as Avro and return the topic's messages with hex-encoded payloads."""
    scratch = Namespace.scratch(spark, "feed-publish")
    topic = TableBackedTopic(spark, scratch.path("topic"))
    feed.publish_products(
        Dataset(spark, data_dir).read_spread("product_feed"),
        topic,
        scratch.table("quarantine"),
    )
    return topic.read().selectExpr(
        "string(message_key) AS message_key", "hex(payload) AS payload_hex"
    )


def product_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the Avro product topic as JSON Lines and read the archive back."""
    dataset = Dataset(spark, data_dir)
    scratch = Namespace.scratch(spark, "feed-archive")
    archive = feed.archive_table(spark, scratch.path("archive"))
    feed.archive_products(
        dataset.messages("product_feed"),
        archive,
        scratch.table("quarantine"),
        scratch.path("checkpoint"),
    )
    return archive.read().drop(feed.SHARD_COLUMN)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods."""
    periods = build_validity_periods(
        Dataset(spark, data_dir).read("product_feed"), ["id"], "last_update", "price"
    )
    return periods.withColumn("version_no", periods["version_no"].cast("int"))
