"""The end-to-end retail pipeline as a single job."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from millrace.plans.retail import dashboard, ingest
from millrace.plans.retail.mart import build_mart
from millrace.session import run_in_parallel
from millrace.sources.lines import LineSource
from millrace.sources.tables import Namespace, Table
from millrace.sources.topics import EnvelopeTopic, Subscription
from millrace.streaming.runner import AVAILABLE_NOW, Schedule, run

METRICS_TABLE = "category_revenue"


def files_to_metrics(
    sources: Mapping[str, LineSource],
    topics: Mapping[str, EnvelopeTopic],
    products: DataFrame,
    stores: DataFrame,
    warehouse: Namespace,
    marts: Namespace,
    checkpoint: str,
    subscriptions: Mapping[str, Subscription] | None = None,
    lateness: timedelta | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> Table:
    """Publish and ingest new ``sales`` and ``inventory`` files, rebuild the mart, and write its category revenue.

    The streams resume from the checkpoint and every downstream step overwrites its output, so the job is safe to rerun
    after an interruption at any point. Pass ``subscriptions`` for brokers where a topic is consumed under another name.
    """
    spark = warehouse.spark
    publish_flows, landing_flows = [], []
    for name, spec in ingest.EVENT_KINDS.items():
        table = ingest.event_table(
            spark, warehouse.path(ingest.EVENT_TABLES[name]), spec, lateness
        )
        publish_flows.append(
            ingest.build_publish_flow(spec, sources[name], topics[name])
        )
        landing_flows.append(
            ingest.landing(spec, (subscriptions or topics)[name], table)
        )
    run(checkpoint, schedule, publish_flows, landing_flows)

    dimensions = {"retail_products": products, "retail_stores": stores}
    run_in_parallel(
        spark,
        [partial(warehouse.table(name).replace, df) for name, df in dimensions.items()],
    )
    metrics = marts.table(METRICS_TABLE)
    metrics.replace(dashboard.category_revenue(build_mart(warehouse, marts).read()))
    return metrics
