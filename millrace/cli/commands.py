"""CLI commands. Each is a thin wrapper that resolves its addresses and calls a job in :mod:`millrace.plans`."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql.types import StructType

from millrace import schemas
from millrace.cli.addresses import Addresses, read_json
from millrace.plans.bookings import LATENESS as BOOKING_LATENESS
from millrace.plans.bookings import bursts, consume, export, match, monitor, publish
from millrace.plans.bookings.flow import files_to_warehouse
from millrace.plans.clinical import ingest as clinical
from millrace.plans.clinical.transform import transform_files
from millrace.plans.product_feed import changes, feed
from millrace.plans.product_feed.load import load_csv
from millrace.plans.quality import gate
from millrace.plans.registry import all_queries
from millrace.plans.retail import dashboard, flow, ingest, live_totals, mart, stock
from millrace.plans.retail.warehouse import compact_closed_months, run_daily_load
from millrace.sources.formats import JSON_LINES
from millrace.sources.keyed_tables import BUCKETS
from millrace.sources.partitioned_tables import TARGET_FILE_BYTES
from millrace.sources.quarantine import Tally
from millrace.sources.tables import Table
from millrace.streaming.runner import Schedule
from millrace.streaming.sinks import PREVIEW_ROWS

COMMANDS: dict[str, Callable[..., int | None]] = {}


def command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def retail_publish(
    at: Addresses,
    *,
    sales_folder: str,
    inventory_folder: str,
    sales_topic: str,
    inventory_topic: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
    time_limit_seconds: float = ingest.PUBLISH_SCHEDULE.time_limit_seconds,
) -> None:
    """Publish new sales and inventory files as envelopes."""
    folders = {
        "sales": at.folder(sales_folder),
        "inventory": at.folder(inventory_folder),
    }
    topics = {
        "sales": at.envelopes(sales_topic),
        "inventory": at.envelopes(inventory_topic),
    }
    ingest.publish_events(
        folders, topics, checkpoint, Schedule(trigger_seconds, time_limit_seconds)
    )


@command
def retail_land(
    at: Addresses,
    *,
    kind: Literal["sales", "inventory"],
    subscription: str,
    table: str,
    checkpoint: str,
    lateness_seconds: float = ingest.LATENESS.total_seconds(),
    late_table: str | None = None,
    trigger_seconds: float | None = None,
    time_limit_seconds: float = ingest.LAND_SCHEDULE.time_limit_seconds,
) -> None:
    """Deduplicate a subscription's events and append them to a table. Use --late-table to capture late events."""
    event_spec = ingest.EVENT_KINDS[kind]
    replica_table = None if at.is_path(table) else at.table(table)
    path = f"{checkpoint}/land_{kind}/ledger" if replica_table else table
    target = ingest.event_table(
        at.spark, path, event_spec, timedelta(seconds=lateness_seconds)
    )
    schedule = Schedule(trigger_seconds, time_limit_seconds)
    late_sink = at.table(late_table) if late_table else None
    source_topic = at.envelopes(subscription)
    batch_stats = ingest.land_events(
        event_spec, source_topic, target, checkpoint, schedule, late_sink, replica_table
    )
    for metric in ("received_rows", "late_rows", "repeated_rows", "landed_rows"):
        print(f"{metric}: {sum(getattr(stats, metric) for stats in batch_stats)}")


@command
def retail_merge(
    at: Addresses,
    *,
    history: str,
    subscription: str,
    table: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
) -> None:
    """Merge a sales subscription into a stored copy of the sales history."""
    sources = at.rows(history), at.envelopes(subscription)
    ingest.merge_sales(*sources, at.path(table), checkpoint, Schedule(trigger_seconds))


@command
def retail_load(
    at: Addresses,
    *,
    dimension: Literal["products", "stores"],
    folder: str,
    table: str,
    quarantine: str,
) -> None:
    """Overwrite a dimension table with a JSON Lines export."""
    schema = schemas.PRODUCT if dimension == "products" else schemas.STORE
    _print_counts(
        {
            dimension: ingest.load_dimension(
                at.folder(folder), schema, at.table(table), at.table(quarantine)
            )
        }
    )


@command
def retail_build_mart(at: Addresses, *, source: str, target: str) -> None:
    """Rebuild the staging tables and the mart in the target namespace from the source namespace."""
    mart.build_mart(at.warehouse(source), at.tables(target))


@command
def retail_refresh_mart(
    at: Addresses,
    *,
    source: str,
    target: str,
    interval_minutes: float = mart.REFRESH_INTERVAL / timedelta(minutes=1),
    now: datetime | None = None,
    force: bool = False,
) -> None:
    """Rebuild the mart in the target namespace if a refresh is due."""
    table = at.tables(target).table(mart.MART_TABLE)
    inputs = mart.read_mart_inputs(at.warehouse(source))
    current_time = now or datetime.now(UTC).replace(tzinfo=None)
    refreshed = mart.refresh_mart(
        table, *inputs, current_time, timedelta(minutes=interval_minutes), force
    )
    print("refreshed" if refreshed else "still fresh")


@command
def retail_daily_run(
    at: Addresses,
    *,
    sales: str,
    inventory: str,
    products: str,
    stores: str,
    warehouse: str,
    marts: str,
    checkpoint: str,
) -> None:
    """Ingest both subscriptions into one catalog namespace, overwrite its dimensions, and rebuild the mart in another."""
    subscriptions = {"sales": at.envelopes(sales), "inventory": at.envelopes(inventory)}
    run_daily_load(
        subscriptions,
        at.rows(products),
        at.rows(stores),
        at.catalog(warehouse),
        at.catalog(marts),
        checkpoint,
    )


@command
def retail_compact(
    at: Addresses,
    *,
    table: str,
    first_open_month: datetime,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the closed months of a stored event table and list the superseded directories that can be expired."""
    if not at.stored(table).exists():
        raise SystemExit(f"There is no table at {table}.")
    event_table = ingest.event_table(at.spark, table, schemas.SALES).table
    print(
        f"months compacted: {compact_closed_months(event_table, first_open_month.date(), file_bytes)}"
    )
    print(*event_table.superseded(), sep="\n")


@command
def retail_stock_mart(
    at: Addresses,
    *,
    inventory: str,
    products: str,
    table: str,
    first_month: datetime,
    last_month: datetime,
) -> None:
    """Overwrite a table with the opening and closing stock per store, category and month."""
    month_range = first_month.date(), last_month.date()
    stock.build_stock_mart(
        at.rows(inventory), at.rows(products), at.table(table), *month_range
    )


@command
def retail_dashboard(
    at: Addresses, *, marts: str, figures: str, year: int, month: int
) -> None:
    """Write one month's metrics for all dashboard panels."""
    dashboard.publish(
        at.tables(marts).read(mart.MART_TABLE), year, month, at.table(figures)
    )


@command
def retail_flow(
    at: Addresses,
    *,
    sales_folder: str,
    inventory_folder: str,
    products: str,
    stores: str,
    root: str,
) -> None:
    """Run the retail pipeline end to end, storing its topics, warehouse, marts and checkpoint under --root."""
    root_namespace = at.namespace(root)
    flow.files_to_metrics(
        {"sales": at.folder(sales_folder), "inventory": at.folder(inventory_folder)},
        {
            name: at.envelopes(root_namespace.path(f"topics/{name}"))
            for name in ingest.EVENT_KINDS
        },
        at.rows(products),
        at.rows(stores),
        root_namespace.namespace("warehouse"),
        root_namespace.namespace("marts"),
        root_namespace.path("checkpoint"),
    )


@command
def retail_hourly(
    at: Addresses,
    *,
    sales: str,
    stores: str,
    target: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    trigger_seconds: float | None = None,
) -> None:
    """Stream a sales table and incrementally update hourly totals per location in the target namespace."""
    sources = at.stream(sales, schemas.SALES.schema), at.rows(stores)
    live_totals.update_hourly_totals(
        *sources, at.namespace(target), checkpoint, Schedule(trigger_seconds), buckets
    )


@command
def quality_gate(at: Addresses, *, source: str, findings: str) -> int:
    """Run data quality checks on the mart's inputs and write the findings. Exit with code 1 if any check fails."""
    result = gate.run_quality_gate(
        gate.build_mart_checks(*mart.read_mart_inputs(at.warehouse(source))),
        at.namespace(findings),
    )
    for name, failures in result.failures.items():
        print(f"{name}: {failures or 'no'} failures")
    return 0 if result.passed else 1


@command
def bookings_publish(
    at: Addresses,
    *,
    bookings_folder: str,
    payments_folder: str,
    bookings_topic: str,
    payments_topic: str,
    quarantine: str,
    validate: bool = False,
    schemas_file: str | None = None,
) -> None:
    """Publish booking and payment files as keyed JSON, optionally with schema validation and a schema header.

    The --schemas-file format is {"bookings": {"id": 3, "definition": <JSON Schema>}, "payments": ...}.
    """
    folders = {
        "bookings": at.folder(bookings_folder),
        "payments": at.folder(payments_folder),
    }
    topics = {
        "bookings": at.messages(bookings_topic),
        "payments": at.messages(payments_topic),
    }
    if validate or schemas_file:
        overrides = read_json(schemas_file) if schemas_file else {}
        topic_schemas = publish.SCHEMAS | {
            name: publish.RegisteredSchema(**schema)
            for name, schema in overrides.items()
        }
        _print_counts(
            publish.publish_validated(
                folders, topics, at.namespace(quarantine), topic_schemas
            )
        )
    else:
        _print_counts(publish.publish_json(folders, topics, at.namespace(quarantine)))


@command
def bookings_publish_envelopes(
    at: Addresses,
    *,
    bookings_folder: str,
    payments_folder: str,
    bookings_topic: str,
    payments_topic: str,
    staging: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
) -> None:
    """Stage new booking and payment files as envelopes, then publish them."""
    folders = {
        "bookings": at.folder(bookings_folder),
        "payments": at.folder(payments_folder),
    }
    topics = {
        "bookings": at.envelopes(bookings_topic),
        "payments": at.envelopes(payments_topic),
    }
    publish.publish_envelopes(
        folders, topics, at.namespace(staging), checkpoint, Schedule(trigger_seconds)
    )


@command
def bookings_inspect(
    at: Addresses,
    *,
    topic: str,
    table: str,
    checkpoint: str,
    show: bool = False,
    preview_rows: int = PREVIEW_ROWS,
    trigger_seconds: float | None = None,
) -> None:
    """Decode booking messages that have a schema header. Use --show to print the first rows of each batch."""
    io_args = at.messages(topic), at.table(table), checkpoint
    consume.inspect_framed(
        *io_args, preview_rows if show else 0, Schedule(trigger_seconds)
    )


@command
def bookings_recover(
    at: Addresses, *, subscription: str, table: str, quarantine: str, checkpoint: str
) -> None:
    """Recover bookings that were published with only a JSON body."""
    consume.recover_body_only(
        at.envelopes(subscription), at.table(table), at.table(quarantine), checkpoint
    )


@command
def bookings_match(
    at: Addresses,
    *,
    form: Literal["json", "envelopes", "live"],
    bookings: str,
    payments: str,
    table: str,
    checkpoint: str,
    lateness_seconds: float = BOOKING_LATENESS.total_seconds(),
    salts: int = match.DEFAULT_MATCHING.salts,
    trigger_seconds: float | None = None,
    time_limit_seconds: float | None = None,
    state_partitions: int | None = None,
) -> None:
    """Join a bookings topic with a payments topic. With --form live, read envelopes and run indefinitely."""
    join_config = match.Matching(
        lateness=timedelta(seconds=lateness_seconds), salts=salts
    )
    trigger = (
        match.LIVE.trigger_seconds
        if form == "live" and trigger_seconds is None
        else trigger_seconds
    )
    common_args = (
        at.table(table),
        checkpoint,
        join_config,
        Schedule(trigger, time_limit_seconds, state_partitions),
    )
    if form == "json":
        match.match_json_topics(
            at.messages(bookings), at.messages(payments), *common_args
        )
    elif form == "envelopes":
        match.match_envelope_topics(
            at.envelopes(bookings), at.envelopes(payments), *common_args
        )
    else:
        match.match_live(at.envelopes(bookings), at.envelopes(payments), *common_args)


@command
def bookings_fan_out(
    at: Addresses,
    *,
    bookings: str,
    payments: str,
    cleaned: str,
    table: str,
    copy: str,
    checkpoint: str,
    preview_rows: int | None = None,
    trigger_seconds: float = match.LIVE.trigger_seconds,
    time_limit_seconds: float | None = None,
) -> None:
    """Stream the booking and payment tables, writing cleaned events to a namespace and matches to a table and its copy."""
    bookings_df = at.stream(bookings, schemas.BOOKINGS.schema)
    payments_df = at.stream(payments, schemas.PAYMENTS.schema)
    outputs = at.namespace(cleaned), [at.table(table), at.table(copy)]
    schedule = Schedule(trigger_seconds, time_limit_seconds)
    match.clean_and_match(
        bookings_df,
        payments_df,
        *outputs,
        checkpoint,
        schedule=schedule,
        preview_rows=preview_rows or 0,
    )


@command
def bookings_flow(
    at: Addresses,
    *,
    bookings_folder: str,
    payments_folder: str,
    root: str,
    lateness_seconds: float = BOOKING_LATENESS.total_seconds(),
    preview_rows: int = PREVIEW_ROWS,
    trigger_seconds: float = match.LIVE.trigger_seconds,
    until_idle: bool = False,
) -> None:
    """Run the booking pipeline end to end with previews, storing its topics, warehouse and checkpoint under --root."""
    root_namespace = at.namespace(root)
    files_to_warehouse(
        {
            "bookings": at.folder(bookings_folder),
            "payments": at.folder(payments_folder),
        },
        {
            name: at.envelopes(root_namespace.path(f"topics/{name}"))
            for name in publish.EVENT_KINDS
        },
        root_namespace.namespace("warehouse"),
        root_namespace.path("checkpoint"),
        matching=match.Matching(lateness=timedelta(seconds=lateness_seconds)),
        schedule=Schedule(trigger_seconds, until_idle=until_idle),
        preview_rows=preview_rows,
    )


@command
def bookings_backfill(
    at: Addresses, *, bookings: str, payments: str, table: str
) -> None:
    """Backfill a table with missing matches from the stored bookings and payments."""
    match.backfill(at.rows(bookings), at.rows(payments), at.table(table))


@command
def bookings_bursts(
    at: Addresses,
    *,
    payments: str,
    alerts: str,
    checkpoint: str,
    gap_seconds: float = bursts.Bursts.gap.total_seconds(),
    least_attempts: int = bursts.Bursts.least_attempts,
    lateness_seconds: float = BOOKING_LATENESS.total_seconds(),
    final: bool = False,
    trigger_seconds: float | None = None,
) -> None:
    """Append an alert for each burst of payment attempts on a booking. Use --final to close any open sessions."""
    config = bursts.Bursts(
        timedelta(seconds=gap_seconds),
        least_attempts,
        timedelta(seconds=lateness_seconds),
    )
    payments_df = at.stream(payments, schemas.PAYMENTS.schema)
    bursts.alert_bursts(
        payments_df,
        at.table(alerts),
        checkpoint,
        config,
        final,
        Schedule(trigger_seconds),
    )


@command
def bookings_export(
    at: Addresses,
    *,
    bookings: str,
    payments: str,
    folder: str,
    checkpoint: str | None = None,
) -> None:
    """Export all bookings and their payments as CSV. With --checkpoint, append only new matches."""
    if checkpoint is None:
        export.export_all(at.rows(bookings), at.rows(payments), folder)
    else:
        bookings_df = at.stream(bookings, schemas.BOOKINGS.schema)
        payments_df = at.stream(payments, schemas.PAYMENTS.schema)
        export.export_new_matches(bookings_df, payments_df, folder, checkpoint)


@command
def bookings_alert(
    at: Addresses,
    *,
    bookings: str,
    payments: str,
    alerts: str,
    checkpoint: str,
    lateness_seconds: float = BOOKING_LATENESS.total_seconds(),
    final: bool = False,
    trigger_seconds: float | None = None,
) -> None:
    """Append an alert for each booking not settled within an hour. Use --final to evaluate all pending bookings."""
    bookings_df = at.stream(bookings, schemas.BOOKINGS.schema)
    payments_df = at.stream(payments, schemas.PAYMENTS.schema)
    lateness = timedelta(seconds=lateness_seconds)
    schedule = Schedule(trigger_seconds)
    monitor.alert_unpaid(
        bookings_df,
        payments_df,
        at.table(alerts),
        checkpoint,
        lateness,
        final=final,
        schedule=schedule,
    )


@command
def bookings_status(
    at: Addresses,
    *,
    payments: str,
    table: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    trigger_seconds: float | None = None,
) -> None:
    """Maintain each booking's current payment status in a stored table."""
    payments_df = at.stream(payments, schemas.PAYMENTS.schema)
    monitor.keep_status(
        payments_df, at.stored(table), checkpoint, Schedule(trigger_seconds), buckets
    )


@command
def feed_load(at: Addresses, *, folder: str, table: str, quarantine: str) -> None:
    """Overwrite the product source table from CSV files with a header row."""
    _print_counts(
        {
            "product versions": load_csv(
                at.folder(folder), at.table(table), at.table(quarantine)
            )
        }
    )


@command
def feed_copy(at: Addresses, *, source: str, table: str) -> None:
    """Overwrite a relational or stored table with the rows of the source table."""
    at.table(table).replace(at.rows(source))


@command
def feed_extract(at: Addresses, *, source: str, table: str, cursor: str) -> None:
    """Append product rows newer than the saved cursor to a table."""
    print(
        f"cursor: {changes.extract_changes(at.rows(source), at.table(table), cursor).cursor_after}"
    )


@command
def feed_upsert(
    at: Addresses, *, source: str, table: str, cursor: str, buckets: int = BUCKETS
) -> None:
    """Upsert product rows newer than the saved cursor into a stored table of current products."""
    products = changes.CurrentProducts(at.stored(table), buckets)
    print(f"cursor: {products.catch_up(at.rows(source), cursor).cursor_after}")


@command
def feed_publish(
    at: Addresses,
    *,
    source: str,
    topic: str,
    quarantine: str,
    schema_file: str | None = None,
    schema_id: int = feed.PRODUCT_SCHEMA_ID,
) -> None:
    """Publish all product rows as Avro messages."""
    avro_options = {
        "avro_schema": (
            read_json(schema_file) if schema_file else feed.PRODUCT_AVRO_SCHEMA
        ),
        "schema_id": schema_id,
    }
    _print_counts(
        {
            "products": feed.publish_products(
                at.rows(source),
                at.messages(topic),
                at.table(quarantine),
                **avro_options,
            )
        }
    )


@command
def feed_archive(
    at: Addresses,
    *,
    topic: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    shards: int = feed.NUM_SHARDS,
    schema_file: str | None = None,
    schema_id: int = feed.PRODUCT_SCHEMA_ID,
    trigger_seconds: float | None = None,
) -> None:
    """Archive an Avro product topic as JSON Lines."""
    avro_schema = read_json(schema_file) if schema_file else feed.PRODUCT_AVRO_SCHEMA
    io_args = (
        at.messages(topic),
        feed.archive_table(at.spark, at.path(archive)),
        at.table(quarantine),
        checkpoint,
    )
    feed.archive_products(
        *io_args, shards, avro_schema, schema_id, Schedule(trigger_seconds)
    )


@command
def feed_flow(
    at: Addresses,
    *,
    source: str,
    topic: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    shards: int = feed.NUM_SHARDS,
) -> None:
    """Publish the product rows that changed since the last run, and archive the topic."""
    io_args = (
        at.messages(topic),
        feed.archive_table(at.spark, at.path(archive)),
        at.namespace(quarantine),
        checkpoint,
    )
    print(
        f"cursor: {feed.table_to_archive(at.rows(source), *io_args, shards).cursor_after}"
    )


@command
def clinical_load(
    at: Addresses,
    *,
    folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    schema: str | None = None,
    date_forms: str | None = None,
    trigger_seconds: float | None = None,
) -> None:
    """Append cancer diagnoses from new clinical files to a table. --schema takes a DDL string: "name type, name type"."""
    record_schema = StructType.fromDDL(schema) if schema else schemas.DIAGNOSIS
    io_args = at.folder(folder), at.table(table), at.table(quarantine), checkpoint
    clinical.load_diagnoses(
        *io_args,
        record_schema,
        Schedule(trigger_seconds),
        date_forms.split(",") if date_forms else (),
    )


@command
def clinical_replay(
    at: Addresses,
    *,
    quarantine: str,
    table: str,
    date_forms: str,
    schema: str | None = None,
) -> None:
    """Reprocess quarantined lines with extra date formats (e.g. dd.MM.yyyy,yyyyMMdd) and move valid ones to the table."""
    record_schema = StructType.fromDDL(schema) if schema else schemas.DIAGNOSIS
    clinical.replay_quarantine(
        at.stored(quarantine), at.stored(table), date_forms.split(","), record_schema
    )


@command
def clinical_transform(
    at: Addresses,
    *,
    folder: str,
    transform: str,
    results: str,
    quarantine: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
) -> None:
    """Apply a Python function, specified as module:name, to each line of new files and write the results as JSON Lines."""
    io_args = (
        Table(at.spark, at.path(results), JSON_LINES),
        at.table(quarantine),
        checkpoint,
    )
    transform_files(
        at.folder(folder),
        pkgutil.resolve_name(transform),
        *io_args,
        Schedule(trigger_seconds),
    )


@command
def query(at: Addresses, *, name: str, data: str, table: str | None = None) -> None:
    """Run a registered query on a dataset directory, and show the result or write it to a table."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. There are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](at.spark, data)
    if table is None:
        result_df.show(truncate=False)
    else:
        at.table(table).replace(result_df)


def _print_counts(counts_by_name: Mapping[str, Tally]) -> None:
    for name, counts in counts_by_name.items():
        print(f"{name}: {counts.accepted} accepted, {counts.rejected} rejected")
