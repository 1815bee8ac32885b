"""Export bookings joined to their payments as CSV files with headers. Values round-trip exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.plans.bookings.match import DEFAULT_MATCHING, Matching, matchable
from millrace.schemas import BOOKINGS, INT, MATCH, PAYMENTS, record
from millrace.sources.formats import CSV
from millrace.sources.storage import JobStateStore
from millrace.sources.tables import Namespace, Table, WriteId
from millrace.streaming.runner import AVAILABLE_NOW, Schedule, run


def export_all(bookings: DataFrame, payments: DataFrame, output_dir: str) -> Table:
    """Overwrite the export with all bookings joined to their payments, regardless of event time."""
    export_table = Table(bookings.sparkSession, output_dir, CSV)
    export_table.replace(bookings.join(payments, "booking_id"))
    return export_table


def export_new_matches(
    bookings: DataFrame,
    payments: DataFrame,
    output_dir: str,
    checkpoint: str,
    matching: Matching = DEFAULT_MATCHING,
    schedule: Schedule = AVAILABLE_NOW,
) -> Table:
    """Incrementally join the two streams and append new matches to the export, tagged with the current ``run_no``.

    Bookings awaiting payment are stored in the checkpoint, so the job can safely stop while the payment stream lags.
    """
    state = Namespace(bookings.sparkSession, f"{checkpoint}/export_matches")
    run_store = JobStateStore(state.spark, state.path("starts"))
    run_no = run_store.load().get("run_no", 0) + 1
    run_store.save({"run_no": run_no})

    export_table = Table(state.spark, output_dir, CSV)
    export_table.create(record(MATCH, run_no=INT))

    def write_batch(matches: DataFrame, write_id: WriteId) -> None:
        export_table.append(matches.withColumn("run_no", lit(run_no)), write_id)

    matcher = matching.on_tables(state.namespace("waiting"), keep_repeats=True)
    events = matchable(bookings, BOOKINGS), matchable(payments, PAYMENTS)
    run(checkpoint, schedule, [matcher.flow("export_matches", *events, write_batch)])
    return export_table
