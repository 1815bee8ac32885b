"""Incremental extraction of rows that changed since the last run."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.timestamps import time_literal
from millrace.operators.profile import INITIAL_CURSOR, single_value
from millrace.sources.storage import JobStateStore
from millrace.sources.tables import WriteId


@dataclass(frozen=True)
class ExtractRun:
    """An extraction run covering timestamps from ``cursor_before`` (exclusive) to ``cursor_after`` (inclusive)."""

    write_id: WriteId
    cursor_before: datetime
    cursor_after: datetime

    @property
    def number(self) -> int:
        return self.write_id.number


class IncrementalExtract:
    """An incremental extract driven by a persisted cursor (high-water mark) on a timestamp column.

    Each run saves its time range before writing any rows and advances the cursor only afterwards. Rows that arrive
    mid-run are left for the next run, and a failed run is retried with the same range and write ID. Deletes, rows with
    a null timestamp and late-arriving rows at or before the cursor are not captured.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        first_cursor: datetime = INITIAL_CURSOR,
    ):
        self.time = time
        self._state = JobStateStore(spark, path)
        self._unused = {
            "writer": uuid.uuid4().hex,
            "runs": 0,
            "cursor": first_cursor.isoformat(),
            "planned": None,
        }

    def cursor(self) -> datetime:
        return datetime.fromisoformat((self._state.load() or self._unused)["cursor"])

    def run(
        self,
        source_df: DataFrame,
        write_batch: Callable[[DataFrame, ExtractRun], object],
    ) -> ExtractRun:
        """Call ``write_batch`` with the source rows newer than the cursor, if there are any."""
        time_col = col(self.time)
        incremental_df = source_df.where(time_col > time_literal(self.cursor()))
        return self.advance(
            lambda: single_value(
                incremental_df.agg(F.max(time_col).cast("timestamp_ntz"))
            ),
            lambda run: write_batch(
                incremental_df.where(time_col <= time_literal(run.cursor_after)), run
            ),
        )

    def advance(
        self,
        get_end_time: Callable[[], datetime | None],
        process_run: Callable[[ExtractRun], object],
    ) -> ExtractRun:
        """Call ``process_run`` for the range from the cursor to the end time, if non-empty, then advance the cursor."""
        state = self._state.load() or self._unused
        cursor_before = datetime.fromisoformat(state["cursor"])
        if state["planned"]:
            cursor_after = datetime.fromisoformat(state["planned"])
        else:
            cursor_after = max(cursor_before, get_end_time() or cursor_before)

        run = ExtractRun(
            WriteId(state["writer"], state["runs"] + 1), cursor_before, cursor_after
        )
        if cursor_after > cursor_before:
            self._state.save(state | {"planned": cursor_after.isoformat()})
            process_run(run)
        self._state.save(
            state
            | {"runs": run.number, "cursor": cursor_after.isoformat(), "planned": None}
        )
        return run
