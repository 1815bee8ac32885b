"""Apply a user-defined Python function to every line of incoming files."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pandas
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, pandas_udf

from millrace.sources.lines import LINE_COLUMNS, LineSource
from millrace.sources.quarantine import REASON_COLUMN, REJECTED_LINE_COLUMNS
from millrace.sources.tables import Target
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.sinks import append_or_quarantine

# Maps a line to a JSON string, or to None to drop the line. May raise an exception.
LineTransform = Callable[[str], str | None]


def apply_transform(lines: DataFrame, transform: LineTransform) -> DataFrame:
    """Transform each line, storing the result in ``record_json`` or the error in ``reason``. Drop ``None`` results."""

    def try_transform(line: str) -> tuple[str | None, str | None]:
        try:
            result = transform(line)
            # Anything other than a valid UTF-8 string would fail the whole batch when serialized back to Spark.
            return (None if result is None else str.encode(result).decode()), None
        except Exception as error:
            return None, ascii(error)

    def transform_batch(batch: pandas.Series) -> pandas.DataFrame:
        return pandas.DataFrame(
            map(try_transform, batch),
            columns=["record_json", REASON_COLUMN],
            dtype=object,
        )

    # Mark the UDF nondeterministic so Spark runs it once per line instead of re-evaluating it for the filter.
    transform_udf = pandas_udf(
        transform_batch, f"record_json string, {REASON_COLUMN} string"
    ).asNondeterministic()
    transformed_df = lines.withColumn(
        "_outcome", transform_udf(make_valid_utf8("line_text"))
    ).select(*LINE_COLUMNS, "_outcome.*")
    return transformed_df.dropna(how="all", subset=["record_json", REASON_COLUMN])


def transform_files(
    source: LineSource,
    transform: LineTransform,
    results: Target,
    quarantine: Target,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Append the transform's results for each new file. Lines that raise are quarantined without failing the job."""
    transformed_df = apply_transform(source.stream(), transform)
    sink = append_or_quarantine(
        transformed_df,
        results,
        ["line_id", "file_name", "record_json"],
        quarantine,
        REJECTED_LINE_COLUMNS,
    )
    run(checkpoint, schedule, [Flow("transform_files", transformed_df, sink)])


def make_suffix_filter(field: str, suffix: str) -> LineTransform:
    """Build a transform that keeps JSON objects whose ``field`` is a string ending in ``suffix``, ignoring ASCII case.

    Like any nested function, the transform is serialized with the job and doesn't need to be installed on executors.
    """
    pattern = re.compile(re.escape(suffix) + r"\Z", re.IGNORECASE | re.ASCII)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} isn't JSON")

    def filter_line(line: str) -> str | None:
        parsed = json.loads(line, parse_constant=reject_constant)
        value = parsed.get(field) if isinstance(parsed, dict) else None
        return (
            line.strip() if isinstance(value, str) and pattern.search(value) else None
        )

    return filter_line
