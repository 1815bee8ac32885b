"""Load cancer diagnoses from incoming files, audit the outcome of every line, and replay quarantined lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DateType, StructType

from millrace.functions.json_values import as_string
from millrace.functions.text import is_blank
from millrace.functions.timestamps import (
    DATE_FORMATS,
    month_start,
    parse_date,
    parse_date_as,
)
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    json_fields,
    json_value,
    first_mistyped_field,
    with_json_object,
)
from millrace.operators.reshape import pivot
from millrace.schemas import DIAGNOSIS
from millrace.sources.lines import LINE_COLUMNS, LineSource
from millrace.sources.quarantine import REASON_COLUMN, REJECTED_LINE_COLUMNS
from millrace.sources.tables import Table, Target
from millrace.streaming.runner import AVAILABLE_NOW, Flow, Schedule, run
from millrace.streaming.sinks import append_or_quarantine

# Only diseases whose name ends with this suffix are loaded (ASCII case-insensitive, no trailing characters).
DISEASE_SUFFIX = "cancer"
OUTCOMES = ("blank", "unreadable", "other_disease", "bad_date", "loaded")
# The source line of a stored diagnosis, and whether it was "loaded" initially or "recovered" by a replay.
PROVENANCE_COLUMNS = ("line_id", "file_name", "outcome")


def classify_lines(
    lines: DataFrame,
    schema: StructType = DIAGNOSIS,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into the schema's fields and set ``outcome`` to the first of :data:`OUTCOMES` that applies.

    ``extra_date_formats`` are accepted in addition to the defaults. A schema with other typed fields can also produce
    the outcome ``bad_value``.
    """

    def parse_date_field(name: str) -> Column:
        text = as_string(json_value(name))
        fallback_dates = [
            parse_date_as(text, fmt)
            for fmt in extra_date_formats
            if fmt not in DATE_FORMATS
        ]
        return coalesce(parse_date(text), *fallback_dates).alias(name)

    is_target_disease = as_string(json_value("disease")).rlike(
        rf"(?i){DISEASE_SUFFIX}\z"
    )
    date_cols = {
        field.name: parse_date_field(field.name)
        for field in schema
        if isinstance(field.dataType, DateType)
    }
    non_date_schema = StructType(
        [field for field in schema if field.name not in date_cols]
    )
    outcome = when(
        isnull(JSON_OBJECT_COLUMN),
        when(is_blank("line_text"), "blank").otherwise("unreadable"),
    )
    outcome = outcome.when(~is_target_disease.eqNullSafe(True), "other_disease")
    for name, date_col in date_cols.items():
        outcome = outcome.when(
            json_value(name).isNotNull() & date_col.isNull(), "bad_date"
        )
    outcome = outcome.when(
        first_mistyped_field(non_date_schema).isNotNull(), "bad_value"
    ).otherwise("loaded")
    fields = [
        date_cols.get(name, field)
        for name, field in zip(schema.names, json_fields(schema))
    ]
    return with_json_object(lines, "line_text").select(
        *LINE_COLUMNS, outcome.alias("outcome"), *fields
    )


def load_diagnoses(
    source: LineSource,
    table: Target,
    quarantine: Target,
    checkpoint: str,
    schema: StructType = DIAGNOSIS,
    schedule: Schedule = AVAILABLE_NOW,
    extra_date_formats: Sequence[str] = (),
    with_provenance: bool = False,
) -> None:
    """Append the cancer diagnoses from each new file to a typed table and quarantine invalid lines."""
    validated_df = _validate_lines(source.stream(), schema, extra_date_formats)
    sink = append_or_quarantine(
        validated_df,
        table,
        [*PROVENANCE_COLUMNS * with_provenance, *schema.names],
        quarantine,
        REJECTED_LINE_COLUMNS,
    )
    run(checkpoint, schedule, [Flow("load_diagnoses", validated_df, sink)])


def replay_quarantine(
    quarantine: Table,
    table: Table,
    extra_date_formats: Sequence[str],
    schema: StructType = DIAGNOSIS,
) -> None:
    """Revalidate quarantined lines with ``extra_date_formats`` and move only those that pass to the table.

    A replay marker identifying the source lines is committed to the table together with the recovered rows. If a replay
    is interrupted before the quarantine is rewritten, the next replay completes that rewrite first, so no line is lost
    or loaded twice.
    """
    marker_key = f"replayed {quarantine.path}"

    def drop_recovered_lines() -> None:
        last_batch = quarantine.last_batch()
        marker = table.notes().get(marker_key)
        if marker and marker["version"] == last_batch.version:
            replayed_df = _validate_lines(
                quarantine.read(range(marker["batch"] + 1)),
                schema,
                marker["date_forms"],
            )
            newly_quarantined_df = quarantine.read(
                range(marker["batch"] + 1, last_batch.number + 1)
            )
            quarantine.replace(
                replayed_df.where(isnotnull(REASON_COLUMN))
                .select(*REJECTED_LINE_COLUMNS)
                .unionByName(newly_quarantined_df)
            )

    drop_recovered_lines()
    source_batch = quarantine.last_batch()
    recovered_df = _validate_lines(quarantine.read(), schema, extra_date_formats).where(
        isnull(REASON_COLUMN)
    )
    new_marker = {
        "version": source_batch.version,
        "batch": source_batch.number,
        "date_forms": list(extra_date_formats),
    }
    table.append(
        recovered_df.withColumn("outcome", lit("recovered")),
        notes=lambda: {marker_key: new_marker},
    )
    drop_recovered_lines()


def _validate_lines(
    lines: DataFrame, schema: StructType, extra_date_formats: Sequence[str]
) -> DataFrame:
    filtered_df = classify_lines(lines, schema, extra_date_formats).where(
        "outcome NOT IN ('blank', 'other_disease')"
    )
    return filtered_df.withColumn(REASON_COLUMN, nullif("outcome", lit("loaded")))


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by load outcome."""
    total_lines = count("*").alias("total_lines")
    file_counts = pivot(
        classify_lines(lines),
        ["file_name"],
        "outcome",
        OUTCOMES,
        total_lines,
        suffix="_lines",
    )
    return file_counts.select(
        "file_name", "total_lines", *(f"{outcome}_lines" for outcome in OUTCOMES)
    )


def cases_by_hospital(diagnoses: DataFrame) -> DataFrame:
    """Count diagnoses, distinct patients and missing treatments per hospital and month, excluding undated rows."""
    dated_diagnoses = diagnoses.where("diagnosis_date IS NOT NULL")
    return dated_diagnoses.groupBy(
        "hospital_id", month_start("diagnosis_date").alias("month_start")
    ).agg(
        count("*").alias("diagnosis_rows"),
        count_distinct("patient_id").alias("patient_count"),
        expr("count_if(treatment IS NULL OR treatment = '') AS untreated_rows"),
    )


def enrich_with_diagnosis_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join records to the code lookup table on exact ``diagnosis_code``. Unmatched codes get nulls."""
    lookup_cols = [
        col(name).alias(f"code_{name}") for name in ("disease", "treatment", "doctor")
    ]
    lookup_df = codes.select("diagnosis_code", *lookup_cols)
    return records.join(lookup_df, "diagnosis_code", "left").select(
        *records.columns, *lookup_df.columns[1:]
    )
