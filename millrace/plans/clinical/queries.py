"""Clinical jobs and reports over a dataset directory. Jobs write to a new namespace in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from millrace.functions.json_values import as_string
from millrace.operators.json_records import (
    JSON_OBJECT_COLUMN,
    field_count,
    json_fields,
    json_value,
    with_json_object,
)
from millrace.plans.clinical import ingest, transform
from millrace.schemas import STRING, record
from millrace.sources.datasets import Dataset
from millrace.sources.formats import JSON_LINES
from millrace.sources.tables import Namespace

FOLDER = "clinical"


def clinical_cancer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cancer diagnoses from the clinical files and return the table."""
    source = Dataset(spark, data_dir).lines(FOLDER)
    scratch = Namespace.scratch(spark, "clinical-load")
    ingest.load_diagnoses(
        source,
        scratch.table("diagnoses"),
        scratch.table("quarantine"),
        scratch.path("checkpoint"),
    )
    return scratch.read("diagnoses")


def clinical_quarantine_replay(
    spark: SparkSession, data_dir: str, date_format: str = "dd.MM.yyyy"
) -> DataFrame:
    """Load the clinical files, replay the quarantine with an extra date format, and return each line's outcome."""
    source = Dataset(spark, data_dir).lines(FOLDER)
    scratch = Namespace.scratch(spark, "clinical-replay")
    table = scratch.table("diagnoses")
    quarantine = scratch.table("quarantine")
    ingest.load_diagnoses(
        source, table, quarantine, scratch.path("checkpoint"), with_provenance=True
    )
    ingest.replay_quarantine(quarantine, table, [date_format])
    quarantined_df = quarantine.read().selectExpr(
        "line_id", "file_name", "reason AS outcome"
    )
    return table.read().unionByName(quarantined_df, allowMissingColumns=True)


def clinical_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines loaded, filtered out and quarantined for each clinical file."""
    return ingest.audit_files(Dataset(spark, data_dir).lines(FOLDER).read())


def clinical_line_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clinical files with a Python transform and return the output records with their field counts."""
    source = Dataset(spark, data_dir).lines(FOLDER)
    scratch = Namespace.scratch(spark, "clinical-transform")
    results = scratch.table("results", JSON_LINES)
    cancer_filter = transform.make_suffix_filter("disease", ingest.DISEASE_SUFFIX)
    transform.transform_files(
        source,
        cancer_filter,
        results,
        scratch.table("quarantine"),
        scratch.path("checkpoint"),
    )
    return with_json_object(results.read(), "record_json").select(
        "line_id",
        as_string(json_value("disease")).alias("disease"),
        field_count().alias("field_count"),
        "record_json",
    )


def clinical_code_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clinical record with the disease, treatment and doctor from the diagnosis code lookup table."""
    dataset = Dataset(spark, data_dir)
    parsed_df = with_json_object(dataset.lines(FOLDER).read(), "line_text").where(
        isnotnull(JSON_OBJECT_COLUMN)
    )
    records = parsed_df.select(
        "line_id", *json_fields(record(patient_id=STRING, diagnosis_code=STRING))
    )
    return ingest.enrich_with_diagnosis_codes(records, dataset.read("diagnosis_codes"))


def cancer_cases_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancer diagnoses and patients per hospital and month, directly from the raw files."""
    classified_df = ingest.classify_lines(Dataset(spark, data_dir).lines(FOLDER).read())
    return ingest.cases_by_hospital(classified_df.where("outcome = 'loaded'"))
