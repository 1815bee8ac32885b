"""Tests for the clinical jobs. All patients, diagnoses and malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import date

import pytest

from millrace.plans.clinical import ingest, transform
from millrace.schemas import DATE, INT, STRING, record
from millrace.sources.formats import JSON_LINES
from millrace.sources.lines import TextFileSource
from tests.support import assert_rows_equal, write_landing_file, remove_last_commit


def test_classify_lines_assigns_one_outcome_per_line(spark, tmp_path):
    lines_by_outcome = {
        "blank": ["", " \t"],
        "unreadable": ["{", '["Lung Cancer"]'],
        "other_disease": [
            {},
            *(
                {"disease": d}
                for d in ("Cancer screening", "Cancer\n", "cáncer", ["cancer"], None)
            ),
        ],
        "bad_date": [
            {"disease": "cancer", "diagnosis_date": d}
            for d in ("", "2024-02-30", 20240101)
        ],
        "loaded": [
            {"disease": "LUNG CANCER", "diagnosis_date": None},
            {"disease": "precancer"},
        ],
    }
    for outcome, lines in lines_by_outcome.items():
        write_landing_file(tmp_path, outcome, lines)
    classified_df = ingest.classify_lines(
        TextFileSource(spark, str(tmp_path)).read()
    ).select("file_name", "outcome")
    assert_rows_equal(
        classified_df,
        [
            (outcome, outcome)
            for outcome, lines in lines_by_outcome.items()
            for _ in lines
        ],
    )


def test_loads_each_file_once_even_with_old_modification_time(spark, work, tmp_path):
    input_dir = tmp_path / "in"
    schema = record(disease=STRING, seen=DATE, stage=INT)

    def load():
        sink_args = (
            work.table("diagnoses"),
            work.table("quarantine"),
            work.path("checkpoint"),
        )
        ingest.load_diagnoses(TextFileSource(spark, str(input_dir)), *sink_args, schema)

    write_landing_file(
        input_dir,
        "a.json",
        [
            {"disease": "A cancer", "seen": "2024/01/02", "stage": 2},
            {"disease": "Flu"},
            "{",
        ],
    )
    load()
    remove_last_commit(work.path("checkpoint/load_diagnoses"))
    write_landing_file(
        input_dir,
        "b.json",
        [{"disease": "B cancer"}, {"disease": "C cancer", "stage": "two"}],
    )
    os.utime(input_dir / "b.json", (1_000_000_000, 1_000_000_000))
    load()
    assert_rows_equal(
        work.read("diagnoses"),
        [("A cancer", date(2024, 1, 2), 2), ("B cancer", None, None)],
    )
    rejected_df = work.read("quarantine").select("file_name", "reason")
    assert_rows_equal(rejected_df, [("a.json", "unreadable"), ("b.json", "bad_value")])


def test_transform_error_quarantines_only_the_failing_line(spark, work, tmp_path):
    outputs_by_line = {
        "keep": '{"kept": true}',
        "drop": None,
        "not text": 7,
        "not Unicode": "\ud800",
    }
    write_landing_file(tmp_path / "in", "a.txt", [*outputs_by_line, "unknown"])
    sink_args = (
        work.table("results", JSON_LINES),
        work.table("quarantine"),
        work.path("checkpoint"),
    )
    transform.transform_files(
        TextFileSource(spark, str(tmp_path / "in")),
        lambda line: outputs_by_line[line],
        *sink_args,
    )
    assert_rows_equal(sink_args[0].read().select("record_json"), [('{"kept": true}',)])
    errors = {
        row.line_text: row.reason.partition("(")[0]
        for row in work.read("quarantine").collect()
    }
    assert errors == {
        "not text": "TypeError",
        "not Unicode": "UnicodeEncodeError",
        "unknown": "KeyError",
    }


def test_interrupted_quarantine_replay_does_not_lose_or_duplicate_rows(
    spark, work, tmp_path, monkeypatch
):
    def load(file_name, *dates):
        write_landing_file(
            tmp_path / "in",
            file_name,
            [{"disease": "cancer", "diagnosis_date": day} for day in dates],
        )
        ingest.load_diagnoses(
            TextFileSource(spark, str(tmp_path / "in")),
            table,
            quarantine,
            work.path("checkpoint"),
        )

    def raise_connection_error(df):
        raise ConnectionError

    table = work.table("diagnoses")
    quarantine = work.table("quarantine")
    load("a.json", "2024-01-01", "02.01.2024", "02.01.2024", "30.02.2024", "20240104")
    assert quarantine.read().select("line_id").dropna().distinct().count() == 4
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(quarantine, "replace", raise_connection_error)
        ingest.replay_quarantine(quarantine, table, ["dd.MM.yyyy"])
    load("b.json", "03.01.2024")
    for _ in range(2):
        ingest.replay_quarantine(quarantine, table, ["dd.MM.yyyy", "yyyyMMdd"])
        assert_rows_equal(
            table.read().select("diagnosis_date"),
            [(date(2024, 1, day),) for day in (1, 2, 2, 3, 4)],
        )
        assert [
            "30.02.2024" in row.line_text for row in quarantine.read().collect()
        ] == [True]
