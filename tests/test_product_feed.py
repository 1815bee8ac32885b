"""Tests for the product feed jobs. Malformed lines and payloads are synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from millrace.plans.product_feed import changes, feed, load, queries
from millrace.schemas import PRODUCT_VERSION
from millrace.sources.datasets import Dataset
from millrace.sources.lines import TextFileSource
from millrace.sources.topics import TableBackedTopic
from tests.avro_bytes import decode_record, encode_record
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_ts,
    write_landing_file,
    create_df,
)

HEADER = b"\x00\x00\x00\x00\x07"
MONDAY = parse_ts("2024-01-01 08:00:00.75")
TUESDAY = parse_ts("2024-01-02 08:00:00")


def test_publishes_rows_without_nulls_as_avro(spark, data_dir):
    expected = []
    for row in Dataset(spark, data_dir).read("product_feed").dropna().collect():
        values = (
            row.id,
            row.last_update.isoformat(" ", "seconds"),
            row.name,
            row.category,
            float(row.price),
        )
        expected.append(
            (
                str(row.id),
                (HEADER + encode_record(feed.PRODUCT_AVRO_SCHEMA, values))
                .hex()
                .upper(),
            )
        )
    assert_rows_equal(queries.product_feed_avro_publish(spark, data_dir), expected)


def test_archive_contains_all_valid_messages(spark, data_dir):
    messages = (
        Dataset(spark, data_dir)
        .read("topic_messages")
        .where("topic = 'product_feed'")
        .collect()
    )
    bodies = [
        row.payload.removeprefix(HEADER)
        for row in messages
        if (row.payload or b"").startswith(HEADER)
    ]
    records = [decode_record(feed.PRODUCT_AVRO_SCHEMA, body) for body in bodies]
    assert_rows_equal(
        queries.product_feed_archive(spark, data_dir), filter(None, records)
    )


def test_database_copy_matches_source(spark, data_dir):
    assert_matches_sql(
        queries.product_feed_database_copy(spark, data_dir),
        "FROM product_feed",
        data_dir,
    )


def test_invalid_csv_lines_are_quarantined_with_first_error(spark, work, tmp_path):
    valid_lines = [
        '1,2024-01-02T08:00:00Z," a,""b""",' + "🌿" * 50 + ",-999.994",
        ",,,,",
    ]
    errors_by_line = {
        " 1,,,,": "bad_id",
        "1,2024-01-02T08:00:00,,,": "bad_last_update",
        "1,," + "x" * 51 + ",,": "bad_name",
        "1,,,,999.995": "bad_price",
        "1,,,,1e2": "bad_price",
        "1,,,": "not_five_fields",
    }
    write_landing_file(
        tmp_path / "in",
        "feed.csv",
        [",".join(load.CSV_FIELDS), *valid_lines, "", *errors_by_line],
    )
    load.load_csv(
        TextFileSource(spark, str(tmp_path / "in")),
        work.table("products"),
        work.table("quarantine"),
    )
    assert_rows_equal(
        work.read("products"),
        [(1, ' a,"b"', "🌿" * 50, Decimal("-999.99"), TUESDAY), (None,) * 5],
    )
    assert (
        dict(work.read("quarantine").select("line_text", "reason").collect())
        == errors_by_line
    )


def test_feed_resumes_after_crash_between_publish_and_cursor_commit(spark, work):
    class CrashingTopic(TableBackedTopic):
        def publish(self, messages, write_id=None):
            super().publish(messages, write_id)
            raise ConnectionError

    initial_rows = [
        (product_id, " é🌿", "", Decimal("1.25"), MONDAY) for product_id in range(40)
    ] + [(None, "", "", None, MONDAY)]
    new_rows = [(99, "", "", Decimal("0"), TUESDAY)] * 2
    archive = feed.archive_table(spark, work.path("archive"))

    def run_feed(rows, topic_cls):
        topic = topic_cls(spark, work.path("topic"))
        feed.table_to_archive(
            create_df(spark, PRODUCT_VERSION, rows),
            topic,
            archive,
            work,
            work.path("checkpoint"),
            3,
        )

    with pytest.raises(ConnectionError):
        run_feed(initial_rows, CrashingTopic)
    for _ in range(2):
        run_feed(initial_rows + new_rows, TableBackedTopic)
    expected = [
        (product_id, "2024-01-01 08:00:00", " é🌿", "", 1.25)
        for product_id in range(40)
    ]
    assert_rows_equal(
        archive.read().drop(feed.SHARD_COLUMN),
        expected + [(99, "2024-01-02 08:00:00", "", "", 0.0)] * 2,
    )
    assert_rows_equal(work.read("rows"), [(*initial_rows[-1], "does_not_fit_schema")])
    assert {path.name for path in Path(*archive.locations()).glob("*/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }


def test_upsert_keeps_entire_latest_version_regardless_of_arrival_order(spark, work):
    products = changes.CurrentProducts(work.table("products"))
    latest_version = (1, None, "Toys", None, TUESDAY)
    products.merge(
        create_df(spark, PRODUCT_VERSION, [latest_version, (2, "b", "", None, MONDAY)]),
        run_no=1,
    )
    late_updates_df = create_df(
        spark,
        PRODUCT_VERSION,
        [(1, "older", "", Decimal(9), MONDAY), (3, "c", "", None, MONDAY)],
    )
    for _ in range(2):
        products.merge(late_updates_df, run_no=2)
    assert_rows_equal(products.read().where("id = 1"), [latest_version])
    assert_rows_equal(
        products.outcome_of(2).select("id", "outcome"),
        [(1, "updated"), (2, "unchanged"), (3, "inserted")],
    )
