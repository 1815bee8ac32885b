from __future__ import annotations

import itertools
import math
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from millrace.operators.dedup import greatest_per_key
from millrace.schemas import ENVELOPE, MESSAGE, PRODUCT_VERSION
from millrace.session import materialize, get_shared_dir
from millrace.sources import catalog
from millrace.sources.connectors import (
    Connector,
    ConnectorTable,
    JdbcTable,
    embedded_database_url,
    range_partition_predicates,
)
from millrace.sources.formats import CSV, JSON_LINES
from millrace.sources.incremental import IncrementalExtract
from millrace.sources.keyed_tables import KeyedTable
from millrace.sources.lines import TextFileSource
from millrace.sources.partitioned_tables import PartitionedTable
from millrace.sources.storage import HadoopDirectory, JobStateStore
from millrace.sources.tables import Table, WriteId
from millrace.sources.topics import (
    POSITION_COLUMN,
    CapturedTopic,
    KafkaTopic,
    PubSubLiteTopic,
)
from millrace.streaming.runner import AVAILABLE_NOW, Flow, run
from tests.support import (
    assert_rows_equal,
    parse_ts,
    write_landing_file,
    create_df,
    get_physical_plan,
)


def create_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).where(assert_true(col("id") < 3).isNull())


def test_new_table_is_empty_with_declared_schema(spark, work):
    table = work.namespace("new").table("versions")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(PRODUCT_VERSION)
    table.create(MESSAGE)
    assert table.read().schema == PRODUCT_VERSION and table.read().isEmpty()


def test_append_is_idempotent_per_writer(spark, work):
    for write_id in (
        WriteId("a", 0),
        WriteId("a", 1),
        WriteId("a", 1),
        WriteId("a", 0),
        WriteId("b", 0),
    ):
        work.table("t").append(spark.range(1), write_id)
    assert work.read("t").count() == 3
    assert spark.read.parquet(*work.table("t").locations()).count() == 3


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_rows_and_metadata_unchanged(spark, work, write):
    table = work.table("t")
    table.replace(spark.range(10, 11), notes=lambda: {"cursor": 1})
    with pytest.raises(PySparkException):
        getattr(table, write)(create_failing_df(spark), notes=lambda: {"cursor": 2})
    assert_rows_equal(table.read(), [(10,)])
    assert table.notes() == {"cursor": 1}


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, work):
    table = work.table("t")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    snapshot_locations = table.locations()
    table.replace(table.read().selectExpr("id + 10 AS renamed"))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert table.superseded() == snapshot_locations


def test_second_publish_to_same_path_fails(spark, tmp_path):
    root = HadoopDirectory(spark, str(tmp_path / "a,b c"))
    for name in ("_one", "_two"):
        (root / name).write_json("who", name)
    (root / "_one").publish_as(root / "x,y")
    with pytest.raises(FileExistsError):
        (root / "_two").publish_as(root / "x,y")
    assert root.names() == ["_two", "x,y"] and (root / "x,y").read_json("who") == "_one"


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_text_formats_round_trip_losslessly(spark, work, file_format):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é🌿",
        "null",
        "\\N",
        "\x00",
        "﻿",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    timestamps = itertools.cycle(
        [
            None,
            parse_ts("0001-01-01"),
            parse_ts("2024-03-10 02:30:00.000001"),
            parse_ts("9999-12-31 23:59:59.999"),
        ]
    )
    prices = itertools.cycle([None, 0.5, -(2.0**100), math.inf, math.nan])
    rows = [
        (text, timestamp, price, text)
        for text, timestamp, price in zip(texts, timestamps, prices)
    ]
    table = work.table("t", file_format)
    table.replace(
        create_df(
            spark, "first string, time timestamp_ntz, price float, last string", rows
        )
    )
    assert_rows_equal(table.read(), rows)
    assert any(
        "é🌿" in path.read_text(encoding="utf-8")
        for path in Path(*table.locations()).rglob("part-*")
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    write_landing_file(tmp_path / "csv", "a.csv", ["id,name", "1,x"])
    write_landing_file(tmp_path / "json", "a.json", [{"id": 1, "name": "x"}])
    for file_format in (CSV, JSON_LINES):
        assert_rows_equal(
            file_format.read(spark, str(tmp_path / file_format.name)), [(1, "x")]
        )


def test_text_source_skips_each_file_header_and_reads_lines_verbatim(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", ["header", ' "x", \\y ', "#1", "header"])
    write_landing_file(tmp_path, "b.csv", ["other header", '"unclosed'])
    lines_df = (
        TextFileSource(spark, str(tmp_path))
        .read(skip_header=True)
        .select("file_name", "line_text")
    )
    assert_rows_equal(
        lines_df,
        [
            ("a.csv", ' "x", \\y '),
            ("a.csv", "#1"),
            ("a.csv", "header"),
            ("b.csv", '"unclosed'),
        ],
    )


def test_captured_topic_reads_partitioned_data_and_fails_on_missing_path(spark, work):
    topic = CapturedTopic(spark, work.path("captured"), "b")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        topic.stream()
    messages_df = create_df(
        spark, "message_id bigint, topic string", [(1, "a"), (2, "b")]
    )
    messages_df.write.partitionBy("topic").parquet(topic.path)
    run(
        work.path("checkpoint"),
        AVAILABLE_NOW,
        [Flow("copy", topic.stream(), work.table("copy").append)],
    )
    assert_rows_equal(work.read("copy").select("message_id"), [(2,)])


def test_tables_are_found_by_pattern_and_registered_as_views(spark, work):
    for namespace, name in [
        ("eu", "txn_a"),
        ("eu", "txnxb"),
        ("eu", "txn_old"),
        ("eu", "dim"),
        ("us", "TXN_c"),
    ]:
        work.namespace(namespace).table(name).create(MESSAGE)
    assert list(catalog.find_tables(work.namespace("eu"), "txn_%", exclude="%old")) == [
        "txn_a",
        "txnxb",
    ]
    assert list(catalog.find_tables(work, r"txn\__", namespace_pattern="%")) == [
        "eu.txn_a",
        "us.TXN_c",
    ]
    assert catalog.create_views(work.namespace("us"), prefix="us_") == ["us_TXN_c"]
    assert spark.sql("SELECT * FROM us_txn_c").schema == MESSAGE


def test_catalog_table_creates_namespace_and_resolves_columns_by_name(spark):
    table = catalog.CatalogTable(spark, "shop.stock")
    table.append(create_df(spark, "id int, units int", [(1, 10)]))
    table.replace(create_df(spark, "id int, units int", [(2, 20)]))
    table.append(create_df(spark, "units int, id int", [(30, 3)]))
    assert_rows_equal(spark.sql("SELECT id, units FROM shop.stock"), [(2, 20), (3, 30)])


def test_refresh_if_stale_skips_fresh_table(spark, work):
    def refresh_at(minute, force=False):
        now = parse_ts("2024-01-01") + timedelta(minutes=minute)
        return catalog.refresh_if_stale(
            work.table("t"),
            lambda: spark.range(minute),
            now,
            timedelta(minutes=10),
            force,
        )

    assert [
        refresh_at(1),
        refresh_at(10),
        refresh_at(11),
        refresh_at(12, force=True),
        refresh_at(21),
    ] == [1, 0, 1, 1, 0]
    assert work.read("t").count() == 12 and len(work.table("t").superseded()) == 2


def test_every_reader_of_a_keyed_table_sees_one_row_per_key(spark, work):
    def create_updates(start, end, version):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{version} AS version", "md5(string(id)) pad"
        )

    def keep_latest(df):
        return greatest_per_key(df, ["id"], ["version"])

    def assert_version_counts(*counts):
        catalog.create_views(work, prefix="keyed_")
        parquet_df = spark.read.parquet(*work.table("t").locations())
        for df in (
            keyed_table.read(),
            work.read("t"),
            spark.table("keyed_t"),
            parquet_df,
        ):
            assert_rows_equal(df.groupBy("version").count(), counts)

    keyed_table = KeyedTable(
        spark,
        work.path("t"),
        create_updates(0, 0, 0).schema,
        ["id"],
        keep_latest,
        buckets=8,
    )
    keyed_table.merge(create_updates(0, 5000, 2))
    files_before = set(keyed_table.read().inputFiles())
    keyed_table.merge(create_updates(4999, 5001, 3))
    keyed_table.merge(create_updates(4998, 5002, 1))
    assert (
        len(files_before - set(keyed_table.read().inputFiles()))
        <= 4
        < len(files_before)
    )
    assert_version_counts((1, 1), (2, 4999), (3, 2))

    keyed_table.combine = lambda df: keep_latest(
        df.where(assert_true(col("version") == 9).isNull())
    )
    with pytest.raises(PySparkException):
        keyed_table.merge(create_updates(0, 100, 9))
    assert_version_counts((1, 1), (2, 4999), (3, 2))

    keyed_table = KeyedTable(
        spark,
        work.path("t"),
        create_updates(0, 0, 0).schema,
        ["id"],
        keep_latest,
        1,
        bucket_bytes=20_000,
    )
    keyed_table.merge(create_updates(0, 1, 5))
    rebucketed_partitions = set(keyed_table.table.partitions())
    keyed_table = KeyedTable(
        spark,
        work.path("t"),
        create_updates(0, 0, 0).schema,
        ["id"],
        keep_latest,
        buckets=1,
    )
    keyed_table.merge(create_updates(0, 3000, 4))
    assert (
        len(rebucketed_partitions) > 32
        and set(keyed_table.table.partitions()) == rebucketed_partitions
    )
    assert_version_counts((1, 1), (2, 1999), (3, 2), (4, 2999), (5, 1))


def test_compaction_preserves_rows_and_is_ignored_by_streaming_reads(spark, work):
    def run_copy_stream():
        run(
            work.path("checkpoint"),
            AVAILABLE_NOW,
            [Flow("copy", table.stream(), work.table("copy").append)],
        )

    table = PartitionedTable(spark, work.path("t"), "parity", col("id") % 2)
    for start in range(0, 40, 10):
        table.append(spark.range(start, start + 10, numPartitions=1))
    run_copy_stream()
    table.compact({"parity=0": table.partitions()["parity=0"]})
    table.append(spark.range(40, 42, numPartitions=1))
    run_copy_stream()
    assert_rows_equal(
        table.files().groupBy("partition").count(), [("parity=0", 2), ("parity=1", 5)]
    )
    assert len(table.superseded()) == 4
    for df in (work.read("t"), work.read("copy")):
        assert_rows_equal(df, zip(range(42)))
    with pytest.raises(TypeError):
        work.table("t").append(spark.range(1))


def test_retention_deletes_only_versions_written_by_current_run(spark, work):
    for _ in ("earlier run", "this run"):
        table = Table(spark, work.path("t"), keep_replaced=1)
        state_store = JobStateStore(spark, work.path("state"))
        for row_count in range(5):
            table.replace(spark.range(row_count))
            state_store.save({"number": row_count})
    assert HadoopDirectory(spark, work.path("t")).numbers("v") == [4, 5, 9, 10]
    assert HadoopDirectory(spark, work.path("state")).numbers("state-") == [
        3,
        4,
        5,
        8,
        9,
        10,
    ]
    assert table.read().count() == state_store.load()["number"] == 4


def test_failed_extract_keeps_cursor_and_retries_same_range(spark, work):
    timestamps = [
        None,
        parse_ts("1900-01-01"),
        parse_ts("2024-01-01 00:00:00.000001"),
        parse_ts("2024-01-01 00:00:00.000002"),
    ]

    def run_extract(row_count, fail_after_write=False):
        def write_batch(df, extract_run):
            work.table("out").append(df, extract_run.write_id)
            if fail_after_write:
                raise ConnectionError

        return extract.run(
            create_df(spark, "time timestamp_ntz", zip(timestamps[:row_count])),
            write_batch,
        )

    extract = IncrementalExtract(spark, work.path("cursor"), "time")
    assert run_extract(row_count=0).cursor_after == timestamps[1]
    with pytest.raises(ConnectionError):
        run_extract(row_count=3, fail_after_write=True)
    assert extract.cursor() == timestamps[1]
    extract = IncrementalExtract(spark, work.path("cursor"), "time")
    assert [run_extract(row_count=4).cursor_after for _ in range(3)] == [
        timestamps[2],
        timestamps[3],
        timestamps[3],
    ]
    assert_rows_equal(work.read("out"), zip(timestamps[2:]))


def test_jdbc_round_trip_preserves_values_for_any_read_partitioning(spark):
    rows = [
        (None, None, "", Decimal("-999.99"), parse_ts("2024-03-10 02:30:00.123456")),
        (-(2**63), " é🌿 ", "x" * 100_000, None, None),
        *[(7, "same", "row", Decimal("0.01"), parse_ts("1900-01-01"))] * 3,
    ]
    url = embedded_database_url(spark)
    for predicates in (
        [],
        range_partition_predicates("id", [7]),
        range_partition_predicates("id", [8, 0, 7, 7]),
    ):
        table = JdbcTable(spark, url, "versions", parts=predicates)
        table.create(PRODUCT_VERSION)
        table.replace(create_df(spark, PRODUCT_VERSION, rows))
        assert table.read().dtypes == create_df(spark, PRODUCT_VERSION, []).dtypes
        assert_rows_equal(table.read(), rows)


def test_jdbc_extract_pushes_down_cursor_filter(spark, work):
    source = JdbcTable(spark, embedded_database_url(spark), "versions")
    extract = IncrementalExtract(spark, work.path("cursor"), "last_update")
    results = []
    for number in (1, 2):
        source.append(
            create_df(
                spark,
                PRODUCT_VERSION,
                [
                    (
                        number,
                        "",
                        "",
                        None,
                        parse_ts(f"2024-01-01 00:00:00.00000{number}"),
                    )
                ],
            )
        )
        extract.run(
            source.read(),
            lambda df, _: results.append(
                ([row.id for row in df.collect()], get_physical_plan(df))
            ),
        )
    assert [ids for ids, _ in results] == [[1], [2]]
    assert "*GreaterThan(last_update" in results[1][1]


def test_any_connector_can_be_a_sink(spark, tmp_path):
    table = ConnectorTable(spark, Connector("orc", {"path": str(tmp_path / "t")}))
    table.create(spark.range(0).schema)
    table.replace(spark.range(1))
    table.append(spark.range(5, 6))
    assert_rows_equal(table.read(), [(0,), (5,)])


def test_broker_records_map_to_message_and_envelope_schemas(spark):
    timestamp_sql = "TIMESTAMP '2024-11-03 06:30:00Z'"
    utc_time = parse_ts("2024-11-03 06:30")
    common_exprs = "1 AS partition", "5L AS offset", "X'01' AS key"
    kafka_df = KafkaTopic.to_messages(
        spark.range(1).selectExpr(
            *common_exprs, "X'02' AS value", f"{timestamp_sql} AS timestamp"
        )
    )
    assert kafka_df.columns == [*MESSAGE.names, POSITION_COLUMN]
    assert_rows_equal(
        kafka_df.drop(POSITION_COLUMN), [(2**48 + 5, utc_time, b"\x01", b"\x02")]
    )

    envelope = (2**48 + 5, utc_time, b"\x01", b"\x02", utc_time, {"a": [b"b"]})
    sent_df = (
        PubSubLiteTopic(spark, "made-up-topic")
        .sink()
        .shape(create_df(spark, ENVELOPE, [envelope]))
    )
    received_df = sent_df.selectExpr(
        "*", *common_exprs[:2], f"{timestamp_sql} AS publish_timestamp"
    )
    assert_rows_equal(
        PubSubLiteTopic.to_envelopes(received_df).select(*ENVELOPE.names), [envelope]
    )


def test_repr_omits_connection_options(spark):
    # Dummy password used only in this test.
    options = {"password": "made-up-secret"}
    sources = (
        KafkaTopic(spark, "t", options),
        PubSubLiteTopic(spark, "t", options),
        JdbcTable(spark, "u", "t", options),
    )
    assert "made-up-secret" not in repr(sources)


def test_checkpoint_dir_is_used_by_materialize_and_required_on_clusters(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
