"""End-to-end CLI tests that chain jobs over files on disk. All records are synthetic."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pytest

from millrace.cli import build_parser, main
from millrace.plans.product_feed.feed import archive_table
from millrace.schemas import BOOKINGS, PAYMENTS
from millrace.sources.connectors import embedded_database_url
from millrace.sources.formats import CSV, JSON_LINES
from tests.support import assert_rows_equal, parse_ts, write_landing_file, create_df

SALE = {
    "product_id": "P",
    "timestamp": "2024-03-01 10:00:00",
    "quantity": 2,
    "unit_price": 5,
    "store_id": "W",
}


@pytest.fixture
def millrace(spark, tmp_path):
    """Return a CLI runner that resolves ./name arguments against the test's temporary directory."""
    return lambda command: main(
        [re.sub(r"^\./", f"{tmp_path}/", arg) for arg in command.split()], spark
    )


@pytest.fixture
def retail_files(millrace, tmp_path):
    duplicate_sales = [
        SALE | {"transaction_id": "T1"},
        SALE | {"transaction_id": "T1", "unit_price": 1},
    ]
    write_landing_file(tmp_path / "sales", "a.json", [*duplicate_sales, SALE, "{"])
    write_landing_file(
        tmp_path / "inventory",
        "a.json",
        [{"inventory_id": "I1", "quantity_change": -2}],
    )
    write_landing_file(
        tmp_path / "products", "a.json", [{"product_id": "P", "category": "Toys"}]
    )
    write_landing_file(
        tmp_path / "stores", "a.json", [{"store_id": "W", "location": "A, ST"}]
    )
    for name in ("products", "stores"):
        millrace(
            f"retail-load --dimension {name} --folder ./{name} --table ./dw/retail_{name} --quarantine ./bad"
        )
    return "--sales-folder ./sales --inventory-folder ./inventory"


def test_time_limit_and_lateness_defaults():
    options = build_parser().parse_args(
        "retail-land --kind sales --subscription s --table t --checkpoint c".split()
    )
    assert (
        options.time_limit_seconds,
        options.lateness_seconds,
        options.trigger_seconds,
    ) == (500, 1, None)


def test_retail_jobs_step_by_step(millrace, work, retail_files, capsys):
    millrace(
        f"retail-publish {retail_files} --sales-topic ./t/sales --inventory-topic ./t/stock --checkpoint ./c"
    )
    millrace(
        "retail-land --kind sales --subscription ./t/sales --table ./dw/retail_transactions --checkpoint ./c"
    )
    assert "repeated_rows: 1\nlanded_rows: 1" in capsys.readouterr().out
    assert millrace("quality-gate --source ./dw --findings ./findings") == 0
    millrace("retail-build-mart --source ./dw --target ./marts")
    for _ in range(2):
        millrace("retail-refresh-mart --source ./dw --target ./marts --now 2024-03-02")
    assert capsys.readouterr().out.endswith("refreshed\nstill fresh\n")
    millrace(
        "retail-dashboard --marts ./marts --figures ./figures --year 2024 --month 3"
    )
    assert_rows_equal(
        work.read("figures").where("panel = 'states'"),
        [("states", 2024, 3, "ST", None, 10.0)],
    )

    millrace(
        "retail-hourly --sales ./dw/retail_transactions --stores ./dw/retail_stores --target ./ --checkpoint ./c"
    )
    assert_rows_equal(
        work.read("hourly_totals"), [(parse_ts("2024-03-01 10:00"), "A, ST", 1, 2, 10)]
    )
    millrace(
        "retail-merge --history ./dw/retail_transactions --subscription ./t/sales --table ./all --checkpoint ./c"
    )
    assert_rows_equal(
        work.read("all").select("transaction_id", "is_new"), [("T1", False)]
    )

    stores = work.namespace("dw").table("retail_stores")
    stores.append(stores.read())
    assert millrace("quality-gate --source ./dw --findings ./findings") == 1
    assert_rows_equal(work.namespace("findings").read("store_unique"), [("W", 2)])


def test_retail_flow_deduplicates_sales_across_runs(
    millrace, work, retail_files, tmp_path
):
    command = f"retail-flow {retail_files} --products ./dw/retail_products --stores ./dw/retail_stores --root ./"
    millrace(command)
    late_sale = SALE | {
        "transaction_id": "T0",
        "timestamp": "2024-03-01 01:00:00",
        "unit_price": 10,
    }
    write_landing_file(
        tmp_path / "sales",
        "b.json",
        [late_sale, SALE | {"transaction_id": "T1", "unit_price": 0}],
    )
    for _ in range(2):
        millrace(command)
        assert_rows_equal(
            work.namespace("marts").read("category_revenue"),
            [(2024, 3, "A, ST", "Toys", 2, 15)],
        )
    assert work.namespace("warehouse").read("retail_inventory").count() == 1


def test_bookings_publish_and_match_in_every_format(millrace, work, tmp_path, capsys):
    write_landing_file(
        tmp_path / "b",
        "a.json",
        [{"booking_id": "B", "booking_time": "2024-03-01 10:00:00", "price": 9.5}],
    )
    write_landing_file(
        tmp_path / "p",
        "a.json",
        [{"payment_id": "P", "booking_id": "B", "payment_time": "2024-03-01 11:00:00"}],
    )

    def publish(job, topic_dir, extra_args):
        folder_args = "--bookings-folder ./b --payments-folder ./p"
        millrace(
            f"{job} {folder_args} --bookings-topic ./{topic_dir}/b --payments-topic ./{topic_dir}/p {extra_args}"
        )

    publish("bookings-publish", "keyed", "--quarantine ./bad")
    publish("bookings-publish", "framed", "--quarantine ./rejects --validate")
    publish(
        "bookings-publish-envelopes",
        "enveloped",
        "--staging ./staging --checkpoint ./c",
    )
    for form, topic_dir in {
        "json": "keyed",
        "envelopes": "enveloped",
        "live": "enveloped",
    }.items():
        path_args = f"--bookings ./{topic_dir}/b --payments ./{topic_dir}/p --table ./{form} --checkpoint ./c"
        millrace(
            f"bookings-match --form {form} {path_args} --state-partitions 1 --time-limit-seconds 0"
        )
        assert_rows_equal(
            work.read(form).select("booking_id", "price", "payment_id"),
            [("B", 9.5, "P")],
        )
    millrace(
        "bookings-inspect --topic ./framed/b --table ./seen --checkpoint ./c --show"
    )
    assert "|3        |B         |" in capsys.readouterr().out
    millrace(
        "bookings-recover --subscription ./enveloped/b --table ./bodies --quarantine ./lost --checkpoint ./c"
    )
    assert work.read("bodies").isEmpty()


def test_monitors_and_exports_stored_bookings(millrace, spark, work):
    noon = parse_ts("2024-03-01 12:00")
    create_df(spark, BOOKINGS.schema, [("B", "", "", noon, "", "", 1.0)]).write.parquet(
        work.path("b.parquet")
    )
    work.table("p").append(
        create_df(spark, PAYMENTS.schema, [("P", "B", noon, "Card", "Declined")])
    )
    source_args = "--bookings ./b.parquet --payments ./p"
    millrace(f"bookings-alert {source_args} --alerts ./alerts --checkpoint ./c --final")
    millrace("bookings-status --payments ./p --table ./status --checkpoint ./c")
    millrace(f"bookings-export {source_args} --folder ./all")
    millrace(f"bookings-export {source_args} --folder ./new --checkpoint ./c")
    millrace(
        f"bookings-fan-out {source_args} --cleaned ./ --table ./m --copy ./copy --checkpoint ./c --time-limit-seconds 0"
    )
    outputs = [
        work.table(name)
        for name in ("alerts", "status", "bookings", "payments", "m", "copy")
    ]
    assert [
        table.read().count()
        for table in (*outputs, work.table("all", CSV), work.table("new", CSV))
    ] == [1] * 8


def test_product_feed_jobs_over_jdbc(millrace, spark, work, tmp_path):
    (tmp_path / "db.json").write_text(
        json.dumps({"jdbc": {"url": embedded_database_url(spark)}})
    )
    write_landing_file(
        tmp_path / "in", "a.csv", ["header", "1,2024-03-01 10:00:00,kettle,Pantry,2.5"]
    )
    millrace(
        "feed-load --folder ./in --table jdbc:products --quarantine ./bad --connection ./db.json"
    )
    source_args = "--source jdbc:products --connection ./db.json"
    millrace(f"feed-copy {source_args} --table ./copy")
    millrace(f"feed-extract {source_args} --table ./log --cursor ./cursor1")
    millrace(f"feed-upsert {source_args} --table ./current --cursor ./cursor2")
    for table in ("copy", "log", "current"):
        assert_rows_equal(
            work.read(table).select("price", "last_update"),
            [(Decimal("2.50"), parse_ts("2024-03-01 10:00"))],
        )
    millrace(
        f"feed-flow {source_args} --topic ./topic --archive ./first --quarantine ./rejects --checkpoint ./c1"
    )
    millrace(f"feed-publish {source_args} --topic ./topic --quarantine ./rejects/rows")
    millrace(
        "feed-archive --topic ./topic --archive ./second --quarantine ./rejects/messages --checkpoint ./c2"
    )
    assert [
        archive_table(spark, work.path(name)).read().count()
        for name in ("first", "second")
    ] == [1, 2]


def test_clinical_jobs_accept_custom_schema_and_transform(millrace, work, tmp_path):
    write_landing_file(
        tmp_path / "in", "a.json", [{"disease": "Some Cancer", "age": 50}]
    )
    millrace(
        "clinical-load --folder ./in --table ./t --quarantine ./bad --checkpoint ./c --schema struct<age:int>"
    )
    assert_rows_equal(work.read("t"), [(50,)])
    millrace(
        "clinical-transform --folder ./in --transform json:dumps --results ./r --quarantine ./q --checkpoint ./c"
    )
    assert (
        work.table("r", JSON_LINES)
        .read()
        .first()
        .record_json.startswith('"{\\"disease')
    )


def test_runs_query_by_name(millrace, work, data_dir):
    millrace(f"query --name most_sold_products --data {data_dir} --table ./top")
    assert work.read("top").count() == 100
    with pytest.raises(SystemExit, match="most_sold_products"):
        millrace(f"query --name unknown --data {data_dir}")


def test_landing_and_mart_jobs_support_catalog_tables(
    millrace, spark, retail_files, capsys
):
    millrace(
        f"retail-publish {retail_files} --sales-topic ./t/sales --inventory-topic ./t/stock --checkpoint ./c"
    )
    for name in ("products", "stores"):
        millrace(
            f"feed-copy --source ./dw/retail_{name} --table catalog:dw.retail_{name}"
        )
    for checkpoint in ("./c", "./c", "./lost"):
        path_args = f"--subscription ./t/sales --table catalog:dw.retail_transactions --checkpoint {checkpoint}"
        millrace(f"retail-land --kind sales {path_args}")
    millrace("retail-build-mart --source catalog:dw --target catalog:marts")
    for now in ("2024-03-02", "2024-03-02T03:59", "2024-03-02T04:00"):
        millrace(
            f"retail-refresh-mart --source catalog:dw --target catalog:marts --now {now}"
        )
    assert capsys.readouterr().out.endswith("refreshed\nstill fresh\nrefreshed\n")
    assert_rows_equal(
        spark.sql("SELECT transaction_id, unit_price, category FROM marts.sales_mart"),
        [("T1", 5, "Toys")],
    )
    with pytest.raises(SystemExit, match="needs a path"):
        millrace("retail-build-mart --source catalog:dw --target jdbc:marts")


def test_deduplication_keeps_row_from_older_file_regardless_of_size(
    millrace, work, retail_files, tmp_path, capsys
):
    filler_sales = [SALE | {"transaction_id": f"F{i}"} for i in range(500)]
    write_landing_file(
        tmp_path / "sales",
        "0-newer.json",
        [SALE | {"transaction_id": "T1", "quantity": 99}, *filler_sales],
    )
    os.utime(tmp_path / "sales" / "a.json", (1_700_000_000,) * 2)
    millrace(
        f"retail-flow {retail_files} --products ./dw/retail_products --stores ./dw/retail_stores --root ./"
    )
    millrace(
        "retail-compact --table ./warehouse/retail_transactions --first-open-month 2024-04-01"
    )
    sales_df = work.namespace("warehouse").read("retail_transactions")
    assert_rows_equal(
        sales_df.where("transaction_id = 'T1'").select("quantity", "unit_price"),
        [(2, 5)],
    )
    assert sales_df.count() == 501 and "months compacted" in capsys.readouterr().out


def test_bookings_flow_previews_all_three_streams(millrace, work, tmp_path, capsys):
    bookings = [
        {
            "booking_id": booking_id,
            "booking_time": "2024-03-01 10:00:00",
            "origin": "x" * 60,
        }
        for booking_id in "ab"
    ]
    write_landing_file(tmp_path / "b", "a.json", bookings)
    write_landing_file(
        tmp_path / "p",
        "a.json",
        [{"payment_id": "P", "booking_id": "a", "payment_time": "2024-03-01 10:05:00"}],
    )
    for _ in range(2):
        millrace(
            "bookings-flow --bookings-folder ./b --payments-folder ./p --root ./ --preview-rows 1 --until-idle"
        )
    warehouse = work.namespace("warehouse")
    stdout = capsys.readouterr().out
    assert [
        warehouse.read(name).count() for name in ("bookings", "payments", "matches")
    ] == [2, 1, 1]
    assert all(
        fragment in stdout
        for fragment in (
            "Bookings, batch",
            "Payments, batch",
            "Matches, batch",
            "x" * 60,
        )
    )
