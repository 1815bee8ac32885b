"""Test the retail jobs on small hand-written datasets. Malformed lines are synthetic."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, to_date

from millrace.operators.messages import encode_envelopes
from millrace.plans.retail import (
    dashboard,
    forecast,
    ingest,
    live_totals,
    mart,
    queries,
    sales,
    stock,
)
from millrace.schemas import ENVELOPE, INVENTORY, PRODUCT, SALES, STORE
from millrace.sources.datasets import Dataset
from millrace.sources.lines import TextFileSource
from millrace.sources.tables import WriteId
from millrace.sources.topics import TableBackedTopic
from tests.support import (
    assert_rows_equal,
    parse_ts,
    database,
    write_landing_file,
    remove_last_commit,
    create_df,
)

DST_GAP_TIME = parse_ts("2024-03-10 02:30")


def create_mart_df(spark, rows):
    schema = "event_time timestamp_ntz, location string, category string, quantity int, unit_price int"
    return create_df(spark, schema, rows)


def test_both_marts_drop_unmatched_sales_and_fan_out_on_duplicate_keys(spark):
    sales_rows = [
        ("T1", "P", DST_GAP_TIME, 1, 10, "W"),
        ("T2", "Q", DST_GAP_TIME, 1, 40, "W"),
        ("T3", "X", DST_GAP_TIME, 1, 1, "W"),
    ]
    inputs = (
        create_df(
            spark, SALES.schema, [*sales_rows, ("T4", None, DST_GAP_TIME, 1, 1, "W")]
        ),
        create_df(
            spark,
            PRODUCT,
            [(product, "", "Toys", 1, "") for product in ("P", "P", "Q", None)],
        ),
        create_df(spark, STORE, [("W", "A, ST", 1, "")] * 2),
    )
    for build_mart in (mart.sales_mart, mart.condensed_mart):
        assert_rows_equal(
            dashboard.category_revenue(build_mart(*inputs)),
            [(2024, 3, "A, ST", "Toys", 6, 20)],
        )


def test_mean_revenue_rounds_half_to_even_and_does_not_overflow(spark):
    max_int = 2**31 - 1
    prices = {
        "low": [2, 3],
        "high": [3, 4],
        "returns": [-2, -3],
        "unpriced": [None],
        None: [1],
    }
    rows = [
        (DST_GAP_TIME, "A", category, 1, price)
        for category, values in prices.items()
        for price in values
    ]
    revenue_df = dashboard.category_revenue(
        create_mart_df(
            spark, rows + [(DST_GAP_TIME, "A", "huge", max_int, max_int)] * 5
        )
    )
    expected = {
        "low": 2,
        "high": 4,
        "returns": -2,
        "unpriced": None,
        "huge": max_int * max_int,
    }
    assert dict(revenue_df.select("category", "revenue").collect()) == expected


def test_quantity_change_compares_to_previous_month_with_sales(spark):
    quantities = {
        "2023-12-01": 100,
        "2024-02-01": 150,
        "2024-03-01": None,
        "2024-04-01": 5,
    }
    mart_df = create_mart_df(
        spark,
        [
            (parse_ts(month), "A", None, quantity, 1)
            for month, quantity in quantities.items()
        ],
    )
    changes_df = dashboard.quantity_change(mart_df).select(
        "month", "quantity", "pct_change"
    )
    assert_rows_equal(
        changes_df, [(12, 100, None), (2, 150, 0.5), (3, 0, -1.0), (4, 5, None)]
    )
    assert_rows_equal(
        dashboard.trend_panel(mart_df, 2024, 2), [("A", 150, "↑ 0.50%", "green")]
    )


def test_monthly_panels_are_empty_without_sales(spark, work):
    mart_df = create_mart_df(spark, [(DST_GAP_TIME, "A, ST", "Toys", 2, 5)])
    dashboard.publish(mart_df, 2024, 3, work.table("figures"))
    assert work.read("figures").count() == 5
    dashboard.publish(mart_df, 2024, 4, work.table("figures"))
    expected = [
        ("heatmap", 2024, 3, "A, ST", None, 10.0),
        ("states", 2024, 3, "ST", None, 10.0),
    ]
    assert_rows_equal(work.read("figures"), expected)


def test_dimension_load_overwrites_table_and_quarantines_invalid_lines(
    spark, work, tmp_path
):
    def load_export(export_name, lines):
        write_landing_file(tmp_path / export_name, "stores.json", lines)
        source = TextFileSource(spark, str(tmp_path / export_name))
        return ingest.load_dimension(
            source, STORE, work.table("stores"), work.table("quarantine")
        )

    load_export("monday", [{"store_id": "old"}, "{"])
    assert load_export(
        "tuesday", [{"store_id": 7, "size": None, "extra": 1}, " ", {"size": "9"}, "[]"]
    ) == (1, 2)
    assert_rows_equal(work.read("stores"), [("7", None, None, None)])
    quarantine_df = work.read("quarantine").select("file_name", "line_text", "reason")
    assert_rows_equal(
        quarantine_df,
        [
            ("stores.json", '{"size": "9"}', "bad_size"),
            ("stores.json", "[]", "not_object"),
        ],
    )


def test_ingestion_counts_and_persists_late_sales_per_run(spark, work):
    topic = TableBackedTopic(spark, work.path("topic"), ENVELOPE)

    def publish_and_ingest(*rows):
        topic.publish(encode_envelopes(create_df(spark, SALES.schema, rows), SALES))
        table = ingest.event_table(spark, work.path("sales"), SALES)
        [metrics] = ingest.land_events(
            SALES, topic, table, work.path("checkpoint"), late_events=work.table("late")
        )
        remove_last_commit(work.path("checkpoint/land_sales"))
        return metrics.late_rows, metrics.repeated_rows, metrics.landed_rows

    first = ("T1", "P", DST_GAP_TIME, 1, 1, "W")
    late = ("T2", "P", DST_GAP_TIME - timedelta(seconds=1), 1, 1, "W")
    assert publish_and_ingest(first, (None, *first[1:])) == (0, 0, 1)
    assert publish_and_ingest(first, late) == (1, 1, 0)
    assert_rows_equal(work.read("late"), [late])


def test_hourly_totals_are_unaffected_by_batching_duplicates_or_replays(spark, work):
    first = ("T1", None, DST_GAP_TIME, 2, 5, "W")
    late = ("T2", None, parse_ts("2023-01-01 08:59"), None, 5, "W")
    stores_df = create_df(spark, STORE, [("W", "A", 1, "")] * 2)
    for batch in (
        [first, first],
        [late, first],
        [("T3", None, DST_GAP_TIME, 1, 1, "W"), late],
    ):
        work.table("sales").append(create_df(spark, SALES.schema, batch))
        totals = live_totals.update_hourly_totals(
            work.table("sales").stream(), stores_df, work, work.path("checkpoint")
        )
        remove_last_commit(work.path("checkpoint/hourly_totals"))
    assert_rows_equal(
        totals.read(),
        [
            (parse_ts("2024-03-10 02:00"), "A", 4, 6, 22),
            (parse_ts("2023-01-01 08:00"), "A", 2, 0, 0),
        ],
    )


def test_sequence_resumes_from_saved_state(spark, work):
    batches = [[("b", 7), (None, 5)], [], [("a", 1), ("a", 1)]]
    for batch_id, rows in [*enumerate(batches), (2, batches[2])]:
        batch_df = create_df(spark, "name string, gap int", rows)
        sales.append_to_sequence(
            batch_df,
            ["name"],
            "gap",
            work.table("t"),
            WriteId("w", batch_id),
            10,
            DST_GAP_TIME,
        )
    expected = [(10, None, 5, 5), (11, "b", 7, 12), (12, "a", 1, 13), (13, "a", 1, 14)]
    assert_rows_equal(
        work.read("t"),
        [
            (*row, DST_GAP_TIME + timedelta(seconds=seconds))
            for *row, seconds in expected
        ],
    )


def test_backfill_leaves_no_missing_stock_movements(spark):
    sales_df = create_df(
        spark,
        SALES.schema,
        [
            (txn_id, "P", DST_GAP_TIME, qty, 1, "W")
            for txn_id, qty in zip("abcd", (2, 2, -3, None))
        ],
    )
    inventory_df = create_df(
        spark, INVENTORY.schema, [("I", "P", DST_GAP_TIME, -2, "W")]
    )
    missing_df = stock.missing_movements(sales_df, inventory_df)
    assert_rows_equal(missing_df, [("c", "P", "W", DST_GAP_TIME, 3)])
    assert stock.missing_movements(
        sales_df, inventory_df.unionByName(missing_df, allowMissingColumns=True)
    ).isEmpty()


def test_approx_percentiles_are_observed_revenues_within_rank_tolerance(
    spark, data_dir
):
    revenues = database(data_dir).sql(
        """SELECT store_id, list_sort(list(quantity::BIGINT * unit_price)) FROM retail_transactions
           WHERE COLUMNS(['store_id', 'quantity', 'unit_price']) IS NOT NULL GROUP BY store_id"""
    )
    exact = dict(revenues.fetchall())
    estimates = queries.approx_revenue_percentiles(spark, data_dir).collect()
    assert {row.store_id: row.sale_rows for row in estimates} == {
        store: len(exact[store]) for store in exact
    }
    for store, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(exact[store], value) + 1
            max_rank = bisect_right(exact[store], value)
            tolerance = count / sales.PERCENTILE_ACCURACY + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_every_transaction_is_assigned_a_uniformly_sampled_known_store(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    store_ids = {row.store_id for row in dataset.read("retail_stores").collect()} - {
        None
    }
    assigned_df = queries.sales_random_store_draw(spark, data_dir)
    transaction_ids = {
        row.transaction_id for row in dataset.read("retail_transactions").collect()
    }
    assert_rows_equal(assigned_df.select("transaction_id"), zip(transaction_ids))
    counts = Counter(
        row.drawn_store_id
        for row in assigned_df.where(col("candidate_count") == len(store_ids)).collect()
    )
    expected = assigned_df.count() / len(store_ids)
    assert set(counts) == store_ids and all(
        abs(count - expected) <= 5 * expected**0.5 for count in counts.values()
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data_dir):
    start = date(2024, 6, 3)
    sales_df = Dataset(spark, data_dir).read("retail_transactions")
    units = Counter()
    for sale in (
        sales_df.where("quantity BETWEEN 1 AND 99")
        .dropna(subset=["store_id", "event_time"])
        .collect()
    ):
        units[sale.store_id, sale.event_time.date()] += sale.quantity

    rows = queries.store_demand_forecast(spark, data_dir, start).collect()
    stores = {store for store, day in units if day < start}
    days = [start + timedelta(n) for n in range(28)]
    actuals = [(store, day, units[store, day]) for store in stores for day in days]
    assert sorted(row[:3] for row in rows) == sorted(actuals)
    baseline_dates = {
        day: start + timedelta((day - start).days % 7 - 7) for day in days
    }
    naive_error = sum(
        (actual - units[store, baseline_dates[day]]) ** 2
        for store, day, actual, _ in rows
    )
    assert min(row.forecast_units for row in rows) >= 0
    assert (
        sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
        < 0.8 * naive_error
    )

    history_only_forecast_df = forecast.forecast_demand(
        sales_df.where(to_date("event_time") < start), start
    )
    assert_rows_equal(
        history_only_forecast_df.drop("actual_units"),
        [(store, day, predicted) for store, day, _, predicted in rows],
    )


def test_forecast_captures_weekly_seasonality_and_predicts_zero_for_closed_store(spark):
    start = date(2024, 6, 3)
    days = [parse_ts("2024-06-02 12:00") - timedelta(n) for n in range(140)]
    rows = [
        ("T", "P", day, 50 if day.weekday() == 5 else 10, 1, "open") for day in days
    ]
    rows += [(*row[:-1], "closed") for row in rows[70:]]
    predictions = forecast.forecast_demand(
        create_df(spark, SALES.schema, rows), start, days=7
    ).collect()
    for store, day, _, units in predictions:
        assert units == pytest.approx(
            0 if store == "closed" else 50 if day.weekday() == 5 else 10, abs=0.01
        )


def test_revenue_percentiles_are_exact_beyond_double_precision(spark):
    sales_df = create_df(
        spark, SALES.schema, [("T1", "P", DST_GAP_TIME, 5_000_001, 2_000_000_001, "W")]
    )
    assert_rows_equal(
        sales.revenue_percentiles(sales_df), [("W", 1, *[10_000_002_005_000_001] * 3)]
    )
