"""Generate datasets with edge cases that the sample data lacks. All records, including malformed ones, are synthetic.

Each column is sampled from a few edge-case values, so ties, duplicates, nulls and boundary values occur in combination.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.schemas import (
    BOOKINGS,
    DIAGNOSIS,
    INVENTORY,
    PAYMENTS,
    PRODUCT,
    SALES,
    STORE,
)
from millrace.sources.datasets import TABLES
from tests.support import parse_ts

BEFORE_DST_START = parse_ts("2024-03-10 01:30")
TIMES = [
    None,
    *(
        BEFORE_DST_START + timedelta(minutes=minutes)
        for minutes in (0, 30, 60, 90, 24 * 60, 25 * 60)
    ),
]
TIMES += [BEFORE_DST_START + timedelta(hours=1, microseconds=1)]
TIMES += map(
    parse_ts,
    [
        "1899-12-31",
        "1969-12-31 23:30",
        "1970-01-01",
        "2023-12-31 23:59:59",
        "2024-03-24 23:30",
    ],
)
TIMES += map(
    parse_ts,
    ["2024-03-25", "2024-04-01", "2024-06-30 08:00", "2024-07-01", "2200-01-01"],
)
EDGE_CASE_STRINGS = [None, "", " ", "null", "é🌿", "￮", 'a,"b"\\']
AIRPORTS = [
    ("A", 0.0, 179.5),
    ("B", 10.0, -179.5),
    ("C", -89.0, 20.0),
    ("D", None, 1.0),
    ("", 1.0, 1.0),
]

COLUMN_VALUES = {
    "transaction_id": [
        "T1",
        "T2",
        "T02",
        "T3",
        "T7",
        "T" + "9" * 18,
        "T" + "9" * 19,
        "t4",
        "T5\n",
        "",
    ],
    "inventory_id": ["I1", "I2", ""],
    "product_id": ["P1", "P1", "P2", "p1", "", None],
    "store_id": ["W1", "W1", "W2", "W3", "", None],
    "quantity": [1, 1, 2, 99, 100, 0, -2, None, -(2**31), 2**31 - 1],
    "quantity_change": [-1, -1, -2, 0, 5, None, -(2**31), 2**31 - 1],
    "unit_price": [1, 2, 3, 0, -1, 1000, None],
    "base_price": [2, 0, -5, 2**63 - 1, None],
    "size": [1, None],
    "location": ["A, ST", "B,ST ", "C, st, US", "D", "E,", *EDGE_CASE_STRINGS],
    "booking_id": [*(f"B{i}" for i in range(25)), "B0", "B0", "B0 ", "", None],
    "payment_id": ["P1", "P2", *EDGE_CASE_STRINGS],
    "customer_id": ["C1", "C1", "C1", "", None],
    "origin": ["A", "A", "B", "B", "C", "D", "X", "", None],
    "destination": ["A", "A", "B", "B", "C", "X", "", None],
    "price": [0.0, 99.5, 100.0, 2000.0, -1.0, math.nan, math.inf, None],
    "payment_status": [
        "Settled",
        "Settled",
        "Declined",
        "In review",
        "settled",
        "Test",
        "",
        None,
    ],
    "id": [1, 1, 2, 3, 0, -(2**63), 2**63 - 1, None],
    "disease": ["A Cancer", "precancer", "CANCER", "Cancer\n", "Flu", None],
    "diagnosis_code": ["X1", "X1.1", "x1", "", None],
    "diagnosis_date": [
        "2024-01-31",
        "2024/02/01",
        "2024-01-01T00:00:00",
        "2024-02-30",
        "",
        None,
    ],
    "url": [
        "http://a/b?utm_source=c&d",
        "a",
        "a?utm_source=",
        "hthttp://tps://a/b/",
        "a?b/c?d",
        "",
        None,
    ],
} | dict.fromkeys(
    ["event_time", "timestamp", "booking_time", "payment_time", "last_update"], TIMES
)
FEED_PRICES = [None, *map(Decimal, ["0", "1.10", "1.10", "999.99", "-999.99"])]
CSV_FIELDS = [
    ["1", "-2", "", "x"],
    ["2024-01-01T00:00:00Z", ""],
    ['"a,""b"""', " é ", 'a"'],
    ["", '""'],
    ["1.005", ""],
]
MALFORMED_LINES = ["", "  ", "{", "null", "[1]", '{"a": 1} x']
HEADERS = [b"\0\0\0\0\3", b"\0\xff\0\0\0", b""]
ARRIVAL_TIMES = [parse_ts(f"2024-{month:02}-01") for month in (7, 8, 10)]


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table of a dataset as Parquet. Tables that aren't provided are written empty."""
    for name, schema in TABLES.items():
        table = pyarrow.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_records(columns: list[str], count: int) -> list[dict]:
        records = [
            {
                name: rng.choice(COLUMN_VALUES.get(name, EDGE_CASE_STRINGS))
                for name in columns
            }
            for _ in range(count)
        ]
        return records + records[: count // 10]

    def to_raw_record(record: dict) -> dict:
        """Convert timestamps to strings, omit non-finite values, and randomly drop, mistype or add fields."""
        finite_fields = {
            name: value
            for name, value in record.items()
            if value == value and value != math.inf
        }
        raw_record = {
            name: value for name, value in finite_fields.items() if rng.random() < 0.95
        }
        if rng.random() < 0.2:
            raw_record[rng.choice([*record, "extra"])] = rng.choice([7, 2.5, True, "8"])
        return json.loads(json.dumps(raw_record, default=str))

    def generate_json_lines(columns: list[str], count: int) -> list[str]:
        return [
            json.dumps(to_raw_record(record))
            for record in generate_records(columns, count)
        ] + MALFORMED_LINES

    def build_envelope(record: dict, time_column: str) -> dict:
        raw_record = to_raw_record(record)
        if rng.random() < 0.1:
            return {
                "payload": json.dumps(raw_record).encode(),
                "attributes": rng.choice([None, {}]),
            }
        values = {
            name: [] if value is None else [str(value).encode()]
            for name, value in raw_record.items()
        }
        attributes = {
            "event_timestamp" if name == time_column else name: value
            for name, value in values.items()
        }
        return {"event_timestamp": record[time_column], "attributes": attributes}

    row_counts = {
        "retail_transactions": 400,
        "retail_inventory": 400,
        "retail_products": 9,
        "retail_stores": 14,
    }
    row_counts |= {"bookings": 200, "payments": 300, "product_feed": 80}
    tables = {
        name: generate_records(TABLES[name].names, count)
        for name, count in row_counts.items()
    }
    tables["product_feed"] = [
        row | {"price": rng.choice(FEED_PRICES)} for row in tables["product_feed"]
    ]
    tables["airports"] = [
        dict(zip(("airport_code", "latitude", "longitude"), airport))
        for airport in AIRPORTS
    ]
    diagnosis_defaults = {"disease": "d", "treatment": "", "doctor": "e"}
    tables["diagnosis_codes"] = [
        diagnosis_defaults | {"diagnosis_code": code} for code in ("X1", "")
    ]
    tables["pages"] = [
        {"page_id": page_id, "url": url}
        for page_id, url in enumerate(COLUMN_VALUES["url"])
    ]

    event_types = SALES, INVENTORY, BOOKINGS, PAYMENTS
    schemas = {event.name: event.schema for event in event_types} | {
        "products": PRODUCT,
        "stores": STORE,
        "clinical": DIAGNOSIS,
    }
    lines_by_folder = {
        folder: generate_json_lines(
            [name.replace("event_time", "timestamp") for name in schema.names], 150
        )
        for folder, schema in schemas.items()
    }
    lines_by_folder["product_feed"] = [
        ",".join(map(rng.choice, CSV_FIELDS)) for _ in range(60)
    ] + MALFORMED_LINES
    lines = [
        {
            "folder": folder,
            "file_name": f"{folder}_{i % 2}",
            "line_no": i // 2 + 1,
            "line_text": text,
        }
        for folder, texts in lines_by_folder.items()
        for i, text in enumerate(texts)
    ]
    payloads_by_topic = {
        name: [*map(str.encode, lines_by_folder[name]), None, b"\xff"]
        for name in ("bookings", "payments")
    }
    payloads_by_topic["bookings_registry"] = [
        rng.choice(HEADERS) + body for body in payloads_by_topic["bookings"] if body
    ]
    messages = [
        {"topic": topic, "payload": payload}
        for topic, payloads in payloads_by_topic.items()
        for payload in payloads
    ]
    envelopes = [
        {"topic": event.name} | build_envelope(record, event.time)
        for event in event_types
        for record in generate_records(event.schema.names, 200)
    ]

    def add_ingestion_metadata(
        rows: list[dict], id_column: str, time_column: str
    ) -> list[dict]:
        ids = rng.sample(range(-len(rows), len(rows)), len(rows))
        return [
            row | {id_column: row_id, time_column: rng.choice(ARRIVAL_TIMES)}
            for row, row_id in zip(rows, ids)
        ]

    return tables | {
        "landing_lines": add_ingestion_metadata(lines, "line_id", "arrived_at"),
        "topic_messages": add_ingestion_metadata(
            messages, "message_id", "published_at"
        ),
        "topic_envelopes": add_ingestion_metadata(
            envelopes, "message_id", "published_at"
        ),
    }
