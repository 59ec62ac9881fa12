"""Generate small feeds from a few edge-case values, so nulls, ties, duplicates and boundary timestamps are common.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from parcelhouse.sources.feeds import SCHEMAS, feed_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CUSTOMERS = [
    *(f"C{i}" for i in range(14)),
    "c1",
    "C1 ",
    "C2\t",
    "",
    " ",
    "UNKNOWN",
    "Đ1",
]
SERVICES = ["SVC_RAPID", "svc_rapid ", "SVC_BASIC", "SVC_X", "SVC_Y", " ", None]
OFFICES = ["PO_KE01", " po_ke01", "PO_SUL02", "POXKE03", "PO_A04", "", None]
TEXTS = ["Ann", " Ann ", "ann", "", None, 'Đông, "ý"\nline\\', "😀" * 60, "～"]
AMOUNTS = [None, *map(Decimal, ["0", "-5.50", "10", "10.01", "25000", "9999999999.99"])]
WEIGHTS = [None, 0.0, -1.0, 0.000001, 0.000003, 0.1, 5.0, 5.000001, 12.345]
LIMITS = [None, 0.0, 1.005, -2.675, 999_999.99, 1e6, 5e6, 7.5e6]

_MICROSECOND = timedelta(microseconds=1)
_MONTH_STARTS = [datetime(2026, month, 1) for month in (2, 3, 4, 5)]

# Load cutoffs, their adjacent timestamps, and a time in New York's daylight saving gap.
TIMESTAMPS = [
    datetime(2026, 1, 1),
    datetime(2026, 1, 2, 23, 59, 59),
    datetime(2026, 1, 20, 8, 5),
    datetime(2026, 1, 20, 8, 10),
    datetime(2026, 3, 8, 2, 30),
    *(
        start + delta
        for start in _MONTH_STARTS
        for delta in (-_MICROSECOND, timedelta(), _MICROSECOND)
    ),
]
SHIPPING_TIMES = [
    None,
    datetime(2023, 12, 31, 23, 59),
    datetime(2025, 6, 1),
    datetime(2026, 3, 7, 2, 30),
    datetime(2026, 3, 9, 2, 30),
    datetime(2026, 3, 9, 2, 30) + _MICROSECOND,
    *(datetime(2026, 4, day) for day in (26, 27, 28, 30)),
    datetime(2026, 7, 31, 12),
    datetime(2026, 8, 2),
]
RUN_TIMES = [
    datetime(2026, 5, 1, 5),
    datetime(2026, 5, 1, 5) + _MICROSECOND,
    datetime(2026, 8, 1, 5),
    datetime(2026, 9, 1),
]

MALFORMED_JSON = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    '[{"customer_id": "C1"}]',
    '"text"',
    '{"customer_id": "C1"',
    '{"customer_id": "C1"} junk',
    '{"customer_id": "C1"}}',
    '{"customer_id": "C1"}]}',
    '{"customer_id": "C1"},"op": "u"',
    '{"customer_id": "C1"}{"customer_id": "C2"}',
    "{'customer_id': 'C1'}",
    '{"customer_id": "C1", "city": "raw\ttab"}',
    '{"customer_id": "C1", "extra": [01]}',
    '{"CUSTOMER_ID": "C1"}',
]
JSON_TEXTS = [*TEXTS, "007", 12, 1.0, 2.5, True, ["a", 1], {"z": 1, "a": None}]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _sample_rows(rng: Random, num_rows: int, *domains: list) -> list[tuple]:
    return [tuple(map(rng.choice, domains)) for _ in range(num_rows)]


def _sample_fields(rng: Random, **domains: list) -> dict:
    return {
        name: rng.choice(values)
        for name, values in domains.items()
        if rng.random() < 0.85
    }


def _random_payload(rng: Random, body: dict) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_JSON)
    return json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_shipment_rows(rng: Random, *domains: list) -> list[tuple]:
    shipment_ids = [*(f"S{i}" for i in range(130)), "s1", " S2", "S3\t", "", " ", None]
    months = ["2026-04", "2026-04", "1999-01", "", "a/b=c %41", None]
    rows = []
    for row in _sample_rows(rng, 220, shipment_ids, *domains, SHIPPING_TIMES, months):
        event_time = row[-2] or datetime(2024, 1, 1)
        rows.append(
            (
                *row,
                rng.choice(
                    [
                        event_time,
                        *(run_time for run_time in RUN_TIMES if run_time > event_time),
                    ]
                ),
            )
        )
    return rows


def _random_change_message(rng: Random) -> dict:
    def sample_row_image() -> dict:
        limits = [*LIMITS, 7, "12", "NaN", True, [1], {"a": [1]}]
        keys = [*CUSTOMERS, None]
        return _sample_fields(
            rng,
            credit_limit=limits,
            customer_id=keys,
            customer_name=JSON_TEXTS,
            address=TEXTS,
        )

    valid_times = [
        "2026-01-01 08:00:00",
        "2026-01-01 8:0:00",
        "2026-03-08 2:30:00",
        "2026-01-05 10:7:59",
    ]
    invalid_times = [
        None,
        "2026-02-30 09:15:00",
        "2026-01-01 24:00:00",
        "2026-01-01",
        "2026-1-1 08:00:00",
        "now",
        5,
    ]
    epoch_millis = [
        1767254400000,
        1767254400001,
        1772937000000,
        -1,
        None,
        "1767254400000",
        1.5,
        10**18,
    ]
    ops = ["r", "i", "I", "u", "U", "u", "u", "d", "x", None]
    metadata = _sample_fields(
        rng, ts_ms=epoch_millis, op=ops, cdc_time=valid_times * 4 + invalid_times
    )
    if rng.random() < 0.6:
        return metadata | sample_row_image()
    row_images = _sample_fields(
        rng,
        before=[sample_row_image(), None, [1]],
        after=[sample_row_image(), sample_row_image(), None, "text"],
    )
    return row_images | metadata | {"customer_id": "C0"}


def _random_profile_message(rng: Random) -> dict:
    points = [
        None,
        0,
        7,
        -3,
        2**63 - 1,
        250,
        100,
        2**63,
        1.0,
        1e20,
        "12",
        "",
        True,
        [1],
        {"total": 1},
    ]
    return _sample_fields(
        rng,
        loyalty_points=points,
        customer_id=[*CUSTOMERS, 5, None],
        customer_name=TEXTS,
        city=JSON_TEXTS,
        tax_code=JSON_TEXTS,
        **{'sá "quoted"': JSON_TEXTS, "damage": TEXTS},
    )


def _random_build_document(rng: Random) -> dict:
    def sample_step_result() -> dict:
        return _sample_fields(
            rng,
            unique_id=["model.a", "test.b", "", None],
            status=["success", "error", "fail", "ERROR", None],
            message=TEXTS,
            execution_time=[None, 0, 1.25, -1.0],
            adapter_response=[
                None,
                {},
                {"rows_affected": None},
                {"rows_affected": -1},
                {"rows_affected": 2**40},
            ],
        )

    return _sample_fields(
        rng,
        metadata=[
            None,
            {},
            {"invocation_id": "run-1", "generated_at": "2026-01-01T00:00:00Z"},
        ],
        args=[
            None,
            {},
            {"full_refresh": True},
            {"full_refresh": None},
            {"full_refresh": False},
        ],
        results=[
            None,
            [],
            [sample_step_result(), sample_step_result(), sample_step_result()],
            [sample_step_result()] * 2,
        ],
    )


def _random_loyalty_log(rng: Random) -> list[tuple]:
    log, state = [], {}
    versions = [0, 1, 2, 60, 119, 120, 121, 150, 179, 181, 200, 239]
    tiers = ["PLUS", "PLUS", "plus", "BLOCKED", "ELITE", "", None]
    for version, commit_time in zip(
        versions, sorted(rng.choices(TIMESTAMPS, k=len(versions)))
    ):
        for customer_id in rng.sample(CUSTOMERS, 9):
            (new_row,) = _sample_rows(
                rng,
                1,
                [customer_id],
                TEXTS,
                tiers,
                ["Hue", None],
                LIMITS,
                [None, TIMESTAMPS[4]],
            )
            old_row = state.pop(customer_id, None)
            if old_row and rng.random() < 0.35:
                images = [(old_row, "delete")]
            else:
                state[customer_id] = rng.choice([new_row, new_row, old_row or new_row])
                images = (
                    [
                        (old_row, "update_preimage"),
                        (state[customer_id], "update_postimage"),
                    ]
                    if old_row
                    else [(new_row, "insert")]
                )
            log += [
                (*image, change_type, version, commit_time)
                for image, change_type in images
            ]
    return log


def _drop_random_changes(rng: Random, log: list[tuple]) -> list[tuple]:
    change_keys = sorted({(row[0], row[-2]) for row in log})
    dropped_keys = set(rng.sample(change_keys, len(change_keys) // 4))
    return [row for row in log if (row[0], row[-2]) not in dropped_keys]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every feed, keyed by feed name."""
    rng = Random(seed)
    customer_ids = [*CUSTOMERS, None]
    snapshot_dates = [date(2025, month, 1) for month in range(1, 6)]
    changes = _sample_rows(
        rng,
        110,
        CUSTOMERS,
        TEXTS,
        TEXTS,
        LIMITS,
        TIMESTAMPS,
        [*"IUUDDiudH", " U", None],
    )
    order_ids = [*(f"O{i}" for i in range(60)), "O1 ", "o1", ""]
    statuses = ["PLACED", "FULFILLED", "VOIDED", "voided", None]
    order_domains = [[*customer_ids, "NEVER"], LIMITS, statuses, TIMESTAMPS]
    order_detail_domains = [
        ["USD", "usd", "JPY", None],
        ["VN", "vn", "KR", "", None],
        ["a@b", "@", "ab", None],
        LIMITS,
    ]
    order_offices = ["PO_1", " ", "\t", "", None]
    arrivals = sorted(set(_sample_rows(rng, 160, order_ids, TIMESTAMPS)))
    feeds_allowing_duplicates = {
        "bronze_revenue": _random_shipment_rows(
            rng, customer_ids, SERVICES, OFFICES, [*OFFICES, "SINK"], AMOUNTS, WEIGHTS
        ),
        "bronze_delivery": _random_shipment_rows(rng, OFFICES, SERVICES, AMOUNTS),
        "bronze_customers": [
            *_sample_rows(
                rng,
                110,
                customer_ids,
                TEXTS[:2] * 4 + TEXTS,
                ["B2B", " b2b", None],
                snapshot_dates,
            ),
            (None, "Only a rejected row", None, date(2025, 2, 15)),
        ],
        "bronze_services": _sample_rows(rng, 9, SERVICES, TEXTS, TEXTS),
        "bronze_pos_locations": _sample_rows(rng, 9, OFFICES, TEXTS, TEXTS, TEXTS),
        "service_sla": _sample_rows(
            rng, 16, [*SERVICES, ""], TEXTS, [None, 0, 24, 48], [None, 0.0, 0.1, 1e-7]
        ),
        "customer_cdc": [
            (*change, scn, rng.choice(TIMESTAMPS)) for scn, change in enumerate(changes)
        ],
        "cdc_messages": [
            (i, _random_payload(rng, _random_change_message(rng))) for i in range(400)
        ],
        "profile_messages": [
            (
                i * 7,
                rng.choice(TIMESTAMPS),
                _random_payload(rng, _random_profile_message(rng)),
            )
            for i in range(300)
        ],
        "order_feed": [
            (
                order_id,
                *map(rng.choice, order_domains),
                arrival_time,
                *map(rng.choice, order_detail_domains),
                office,
            )
            for (order_id, arrival_time), office in zip(
                arrivals, rng.choices(order_offices, k=len(arrivals))
            )
        ],
    }
    return {
        name: _add_duplicates(rng, rows)
        for name, rows in feeds_allowing_duplicates.items()
    } | {
        "customer_change_feed": _random_loyalty_log(rng),
        "build_run_results": [
            (f"{i}.json", _random_payload(rng, _random_build_document(rng)) or "")
            for i in range(60)
        ],
        "partner_change_feed": _add_duplicates(
            rng, _drop_random_changes(rng, _random_loyalty_log(rng))
        ),
    }


def write_feeds(output_dir: Path, rows_by_feed: dict[str, list[tuple]]) -> str:
    """Write each feed as one Parquet file. Feeds missing from ``rows_by_feed`` are written with no rows."""
    for name, ddl in SCHEMAS.items():
        tokens = ddl.split()
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type.rstrip(",")])
                for column, data_type in zip(tokens[::2], tokens[1::2])
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_feed.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), feed_path(str(output_dir), name)
        )
    return str(output_dir)
