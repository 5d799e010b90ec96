"""Small datasets with the same schemas as the sample data, populated with edge-case values.

All names, addresses and malformed lines are synthetic.
"""

import hashlib
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ROW_COUNT = 300

_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "2024-02-29 23:59:59",
        "2025-01-01",
        "2025-03-09 02:30",
        "2025-04-01",
        "2025-05-31 23:45",
        "2025-06-30 23:59:59.000001",
        "2025-06-30 23:59:59.000002",
    )
]
_DAYS = [date.fromisoformat(text) for text in """
        1969-12-31 2023-12-01 2023-12-02 2024-02-29 2024-12-31 2025-01-01 2025-03-31 2025-04-01
        2025-05-30 2025-05-31 2025-06-30 2025-07-01 2999-12-31
    """.split()]
_INGESTION_TIMES = [
    datetime(2025, 6, day) + timedelta(microseconds=offset)
    for day in (8, 28)
    for offset in (-1, 0, 1, 3_600_000_000)
]
_NUMBER_TEXTS = ["1.005", " -2.5 ", "1e3", "1,50", "$5", "99999999999999999", "NaN", ""]
_TIME_TEXTS = [
    "2025-03-09 02:30:00",
    "2025-03-09T02:30:00",
    "2025-02-29 00:00:00",
    " 2025-03-09 02:30:00",
    "2024-02-29",
    "31/12/1999",
    "",
]
_EMAILS = [
    "a@shop.example",
    " A@Shop.Example ",
    "ÁNA@shop.example",
    "a@shop.example\n",
    "a@b",
    "",
]

# Candidate values by column name, falling back to data type. Nulls are injected separately.
_VALUES_BY_COLUMN = {
    "id": [
        "",
        " ",
        "ev-0000000000001",
        "é",
        *(f"EV-{n:013d}" for n in [1] * 8 + [*range(12)]),
    ],
    "status": ["completed", "completed", "refunded", "REFUNDED", "pending", ""],
    "tier": ["basic", "premium", "Basic", ""],
    "run_id": ["a", "b", ""],
    "is_fraud": [0, 0, 1, 2],
    "score": [0.0, -0.0, 0.25, 0.5, 0.5000000000000001, 1.0, math.inf, math.nan],
    "email": _EMAILS,
    "customer_email": _EMAILS,
    ("transaction_date", "string"): _TIME_TEXTS,
    ("signup_date", "string"): _TIME_TEXTS,
    ("discount_value", "string"): _NUMBER_TEXTS,
    ("credit_amount", "string"): _NUMBER_TEXTS,
    "string": ["web", "Web", "", 'é "\\\t\x1f', "￿", "😀"],
    "bool": [True, True, False],
    "int8": [0, 1, -128],
    "int16": [0, 3, 32767],
    "int32": [0, 400, -(2**31)],
    "int64": [7] * 8 + [*range(12), -1, 2**63 - 1],
    "float": [0.25, -3.5, math.inf, math.nan],
    "double": [0.0, 1.005, 2.675, -0.005, 1e6, 1e6 + 0.01, 1e17, -math.inf, math.nan],
    "decimal128(18, 2)": [
        *map(Decimal, ["0.00", "0.01", "12.50", "-12.50", "9999999999999.99"])
    ],
    "date32[day]": _DAYS,
    "timestamp[us]": _TIMES,
}
_NON_NULL_COLUMNS = {
    "_valid_from",
    "_is_current",
    "_source_file",
    "_source_name",
    "run_id",
}

_EVENT_FIELDS = {
    "id": [*(f"EV-{n:013d}" for n in range(12)), " ", "", None, 5],
    "event_time": ["2025-06-18T14:05:00Z", "2025-03-09T02:30:00Z"] * 4
    + ["2025-02-30T00:00:00Z"],
    "updated_at": ["2025-06-18T14:05:00Z", None] * 4 + ["2025-06-18 14:05:00"],
    "status": ["completed", "refunded", 'é"\n', None] * 3 + [True],
    "amount": [0, 1.005, 12, 999.994] * 3 + [-1, "3", None],
    "customer_id": [7, 8, -(2**63), None] * 3 + [2**63, 1.5],
}
_SCHEMA_EVOLUTION_FIELDS = {
    "installments": [1, 12, None, "3", 1.5],
    "coupon_code": ["SPRING", "", None, 10],
    "gift": [True, False, "yes"],
    "fx_rate": [1, 0.5, 1e-7],
    "tags": [[], ["b", "a", None], "a"],
    "device": [{"kind": "phone", "trusted": True}, {"kind": 1}, {}, None],
}
_INVALID_JSON_LINES = [
    "",
    "  \t",
    '{"id": "cut',
    "[]",
    "null",
    "not json",
    '{"id": "a"} {"id": "b"}',
    "{}",
]

_CSV_HEADER = "customer_id,full_name,email,region,tier,signup_date,credit_amount"
_CSV_LINES = [
    '1,"Doe, ""J""",j@shop.example,north,basic,2024-02-29,"1,50"',
    '+2, padded ,,"",back\\slash,in"side,',
    "-9223372036854775808,a,b,c,d,e,f",
    "9223372036854775808,a,b,c,d,e,f",
    " 3,a,b,c,d,e,f",
    ",a,b,c,d,e,f",
    "4,too,few",
    "5,too,many,c,d,e,f,g",
    '6,"cut off,b,c,d,e,f',
    _CSV_HEADER,
    " ",
]


def write_edge_case_tables(output_dir: Path, like: Path, seed: int = 0) -> None:
    """Write each dataset to `output_dir`, using its schema from the reference directory `like`."""
    chance = random.Random(seed)
    generators = {
        "landing_events": _generate_event_lines,
        "landing_customers": _generate_customer_lines,
        "events": _generate_rows,
        "events_bronze": _generate_bronze_rows,
        "customers_bronze": _generate_bronze_rows,
        "transactions_bronze": _generate_bronze_rows,
        "events_silver": _generate_event_versions,
        "customers_silver": _generate_rows,
        "transactions_silver": _generate_rows,
        "transactions_features": _generate_rows_with_ids,
        "holdout_scores": _generate_rows_with_ids,
    }
    for name, generate in generators.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        table = pa.Table.from_pylist(generate(chance, schema), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_row(chance: random.Random, schema: pa.Schema) -> dict:
    def sample_value(name: str, dtype: str) -> object:
        values = (
            _VALUES_BY_COLUMN.get((name, dtype))
            or _VALUES_BY_COLUMN.get(name)
            or _VALUES_BY_COLUMN[dtype]
        )
        return (
            None
            if name not in _NON_NULL_COLUMNS and chance.random() < 0.15
            else chance.choice(values)
        )

    return {field.name: sample_value(field.name, str(field.type)) for field in schema}


def _add_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    return rows + chance.choices(rows, k=len(rows) // 5)


def _generate_rows(chance: random.Random, schema: pa.Schema) -> list[dict]:
    return _add_duplicates(
        chance, [_generate_row(chance, schema) for _ in range(ROW_COUNT)]
    )


def _generate_rows_with_ids(chance: random.Random, schema: pa.Schema) -> list[dict]:
    return [
        {**_generate_row(chance, schema), "transaction_id": row_id}
        for row_id in range(ROW_COUNT)
    ]


def _add_ingestion_metadata(record: dict, ingested_at: datetime) -> dict:
    fields = {name: value for name, value in record.items() if not name.startswith("_")}
    return {
        **record,
        "_record_hash": hashlib.sha256(repr(fields).encode()).hexdigest(),
        "_ingestion_timestamp": ingested_at,
        "_ingestion_date": ingested_at.date(),
        "_source_file": f"{record['_source_file']}/{ingested_at}",
    }


def _generate_bronze_rows(chance: random.Random, schema: pa.Schema) -> list[dict]:
    records = _generate_rows(chance, schema)
    return _add_duplicates(
        chance,
        [_add_ingestion_metadata(r, chance.choice(_INGESTION_TIMES)) for r in records],
    )


def _generate_event_versions(chance: random.Random, schema: pa.Schema) -> list[dict]:
    rows = (
        _add_ingestion_metadata(row, _INGESTION_TIMES[0])
        for row in _generate_rows(chance, schema)
    )
    versions = {
        (row["id"], row["_valid_from"]): row for row in rows if row["id"] is not None
    }
    return chance.sample(list(versions.values()), 40)


def _make_landing_rows(chance: random.Random, day: int, lines: list[str]) -> list[dict]:
    source_metadata = {
        "source_file": f"landing/till é+%41/2025/06/{day}/{chance.randrange(10**6)}.txt",
        "ingestion_date": datetime(2025, 6, day),
        "source_system": chance.choice(["till", "Till", ""]),
    }
    return [
        {**source_metadata, "line_no": n, "raw_payload": line}
        for n, line in enumerate(lines, start=1)
    ]


def _generate_event_lines(chance: random.Random, _: pa.Schema) -> list[dict]:
    def generate_line(day: int) -> str:
        if chance.random() < 0.1:
            return chance.choice(_INVALID_JSON_LINES)
        fields = _EVENT_FIELDS | (_SCHEMA_EVOLUTION_FIELDS if day > 20 else {})
        names = chance.sample(list(fields), len(fields) - (chance.random() < 0.2))
        return json.dumps({name: chance.choice(fields[name]) for name in names})

    days = (18, 20, 21, 21, 26, 30)
    files = [
        _make_landing_rows(
            chance, day, [generate_line(day) for _ in range(ROW_COUNT // len(days))]
        )
        for day in days
    ]
    return [row for rows in files for row in rows]


def _generate_customer_lines(chance: random.Random, _: pa.Schema) -> list[dict]:
    populated_file_rows = _make_landing_rows(
        chance, 18, [_CSV_HEADER, *_CSV_LINES, *_CSV_LINES]
    )
    return populated_file_rows + _make_landing_rows(chance, 19, [_CSV_HEADER])
