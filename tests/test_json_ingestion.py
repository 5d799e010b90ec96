"""Fuzz tests comparing JSON ingestion to a Python reference on valid and corrupt synthetic data."""

import json
import math
import random
import re
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql import Row

from lakekit.bronze.job import ingest
from lakekit.retail import EVENT_FIELDS, EVENT_RULES
from tests.support import write_landing_file

FIELD_NAMES = [
    "a",
    "A",
    "b",
    "id",
    "select",
    "1",
    "x.y",
    "x`y",
    "x: y, z",
    "OBJECT<",
    "é 😀",
    "",
    "\n",
]
SCALARS = [
    None,
    True,
    0,
    -7,
    2**63 - 1,
    2**70,
    0.5,
    1.0,
    1e-7,
    "",
    "x",
    "12",
    'é"\\\t😀',
]
NESTED_FIELDS = {
    "numbers": [1],
    "grid": [[1]],
    "items": [{"id": 1, "b": [True]}],
    "tree": {"id": {"a": [0.5]}, "b": 1},
}
DECLARED_FIELDS = ("id", "event_time", "updated_at", "status", "amount", "customer_id")


def generate_json_value(rng, depth=0):
    type_selector = rng.random()
    size = rng.randrange(4)
    if type_selector < 0.5 or depth > 2:
        return rng.choice(SCALARS)
    if type_selector < 0.75:
        return [generate_json_value(rng, depth + 1) for _ in range(size)]
    return {
        name: generate_json_value(rng, depth + 1)
        for name in rng.sample(FIELD_NAMES, size)
    }


def generate_json_line(rng, baseline):
    """Generate a JSON line with sampled `baseline` fields, randomly mutated or corrupted."""
    record = {
        "id": "a",
        "event_time": "2025-06-18T14:05:00Z",
        "amount": 1.5,
        "customer_id": 7,
    }
    for name in rng.sample(list(baseline), 5):
        record[name] = (
            baseline[name] if rng.random() < 0.5 else generate_json_value(rng)
        )
    if rng.random() < 0.2:
        record[rng.choice(DECLARED_FIELDS)] = generate_json_value(rng)
    shuffled_record = dict(rng.sample(list(record.items()), len(record)))
    line = json.dumps(shuffled_record, ensure_ascii=False)
    if rng.random() < 0.3:
        offset = rng.randrange(len(line))
        line = (
            line[:offset]
            + rng.choice("{}[]\",:\\ 0'/")
            + line[offset + rng.randrange(2) :]
        )
    return line


def refuse(constant):
    raise ValueError(constant)


def cast_to_declared_type(name, value):
    """Cast a value to its field's declared type. Raise ValueError if it is incompatible."""
    value_type = type(value)
    if value is None or (name in ("id", "status") and value_type is str):
        return value
    if name == "amount" and value_type in (int, float):
        return float(value)
    if name == "customer_id" and value_type is int and -(2**63) <= value < 2**63:
        return value
    is_timestamp = value_type is str and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value
    )
    if name in ("event_time", "updated_at") and is_timestamp:
        return datetime.fromisoformat(value[:-1])
    raise ValueError(value)


def parse_and_validate_line(line):
    """Return the parsed record (None on a parse or schema error) and the names of failed rules."""
    with suppress(ValueError):
        record = json.loads(line, parse_constant=refuse)
        if isinstance(record, dict):
            record |= {
                name: cast_to_declared_type(name, record.get(name))
                for name in DECLARED_FIELDS
            }
            rule_results = {
                "id": record["id"],
                "event_time": record["event_time"],
                "amount": record["amount"] is not None and record["amount"] >= 0,
            }
            return record, [rule for rule, passed in rule_results.items() if not passed]
    return None, ["schema"]


def same(stored, sent):
    """Return whether a stored value matches the input, treating null and missing fields as equal."""
    if isinstance(sent, dict) and isinstance(stored, dict | Row):
        stored_fields = stored if isinstance(stored, dict) else stored.asDict()
        return all(
            same(stored_fields.get(name), sent.get(name))
            for name in stored_fields | sent
        )
    if isinstance(sent, list) and isinstance(stored, list):
        return len(stored) == len(sent) and all(map(same, stored, sent))
    if type(sent) in (int, float) and type(stored) is float:
        return math.isclose(stored, sent, rel_tol=1e-15)
    return stored == sent


@pytest.mark.parametrize("seed", [1, 2])
def test_ingestion_matches_reference_validation_without_data_loss(
    warehouse, tmp_path, seed
):
    rng = random.Random(seed)
    landing_dir = tmp_path / "landing"
    extra_fields = [
        name
        for name in (*FIELD_NAMES, "_rescued", "_line")
        if name not in DECLARED_FIELDS
    ]
    baseline = {name: generate_json_value(rng) for name in extra_fields} | NESTED_FIELDS
    lines_by_file = {
        "first.json": [json.dumps(baseline)],
        "later.json": [generate_json_line(rng, baseline) for _ in range(1500)],
    }
    for name, lines in lines_by_file.items():
        write_landing_file(landing_dir, name, *lines)
        query = ingest(
            str(landing_dir),
            warehouse,
            "events",
            "json",
            EVENT_RULES,
            EVENT_FIELDS,
            None,
        )
        query.awaitTermination()

    rows = [
        row.asDict()
        for table in ("events_bronze", "events_quarantine")
        for row in warehouse.read(table).collect()
    ]
    assert (
        len({(row["_source_file"], row["_source_line"]) for row in rows})
        == len(rows)
        == 1501
    )
    for row in rows:
        line = lines_by_file[row["_source_file"].rpartition("/")[2]][
            row["_source_line"] - 1
        ]
        record, failed_rules = parse_and_validate_line(line)
        assert row.get("_failed_rules", []) == failed_rules, line
        rescued = json.loads(row.pop("_rescued") or "{}")
        for name, expected in (record or {}).items():
            assert same(rescued.get(name, row.get(name)), expected), (name, line)
