"""Test JSON and CSV decoding against the standard library. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import as_multiset
from waybill import schemas
from waybill.analytics.file_audits import infer_column_types, profile_json_fields
from waybill.functions import json_values
from waybill.operators.decoding import decode_messages
from waybill.operators.rows import create_small_table
from waybill.plans.extract import flatten_documents
from waybill.plans.recovery import repair_messages
from waybill.sources.uploads import parse_uploads, read_uploads
from waybill.steps.queries import union_ragged_records


def decode(spark, payloads, schema) -> dict[bytes, tuple]:
    messages = create_small_table(
        spark, ([payload] for payload in payloads), "payload binary"
    )
    return {
        bytes(row[0]): tuple(row[1:])
        for row in decode_messages(messages, schema).collect()
    }


def reference_rejection_reason(payload: bytes) -> str | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json" if payload else "empty"
    if not isinstance(value, dict):
        return "not_object"
    order_id = value.get("order_id")
    is_valid_id = order_id is None or (
        type(order_id) is int and -(2**63) <= order_id < 2**63
    )
    return None if is_valid_id else "bad_type"


def test_message_rejection_matches_strict_json_parser(spark):
    numbers = [
        "5.0",
        "5e0",
        '"5"',
        '""',
        "true",
        "[5]",
        "-0",
        "05",
        "NaN",
        2**63,
        -(2**63),
        10**40,
    ]
    payloads = [f'{{"order_id": {number}}}'.encode() for number in numbers]
    payloads += [b"", b" ", b"{} x", b"{}{}", b"{},{}", b"{}]", b"{},1]", b" \n{}\t"]
    payloads += [b"null", b"[]", b'{"order_id": "x", "order_id": 1}']
    payloads += [
        b"\xef\xbb\xbf{}",
        b'{"a": "\xff"}',
        b"{'a': 1}",
        b'{"a": 1,}',
        b'"{}"',
        b"{}\0",
    ]
    rng = random.Random(1)
    valid_payload = '{"order_id": 12, "a": [1.5, {"b": null}], "ts": "é\\n"}'.encode()
    for _ in range(3000):
        offset = rng.randrange(len(valid_payload) + 1)
        noise = rng.choices(b'{}[]",:\\ e.-01\t\xc3', k=2)
        n_inserted = rng.randrange(3)
        n_deleted = rng.randrange(3)
        payloads.append(
            valid_payload[:offset]
            + bytes(noise[:n_inserted])
            + valid_payload[offset + n_deleted :]
        )
    decoded = decode(spark, payloads, schemas.STATUS_EVENT)
    assert {p: row[-1] for p, row in decoded.items()} == {
        p: reference_rejection_reason(p) for p in payloads
    }


def test_fuzzed_standard_layout_messages_match_reference_parser(spark):
    rng = random.Random(1)
    valid_payload = b'{"order_id": 123456789012345678, "courier_id": "K1", "status": "a", "ts": "b"}'
    payloads = set()
    for _ in range(3000):
        offset = rng.randrange(len(valid_payload))
        noise = rng.choice(b'{}",:\\ e.-09\t\x7f\xff')
        payloads.add(
            valid_payload[:offset]
            + bytes([noise])
            + valid_payload[offset + rng.randrange(2) :]
        )
    decoded = decode(spark, payloads, schemas.STATUS_EVENT)
    assert {p: row[-1] for p, row in decoded.items()} == {
        p: reference_rejection_reason(p) for p in payloads
    }
    for payload in (p for p in payloads if not reference_rejection_reason(p)):
        fields = json.loads(payload)
        assert decoded[payload][:-1] == tuple(
            map(fields.get, schemas.STATUS_EVENT.names)
        )


def test_whitespace_does_not_affect_number_parsing(spark):
    numbers = [
        "-0",
        "-0.0",
        "0.1",
        "51.123456",
        "123456789012345678.123456789012345678",
    ]
    payloads = [
        f'{{"courier_id": "K", "lat": {n}, "lon": 1, "ts": "t"}}'.encode()
        for n in numbers
    ]
    decoded = decode(
        spark, payloads + [b" " + payload for payload in payloads], schemas.PING
    )
    assert [repr(decoded[p]) for p in payloads] == [
        repr(decoded[b" " + p]) for p in payloads
    ]


def test_fields_match_by_exact_name_and_last_duplicate_key_wins(spark):
    expected = {
        b"{}": (None, None, None, None, None),
        b'{"lat": "x", "lat": 1, "LON": 2, "ts": ""}': (None, 1.0, None, None, None),
        b'{"courier_id": 7, "ts": [true], "l\\u006fn": 1e2}': (
            "7",
            None,
            100.0,
            "[true]",
            None,
        ),
        b'{"courier_id": " k ", "lat": "1.5", "lon": -0.1}': (
            " k ",
            None,
            -0.1,
            None,
            "bad_type",
        ),
        b'{"courier_id": 5.0, "ts": {"b": 1, "a": 2}}': (
            "5.0",
            None,
            None,
            '{"b":1,"a":2}',
            None,
        ),
        b'{"courier_id":"a: b}","lat":-1,"lon": 0.10, "ts": "t"}': (
            "a: b}",
            -1.0,
            0.1,
            "t",
            None,
        ),
        b'{"courier_id": 1, "courier_id": 2, "ts": 1, "ts": null}': (
            "2",
            None,
            None,
            None,
            None,
        ),
        b'[{"lat": 1}]': (None, None, None, None, "not_object"),
    }
    assert decode(spark, expected, schemas.PING) == expected


def test_reads_string_fields_without_reparsing_message(spark):
    expected = {
        '{"a": "K1"}': "K1",
        '{"a": "5.0"}': "5.0",
        '{"a": ""}': None,
        "{}": None,
        None: None,
    }
    messages = create_small_table(spark, zip(expected), "source string").repartition(2)
    value = json_values.get_json_field(F.parse_json("source"), "a")
    raise_if_evaluated = F.raise_error("source").cast("string")
    actual = messages.select(
        "source", json_values.as_source_text(value, raise_if_evaluated, "a")
    )
    assert as_multiset(actual) == as_multiset(expected.items())


def test_repairs_only_unambiguous_errors(spark):
    repairable = {
        b'[{"lat": 1}]': ("unwrapped", '{"lat": 1}'),
        b"{'lat': 1}": ("double_quoted", '{"lat": 1}'),
        b'{"lat": "-1.5", "ts": "7"}': ("unquoted_numbers", '{"lat": -1.5, "ts": "7"}'),
    }
    ambiguous = [
        b"[{}, {}]",
        b'{"lat": "1.2.3"}',
        b"{'ts': 'o\\'clock'}",
        b'[{"ts": "\xff"}]',
        b"{",
    ]
    rejected = create_small_table(
        spark, ([p] for p in [*repairable, *ambiguous]), "payload binary"
    )
    assert as_multiset(repair_messages(rejected, schemas.PING)) == as_multiset(
        repairable.values()
    )


def test_json_profile_counts_only_top_level_fields(spark):
    records = [
        '{"a": 1, "a": "x", "b": {"c": 1}}',
        '{"a": 1e3, "A": null, "": []}',
        "[1]",
        "{",
    ]
    profile = profile_json_fields(
        {"d": create_small_table(spark, ([r] for r in records), "payload string")}
    )
    expected = [
        ("a", "string"),
        ("b", "object"),
        ("a", "number"),
        ("A", "null"),
        ("", "array"),
    ]
    assert as_multiset(profile) == as_multiset(
        ("d", name, json_type, 1) for name, json_type in expected
    )


def test_flattened_schema_is_union_of_document_keys(spark):
    documents = [
        '{"_id": 1, "tags": ["a"], "name": " x "}',
        '{"item_id": 12345678901.0}',
        "7",
    ]
    flattened = flatten_documents(
        create_small_table(spark, ([doc] for doc in documents), "doc string")
    )
    assert flattened.columns == ["item_id", "name", "tags"]
    assert as_multiset(flattened) == as_multiset(
        [(None, " x ", '["a"]'), ("12345678901.0", None, None)]
    )


def test_flattening_preserves_all_document_values(spark, data_dir):
    def format_cell(value):
        return str(value).lower() if isinstance(value, bool | int | float) else value

    def to_canonical_json(cells: dict) -> str:
        return json.dumps(
            {k: v for k, v in cells.items() if v not in (None, "")}, sort_keys=True
        )

    def parse_nested_json(cell):
        return json.loads(cell) if cell and cell[0] in "[{" else cell

    expected = Counter()
    for text in pq.read_table(f"{data_dir}/inventory_docs.parquet")["doc"].to_pylist():
        if reference_rejection_reason(text.encode()) is None:
            cells = {
                key: format_cell(value)
                for key, value in parse_nested_json(text).items()
                if key != "_id"
            }
            expected[to_canonical_json(cells)] += 1
    flattened = union_ragged_records(spark, data_dir).withColumnRenamed(
        "Name_2", "Name"
    )
    rows = flattened.toArrow().to_pylist()
    assert (
        Counter(
            to_canonical_json({k: parse_nested_json(v) for k, v in row.items()})
            for row in rows
        )
        == expected
    )


def test_upload_parsing_matches_csv_module(spark):
    rng = random.Random(1)
    fragments = ["a", "é ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    bodies = [
        'ts,x,"status"\n' + "".join(rng.choices(fragments, k=20)) for _ in range(500)
    ]
    bodies.append('ts\n"' + 'long ""field"",\n' * 5000 + '"')
    files = [(f"d/status/{index}.csv", body) for index, body in enumerate(bodies)]
    expected = [
        (path, None, None, record.get("status") or None, record["ts"] or None)
        for path, body in files
        for record in csv.DictReader(io.StringIO(body, newline=""))
    ]
    uploads = create_small_table(spark, files, "file_path string, body string")
    assert as_multiset(
        parse_uploads(uploads, "status", schemas.STATUS_EVENT)
    ) == as_multiset(expected)


def test_infers_column_types_from_files_on_disk(spark, tmp_path):
    upload_dir = tmp_path / "depot 1" / "orders"
    upload_dir.mkdir(parents=True)
    records = ["+1,2147483648,1,2024-01-01,TRUE, 1", ",1,.5e3,2024-01-01T10:00Z,false"]
    (upload_dir / "x.csv").write_text("\n".join(["a,b,c,d,e,f,g", *records]))
    inferred = infer_column_types(read_uploads(spark, str(tmp_path)), "orders").orderBy(
        "column_no"
    )
    expected_types = [
        "int",
        "bigint",
        "double",
        "timestamp",
        "boolean",
        "string",
        "string",
    ]
    expected = zip(expected_types, [1, 2, 2, 2, 2, 1, 0])
    assert [(row.inferred_type, row.filled) for row in inferred.collect()] == list(
        expected
    )
    assert inferred.first().file_path == "depot 1/orders/x.csv"
