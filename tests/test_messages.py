"""Tests for message encoding and decoding. The corrupt payloads in this module are synthetic."""

import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, at, collect_rows
from tests.invented import make_df
from tickloom import schemas
from tickloom.operators import messages
from tickloom.queries import messages as queries
from tickloom.schemas import MESSAGE_FIELDS, QUOTE_COLUMNS
from tickloom.sources.appends import ParquetTable
from tickloom.sources.tables import open_raw_table
from tickloom.streaming import repairs

VALID_PAYLOAD = (
    b'{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00-05:00", '
    b'"open": 10.0, "high": 10.5, "low": 9.5, "close": 10.25, "volume": 1200}'
)
SENT_AT = at("2024-03-11 23:59:59")


def payload_with_value(old: bytes, new: bytes) -> bytes:
    return VALID_PAYLOAD.replace(old, new)


PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        b" \n" + VALID_PAYLOAD + b"\r\n",
        *(
            payload_with_value(b"10.25", close)
            for close in (
                b"null",
                b"NaN",
                b'"NaN"',
                b"-Infinity",
                b"7",
                b"1e2",
                b"9" * 40,
            )
        ),
        payload_with_value(b"1200", b"-9223372036854775808"),
        payload_with_value(b"2024-01-02", b"oops"),
        payload_with_value(b"AAA", "\U0001f4c8".encode() * 20),
        payload_with_value(b"AAA", b'INF \\" +Infinity'),
        payload_with_value(
            b"}", b', "meta": {"close": "n/a", "a": 1, "a": [{}]}, "seal": 1}'
        ),
        payload_with_value(b"{", b'{"close": "first", "volume": 0.5, '),
    ],
    "malformed": [
        *(
            None,
            b"",
            b"null",
            b"7",
            b"[" + VALID_PAYLOAD + b"]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + b" x",
            VALID_PAYLOAD + VALID_PAYLOAD,
            VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        ),
        VALID_PAYLOAD + b',{"seal":"1"}]',
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        VALID_PAYLOAD.replace(b'"', b"'"),
        payload_with_value(b"}", b', "desk": "\xff"}'),
        payload_with_value(b"}", b",}"),
        payload_with_value(b"AAA", b"A\nA"),
        payload_with_value(b"AAA", b"A\\qA"),
        payload_with_value(b'"AAA"', b"7"),
        *(
            payload_with_value(b"10.25", close)
            for close in (
                b'"1.5"',
                b'""',
                b"true",
                b"[1]",
                b"+INF",
                b'"INF"',
                b"01",
                b".5",
            )
        ),
        *(
            payload_with_value(b"1200", volume)
            for volume in (b"1.0", b"1e3", b'"12"', b"NaN", b"9223372036854775808")
        ),
        payload_with_value(b"}", b', "close": "last"}'),
        b'{"volume": 1.5}',
    ],
    "missing_key": [
        b"{}",
        payload_with_value(b'"close"', b'"Close"'),
        b'{"symbol": "' + b"A" * 21 + b'"}',
    ],
    "too_long": [
        payload_with_value(b"AAA", b"A" * 21),
        payload_with_value(b"-05:00", b"x" * 32),
    ],
}


def records(spark, payloads: list[bytes | None]):
    return make_df(
        spark,
        [(message_id, SENT_AT, payload) for message_id, payload in enumerate(payloads)],
        schemas.TOPIC_RECORDS,
    )


def assert_decoded_like_python(spark, payloads: list[bytes | None]) -> None:
    decoded_df = messages.decode_message(records(spark, payloads)).orderBy("message_id")
    for payload, (reason, *values) in zip(
        payloads, collect_rows(decoded_df.select("reason", *QUOTE_COLUMNS)), strict=True
    ):
        assert repr(reason or tuple(values)) == repr(
            brute_force.decode(payload)
        ), payload


def test_decode_assigns_expected_reject_reason(spark):
    cases = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    payloads = [payload for payload, _ in cases]
    decoded_df = messages.decode_message(records(spark, payloads)).orderBy("message_id")
    assert collect_rows(decoded_df.select("payload", "reason")) == cases
    assert_decoded_like_python(spark, payloads)


def test_fuzzed_payloads_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        b"",
        *(bytes([byte]) for byte in b'{}[]",:\\ 0.e-+\t\x00\xc3'),
        b"null",
        b"NaN",
        b'"a":',
        b"\\u0041",
    ]
    payloads = []
    for _ in range(6000):
        payload = rng.choice(PAYLOADS_BY_REASON[None])
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.choice([0, 1, 1, 5]) :]
            )
        payloads.append(payload)
    assert_decoded_like_python(spark, payloads)
    assert_same_rows(
        messages.message_schema_drift(records(spark, payloads)),
        expected_field_stats(collect_rows(records(spark, payloads))),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(max_size=20),
            st.none() | st.floats(),
            st.integers(-(2**63), 2**63 - 1),
        ),
        min_size=30,
        max_size=60,
    )
)
def test_encode_decode_round_trip(spark, values):
    bars = [
        (symbol, at("2024-03-11 13:30:00.5"), price, math.inf, math.nan, None, volume)
        for symbol, price, volume in values
    ]
    encoded_df = messages.encode_message(
        messages.bar_to_message(make_df(spark, bars, schemas.BARS))
    )
    assert all(
        list(json.loads(text)) == list(MESSAGE_FIELDS)
        for (text,) in encoded_df.collect()
    )
    decoded_df = messages.decode_message(
        encoded_df.select(F.col("value").cast("binary").alias("payload"))
    )
    expected = [(bar[0], "2024-03-11 09:30:00-04:00", *bar[2:], None) for bar in bars]
    assert_same_rows(decoded_df.drop("payload"), expected, tolerance=0)


def expected_field_stats(topic_rows: list[tuple]) -> list[tuple]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    field_occurrences = [
        (sent_at.date(), key, json_types.get(type(value), "null"), message_id)
        for message_id, sent_at, payload in topic_rows
        for key, value in (brute_force.parse_json_object(payload) or {}).items()
    ]
    groups = brute_force.group_rows(field_occurrences, key=lambda row: row[:3])
    return [
        (*key, len(rows), min(row[3] for row in rows), key[1] in MESSAGE_FIELDS)
        for key, rows in groups.items()
    ]


def test_sample_topic_schema_drift_matches_reference(spark, sample_dir):
    assert_same_rows(
        queries.message_schema_drift(spark, sample_dir),
        expected_field_stats(brute_force.table(sample_dir, "quote_messages")),
    )


def test_every_sample_message_is_ingested_or_rejected(spark, sample_dir):
    outcomes = [
        (message_id, brute_force.decode(payload))
        for message_id, _, payload in brute_force.table(sample_dir, "quote_messages")
    ]
    ingested_df = queries.ingest_quotes(spark, sample_dir)
    assert ingested_df.where(F.col("ingest_at").isNull()).isEmpty()
    assert_same_rows(
        ingested_df.drop("ingest_at"),
        [outcome for _, outcome in outcomes if isinstance(outcome, tuple)],
        tolerance=0,
    )
    assert_same_rows(
        queries.ingest_rejects(spark, sample_dir),
        [row for row in outcomes if isinstance(row[1], str)],
    )


def test_only_supported_repairs_are_applied_and_ingested_exactly_once(
    spark, tmp_path, stop_at_each_rename
):
    valid_row = ("AAA", "2024-01-02 09:30:00-05:00", 10.0, 10.5, 9.5, 10.25, 1200)
    repairable = {
        payload_with_value(b'"symbol"', b'"SYMBOL"'): valid_row,
        payload_with_value(
            b'"close": 10.25', b'"close": "x", "Close": "010.25"'
        ): valid_row,
        payload_with_value(b"10.25", b'"-7"'): (*valid_row[:5], -7.0, 1200),
        payload_with_value(b"1200", b"1200.9"): valid_row,
        payload_with_value(b"1200", b"-1.2009e3"): (*valid_row[:6], -1200),
        payload_with_value(b"1200", b"9007199254740993.5"): (
            *valid_row[:6],
            9007199254740993,
        ),
        payload_with_value(b"1200", b"0.5").replace(b"10.25", b"NaN"): (
            *valid_row[:5],
            math.nan,
            0,
        ),
    }
    unrepairable = [
        None,
        b"",
        b"[]",
        VALID_PAYLOAD[:40],
        b"\xff" + VALID_PAYLOAD,
        payload_with_value(b"AAA", b"A" * 21),
    ]
    unrepairable += [
        payload_with_value(b"10.25", price)
        for price in (b'"1e3"', b'" 1"', b'"1."', b"[1.5]", b"{}")
    ]
    unrepairable += [
        payload_with_value(b"1200", volume)
        for volume in (b'"12"', b"NaN", b"9223372036854775808", b"1e999999999")
    ]
    rejects = [
        (message_id, SENT_AT, payload, "malformed")
        for message_id, payload in enumerate([*repairable, *unrepairable])
    ]
    rejects_table = ParquetTable(spark, f"{tmp_path}/rejects", schemas.REJECTS)
    raw_table = open_raw_table(spark, f"{tmp_path}/raw")
    rejects_table.append_once(make_df(spark, rejects, schemas.REJECTS), "flush")

    stop_at_each_rename(
        lambda: repairs.repair_rejected_messages(
            rejects_table, raw_table, f"{tmp_path}/job"
        ).awaitTermination()
    )
    assert_same_rows(raw_table.read().drop("ingest_at"), repairable.values())
    expected_outcomes = [
        (
            ("repaired", *repairable[row[2]])
            if row[2] in repairable
            else ("rejected", *[None] * 7)
        )
        for row in rejects
    ]
    outcomes_df = ParquetTable(
        spark, f"{tmp_path}/job/outcomes", repairs.REPAIRS_SCHEMA
    ).read()
    assert_same_rows(
        outcomes_df,
        [
            row + outcome
            for row, outcome in zip(rejects, expected_outcomes, strict=True)
        ],
    )


def test_every_rejected_sample_message_has_repair_outcome(spark, sample_dir):
    topic_rows = brute_force.table(sample_dir, "quote_messages")
    outcomes = collect_rows(queries.repair_rejected_messages(spark, sample_dir))
    rejected_ids = [
        row[0] for row in topic_rows if isinstance(brute_force.decode(row[2]), str)
    ]
    assert sorted(row[0] for row in outcomes) == sorted(rejected_ids)
    assert {row[1] for row in outcomes} == {"repaired", "rejected"}
