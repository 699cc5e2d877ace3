"""Tests for validating and decoding hand-written messages. The invalid payloads are synthetic."""

import json
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from guestlist.operators.decode import decode, decode_nested, flatten_messages
from guestlist.operators.drift import profile_fields
from guestlist.schema import FLAT_COLUMNS
from tests.builders import make_df, group, message
from tests.comparing import assert_same_rows

# Payloads that would close and reopen an enclosing JSON array if concatenated into it.
JSON_INJECTION_PAYLOADS = (
    '{"rsvp_id":1}],"x":[1',
    '{"rsvp_id":1}],"closed":true} junk',
    '],"values":[{"rsvp_id":2}',
)

PAYLOADS_BY_REJECT_REASON = {
    "malformed_json": [
        *(
            None,
            "",
            " ",
            "{bad",
            "[]",
            "null",
            "42",
            '"text"',
            '[{"rsvp_id":1}]',
            "{'rsvp_id':1}",
        ),
        *(
            '{"rsvp_id":1} x',
            '{"rsvp_id":1}}',
            '{"rsvp_id":1},{"rsvp_id":2}',
            '{"rsvp_id":1,"guests":NaN}',
        ),
        *(
            '{"rsvp_id":1,"venue":"x"}',
            '{"rsvp_id":1,"event":""}',
            '{"rsvp_id":1,"member":[]}',
            '{"group":5}',
        ),
        '{"rsvp_id":1,"group":{"group_topics":["a"]},"venue":1}',
        *JSON_INJECTION_PAYLOADS,
    ],
    "missing_id": [
        "{}",
        '{"rsvp_id":null}',
        '{"RSVP_ID":1}',
        '{"a":{"rsvp_id":1}}',
        '{"group":{"group_topics":1}}',
    ],
    "bad_topics": [
        '{"rsvp_id":1,"group":{},"mtime":"soon"}',
        '{"rsvp_id":1,"group":{"group_topics":"a"}}',
        '{"rsvp_id":1,"group":{"group_topics":{"topic_name":"a"}}}',
        '{"rsvp_id":1,"group":{"group_topics":["a"]}}',
        '{"rsvp_id":1,"group":{"group_topics":[null]}}',
        '{"rsvp_id":1,"group":{"group_topics":[{"topic_name":"a"},{"topic_name":null}]}}',
    ],
    "bad_time": [
        '{"rsvp_id":1,"mtime":"yesterday","guests":"two"}',
        '{"rsvp_id":1,"mtime":1.0}',
        '{"rsvp_id":1,"mtime":" 1"}',
        '{"rsvp_id":1,"mtime":253402300800000}',
        '{"rsvp_id":1,"event":{"time":-62135596800001}}',
        '{"rsvp_id":1,"event":{"time":99999999999999999999}}',
    ],
    "bad_guests": [
        f'{{"rsvp_id":1,"guests":{value}}}'
        for value in ("1.0", '""', "true", "2147483648", '"1\\n"')
    ],
    None: [
        '{"rsvp_id":""}',
        ' {\n"rsvp_id" : 13 }\n',
        '{"rsvp_id":1,"venue":null,"guests":null,"mtime":""}',
        '{"rsvp_id":1,"guests":"+007","venue":{"lon":"unknown"},"group":{"group_topics":[]},"extra":[{}]}',
    ],
}


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        "rsvp_messages",
        (message(seq, payload) for seq, payload in enumerate(payloads)),
    )


@pytest.mark.parametrize(
    "columns", [FLAT_COLUMNS, ()], ids=["all columns", "no columns"]
)
def test_reject_reason_is_first_failed_validation(spark, columns):
    expected = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    ]
    decoded_df = decode(
        make_messages_df(spark, *(payload for payload, _ in expected)), columns
    )
    assert_same_rows(decoded_df.select("payload", "reject_reason"), expected)


def test_malformed_json_detection_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = Random(5)
    valid_tokens = [
        "{",
        '"rsvp_id"',
        ":",
        "1",
        ",",
        '"a"',
        ":",
        "[",
        "{",
        "}",
        ",",
        "null",
        "]",
        "}",
    ]
    payloads = []
    for _ in range(3_000):
        tokens = list(valid_tokens)
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(tokens), rng.randrange(len(tokens))])
            noise = rng.choices(
                [*valid_tokens, '],"b":[', "]}", " ", "\n", '"', "\\", "0", "/**/"],
                k=rng.randrange(3),
            )
            tokens[position : position + rng.randrange(2)] = noise
        payloads.append("".join(tokens))
    result_df = decode(make_messages_df(spark, *payloads), ()).selectExpr(
        "payload", "reject_reason <=> 'malformed_json'"
    )
    assert_same_rows(
        result_df, [(payload, not is_json_object(payload)) for payload in payloads]
    )


def test_missing_objects_and_missing_fields_have_different_defaults(spark):
    empty_objects = {
        "rsvp_id": "2",
        "venue": {},
        "event": {},
        "member": {},
        "group": {"group_topics": []},
    }
    nan = math.nan
    assert_same_rows(
        flatten_messages(make_messages_df(spark, {"rsvp_id": 1}, empty_objects)).select(
            *FLAT_COLUMNS
        ),
        [
            (
                "1",
                "",
                "",
                0,
                "",
                None,
                None,
                0.0,
                0.0,
                *[None] * 9,
                0.0,
                0.0,
                None,
                None,
                None,
            ),
            ("2", "", "", 0, "", "", "", nan, nan, *[""] * 9, nan, nan, "", "", ""),
        ],
    )


def test_timestamps_are_formatted_in_utc_and_omit_zero_millis(spark):
    expected_by_millis = {
        1637000000120: "2021-11-15T18:13:20.120Z",
        "1637000000000": "2021-11-15T18:13:20Z",
        1710037800100: "2024-03-10T02:30:00.100Z",
        -1: "1969-12-31T23:59:59.999Z",
        -62135596800000: "0001-01-01T00:00:00Z",
        253402300799999: "9999-12-31T23:59:59.999Z",
        "": "",
    }
    records_df = flatten_messages(
        make_messages_df(
            spark, *({"rsvp_id": 1, "mtime": millis} for millis in expected_by_millis)
        )
    )
    assert [row.mtime for row in records_df.orderBy("seq").collect()] == list(
        expected_by_millis.values()
    )


def test_only_plain_numbers_parse_as_coordinates(spark):
    values = ["-73.99", 5, "1e-4", -0.0, "1.5d", " 1.5", "inf", "", True]
    records_df = flatten_messages(
        make_messages_df(
            spark, *({"rsvp_id": 1, "venue": {"lon": value}} for value in values)
        )
    )
    assert_same_rows(
        records_df.select("seq", "venue_lon"),
        enumerate([-73.99, 5.0, 1e-4, -0.0, *[math.nan] * 5]),
    )


def test_decoding_ignores_key_order_and_whitespace(spark):
    payload = {
        "rsvp_id": "1",
        "member": {"member_name": ' "Zoë"\t'},
        "group": group("b", "a", "b", group_id=7),
    }
    records_df = flatten_messages(
        make_messages_df(
            spark,
            payload,
            json.dumps(payload, sort_keys=True, indent=2, ensure_ascii=False),
        )
    )
    (row,) = records_df.drop("seq").distinct().collect()
    assert (row.mem_name, row.group_id, row.group_topics) == (' "Zoë"\t', "7", "b,a,b")


def test_nested_decoding_preserves_arrays_and_applies_no_defaults(spark):
    payload = {
        "rsvp_id": 1,
        "mtime": "",
        "venue": {},
        "event": {"time": "5"},
        "group": group("a,b", "c"),
    }
    row = decode_nested(make_messages_df(spark, payload)).first()
    assert (row.mtime, row.guests, row.member, row.event.time) == (None, None, None, 5)
    assert tuple(row.venue) == (None, None, None, None)
    assert row.host_group.group_topics == ["a,b", "c"]


def test_profile_expands_one_level_of_nested_objects(spark):
    payload = {
        "mtime": "5",
        "client": {"os": {"name": "x"}, "beta": False},
        "tags": [{"a": 1}],
        "venue": None,
    }
    profile_df = profile_fields(
        make_messages_df(
            spark,
            "[1]",
            payload,
            {"mtime": 1.5},
            {"mtime": 2},
            "{cut",
            *JSON_INJECTION_PAYLOADS,
        )
    )
    assert_same_rows(
        profile_df,
        [
            ("mtime", "string", 1, 1, True),
            ("mtime", "number", 2, 2, True),
            ("venue", "null", 1, 1, True),
            ("client", "object", 1, 1, False),
            ("client.os", "object", 1, 1, False),
            ("client.beta", "boolean", 1, 1, False),
            ("tags", "array", 1, 1, False),
        ],
    )


def test_profile_includes_objects_with_duplicate_keys(spark):
    profile_df = profile_fields(
        make_messages_df(spark, '{"a":1,"a":2,"b":{"c":"x","c":"y"}}')
    )
    expected = [("a", "number", 1), ("b", "object", 1), ("b.c", "string", 1)]
    assert_same_rows(profile_df.select("path", "json_type", "messages"), expected)


def test_filters_do_not_duplicate_json_parsing(spark, capsys):
    records_df = flatten_messages(make_messages_df(spark, "{}").repartition(2))
    records_df.explain()
    parse_count = capsys.readouterr().out.count("from_json")
    records_df.where(F.col("group_country") == "us").where(
        F.col("guests") > 0
    ).explain()
    assert capsys.readouterr().out.count("from_json") == parse_count
