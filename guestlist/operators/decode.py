"""Validation and decoding of raw JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.functions.json import parse_json_strict
from guestlist.functions.times import format_iso_timestamp, parse_epoch_ms
from guestlist.functions.values import nan_if_null, parse_decimal, parse_integer
from guestlist.schema import FIELDS, FLAT_COLUMNS, Field

_NESTED_OBJECTS = ("venue", "event", "member", "group")
_TIME_FIELDS = ("mtime", "event_time")
_VALIDATED_FIELDS = frozenset({"id", "guests", "group_topics", *_TIME_FIELDS})


def decode(messages: DataFrame, columns: Collection[str] = FLAT_COLUMNS) -> DataFrame:
    """Add ``reject_reason`` and the given flat columns to raw messages. The parser skips all other values.

    The flat columns are only meaningful where ``reject_reason`` is null.
    """
    flat_columns = (_flat_column(field) for field in FIELDS if field.name in columns)
    return _validate_messages(messages, columns).select(
        *messages.columns, "reject_reason", *flat_columns
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.where(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation."""
    return decoded.where(F.col("reject_reason").isNotNull())


def flatten_messages(
    messages: DataFrame, columns: Collection[str] = FLAT_COLUMNS
) -> DataFrame:
    """Flatten valid messages into ``seq``, ``arrived_at`` and the given columns."""
    return filter_valid(decode(messages, columns)).select("seq", "arrived_at", *columns)


def decode_nested(messages: DataFrame) -> DataFrame:
    """Decode valid messages into typed, nested records, leaving missing fields and objects null."""

    def get_leaf_columns(parent: str) -> list[Column]:
        return [
            _typed_value(field).alias(field.json_key)
            for field in FIELDS
            if field.json_parent == parent
        ]

    def build_struct(name: str) -> Column:
        return F.when(
            F.col("message")[name].isNotNull(), F.struct(*get_leaf_columns(name))
        )

    return filter_valid(_validate_messages(messages, FLAT_COLUMNS)).select(
        "seq",
        *get_leaf_columns(""),
        build_struct("venue").alias("venue"),
        build_struct("event").alias("event"),
        build_struct("member").alias("member"),
        build_struct("group").alias("host_group"),
    )


def _message_schema(columns: Collection[str]) -> tuple[str, ...]:
    """Return the top-level field definitions of the message schema, pruned to the given flat columns.

    Every leaf is read as a string because producers send both quoted and unquoted numbers.
    """

    def get_leaf_definitions(parent: str) -> list[str]:
        return [
            f"{field.json_key}: {'array<struct<topic_name: string>>' if field.name == 'group_topics' else 'string'}"
            for field in FIELDS
            if field.json_parent == parent and field.name in columns
        ]

    struct_definitions = [
        f"{name}: struct<{', '.join(get_leaf_definitions(name))}>"
        for name in _NESTED_OBJECTS
    ]
    return (*get_leaf_definitions(""), *struct_definitions)


def _validate_messages(messages: DataFrame, columns: Collection[str]) -> DataFrame:
    return messages.select(
        "*",
        _parse_with_reject_reason(_message_schema(_VALIDATED_FIELDS.union(columns))),
    )


@cache
def _parse_with_reject_reason(schema: tuple[str, ...]) -> Column:
    """Return a generator column that emits exactly one row: the parsed ``message`` and its ``reject_reason``.

    The generator blocks predicate pushdown, so downstream filters cannot cause a payload to be parsed again.
    """
    payload = F.col("payload")

    def validate(message: Column) -> Column:
        reason = F.when(message.isNull(), _schema_mismatch_reason(payload)).otherwise(
            _first_validation_error(message)
        )
        return F.struct(message.alias("message"), reason.alias("reject_reason"))

    return F.inline(F.transform(parse_json_strict(payload, schema), validate))


def _first_validation_error(message: Column) -> Column:
    """Return the first validation error for a message that matches the schema, or null if it is valid."""
    topic_names = message["group"]["group_topics"]["topic_name"]
    guests = message["guests"]
    return (
        F.when(message["rsvp_id"].isNull(), "missing_id")
        .when(
            message["group"].isNotNull()
            & (topic_names.isNull() | F.exists(topic_names, F.isnull)),
            "bad_topics",
        )
        .when(
            _is_invalid_timestamp(message["mtime"])
            | _is_invalid_timestamp(message["event"]["time"]),
            "bad_time",
        )
        .when(guests.isNotNull() & parse_integer(guests).isNull(), "bad_guests")
    )


def _schema_mismatch_reason(payload: Column) -> Column:
    """Return the reason a payload does not match the schema. Only these payloads are parsed a second time.

    Leaf fields accept any JSON value, so if the four nested objects are valid, the mismatch is in the topic array.
    """

    def classify_mismatch(partial_message: Column) -> Column:
        return (
            F.when(partial_message.isNull(), "malformed_json")
            .when(partial_message["rsvp_id"].isNull(), "missing_id")
            .otherwise("bad_topics")
        )

    return F.transform(
        parse_json_strict(payload, _message_schema(["id"])), classify_mismatch
    )[0]


def _is_invalid_timestamp(text: Column) -> Column:
    return (text != "") & parse_epoch_ms(text).isNull()


def _typed_value(field: Field) -> Column:
    """Cast a message field to its target type, returning null if it is missing or unparseable."""
    raw_value = F.col(f"message.{field.json_path}")
    if field.name == "group_topics":
        return raw_value["topic_name"]
    if field.name in _TIME_FIELDS:
        return F.when(
            F.col("reject_reason").isNull() & (raw_value != ""),
            raw_value.cast("bigint"),
        )
    if field.type == "double":
        return parse_decimal(raw_value)
    return raw_value.try_cast(field.type)


@cache
def _flat_column(field: Field) -> Column:
    """Build the flat column for a field.

    A missing field defaults to '', NaN or 0, whereas the fields of a missing object default to null or 0.0.
    """
    value = _typed_value(field)
    if field.name == "group_topics":
        value = F.array_join(value, ",")
    elif field.name in _TIME_FIELDS:
        value = format_iso_timestamp(value)
    has_parent = (
        F.col("message")[field.json_parent].isNotNull()
        if field.json_parent
        else F.lit(True)
    )
    if field.type == "int":
        value = F.coalesce(value, F.lit(0))
    elif field.type == "double":
        value = F.when(has_parent, nan_if_null(value)).otherwise(0.0)
    else:
        value = F.when(has_parent, F.coalesce(value, F.lit("")))
    return value.alias(field.name)
