"""Schema drift detection: profile the keys and value types observed in raw messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.functions.json import parse_json_strict
from guestlist.functions.values import digest, once
from guestlist.schema import FIELDS
from guestlist.session import overridden

_OBJECT = "map<string, variant>"


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per key path (up to two levels deep) and JSON type, and flag the paths the decoder reads.

    Messages have few distinct schemas, so they are counted per schema and only one sample of each is inspected.
    """
    json_objects = messages.where(parse_json_strict(F.col("payload"))[0].isNotNull())
    parsed = json_objects.select(
        "seq", once(F.from_json("payload", "variant")).alias("value")
    )
    schemas = parsed.groupBy(digest(F.schema_of_variant("value"))).agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.any_value("value").alias("example"),
    )
    # Count each message once per path and type, even if a dotted key collides with a nested path.
    entries = F.map_entries(F.col("example").try_cast(_OBJECT))
    fields = F.array_distinct(F.flatten(F.transform(entries, _field_with_children)))
    profile = (
        schemas.select("messages", "first_seq", F.inline(fields))
        .groupBy("path", "json_type")
        .agg(F.sum("messages").alias("messages"), F.min("first_seq").alias("first_seq"))
    )
    known_paths = {field.json_path for field in FIELDS} | {
        field.json_parent for field in FIELDS
    } - {""}
    # Duplicate keys are valid JSON. Keep the last value, as the decoder does.
    with overridden(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            profile.withColumn("in_schema", F.col("path").isin(sorted(known_paths)))
        )


def _field_with_children(entry: Column) -> Column:
    """Describe a top-level field, followed by its child fields if it is an object."""

    def describe_child(child: Column) -> Column:
        return _describe_field(
            F.concat(entry["key"], F.lit("."), child["key"]), child["value"]
        )

    children = F.transform(
        F.map_entries(entry["value"].try_cast(_OBJECT)), describe_child
    )
    return F.concat(
        F.array(_describe_field(entry["key"], entry["value"])),
        F.coalesce(children, F.array()),
    )


def _describe_field(path: Column, value: Column) -> Column:
    type_by_prefix = {
        '"': "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    first_character = F.substring(F.coalesce(F.to_json(value), F.lit("null")), 1, 1)
    json_type = F.lit(["number", *type_by_prefix.values()])[
        F.instr(F.lit("".join(type_by_prefix)), first_character)
    ]
    return F.struct(path.alias("path"), json_type.alias("json_type"))
