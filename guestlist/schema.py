"""The flat RSVP schema, with each field's mapping to JSON messages and the keyed store."""

from itertools import groupby
from typing import NamedTuple


class Field(NamedTuple):
    """One column of the flat record."""

    name: str
    type: str
    json_path: str
    family: str
    qualifier: str

    @property
    def json_parent(self) -> str:
        """The path of the field's optional parent object; empty for top-level fields."""
        return self.json_path.rpartition(".")[0]

    @property
    def json_key(self) -> str:
        """The field's key within its parent object."""
        return self.json_path.rpartition(".")[2]


# The 23 fields, in the order they appear in an archive line.
FIELDS = (
    Field("id", "string", "rsvp_id", "basic_info", "id"),
    Field("mtime", "string", "mtime", "basic_info", "mtime"),
    Field("response", "string", "response", "basic_info", "response"),
    Field("guests", "int", "guests", "basic_info", "guests"),
    Field("visibility", "string", "visibility", "basic_info", "visibility"),
    Field("venue_id", "string", "venue.venue_id", "venue", "id"),
    Field("venue_name", "string", "venue.venue_name", "venue", "name"),
    Field("venue_lon", "double", "venue.lon", "venue", "lon"),
    Field("venue_lat", "double", "venue.lat", "venue", "lat"),
    Field("event_id", "string", "event.event_id", "event", "id"),
    Field("event_name", "string", "event.event_name", "event", "name"),
    Field("event_time", "string", "event.time", "event", "time"),
    Field("event_url", "string", "event.event_url", "event", "url"),
    Field("mem_id", "string", "member.member_id", "member", "id"),
    Field("mem_name", "string", "member.member_name", "member", "name"),
    Field("group_id", "string", "group.group_id", "group", "id"),
    Field("group_name", "string", "group.group_name", "group", "name"),
    Field("group_topics", "string", "group.group_topics", "group", "topics"),
    Field("group_lon", "double", "group.group_lon", "group", "lon"),
    Field("group_lat", "double", "group.group_lat", "group", "lat"),
    Field("group_city", "string", "group.group_city", "group", "city"),
    Field("group_state", "string", "group.group_state", "group", "state"),
    Field("group_country", "string", "group.group_country", "group", "country"),
)

FLAT_COLUMNS = tuple(field.name for field in FIELDS)
VALUE_COLUMNS = FLAT_COLUMNS[1:]
CITY_COLUMNS = ("group_country", "group_state", "group_city")
FAMILIES = {
    family: tuple(fields)
    for family, fields in groupby(FIELDS, key=lambda field: field.family)
}

FLAT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
RECORD_SCHEMA = (
    "topic_partition int, topic_offset bigint, arrived_at timestamp, payload string"
)
POSITION_TYPE = "struct<clock: bigint, topic_partition: int, topic_offset: bigint>"
LINE_SCHEMA = "line_seq bigint, file_path string, line string"
STORE_SCHEMA = "rowkey string, " + ", ".join(
    f"cf_{family} struct<{', '.join(f'{field.qualifier}: string' for field in fields)}>"
    for family, fields in FAMILIES.items()
)
