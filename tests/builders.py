"""Builders for test input rows and tables. All names and addresses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from guestlist.schema import FAMILIES, FIELDS

START = datetime(2024, 5, 5, 23, 30, tzinfo=UTC)
FIRST_BATCH = 171_495_180

_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}

SCHEMAS = {
    "rsvp_messages": pa.schema(
        {
            "seq": pa.int64(),
            "arrived_at": pa.timestamp("us", "UTC"),
            "payload": pa.string(),
        }
    ),
    "rsvp_archive": pa.schema(
        {"seq": pa.int64()} | {field.name: _TYPES[field.type] for field in FIELDS}
    ),
    "archive_lines": pa.schema(
        {"line_seq": pa.int64(), "file_path": pa.string(), "line": pa.string()}
    ),
    "rsvp_store": pa.schema(
        {"rowkey": pa.string()}
        | {
            f"cf_{name}": pa.struct({f.qualifier: pa.string() for f in fields})
            for name, fields in FAMILIES.items()
        }
    ),
}


def message(seq: int, payload: dict | str | None, after_ms: int = 0) -> dict:
    """Build a message that arrives ``after_ms`` milliseconds after `START`."""
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "seq": seq,
        "arrived_at": START + timedelta(milliseconds=after_ms),
        "payload": raw_payload,
    }


def group(*topics: str, **fields: object) -> dict:
    """Build the group object for a message payload."""
    return {
        "group_country": "us",
        "group_topics": [{"topic_name": topic} for topic in topics],
    } | fields


def record(seq: int, **fields: object) -> dict:
    """Build an archive row for a "yes" RSVP with an ID derived from ``seq``. ``fields`` overrides the defaults."""
    return {
        "seq": seq,
        "id": f"r{seq}",
        "mtime": "2024-01-05T12:00:00Z",
        "response": "yes",
        "guests": 0,
        "visibility": "public",
        "venue_id": "v1",
        "venue_name": "Hall",
        "venue_lon": -74.0,
        "venue_lat": 40.75,
        "event_id": "e1",
        "event_name": "Talk",
        "event_time": "2024-01-10T18:00:00Z",
        "event_url": "https://example.org/e1",
        "mem_id": "m1",
        "mem_name": "Member 1",
        "group_id": "g1",
        "group_name": "Group 1",
        "group_topics": "Open Data",
        "group_lon": -74.0,
        "group_lat": 40.7,
        "group_city": "Harbour",
        "group_state": "NY",
        "group_country": "us",
    } | fields


def to_archive_line(row: dict) -> str:
    """Serialize a record as a tab-separated line."""
    return "\t".join(
        "null" if row[field.name] is None else _to_cell(row[field.name])
        for field in FIELDS
    )


def to_store_row(row: dict) -> dict:
    """Convert a record to a keyed store row."""
    families = {
        f"cf_{name}": {f.qualifier: _to_cell(row[f.name]) for f in fields}
        for name, fields in FAMILIES.items()
    }
    return {"rowkey": row["id"]} | families


def to_iso_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the ISO 8601 format used by the archive."""
    return (
        timestamp.isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
        .replace(".000Z", "Z")
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def publish_messages(topic_dir: Path, messages: Sequence[dict]) -> None:
    """Write messages to a new Parquet file in the directory that simulates the topic."""
    topic_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(list(messages), SCHEMAS["rsvp_messages"])
    pq.write_table(table, topic_dir / f"{len(list(topic_dir.iterdir())):04d}.parquet")


def _to_cell(value: object) -> str | None:
    if isinstance(value, float):
        return str(value).replace("nan", "NaN")
    return None if value is None else str(value)
