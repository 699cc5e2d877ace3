"""Incrementally maintained directory of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.values import is_non_empty
from guestlist.operators.decode import flatten_messages
from guestlist.operators.state import last_non_null_sql
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob

_DETAIL_COLUMNS = (
    "group_name",
    "group_topics",
    "group_city",
    "group_state",
    "group_country",
)
_COUNT_COLUMNS = ("messages", "event_count", "member_count")


class GroupDirectory(DeliveryJob):
    """Maintains ``group_directory``: each group's latest details and its message, event and member counts.

    A new directory is seeded from ``archive``; messages are then upserted with `load`, or from a stream. The
    events and members already counted are stored in ``group_contacts``, so the distinct counts stay exact
    without rescanning the archive.
    """

    def __init__(self, workspace: Workspace, archive: DataFrame | None = None):
        super().__init__(workspace, "group_directory")
        self._contacts = KeyedTable(
            workspace,
            "group_contacts",
            "group_id string, kind string, contact string, since bigint",
            {"since": "min(since)"},
            lookup_by="contact",
        )
        column_defs = [f"{name} string" for name in ("group_id", *_DETAIL_COLUMNS)]
        column_defs += [f"{name} bigint" for name in (*_COUNT_COLUMNS, "revision")]
        merge_exprs = {
            name: last_non_null_sql(name, "revision") for name in _DETAIL_COLUMNS
        }
        merge_exprs |= {name: f"sum({name})" for name in _COUNT_COLUMNS} | {
            "revision": "max(revision)"
        }
        self._groups = KeyedTable(
            workspace, "group_directory", ", ".join(column_defs), merge_exprs
        ).register()
        if archive is not None and self._groups.last_delivery() is None:
            self._groups.seed(
                self._count_in(archive.where(is_non_empty("group_id")), 0)
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return flatten_messages(
            messages, ["group_id", *_DETAIL_COLUMNS, "event_id", "mem_id"]
        ).where(is_non_empty("group_id"))

    def write(self, delivery: Delivery) -> None:
        self._groups.upsert(
            self._count_in(delivery.rows, delivery.number), delivery.number
        )

    def result(self) -> DataFrame:
        return self._groups.read().drop("revision")

    def _count_in(self, records: DataFrame, delivery: int) -> DataFrame:
        """Store previously unseen contacts, and return each group's latest details and count increments."""
        contacts = records.unpivot(
            "group_id", ["event_id", "mem_id"], "kind", "contact"
        ).where(is_non_empty("contact"))
        distinct_contacts = contacts.distinct().withColumn("since", F.lit(delivery))
        if delivery:
            existing_contacts = self._contacts.lookup(contacts, before=delivery)
            self._contacts.upsert(
                distinct_contacts.join(
                    existing_contacts, contacts.columns, "left_anti"
                ),
                delivery,
            )
        else:
            self._contacts.seed(distinct_contacts)
        contact_counts = (
            self._contacts.written(delivery)
            .groupBy("group_id")
            .agg(
                F.count_if(F.col("kind") == "event_id").alias("event_count"),
                F.count_if(F.col("kind") == "mem_id").alias("member_count"),
            )
        )
        group_updates = _get_latest_details(records).join(
            contact_counts, "group_id", "left"
        )
        return group_updates.fillna(0, list(_COUNT_COLUMNS)).withColumn(
            "revision", F.lit(delivery)
        )


def _get_latest_details(records: DataFrame) -> DataFrame:
    """Return each group's latest non-null details and distinct message count."""
    versions = records.groupBy("group_id", *_DETAIL_COLUMNS).agg(
        F.max("seq").alias("seq")
    )
    details = versions.groupBy("group_id").agg(
        *(F.expr(last_non_null_sql(name)).alias(name) for name in _DETAIL_COLUMNS)
    )
    message_counts = records.groupBy("group_id").agg(
        F.count_distinct("seq").alias("messages")
    )
    return details.join(message_counts, "group_id")
