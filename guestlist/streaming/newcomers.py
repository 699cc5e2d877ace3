"""Detects members who RSVP to a group for the first time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.functions.values import is_non_empty
from guestlist.operators.decode import flatten_messages
from guestlist.storage.keyed import KeyedTable
from guestlist.storage.receipts import Delivery
from guestlist.storage.tables import DeliveryTable
from guestlist.storage.workspace import Workspace
from guestlist.streaming.job import DeliveryJob

_MEMBERSHIP_KEY_COLUMNS = ["group_id", "mem_id"]


class GroupNewcomers(DeliveryJob):
    """Appends the first message for each (group, member) pair not found in ``archive`` to ``group_newcomers``.

    The membership table is seeded once with the archive's distinct pairs. Each delivery looks up only its own members.
    """

    def __init__(self, workspace: Workspace, archive: DataFrame | None = None):
        super().__init__(workspace, "group_newcomers")
        self._memberships = KeyedTable(
            workspace,
            "memberships",
            "group_id string, mem_id string, is_archived boolean",
            {"is_archived": "max(is_archived)"},
            lookup_by="mem_id",
        )
        self._newcomers = DeliveryTable(
            workspace,
            "group_newcomers",
            "group_id string, mem_id string, seq bigint, arrived_at timestamp, response string, seen_elsewhere boolean",
        ).register()
        if archive is not None:
            memberships_df = (
                archive.where(is_non_empty("mem_id"))
                .select(*_MEMBERSHIP_KEY_COLUMNS)
                .distinct()
            )
            self._memberships.seed(
                memberships_df.withColumn("is_archived", F.lit(True))
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return flatten_messages(messages, [*_MEMBERSHIP_KEY_COLUMNS, "response"]).where(
            is_non_empty("group_id") & is_non_empty("mem_id")
        )

    def write(self, delivery: Delivery) -> None:
        existing_df = self._memberships.lookup(delivery.rows, before=delivery.number)
        members_df = existing_df.groupBy("mem_id").agg(
            F.max("is_archived").alias("seen_elsewhere")
        )
        earliest_exprs = (
            F.min_by(name, "seq").alias(name)
            for name in ("seq", "arrived_at", "response")
        )
        new_pairs_df = (
            delivery.rows.groupBy(*_MEMBERSHIP_KEY_COLUMNS)
            .agg(*earliest_exprs)
            .join(existing_df, _MEMBERSHIP_KEY_COLUMNS, "left_anti")
        )
        newcomers_df = new_pairs_df.join(members_df, "mem_id", "left").fillna(
            {"seen_elsewhere": False}
        )
        self._newcomers.append(newcomers_df, delivery.number)
        inserted_df = self._newcomers.read_deliveries([delivery.number])
        self._memberships.upsert(
            inserted_df.withColumn("is_archived", F.lit(False)), delivery.number
        )

    def result(self) -> DataFrame:
        return self._newcomers.read()
