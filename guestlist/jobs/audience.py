"""Persisted sketches for counting the distinct members who RSVP."""

from pyspark.sql import DataFrame

from guestlist.operators.sketches import daily_member_sketches
from guestlist.storage.tables import replace_table
from guestlist.storage.workspace import Workspace


def store_member_sketches(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Overwrite ``member_sketches`` with one sketch per country and event day, and return the table."""
    return replace_table(workspace, "member_sketches", daily_member_sketches(records))
