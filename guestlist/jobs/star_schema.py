"""Star schema for the archive: a narrow fact table with venue, event, member and group dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import run_concurrently
from guestlist.functions.values import digest
from guestlist.operators.combine import join_skewed
from guestlist.schema import FAMILIES, FIELDS, FLAT_COLUMNS
from guestlist.storage.tables import replace_table
from guestlist.storage.workspace import Workspace

FACT_TABLE = "rsvp_facts"
REJOINED_VIEW = "rsvp_details"

_DIMENSIONS = {
    name: fields for name, fields in FAMILIES.items() if fields[0].json_parent
}
_FACT_COLUMNS = ["seq", *(field.name for field in FIELDS if not field.json_parent)]


def build_star_schema(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Overwrite ``rsvp_facts`` and the ``<name>_dimension`` tables, and return the fact table.

    The ``rsvp_details`` view joins them back together. Each dimension has one row per distinct combination of
    attributes, with the smallest ``seq`` at which it occurs as its surrogate key. Later rows therefore never change
    a key, and reverting to earlier attribute values reuses the earlier key.
    """
    run_concurrently(
        workspace.spark,
        *(partial(_write_dimension, workspace, records, name) for name in _DIMENSIONS),
    )
    # Look up surrogate keys by hash to avoid shuffling the wide dimension columns.
    facts = records.select(
        *_FACT_COLUMNS, *map(_dimension_hash, _DIMENSIONS)
    ).distinct()
    for name in _DIMENSIONS:
        facts = join_skewed(
            facts,
            workspace.read(f"{name}_dimension").select(
                _dimension_hash(name), f"{name}_key"
            ),
            name,
        ).drop(name)
    fact_table = replace_table(workspace, FACT_TABLE, facts)
    join_clauses = " ".join(
        f"JOIN {workspace.full_name(f'{name}_dimension')} USING ({name}_key)"
        for name in _DIMENSIONS
    )
    columns = ", ".join(["seq", *FLAT_COLUMNS])
    workspace.register_view(
        REJOINED_VIEW,
        f"SELECT {columns} FROM {workspace.full_name(FACT_TABLE)} {join_clauses}",
    )
    return fact_table


def _write_dimension(workspace: Workspace, records: DataFrame, name: str) -> None:
    dimension = records.groupBy(*_dimension_columns(name)).agg(
        F.min("seq").alias(f"{name}_key")
    )
    replace_table(workspace, f"{name}_dimension", dimension)


def _dimension_columns(name: str) -> list[Column]:
    """Return a dimension's attribute columns. Adding zero normalizes -0.0 to 0.0."""
    fields = _DIMENSIONS[name]
    return [
        (F.col(f.name) + 0.0).alias(f.name) if f.type == "double" else F.col(f.name)
        for f in fields
    ]


def _dimension_hash(name: str) -> Column:
    return digest(F.to_json(F.struct(*_dimension_columns(name)))).alias(name)
