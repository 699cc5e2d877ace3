"""The keyed store's format: sparse string cells, addressed by row key, column family and qualifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.functions.values import parse_decimal, parse_integer
from guestlist.schema import FAMILIES, FIELDS, Field


def to_cells(records: DataFrame) -> DataFrame:
    """Unpivot flat records into one cell per non-null column. Empty strings are kept."""
    string_values = F.array(*(F.col(field.name).cast("string") for field in FIELDS))
    cells = records.select(
        "seq",
        F.col("id").alias("rowkey"),
        F.posexplode(string_values).alias("field", "value"),
    )
    return cells.where(F.col("value").isNotNull()).select(
        "seq",
        "rowkey",
        F.lit([field.family for field in FIELDS])[F.col("field")].alias("family"),
        F.lit([field.qualifier for field in FIELDS])[F.col("field")].alias("qualifier"),
        "value",
    )


def to_store(records: DataFrame) -> DataFrame:
    """Convert flat records, one per id, to the store export schema. A column family with no cells is null."""

    def build_family_struct(fields: Sequence[Field]) -> Column:
        cells = [
            F.col(field.name).cast("string").alias(field.qualifier) for field in fields
        ]
        return F.when(F.coalesce(*cells).isNotNull(), F.struct(*cells))

    families = (
        build_family_struct(fields).alias(f"cf_{name}")
        for name, fields in FAMILIES.items()
    )
    return records.select(F.col("id").alias("rowkey"), *families)


def flatten_store(store: DataFrame) -> DataFrame:
    """Flatten a store export to the flat record's column names, leaving all values as strings."""
    cells = (
        F.col(f"cf_{field.family}.{field.qualifier}").alias(field.name)
        for field in FIELDS[1:]
    )
    return store.select(F.col("rowkey").alias("id"), *cells)


def store_to_records(store: DataFrame) -> DataFrame:
    """Convert a store export to typed flat records. Malformed numeric values become null."""
    return flatten_store(store).select(
        *(_cast_cell(field).alias(field.name) for field in FIELDS)
    )


def _cast_cell(field: Field) -> Column:
    raw_value = F.col(field.name)
    if field.type == "int":
        return parse_integer(raw_value)
    if field.type == "double":
        return F.when(raw_value == "NaN", float("nan")).otherwise(
            parse_decimal(raw_value)
        )
    return raw_value
