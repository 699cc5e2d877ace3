"""A workspace pairs a deployment's root data directory with the database for its tables and views."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guestlist.session import limit_listing_tasks, shared_checkpoint_dir
from guestlist.storage import files

DEFAULT_DATABASE = "guestlist"


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Workspace:
    """A root directory and its database. All tables are external, so jobs can resume with an empty catalog."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> Self:
        """Open the workspace at ``root``, creating its database if it does not exist."""
        _validate_name(database)
        limit_listing_tasks(spark)
        root = files.qualify_path(spark, root)
        if spark.catalog.databaseExists(database):
            details = spark.sql(f"DESCRIBE DATABASE {database}")
            location = details.where("info_name = 'Location'").first().info_value
            if not files.is_same_location(spark, location, root):
                raise ValueError(
                    f"database {database} belongs to {location}, not to {root}"
                )
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(root)}"
            )
        return cls(spark, root, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """A new, empty workspace below ``spark.checkpoint.dir``, for a job that runs once."""
        name = f"guestlist_{uuid.uuid4().hex}"
        return cls.open(spark, f"{shared_checkpoint_dir(spark)}/{name}", name)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view in this workspace."""
        _validate_name(name)
        return f"{self.database}.{name}"

    def register_table(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register a Parquet directory as an external table, unless the table already exists."""
        files.make_folder(self.spark, location)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({columns}) USING parquet {partition_clause}"
            f" LOCATION {sql_text(location)}"
        )

    def register_view(self, name: str, query: str, replace: bool = False) -> None:
        """Register a view. An existing view is only replaced if ``replace`` is set."""
        statement = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        self.spark.sql(f"{statement} {self.full_name(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view in this workspace through the catalog."""
        return self.spark.table(self.full_name(name))


def _validate_name(name: str) -> None:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"a database or table name takes letters, digits and underscores only, not {name!r}"
        )
