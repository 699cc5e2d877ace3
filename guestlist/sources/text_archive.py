"""Readers and writers for the text archive: headerless TSV files without quoting or escaping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from guestlist.execution import repartition_across_cores
from guestlist.operators.timeline import Timeline
from guestlist.schema import FIELDS, FLAT_COLUMNS
from guestlist.session import SMALL_PARTITION_SETTINGS, overridden
from guestlist.storage import files
from guestlist.storage.versions import VersionStore
from guestlist.storage.workspace import Workspace, sql_text

ARCHIVE_TABLE = "rsvps_hive"
DEFAULT_FOLDER = "archive"
TABS_PER_LINE = len(FIELDS) - 1

# Batch directories are named with this prefix followed by the batch start time in epoch milliseconds.
FOLDER_PREFIX = "rsvps-"
# Both markers are read as null; only the first is written.
NULL_MARKERS = ("null", "\\N")

# RawLocalFileSystem avoids writing a checksum file next to each text file; other file systems are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SPLIT_LINE_SQL = r"split(line, '\t', -1) AS fields"


def one_line(text: Column) -> Column:
    """Replace every tab and line break with a space."""
    return F.regexp_replace(text, r"[\t\r\n]", " ")


def format_line() -> Column:
    """Serialize the flat record as an archive line. Values are sanitized only in the rare lines that need it."""
    string_values = F.array(*(F.col(name).cast("string") for name in FLAT_COLUMNS))
    line = F.array_join(string_values, "\t", null_replacement=NULL_MARKERS[0])
    sanitized_line = F.array_join(
        F.transform(string_values, one_line), "\t", null_replacement=NULL_MARKERS[0]
    )
    needs_sanitizing = (
        (tab_count(line) > TABS_PER_LINE) | line.contains("\r") | line.contains("\n")
    )
    return F.when(needs_sanitizing, sanitized_line).otherwise(line).alias("line")


def tab_count(line: Column) -> Column:
    """Count the tabs in a line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))


def folder_batch_ms(file_path: Column) -> Column:
    """Parse the batch start time from a file's parent directory name; null if it is not a batch directory."""
    dir_and_file = F.substring_index(file_path, "/", -2)
    return F.regexp_extract(
        dir_and_file, rf"\A{FOLDER_PREFIX}([0-9]{{1,18}})/", 1
    ).try_cast("bigint")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the 23 fields of ``line`` as string columns. Missing fields are null and extra fields are dropped."""
    return lines.selectExpr("*", _SPLIT_LINE_SQL).selectExpr(
        *lines.columns, *_field_expressions()
    )


def register_archive(
    workspace: Workspace, root: str, name: str = ARCHIVE_TABLE
) -> DataFrame:
    """Register the files under ``root`` as a table of 23 string columns, unless it exists, and return its rows.

    No data is copied. The external table ``<name>_lines`` holds raw lines and the view ``name`` splits
    them, because Spark's CSV reader drops blank lines and cannot distinguish an empty field from a null. Files and
    directories whose names start with an underscore or a dot, such as ``_SUCCESS``, are skipped.
    """
    spark = workspace.spark
    lines_table = workspace.full_name(f"{name}_lines")
    root = files.qualify_path(spark, root)
    if not files.exists(spark, root):
        raise FileNotFoundError(f"there is no archive at {root}")
    if spark.catalog.tableExists(lines_table):
        location = (
            spark.sql(f"DESCRIBE EXTENDED {lines_table}")
            .where("col_name = 'Location'")
            .first()
            .data_type
        )
        if not files.is_same_location(spark, location, root):
            raise ValueError(f"{name} is registered for {location}, not for {root}")
        spark.catalog.refreshTable(lines_table)
    else:
        options = "OPTIONS (recursiveFileLookup true)"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {lines_table} (line string) USING text {options} LOCATION {sql_text(root)}"
        )
    fields = ", ".join(_field_expressions())
    workspace.register_view(
        name, f"SELECT {fields} FROM (SELECT {_SPLIT_LINE_SQL} FROM {lines_table})"
    )
    return workspace.read(name)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path``, relative to ``root``, of every non-empty file without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(root, recursiveFileLookup=True)
        .select(_relative_file_path(spark, root))
    )


def read_lines(
    spark: SparkSession, root: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read every ``line`` under ``root``, or in the given files, with its ``file_path`` and ``block`` offset."""
    paths = (
        root
        if file_paths is None
        else [files.escape_glob(f"{root}/{path}") for path in file_paths]
    )
    lines = spark.read.option("recursiveFileLookup", True).text(paths)
    return lines.select(
        _relative_file_path(spark, root),
        F.expr("_metadata.file_block_start AS block"),
        F.expr("value AS line"),
    )


class ArchiveWriter:
    """Appends to the archive at ``root`` by staging and then publishing, since visible lines cannot be rolled back."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._published: int | None = None
        files.make_folder(spark, root)

    def stage(self, lines: DataFrame, delivery: int) -> None:
        """Write each ``line``, partitioned by ``folder``, to a staging directory that readers skip.

        Rebalancing writes a small partition as a single file and spreads a large one across many tasks.
        """
        rebalanced = lines.select("folder", "line").hint("rebalance", "folder")
        self._attempts(delivery).write(_text_writer(rebalanced, "folder"))

    def publish(self, delivery: int) -> None:
        """Move a delivery's most recently staged files into the archive. Idempotent."""
        if delivery != self._published and (
            attempts := self._attempts(delivery).complete
        ):
            files.move_partitions(self._spark, attempts[-1].path, self._root)
        self._published = delivery

    def _attempts(self, delivery: int) -> VersionStore:
        return VersionStore(self._spark, f"{self._root}/_staging/{delivery}")


def export_lines(lines: DataFrame, root: str) -> None:
    """Write ``file_path`` and ``line`` rows as a new archive, preserving directories but not file names or line order.

    This is sufficient for counting and avoids a sort; `export_files` also preserves what repairs rely on. Names
    that readers would skip, or that would escape the root, are prefixed with ``+``.
    """
    spark = lines.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(f"{root} exists already")
    parent_dir = F.regexp_extract(_sanitized_path(), r"(?s)\A(.*)/", 1)
    writer = ArchiveWriter(spark, root)
    with overridden(spark, SMALL_PARTITION_SETTINGS):
        writer.stage(
            lines.withColumn(
                "folder", F.when(parent_dir == "", ".").otherwise(parent_dir)
            ),
            delivery=0,
        )
    writer.publish(delivery=0)


def export_files(lines: DataFrame, root: str) -> None:
    """Export ``file_path``, ``line_seq`` and ``line`` rows to ``root``, preserving file names and line order.

    A file is split into numbered parts only if it has more than ``spark.guestlist.rowsPerTask`` lines.
    Names are sanitized as in `export_lines`. A previous export is moved to ``_exports``, which readers skip. A
    non-empty root that was not written by an export raises ``FileExistsError``.
    """
    spark = lines.sparkSession
    exports_dir = f"{root}/_exports"
    existing_names = [
        name for name in files.find(spark, root, "*") if name != "_exports"
    ]
    if existing_names and not files.exists(spark, exports_dir):
        raise FileExistsError(f"{root} exists already and was not written by an export")
    file_lines = lines.select(_sanitized_path().alias("file"), "line_seq", "line")
    part_suffix = F.lpad(
        Timeline.of(file_lines, "file", "line_seq").slice_of_large_key().cast("string"),
        5,
        "0",
    )
    file_lines = repartition_across_cores(
        file_lines.withColumn("file", F.concat_ws(".", "file", part_suffix)), "file"
    )
    writer = _text_writer(
        file_lines.sortWithinPartitions("file", "line_seq").drop("line_seq"), "file"
    )
    staging_dir = (
        VersionStore(spark, exports_dir)
        .write(writer.option("maxRecordsPerFile", 0))
        .path
    )
    part_files = files.find(spark, staging_dir, "*=*/part-*")
    files.move_all(
        spark, root, f"{staging_dir}/replaced", {name: name for name in existing_names}
    )
    files.move_all(
        spark,
        staging_dir,
        root,
        {name: files.partition_value(name) for name in part_files},
    )


def _text_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    return (
        df.write.format("text")
        .partitionBy(partition_column)
        .options(**_NO_CHECKSUM_OPTIONS)
    )


def _sanitized_path() -> Column:
    normalized_path = F.regexp_replace("file_path", r"(?<![^/])/+", "")
    return F.regexp_replace(normalized_path, r"(?<![^/])(?=[._]|\z)|:", "+")


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    uri = F.col("_metadata.file_path")
    decoded_uri = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(decoded_uri, F.lit(len(files.qualify_path(spark, root)) + 2)).alias(
        "file_path"
    )


def _field_expressions() -> list[str]:
    null_literals = ", ".join(map(sql_text, NULL_MARKERS))
    return [
        f"if(get(fields, {position}) IN ({null_literals}), NULL, get(fields, {position})) AS {name}"
        for position, name in enumerate(FLAT_COLUMNS)
    ]
