"""File system operations that Spark's readers and writers don't provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage that Spark supports, and only touch metadata.
"""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_MOVERS, _MOVES_PER_MOVER = 64, 32


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_same_location(spark: SparkSession, catalog_uri: str, location: str) -> bool:
    """Return whether a catalog URI, percent-encoded or not, refers to ``location``."""
    return qualify_path(spark, location) in {
        qualify_path(spark, uri) for uri in (catalog_uri, unquote(catalog_uri))
    }


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return ["/".join(match.split("/")[-depth:]) for match in matches]


def move_all(
    spark: SparkSession, source: str, target: str, new_names: Mapping[str, str]
) -> None:
    """Move files or directories under ``source`` to new names under ``target``, in parallel."""
    file_system, _ = _get_filesystem_and_path(spark, source)
    path_class = _hadoop_path_class(spark)

    def move(name: str) -> None:
        if not file_system.rename(
            path_class(f"{source}/{name}"), path_class(f"{target}/{new_names[name]}")
        ):
            raise OSError(
                f"could not move {source}/{name} to {target}/{new_names[name]}"
            )

    parent_dirs = {f"{target}/{name}".rpartition("/")[0] for name in new_names.values()}
    with ThreadPoolExecutor(
        min(_MOVERS, 1 + len(new_names) // _MOVES_PER_MOVER)
    ) as pool:
        list(
            pool.map(lambda parent: file_system.mkdirs(path_class(parent)), parent_dirs)
        )
        list(pool.map(move, new_names))


def partition_value(name: str) -> str:
    """Extract the value from a relative path that starts with a ``<column>=<value>`` partition directory."""
    return unquote(name.partition("/")[0].partition("=")[2])


def move_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files of each partition directory ``source/<column>=<value>`` into ``target/<value>``.

    Existing files in the target are never overwritten. Retrying after an interruption moves
    the remaining files.
    """
    part_files = find(spark, source, "*=*/part-*")
    move_all(
        spark,
        source,
        target,
        {
            part: f"{partition_value(part)}/{part.partition('/')[2]}"
            for part in part_files
        },
    )


def _hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _hadoop_path_class(spark)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
