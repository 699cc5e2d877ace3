"""Immutable, versioned writes.

Each write goes to a new numbered directory and is committed once Spark creates its ``_SUCCESS`` marker. A failed
write therefore leaves existing data intact, and files are never deleted while they are being read.
"""

from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from guestlist.storage import files


class Version(NamedTuple):
    """A committed write: its directory and the integer labels set by its writer."""

    path: str
    labels: dict[str, int]


class VersionStore:
    """The versions stored under one location, in directories named like ``version=3.delivery=2``.

    `complete` holds the committed versions, oldest first. It is listed once and then updated in memory, which
    assumes one writer per location at a time.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._last_number = max(
            map(_parse_version_number, files.find(spark, location, "version=*")),
            default=0,
        )
        committed_dirs = (
            marker.partition("/")[0]
            for marker in files.find(spark, location, "version=*/_SUCCESS")
        )
        self.complete = [
            self._version(name)
            for name in sorted(committed_dirs, key=_parse_version_number)
        ]

    def write(self, writer: DataFrameWriter, **labels: int) -> Version:
        """Save the writer's output as the next version."""
        self._last_number += 1
        name = ".".join(
            f"{key}={value}"
            for key, value in {"version": self._last_number, **labels}.items()
        )
        version = self._version(name)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version.path
        )
        self.complete.append(version)
        return version

    def _version(self, name: str) -> Version:
        return Version(f"{self._location}/{name}", _labels(name))


def _labels(name: str) -> dict[str, int]:
    return {
        key: int(value)
        for key, value in (label.split("=") for label in name.split("."))
    }


def _parse_version_number(name: str) -> int:
    return _labels(name)["version"]
