"""Versioned job outputs that are published atomically.

Each run writes to a new numbered subdirectory of its output directory and adds a completion marker as its
last step. Readers use the latest complete release, so they never see partial output and a failed run leaves
the previous outputs in place. Nothing is ever deleted; retention of old releases is up to their owner.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Release:
    """A versioned directory containing all outputs of one run."""

    spark: SparkSession
    root: str
    number: int

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/release-{self.number:06d}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(
            self.path(name),
            partitionBy=list(partition_by) or None,
            compression=compression,
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .to(df.schema.toNullable())
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by :meth:`write`."""
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON document, such as a report or fitted parameters."""
        filesystem.write_bytes(
            self.spark, self.path(f"{name}.json"), json.dumps(value).encode()
        )

    def read_json(self, name: str) -> Any:
        """Read a document written by :meth:`write_json`."""
        return json.loads(filesystem.read_bytes(self.spark, self.path(f"{name}.json")))


def _list_release_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = (
        re.fullmatch(r"release-(\d+)", name)
        for name in filesystem.list_dir(spark, root)
    )
    return sorted(int(match[1]) for match in matches if match)


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[Release]:
    """Open the next release under ``root`` and commit it if the ``with`` block exits without an error."""
    release = Release(
        spark, root, max(_list_release_numbers(spark, root), default=0) + 1
    )
    yield release
    filesystem.write_bytes(spark, release.path(COMPLETE_MARKER), b"")


def find_latest_release(spark: SparkSession, root: str) -> Release | None:
    """Return the latest complete release under ``root``, or ``None`` if there is none."""
    for number in reversed(_list_release_numbers(spark, root)):
        release = Release(spark, root, number)
        if filesystem.exists(spark, release.path(COMPLETE_MARKER)):
            return release
    return None


def get_latest_release(spark: SparkSession, root: str) -> Release:
    """Return the latest complete release under ``root``, raising ``FileNotFoundError`` if there is none."""
    release = find_latest_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"no complete release under {root}")
    return release
