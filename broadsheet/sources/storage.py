"""Versioned outputs with atomic commits.

An output is a directory of numbered versions. A job writes a new version and adds a commit marker
as its final step, and readers use the latest committed version. A rerun therefore supersedes the
previous output, an interrupted run leaves it intact, and nothing is ever overwritten or deleted.
Each output supports one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.operators.joins import prefilter_by_keys
from broadsheet.sources.filesystem import Folder

COMMIT_MARKER = "_COMPLETE.json"
VERSION_NAME_PATTERN = re.compile(r"v\d{9}")
MAX_PARTS = 8
# Larger parts are prefiltered on read, so only rows that a newer part may supersede are shuffled.
MAX_SHUFFLED_PART_BYTES = 8 << 20


@dataclass(frozen=True)
class Version:
    """A snapshot of an output: the location of its files and its commit metadata (``notes``)."""

    name: str
    path: str
    notes: dict[str, Any]

    def matches(self, **notes: Any) -> bool:
        """Return whether the version's commit metadata includes the given values."""
        return all(self.notes.get(key) == value for key, value in notes.items())


class VersionedOutput:
    """A versioned directory of files in any format.

    A version may reference earlier ones by listing their names in its ``parts`` metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._version_names()):
            notes = self._folder.read_note(f"{name}/{COMMIT_MARKER}")
            if notes is not None:
                yield Version(name, f"{self.path}/{name}", notes)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete output in {self.path}")
        return version

    def is_current(self, **notes: Any) -> bool:
        """Return whether a committed version exists and the latest one matches ``notes``."""
        version = self.latest()
        return version is not None and version.matches(**notes)

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write into, and commit it if the block exits without error."""
        names = self._version_names()
        name = f"v{int(names[-1][1:]) + 1 if names else 1:09d}"
        version = Version(name, f"{self.path}/{name}", notes)
        yield version
        self._folder.write_note(f"{name}/{COMMIT_MARKER}", version.notes)

    def obsolete_paths(self) -> list[str]:
        """Return older directories the latest version does not reference, for a retention policy."""
        version = self.current()
        referenced_names = {part["name"] for part in version.notes.get("parts", [])}
        older_names = [name for name in self._version_names() if name < version.name]
        return [
            f"{self.path}/{name}"
            for name in older_names
            if name not in referenced_names
        ]

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if VERSION_NAME_PATTERN.fullmatch(name)
        ]


class VersionedTable(VersionedOutput):
    """A versioned Parquet table that supports full replacement and merge-on-read upserts.

    An upsert writes only the given rows, as a new part that supersedes the same keys in older
    parts. Its cost therefore scales with the size of the change rather than the table. Small parts
    are compacted as they accumulate.
    """

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Replace the table's contents and return them as read back from storage."""
        return self._read_version(self._add_part(df, [], notes, partition_by))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        base_version: Version | None = None,
        **notes: Any,
    ) -> None:
        """Replace all stored rows whose key appears in ``df``, or append if ``key`` is empty.

        Key columns must not be null. The change applies to ``base_version``, by default the latest.
        """
        previous = base_version or self.latest()
        notes = {**notes, "key": list(key)}
        version = self._add_part(df, previous.notes["parts"] if previous else [], notes)
        parts = version.notes["parts"]
        if len(parts) > MAX_PARTS:
            keep_count = _count_parts_to_keep([part["bytes"] for part in parts])
            self._add_part(
                self._read_version(version, skip=keep_count), parts[:keep_count], notes
            )

    def upsert_once(self, df: DataFrame, key: Sequence[str], **notes: Any) -> None:
        """Upsert idempotently: skip if the latest version already matches ``notes``, as on a retry.

        If another table's update depends on this table's previous state, update this table last so
        that a retry still sees that state.
        """
        if not self.is_current(**notes):
            self.upsert(df, key, **notes)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest."""
        return self._read_version(version or self.current())

    def _add_part(
        self,
        df: DataFrame,
        earlier_parts: list[dict[str, Any]],
        notes: dict[str, Any],
        partition_by: Sequence[str] = (),
    ) -> Version:
        with self.publish(**notes, schema=df.schema.jsonValue()) as version:
            df.write.parquet(version.path, partitionBy=list(partition_by) or None)
            part = {
                "name": version.name,
                "bytes": Folder(self.spark, version.path).size(),
            }
            version.notes["parts"] = [*earlier_parts, part]
        return version

    def _read_version(self, version: Version, skip: int = 0) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        reader = self.spark.read.schema(schema)
        part_dfs = [
            reader.parquet(f"{self.path}/{part['name']}").to(schema.toNullable())
            for part in version.notes["parts"][skip:]
        ]
        return self._overlay(version, part_dfs)

    @staticmethod
    def _overlay(version: Version, part_dfs: list[DataFrame]) -> DataFrame:
        merged_df, *older_part_dfs = reversed(part_dfs)
        newer_df = merged_df
        key = version.notes.get("key")
        for part_df, part_info in zip(
            older_part_dfs, reversed(version.notes["parts"][:-1])
        ):
            candidates_df = part_df
            if key and part_info["bytes"] > MAX_SHUFFLED_PART_BYTES:
                candidates_df, unmatched_df = prefilter_by_keys(part_df, newer_df, key)
                merged_df = merged_df.unionByName(unmatched_df)
            merged_df = merged_df.unionByName(
                candidates_df.join(newer_df, key, "left_anti") if key else part_df
            )
            newer_df = newer_df.unionByName(part_df)
        return merged_df


def _count_parts_to_keep(part_sizes: list[int]) -> int:
    """Return how many of the oldest parts are too large to compact with all the newer ones."""
    keep_count = len(part_sizes) - 2
    while keep_count > 0 and part_sizes[keep_count - 1] <= 2 * sum(
        part_sizes[keep_count:]
    ):
        keep_count -= 1
    return keep_count
