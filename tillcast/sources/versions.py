"""Atomic, versioned writes to a folder.

Each write is staged in a new subfolder and becomes visible only when the next numbered commit
marker references it. Readers use the highest marker. A crash at any point therefore leaves either
the old or the new version, readers of the old one are unaffected, and nothing is ever deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from tillcast.sources.folders import Folder, literal_path

_VERSION_GLOB = "version-[0-9]*-*"


class Version(NamedTuple):
    """A committed write and the metadata (``notes``) committed with it."""

    number: int
    path: str
    notes: dict[str, Any]

    @property
    def folders(self) -> dict[str, int]:
        """Mapping of each data subfolder in this version to the number of writes it contains."""
        return self.notes.get("folders", {get_subfolder_name(self.path): 1})

    def read(
        self, spark: SparkSession, patterns: Iterable[str] | None = None
    ) -> DataFrame:
        """Read this version or selected subfolders. Requires ``schema`` in the metadata."""
        root = literal_path(self.path.rpartition("/")[0])
        paths = [
            f"{root}/{name}"
            for name in (self.folders if patterns is None else patterns)
        ]
        return spark.read.schema(StructType.fromJson(self.notes["schema"])).parquet(
            *paths
        )

    def extended_by(
        self, staging_path: str, fan_in: int
    ) -> tuple[dict[str, int], list[str]]:
        """Return the `folders` after an append, and the subfolders to compact into that write.

        Compaction is size-tiered, with tiers at powers of ``fan_in``. Each tier holds at most
        ``fan_in`` folders, and a row is rewritten once per tier.
        """
        total_writes, tier_size = sum(self.folders.values()) + 1, 1
        while total_writes % (tier_size * fan_in) == 0:
            tier_size *= fan_in
        retained = {
            name: n_writes
            for name, n_writes in self.folders.items()
            if n_writes >= tier_size
        }
        return retained | {get_subfolder_name(staging_path): tier_size}, sorted(
            self.folders.keys() - retained
        )


def get_subfolder_name(path: str) -> str:
    """Return the unique final path component of a staged or committed version."""
    return path.rpartition("/")[2]


class VersionedFolder:
    """A versioned folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = str(path).rstrip("/")
        self._folder = Folder(spark, path)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return self.version(number) if (number := self._last_number()) else None

    def version(self, number: int) -> Version:
        """Return a committed version. Version numbers are consecutive and start at 1."""
        marker = json.loads(self._folder.read_text(_get_marker_path(number)))
        return Version(number, f"{self._path}/{marker['subfolder']}", marker["notes"])

    def superseded(self) -> DataFrame:
        """Return the ``path`` of each older subfolder not referenced by the current metadata.

        These can be deleted once no running query reads them. Commit markers must be retained.
        """
        current = self.current()
        subfolders = self._folder.paths(_VERSION_GLOB)
        if current is None:
            return subfolders.limit(0)
        name = substring_index("path", "/", -1)
        is_referenced = lit(json.dumps(current.notes)).contains(name)
        return subfolders.filter(
            (name < get_subfolder_name(current.path)) & ~is_referenced
        )

    def has_only_versions(self) -> bool:
        """Return whether the folder contains versions, committed or not, and no other data."""
        return 0 < self._folder.count(_VERSION_GLOB) == self._folder.count("[^_.]*")

    def draft(self) -> str:
        """Return a staging path for the next version, unique to this attempt."""
        return f"{self._path}/version-{self._last_number() + 1:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, staging_path: str, **notes: Any) -> None:
        """Commit a fully staged write as the current version. Raises on a write conflict."""
        name = get_subfolder_name(staging_path)
        content = json.dumps({"subfolder": name, "notes": notes})
        self._folder.create_text(_get_marker_path(int(name.split("-")[1])), content)

    def _last_number(self) -> int:
        """Find the latest version number by exponential search; listing slows with each version."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(_get_marker_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _get_marker_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
