"""Atomic replacement of a folder's contents on any file system that Spark can write to."""

import json
import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from galley.folders import Folder, NewFolder

_VERSION_NAME = re.compile(r"v\d{9}")
_MANIFEST = "_manifest.json"


def version_number(version: str) -> int:
    """Parse the 1-based version number from a version path."""
    return int(version[-9:])


class VersionedFolder:
    """A folder of numbered versions, where the latest committed version is current.

    Spark cannot overwrite files that it is reading, and a failed overwrite loses data. Each rewrite therefore goes
    to a new subfolder and is committed by writing a small manifest last. Only one process may write at a time.

    `created_versions` tracks the versions written by this run, by path. Instances for the same folder can share it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        created_versions: dict[str, NewFolder] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made = {} if created_versions is None else created_versions
        self._published: list[str] = []

    def current(self) -> str | None:
        """Return the path of the current version, or None if nothing has been published."""
        committed = (
            version
            for version in reversed(self._versions())
            if Folder(self.spark, version).has(_MANIFEST)
        )
        return next(committed, None)

    def manifest(self, version: str) -> dict:
        return json.loads(Folder(self.spark, version).read_bytes(_MANIFEST))

    def publish(
        self, write_fn: Callable[[str], None], manifest: dict | None = None
    ) -> str:
        """Write a new version with `write_fn` and commit it. On failure, the current version is unchanged."""
        latest_number = max(map(version_number, self._versions()), default=0)
        version = NewFolder(self.spark, f"{self.path}/v{latest_number + 1:09d}")
        self._made[version.path] = version
        write_fn(version.path)
        version.write_bytes(_MANIFEST, json.dumps(manifest or {}).encode())
        # A long-running writer deletes its own old versions, but retains the previous one for in-flight readers.
        self._published.append(version.path)
        if len(self._published) > 2:
            self._remove_if_own(self._published.pop(0))
        return version.path

    def superseded(self) -> list[str]:
        """Return the versions older than the current one, which a retention job may delete."""
        current = self.current()
        return [
            version for version in self._versions() if current and version < current
        ]

    def remove_own_superseded(self) -> list[str]:
        """Delete the `superseded` versions created by this run, and return those created by other runs."""
        for version in self.superseded():
            self._remove_if_own(version)
        return self.superseded()

    def _remove_if_own(self, version: str) -> None:
        if owned_folder := self._made.pop(version, None):
            owned_folder.remove()

    def _versions(self) -> list[str]:
        names = Folder(self.spark, self.path).subfolders()
        return [
            f"{self.path}/{name}" for name in names if _VERSION_NAME.fullmatch(name)
        ]
