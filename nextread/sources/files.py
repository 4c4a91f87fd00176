"""Utilities for small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

MANIFEST_FOLDER = "_manifest"
VERSION_FILES = "[0-9]*.json"


class HadoopFolder:
    """A folder on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, normalised URI of the folder."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def create_for_this_run(self) -> None:
        """Create a temporary folder that is deleted on application exit. Fails if it already exists."""
        if self._files.exists(self._root):
            raise FileExistsError(self.uri)
        self.create()
        self._files.deleteOnExit(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._to_path(self._root, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._to_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def entries(self) -> dict[str, int]:
        """Return each entry's modification time, keyed by name."""
        statuses = self._files.globStatus(self._to_path(self._root, "*")) or ()
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, optionally moving it into a subfolder. Fails if the target already exists."""
        target = self._to_path(self._root, new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(
            self._to_path(self._root, name), target
        ):
            raise FileExistsError(
                f"{self.uri}/{new_name} was written by another job in the meantime"
            )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Fails if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class Manifest:
    """A versioned JSON document listing a folder's active entries. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, f"{path}/{MANIFEST_FOLDER}")

    def read(self) -> tuple[int, dict[str, Any]]:
        """Return the current version and its content, or ``(0, {})`` before the first write."""
        name = self._folder.last_name(VERSION_FILES)
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(self._folder.read_text(name))

    def write(self, version: int, content: dict[str, Any]) -> None:
        """Commit a version. Fails if it already exists, which rejects writers that read a stale version."""
        self._folder.publish_text(f"{version:012d}.json", json.dumps(content, indent=2))


def list_superseded_entries(spark: SparkSession, path: str) -> list[str]:
    """List the paths that a folder's manifest no longer references, plus older manifest versions.

    Entries newer than the manifest are excluded because they may belong to a write in progress.
    """
    manifest_folder = HadoopFolder(spark, f"{path}/{MANIFEST_FOLDER}")
    latest_file = manifest_folder.last_name(VERSION_FILES)
    if latest_file is None:
        return []
    manifest_json = manifest_folder.read_text(latest_file)
    mtimes = manifest_folder.entries()
    entries = HadoopFolder(spark, path).entries()
    unreferenced = [
        name
        for name in entries.keys() - {MANIFEST_FOLDER}
        if json.dumps(name) not in manifest_json
    ]
    superseded = [name for name in unreferenced if entries[name] < mtimes[latest_file]]
    old_manifests = [
        f"{MANIFEST_FOLDER}/{name}"
        for name in mtimes
        if name.endswith(".json") and name < latest_file
    ]
    return sorted(f"{path}/{name}" for name in superseded + old_manifests)
