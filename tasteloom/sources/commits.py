"""Atomic commits of data directories.

Data is written to a new directory under ``<path>/data`` and becomes visible only once a numbered
entry under ``<path>/commits`` references it, so readers never see an interrupted write. Nothing is
overwritten, and a process only deletes directories that it named and created itself. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection
from typing import Any, ClassVar

from pyspark.sql import SparkSession


class Folder:
    """Manages small files and subdirectories under a path on any Hadoop-compatible file system."""

    _made_here: ClassVar[dict[str, set[str]]] = defaultdict(set)

    def __init__(self, spark: SparkSession, path: str):
        if re.search(r"[\[\]{}*?\\]", path):
            raise ValueError(
                f"Spark could not read {path} back, since it looks like a pattern"
            )
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def new_name(self, prefix: str = "") -> str:
        """Generate a unique subdirectory name and register it so that ``free`` can delete it."""
        name = prefix + uuid.uuid4().hex
        self._made_here[self.path].add(name)
        return name

    def free(
        self, names: Collection[str] | None = None, keep: Collection[str] = ()
    ) -> None:
        """Delete subdirectories this process registered via ``new_name``, except those in ``keep``.

        If given, ``names`` limits which are deleted. Unregistered paths, whether they belong to the
        caller or another process, are never deleted.
        """
        owned = self._made_here[self.path]
        for name in owned.intersection(owned if names is None else names).difference(
            keep
        ):
            self._files.delete(self._child(name), True)
            owned.discard(name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def uri_of(self, name: str) -> str:
        """Return an entry's fully qualified URI, including the file system that Spark resolves."""
        return self._files.makeQualified(self._child(name)).toUri().toASCIIString()

    def names_in(self, name: str) -> list[str]:
        return [status.getPath().getName() for status in self._matches(f"{name}/*")]

    def last_name_in(self, name: str) -> str | None:
        listing = self._matches(f"{name}/*")
        return listing[len(listing) - 1].getPath().getName() if listing else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or directory to its final name, which must not already exist."""
        target = self._child(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"Another writer has created {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        """Return the file statuses matching a glob pattern, sorted by name."""
        return self._files.globStatus(self._child(pattern)) or []


class CommitLog:
    """A log of numbered commits for one path. The latest commit describes its current contents."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.data = Folder(spark, f"{self._folder.path}/data")

    def latest(self) -> dict[str, Any] | None:
        name = self._folder.last_name_in("commits")
        return name and json.loads(self._folder.read_text(f"commits/{name}"))

    def new_folder(self) -> str:
        return self.data.new_name()

    def location(self, folder: str) -> str:
        return f"{self.data.path}/{folder}"

    def commit(
        self, previous: dict[str, Any] | None, folders: list[str], **metadata: Any
    ) -> None:
        """Commit ``folders`` as the entry after ``previous``. Fails if a newer commit exists."""
        version = previous["number"] + 1 if previous else 0
        entry = {"number": version, "folders": folders, **metadata}
        self._folder.create_text(f"commits/{version:012d}.json", json.dumps(entry))

    def stale_folders(self) -> list[str]:
        """List superseded and orphaned data directories.

        A retention job may delete them, but only while no other job is running.
        """
        current = set((self.latest() or {}).get("folders", ()))
        names = self._folder.names_in("data")
        return [self.location(name) for name in names if name not in current]
