"""Atomic publishing of job output."""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from rosterlens.storage.files import hadoop_path, get_hadoop_filesystem, qualify_path


class VersionedFolder:
    """An output location that is updated by publishing new versions.

    A version is staged under ``_drafts``, moved into the location when complete, and committed by
    renaming a small commit record into ``_published``. The versions it replaces then move to
    ``_superseded``. Spark ignores all three hidden folders, so a direct read sees only the current
    output. Output from earlier runs is never deleted.

    Only one writer per location is supported at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = partial(hadoop_path, spark)
        self._files = get_hadoop_filesystem(spark, path)
        self.path = qualify_path(spark, path)

    def record(self) -> dict[str, Any] | None:
        """Return the latest commit record, or None if nothing has been published."""
        statuses = self._files.globStatus(self._inside("_published/*.json"))
        if not statuses:
            return None
        stream = self._files.open(statuses[len(statuses) - 1].getPath())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def current_record(self) -> dict[str, Any]:
        """Return the latest commit record, or raise ``FileNotFoundError`` if there is none."""
        record = self.record()
        if record is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return record

    def current(self) -> str:
        """Return the path of the current version."""
        return f"{self.path}/{self.current_record()['folder']}"

    @contextmanager
    def publish(self, adds: bool = False, **metadata: Any) -> Iterator[str]:
        """Yield a staging folder and commit it as the current version if the block succeeds.

        The folder moves to its ``published_path`` and, unless ``adds``, supersedes other versions.
        """
        previous = self.record()
        version = previous["version"] + 1 if previous else 1
        folder = f"version={version}-{uuid.uuid4().hex[:8]}"
        staging_path = self._inside(f"_drafts/{folder}")
        self._files.mkdirs(staging_path)
        try:
            yield f"{self.path}/_drafts/{folder}"
            self._commit(
                staging_path, {"version": version, "folder": folder, **metadata}
            )
        except BaseException:
            self._files.delete(staging_path, True)
            raise
        if not adds:
            self.show_only([folder])

    def show_only(self, active_folders: Collection[str]) -> None:
        """Move every version not named in ``active_folders`` to ``_superseded``."""
        for status in self._files.globStatus(self._inside("version=[0-9]*-????????")):
            if (name := status.getPath().getName()) not in active_folders:
                self._files.mkdirs(self._inside("_superseded"))
                self._files.rename(
                    status.getPath(), self._inside(f"_superseded/{name}")
                )

    def _commit(self, staging_path: Any, record: dict[str, Any]) -> None:
        temp_record_path = self._inside(f"_published/{record['folder']}.draft")
        record_path = self._inside(f"_published/{record['version']:012d}.json")
        stream = self._files.create(temp_record_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if (
            self._files.exists(record_path)
            or not self._files.rename(staging_path, self._inside(record["folder"]))
            or not self._files.rename(temp_record_path, record_path)
        ):
            raise FileExistsError(
                f"Another job published version {record['version']} of {self.path}"
            )

    def _inside(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.path}/{relative_path}")


def published_path(staging_path: str) -> str:
    """Return the path that a staging folder moves to when published."""
    staging_root, folder = posixpath.split(staging_path)
    return f"{posixpath.dirname(staging_root)}/{folder}"
