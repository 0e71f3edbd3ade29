"""Atomic, versioned writes on plain folders.

Each write goes to a new numbered folder under its destination and becomes visible only once a `_COMMITTED`
marker is added. A failed job leaves an uncommitted folder that readers ignore, so earlier output stays intact.
Nothing is overwritten or deleted. Each destination supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from chairside.sources import filesystem

COMMIT_MARKER = "_COMMITTED"

_LOAD_NAME_PATTERN = r"[\w.-]+"
_FOLDER_NAME_PATTERN = re.compile(rf"v(\d+)-(full|added)(?:-({_LOAD_NAME_PATTERN}))?")


class Version(NamedTuple):
    """A single write. A full version replaces all earlier versions; an incremental version appends to them."""

    number: int
    full: bool
    load: str | None
    folder: str


class VersionStore:
    """Manages the numbered versions under a destination folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filesystem.glob(
            self.spark, f"{filesystem.literal(self.path)}/v*/{COMMIT_MARKER}"
        )
        return _parse_versions([marker.rpartition("/")[0] for marker in markers])

    def live(self) -> list[str]:
        """Return the folders in the current snapshot: the latest full version and all later appends."""
        return [version.folder for version in self._live()]

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        live_folders = self.live()
        if not live_folders:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return live_folders[-1]

    def has_load(self, load: str | None) -> bool:
        """Return whether a version with this load name has been committed."""
        return load is not None and any(
            version.load == load for version in self.committed()
        )

    @contextmanager
    def write(self, *, full: bool = True, load: str | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an exception."""
        if load is not None and not re.fullmatch(_LOAD_NAME_PATTERN, load):
            raise ValueError(
                f"A load name may hold only letters, digits, '_', '.' and '-': {load!r}"
            )
        existing_versions = _parse_versions(
            filesystem.glob(self.spark, f"{filesystem.literal(self.path)}/v*")
        )
        next_number = existing_versions[-1].number + 1 if existing_versions else 1
        folder_name = "-".join(
            filter(None, [f"v{next_number:06d}", "full" if full else "added", load])
        )
        yield f"{self.path}/{folder_name}"
        self.commit(f"{self.path}/{folder_name}")

    def batch_folder(self, batch_id: int) -> str | None:
        """Return a new folder in which to write and commit a micro-batch, or None if it is already committed.

        Earlier versions are not listed, so the stream must be the destination's only writer.
        """
        attempt_folders = (
            f"{self.path}/v{batch_id + 1:06d}-added-attempt-{attempt}"
            for attempt in count(1)
        )
        while filesystem.exists(self.spark, folder := next(attempt_folders)):
            if filesystem.exists(self.spark, f"{folder}/{COMMIT_MARKER}"):
                return None
        return folder

    def compact(self, rewrite_fn: Callable[[list[str], str], None]) -> None:
        """If there are multiple live versions, merge them into a new full version using `rewrite_fn`.

        The compacted version reuses the latest version number, so concurrent writes still sort after it.
        """
        if len(live_versions := self._live()) > 1:
            folder = f"{self.path}/v{live_versions[-1].number:06d}-full-compacted-{uuid.uuid4().hex}"
            rewrite_fn([version.folder for version in live_versions], folder)
            self.commit(folder)

    def commit(self, folder: str) -> None:
        """Write the commit marker that makes a folder visible to readers."""
        filesystem.create_file(self.spark, f"{folder}/{COMMIT_MARKER}")

    def _live(self) -> list[Version]:
        versions = self.committed()
        return versions[
            max(
                (index for index, version in enumerate(versions) if version.full),
                default=0,
            ) :
        ]


def _parse_versions(folders: list[str]) -> list[Version]:
    return sorted(
        Version(int(match[1]), match[2] == "full", match[3], folder)
        for folder in folders
        if (match := _FOLDER_NAME_PATTERN.fullmatch(folder.rpartition("/")[2]))
    )
