"""A commit log of numbered JSON entries, used to publish groups of data files atomically."""

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from hazecast.sources.files import Folder


@dataclass(frozen=True)
class CommitLog:
    """An append-only log. Data goes to a new folder and is visible once a commit references it.

    A job that fails partway leaves previously committed data readable. If two writers start
    from the same commit, only one can add the next.
    """

    folder: Folder

    def new_data_folder(self) -> str:
        """Return a unique data path, relative to ``folder``."""
        return f"data/{uuid.uuid4().hex}"

    def latest_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty.

        Commit numbers are contiguous, so an exponential search avoids listing a long log.
        """

        def is_missing(number: int) -> bool:
            return not self._entries.has(_commit_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, number: int) -> Any:
        return self._entries.read_json(_commit_file_name(number))

    def commit(self, entry: Any, after: int) -> None:
        """Write ``entry`` as commit number ``after + 1``."""
        self._entries.publish_json(_commit_file_name(after + 1), entry)

    @property
    def _entries(self) -> Folder:
        return self.folder / "commits"


def _commit_file_name(number: int) -> str:
    return f"{number:010}.json"
