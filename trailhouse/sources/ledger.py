"""Commit log that tracks writes to a zone or table."""

from trailhouse.sources.paths import LakePath


class CommitLog:
    """A folder of sequentially numbered commit records, used for optimistic concurrency control.

    A writer appends after the last record it read, which fails if another writer committed first.
    """

    def __init__(self, folder: LakePath) -> None:
        self.folder = folder
        self.number: int | None = None

    def read_last(self) -> str | None:
        """Return the latest record, or None if the log is empty."""
        if self.number and self._entry(self.number).exists():
            while self._entry(self.number + 1).exists():
                self.number += 1
        else:
            self.number = max(
                map(int, filter(str.isdigit, self.folder.names())), default=0
            )
        return self._entry(self.number).read_record() if self.number else None

    def add(self, text: str) -> None:
        """Append a record, raising :class:`~trailhouse.errors.ConcurrentWriteError` on conflict."""
        self._entry(self.number + 1).write_record(text)
        self.number += 1

    def _entry(self, number: int) -> LakePath:
        return self.folder / f"{number:010d}"
