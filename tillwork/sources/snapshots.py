"""State snapshots persisted between runs of a job that processes an ordered log incrementally."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources.folders import Folder

_PREFIX = "through_"


class SnapshotStore:
    """Versioned snapshots of one table, each named after the last log position it includes.

    A snapshot and its position are committed in one atomic rename, so a partial write is never read
    as the current state and reruns are idempotent.
    """

    def __init__(self, folder: Folder, initial: DataFrame):
        self._folder = folder
        self._initial = initial

    def position(self) -> int | None:
        """Return the last applied log position, or None before the first run."""
        return max(
            (int(name.removeprefix(_PREFIX)) for name in self._folder.names()),
            default=None,
        )

    def current(self) -> DataFrame:
        """Return the latest committed snapshot, or the initial state if there is none."""
        position = self.position()
        return (
            self._initial
            if position is None
            else self._version(position).read(self._initial.schema)
        )

    def advance(
        self,
        log_df: DataFrame,
        key: str,
        end_position: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge the log entries after the current position, up to ``end_position`` inclusive, into a new snapshot."""
        position = self.position()
        if position is not None and end_position <= position:
            return
        entries_df = log_df.filter(F.col(key) <= end_position)
        if position is not None:
            entries_df = entries_df.filter(F.col(key) > position)
        self._version(end_position).write(merge(self.current(), entries_df))

    def _version(self, position: int) -> Folder:
        return self._folder / f"{_PREFIX}{position}"
