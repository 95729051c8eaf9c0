"""Streaming sinks that run a handler exactly once per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwork.sources.batch_tables import KeyedTable, count_committed_batches
from tillwork.sources.folders import Folder, run_concurrently
from tillwork.sources.schema import CHANGES, Table
from tillwork.sources.scratch import ScratchFolder, scratch_scope

BatchHandler = Callable[[DataFrame, int], object]

SEEN_COMMANDS = KeyedTable("seen_commands", "seq bigint", key=["seq"])


@dataclass(frozen=True)
class LiveJob:
    """A job that applies ``select`` to a stream of ``table`` and calls ``handle(df, batch_id)`` per micro-batch."""

    out: Folder
    table: Table
    select: Callable[[DataFrame], DataFrame]
    handle: BatchHandler

    def start(self, stream_df: DataFrame, source_name: str = "live") -> StreamingQuery:
        """Start or resume the query on ``stream_df``. A new ``source_name`` supersedes the previous source."""
        first_batch_id, checkpoint_dir = self._checkpoint(source_name)

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            batch_id = first_batch_id + epoch_id
            if not (self.out / "_finished" / str(batch_id)).exists():
                (self.out / "_begun" / str(batch_id)).create()
                with scratch_scope():
                    self.handle(batch_df, batch_id)
                (self.out / "_finished" / str(batch_id)).create()

        return (
            self.select(stream_df)
            .writeStream.option("checkpointLocation", checkpoint_dir.path)
            .foreachBatch(process_batch)
            .start()
        )

    def sources(self) -> list[str]:
        """Return the names of the source streams that have fed this output, oldest first."""
        return [name.split("-", 2)[2] for name in (self.out / "checkpoints").names()]

    def _checkpoint(self, source_name: str) -> tuple[int, Folder]:
        """Return the source's first batch ID and checkpoint directory, creating the directory for a new source."""
        checkpoint_root = self.out / "checkpoints"
        source_names = self.sources()
        if source_name in source_names[:-1]:
            raise ValueError(
                f"{source_names[-1]} has taken over from {source_name} in {self.out.path}"
            )
        if source_name not in source_names:
            first_batch_id = count_committed_batches(self.out)
            if (self.out / "_begun" / str(first_batch_id)).exists():
                raise ValueError(
                    f"{source_names[-1]} must finish its batch in {self.out.path} before {source_name} takes over"
                )
            (
                checkpoint_root
                / f"{len(source_names):04}-{first_batch_id}-{source_name}"
            ).create()
        checkpoint_name = checkpoint_root.names()[-1]
        return int(checkpoint_name.split("-")[1]), checkpoint_root / checkpoint_name


def build_command_job(
    out: Folder,
    handler: BatchHandler,
    *ops: str,
    columns: tuple[str, ...] = tuple(CHANGES.columns),
    feed: Table = CHANGES,
) -> LiveJob:
    """Build a job that processes each command once, dropping duplicates no matter how late they arrive.

    If ``ops`` is given, only those operation types are processed. Each batch is deduplicated against the
    ``seq`` values of earlier batches, reading only the nearby key ranges.
    """

    def select_commands(changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.filter(F.col("op").isin(*ops)) if ops else changes_df
        ).select(*columns)

    def process_new_commands(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.distinct().join(
            SEEN_COMMANDS.read_keys(out, batch_df, batch_id), "seq", "left_anti"
        )
        commands_df = materialize_batch(out, deduplicated_df)
        run_concurrently(
            out.spark,
            lambda: SEEN_COMMANDS.upsert(out, commands_df, batch_id),
            lambda: handler(commands_df, batch_id),
        )

    return LiveJob(out, feed, select_commands, process_new_commands)


def materialize_batch(out: Folder, batch_df: DataFrame) -> DataFrame:
    """Write ``batch_df`` to scratch and read it back in the job's own session, so Spark has accurate size statistics."""
    return (ScratchFolder(out.spark) / "batch").write(batch_df)
