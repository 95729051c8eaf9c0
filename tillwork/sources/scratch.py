"""Shared scratch space for intermediate tables, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class ScratchFolder(Folder):
    """A uniquely named temporary folder that is deleted when its scope or the application ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_shared_dir(spark)}/tillwork-{uuid4().hex}")
        file_system, path = self._hadoop
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        if (scope := _scope.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        file_system, path = self._hadoop
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Intended for long-running applications."""
    scratch_dirs: list[ScratchFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_dirs:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, which it uses to decide whether
    to broadcast the data.
    """
    table_dir = ScratchFolder(rows.sparkSession) / "rows"
    rows.write.parquet(table_dir.path)
    return table_dir.read(rows.schema)
