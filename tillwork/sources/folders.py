"""Folders of write-once tables.

Each table is written to a hidden staging folder and renamed on completion, so readers never see a
partial write. Existing tables are never modified. This makes jobs idempotent: a rerun into the same
output folder writes only what the previous attempt left unfinished. Like Spark's streaming
checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from contextvars import copy_context
from functools import cached_property, partial
from os import PathLike
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Location = str | PathLike
Rows = DataFrame | Callable[[], DataFrame]

_log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def resolve_dataframe(source: Rows) -> DataFrame:
    return source if isinstance(source, DataFrame) else source()


class Folder:
    """A path on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def table(self, name: str) -> Folder:
        """Return the path of table ``name`` in this folder. Inputs and outputs share this layout."""
        return self / f"{name}.parquet"

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified URI."""
        file_system, path = self._hadoop
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._hadoop
        return file_system.exists(path)

    def modified_at(self) -> int:
        file_system, path = self._hadoop
        return file_system.getFileStatus(path).getModificationTime()

    def names(self) -> list[str]:
        """List the folder's entries, excluding hidden and uncommitted ones."""
        file_system, path = self._hadoop
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> Folder:
        file_system, path = self._hadoop
        file_system.mkdirs(path)
        return self

    def rename(self, target: Folder) -> None:
        file_system, path = self._hadoop
        if target.exists() or not file_system.rename(path, target._hadoop[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        file_system, path = self._hadoop
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        file_system, path = self._hadoop
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def publish(self, save: Callable[[str], None]) -> None:
        """Call ``save`` on a hidden staging folder, then rename it to this path. No-op if this path exists."""
        if self.exists():
            _log.warning("keeping %s as an earlier run wrote it", self.path)
            return
        staging_dir = (
            Folder(self.spark, self.absolute().path.rpartition("/")[0])
            / f"_draft-{uuid4().hex}"
        )
        save(staging_dir.path)
        staging_dir.rename(self)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` to this path as Parquet and read it back, with partition columns last."""
        self.publish(df.write.partitionBy(*partition_by).parquet)
        return self.read(df.schema)

    def read(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_tables(
        self, tables: Mapping[str, Rows], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back.

        Each table is partitioned by the ``partition_by`` columns it contains. If building a DataFrame
        triggers Spark jobs, pass a callable instead so that those jobs also overlap with the other writes.
        """

        def write_table(name: str, source: Rows) -> DataFrame:
            df = resolve_dataframe(source)
            return self.table(name).write(
                df, [column for column in partition_by if column in df.columns]
            )

        written_dfs = run_concurrently(
            self.spark,
            *(partial(write_table, name, source) for name, source in tables.items()),
        )
        return dict(zip(tables, written_dfs))

    @cached_property
    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
