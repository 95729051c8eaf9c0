"""Streaming sink tables. Each micro-batch is published atomically under its batch ID, so retries are idempotent.

Readers see only batches that have been committed to all tables in the output folder.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.operators.joins import isolated_lookup, union_all
from tillwork.operators.pruning import build_range_filter
from tillwork.sources.folders import Folder
from tillwork.sources.scratch import materialize


def count_committed_batches(out: Folder) -> int:
    """Return the number of batches committed by the stream in ``out``. Batch IDs start at 0."""
    return len((out / "_finished").names())


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one ``batch=<id>`` folder per micro-batch. Its stream never rereads earlier batches."""

    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, out: Folder, df: DataFrame, batch_id: int) -> DataFrame:
        """Conform ``df`` to the table schema, publish it as the batch's partition and return the stored rows."""
        writer = df.to(StructType.fromDDL(self.schema)).write.partitionBy(
            *self.partition_by
        )
        (out.table(self.name) / f"batch={batch_id}").publish(writer.parquet)
        return self.read_batches(out, [batch_id])

    def read(self, out: Folder) -> DataFrame:
        return self.read_batches(out, range(count_committed_batches(out)))

    def read_batches(self, out: Folder, batch_ids: Sequence[int]) -> DataFrame:
        table_dir = out.table(self.name)
        reader = out.spark.read.schema(f"{self.schema}, batch bigint")
        if batch_ids:
            reader = reader.option("basePath", table_dir.path)
        return reader.parquet(
            *((table_dir / f"batch={batch_id}").path for batch_id in batch_ids)
        ).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each micro-batch writes only changed rows and reads only the keys it needs.

    Every ``fan_in`` parts at the same level are compacted into one part sorted by ``key``, which keeps read
    and write amplification logarithmic. The first key column is numeric or temporal, and Parquet uses it to
    prune row groups that a batch does not need. Tables marked ``small`` skip this pruning and are read in
    full.
    """

    name: str
    schema: str
    key: Sequence[str]
    small: bool = False
    fan_in: int = 8

    def seed(self, out: Folder, df: DataFrame) -> None:
        """Publish the table's initial rows, which precede its first batch."""
        self._publish(
            out.table(self.name) / "seed", df.withColumn("version", F.lit(-1))
        )

    def read(self, out: Folder, before: int | None = None) -> DataFrame:
        """Return the latest row per key prior to batch ``before``, or across all committed batches by default."""
        return self._latest(
            self._versions(
                out, count_committed_batches(out) if before is None else before
            )
        ).drop("version")

    def read_keys(self, out: Folder, df: DataFrame, before: int) -> DataFrame:
        """Return the latest rows for the keys or key prefixes in ``df``, without shuffling any other keys."""
        versions = self._versions(out, before)
        join_keys = [name for name in self.key if name in df.columns]
        if not self.small and versions.inputFiles():
            versions = versions.filter(build_range_filter(df, self.key[0]))
        if not self.small and versions.isEmpty():
            # An explicitly empty relation lets the optimizer eliminate joins against it and avoid shuffling df.
            versions = versions.limit(0)
        matched_versions = isolated_lookup(
            versions, df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._latest(matched_versions).drop("version")

    def upsert(
        self, out: Folder, df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, whose keys must be unique and non-null, and return the written rows.

        Compaction drops rows for which ``keep`` is false.
        """
        stored = self._publish(
            self._part(out, batch_id, 1), df.withColumn("version", F.lit(batch_id))
        )
        size = self.fan_in
        while (batch_id + 1) % size == 0:
            first_id, step = batch_id + 1 - size, size // self.fan_in
            parts = self._open(
                out,
                [
                    self._part(out, start, step)
                    for start in range(first_id, batch_id + 1, step)
                ],
            )
            self._publish(
                self._part(out, first_id, size),
                self._latest(parts, keep).orderBy(*self.key),
            )
            size *= self.fan_in
        return stored.drop("version")

    def accumulate(
        self,
        out: Folder,
        df: DataFrame,
        batch_id: int,
        **aggregates: Callable[[str], Column],
    ) -> None:
        """Merge ``df`` into the table by key, combining new and stored values with each named column's aggregate."""
        aggs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
        if self.small:
            stored = self.read(out, batch_id)
        else:
            df = materialize(df.groupBy(*self.key).agg(*aggs))
            stored = self.read_keys(out, df, batch_id)
        self.upsert(
            out, union_all([df, stored]).groupBy(*self.key).agg(*aggs), batch_id
        )

    def _versions(self, out: Folder, before: int) -> DataFrame:
        """Read the seed and earlier batches. Each base-``fan_in`` digit of ``before`` is one level's part count."""
        seed = out.table(self.name) / "seed"
        parts = []
        size = 1
        while before:
            if before % (size * self.fan_in):
                before -= size
                parts.append(self._part(out, before, size))
            else:
                size *= self.fan_in
        return self._open(out, [seed, *parts] if seed.exists() else parts)

    def _latest(self, versions: DataFrame, keep: Column | None = None) -> DataFrame:
        value_cols = [name for name in versions.columns if name not in self.key]
        latest = versions.groupBy(*self.key).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols)
        )
        return (latest if keep is None else latest.filter(keep)).select(
            *versions.columns
        )

    def _part(self, out: Folder, first_id: int, size: int) -> Folder:
        return out.table(self.name) / (
            f"batch={first_id}"
            if size == 1
            else f"batches={first_id}-{first_id + size - 1}"
        )

    def _open(self, out: Folder, parts: Sequence[Folder]) -> DataFrame:
        return out.spark.read.schema(f"{self.schema}, version bigint").parquet(
            *(part.path for part in parts)
        )

    def _publish(self, part: Folder, df: DataFrame) -> DataFrame:
        return part.write(df.to(StructType.fromDDL(f"{self.schema}, version bigint")))
