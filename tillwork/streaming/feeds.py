"""Streaming file sources, and backfills that replay stored tables through them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwork.operators.ordering import compute_range_bounds
from tillwork.sources.database import Database
from tillwork.sources.folders import Folder, Location
from tillwork.sources.schema import Table
from tillwork.streaming.sinks import LiveJob

HISTORY_CHUNKS_SETTING = "spark.tillwork.historyPieces"
MAX_BYTES_PER_TRIGGER_SETTING = "spark.tillwork.maxBytesPerTrigger"


def read_feed(inbox: Folder, table: Table, **options: str | int) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` with the schema of ``table``, regardless of file age."""
    reader = inbox.spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.options(**options).parquet(inbox.path)


def run_with_backfill(
    job: LiveJob, db: Database, sort_key: Column, inbox: Location | None
) -> None:
    """Backfill ``job`` from its stored table if not already done, process new files in ``inbox``, then stop.

    The backfill runs one micro-batch per range of the integer ``sort_key``. The stored table is optional when
    an inbox is given. ``HISTORY_CHUNKS_SETTING`` sets the number of ranges, and ``MAX_BYTES_PER_TRIGGER_SETTING``
    limits the size of each inbox batch.
    """
    conf = job.out.spark.conf
    if job.sources() in ([], ["history"]) and (inbox is None or db.has(job.table)):
        # Chunks are staged in the output folder until delivered, so an interrupted backfill can resume.
        staging_dir = job.out / "waiting"
        delivered_dir = (job.out / "delivered").create()
        history = job.select(db[job.table])
        num_chunks = int(conf.get(HISTORY_CHUNKS_SETTING, "3"))
        staging_dir.publish(
            lambda path: _assign_chunks(history, sort_key, num_chunks)
            .write.partitionBy("piece")
            .parquet(path)
        )
        query = job.start(read_feed(delivered_dir, job.table), "history")
        _process_chunks(
            query,
            [
                (staging_dir / name, delivered_dir / name)
                for name in staging_dir.names()
            ],
        )
    if inbox is not None:
        batch_bytes = conf.get(MAX_BYTES_PER_TRIGGER_SETTING, str(16 << 30))
        _process_chunks(
            job.start(
                read_feed(
                    Folder(job.out.spark, inbox),
                    job.table,
                    maxBytesPerTrigger=batch_bytes,
                )
            ),
            [],
        )


def _assign_chunks(df: DataFrame, sort_key: Column, num_chunks: int) -> DataFrame:
    bounds = F.lit(compute_range_bounds(df, sort_key, num_chunks)).cast("array<bigint>")
    return df.withColumn(
        "piece",
        F.lpad(
            F.size(F.filter(bounds, lambda bound: sort_key > bound)).cast("string"),
            6,
            "0",
        ),
    )


def _process_chunks(
    query: StreamingQuery, chunk_moves: Sequence[tuple[Folder, Folder]]
) -> None:
    try:
        query.processAllAvailable()
        for chunk, destination in chunk_moves:
            chunk.rename(destination)
            query.processAllAvailable()
    finally:
        query.stop()
