"""Input and output setup for jobs that write tables."""

from collections.abc import Callable
from uuid import uuid4
from zlib import crc32

from pyspark.sql import SparkSession

from tillwork.sources.database import Database, Source, feed_marker, open_database
from tillwork.sources.folders import Folder, Location
from tillwork.sources.schema import CHANGES
from tillwork.sources.scratch import ScratchFolder


def open_run(
    job: Callable,
    spark: SparkSession,
    source: Source,
    out_dir: Location | None,
    incremental: bool = False,
    options: tuple = (),
) -> tuple[Database, Folder]:
    """Return the input database and output folder for ``job``. A dry run (no ``out_dir``) uses scratch space.

    A job treats existing tables in its output folder as its own completed work. The folder is therefore tagged
    with the job name, input version and ``options`` that affect the output, and a folder with any other
    contents is rejected. Unversioned input cannot be matched to a previous run, so it needs a new folder. An
    ``incremental`` job tracks its own progress and may reuse the folder after its input has grown.
    """
    db = open_database(spark, source)
    if out_dir is None:
        return db, ScratchFolder(spark)
    out = Folder(spark, out_dir)
    job_key = (
        f"{job.__name__}+{crc32(repr(options).encode()):x}" if options else job.__name__
    )
    existing_markers = (out / "_run").names()
    if incremental and [marker.partition("-")[0] for marker in existing_markers] == [
        job_key
    ]:
        return db, out
    version = db.version()
    run_marker = f"{job_key}-{version or uuid4().hex}"
    if existing_markers != [run_marker] and (existing_markers or out.names()):
        expected_input = "this same input and options" if options else "this same input"
        hint = (
            ""
            if version
            else "; to resume on DataFrames or a catalog, name their contents with with_run_id"
        )
        raise FileExistsError(
            f"{out.path} is neither new nor the output of {job.__name__} on {expected_input}{hint}"
        )
    if db.feed is not CHANGES:
        feed_marker(out, db.feed).create()
    (out / "_run" / run_marker).create()
    return db, out
