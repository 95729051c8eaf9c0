"""Check that each writer job produces the same tables and result in patch mode and full-copy mode."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.tables import collect_row_counts, save_in_files
from tillwork import Database
from tillwork.jobs import all_jobs
from tillwork.plans.integrity.recounts import verify_control_totals
from tillwork.sources.schema import TABLES

WRITER_JOBS = [
    "load_related_rows",
    "load_batches_all_or_nothing",
    "load_staged_rows",
    "rekey_orders_in_sequence",
    "quarantine_violations",
    "archive_settled_orders",
    "upsert_price_list",
    "bills_from_change_log",
    "import_bills",
    "import_meals",
    "import_order_lines",
    "import_time_sheet",
    "admit_orders",
    "make_bills",
    "close_billed_orders",
    "bill_and_rate_staff",
    "keyed_update",
    "guard_updates",
    "audit_blocked",
    "cascade_delete",
    "cascade_rekey",
]


class RunResult(NamedTuple):
    result: Counter
    tables: dict[str, Counter]


@pytest.fixture(scope="module")
def folder(awkward, tmp_path_factory) -> Path:
    return save_in_files(
        tmp_path_factory.mktemp("writers") / "in", awkward, file_rows=100
    ).parent


@pytest.fixture(scope="module")
def runs(request, spark, folder) -> Iterator[dict[tuple[str, bool], Future]]:
    """Run the selected jobs concurrently in both write modes, yielding futures of their results and changed tables."""

    def run_job(job: str, patch: bool) -> RunResult:
        session = spark.newSession()
        output_dir = folder / f"{job}-{patch}"
        result = all_jobs()[job](session, folder / "in", output_dir, patch=patch)
        updated_db = Database.from_folders(session, folder / "in", output_dir)
        output_names = {
            path.stem
            for path in [
                *output_dir.glob("*.parquet"),
                *output_dir.glob("patch/*.parquet"),
            ]
        }
        return RunResult(
            collect_row_counts(result),
            {
                name: collect_row_counts(updated_db[TABLES[name]])
                for name in output_names & TABLES.keys()
            },
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (job, patch): pool.submit(run_job, job, patch)
        for job in dict.fromkeys(selected_jobs)
        for patch in (True, False)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", WRITER_JOBS)
def test_patch_matches_full_copy(runs, folder, job):
    patch_run = runs[job, True].result()
    copy_run = runs[job, False].result()
    assert patch_run.tables == copy_run.tables
    # load_related_rows returns control totals for the files it wrote, and patch mode writes fewer files.
    assert (patch_run.result == copy_run.result) == (job != "load_related_rows")
    patched_tables = [
        path.name for path in (folder / f"{job}-True/patch").glob("*.parquet")
    ]
    assert patched_tables and not any(
        (folder / f"{job}-True" / name).exists() for name in patched_tables
    )


@pytest.mark.parametrize(
    "job, table",
    [
        ("import_order_lines", "orders_details"),
        ("admit_orders", "guest_orders"),
        ("make_bills", "bills"),
    ],
)
def test_append_writes_only_new_rows(runs, folder, awkward, job, table):
    appended_count = runs[job, True].result().tables[table].total() - len(
        awkward[table]
    )
    assert (
        pq.read_table(folder / f"{job}-True/patch/{table}.parquet").num_rows
        == appended_count
        > 0
    )


@pytest.mark.parametrize("job", ["load_staged_rows", "load_related_rows"])
def test_patch_control_totals_match_written_files(spark, runs, folder, job):
    runs[job, True].result()
    output_dir = folder / f"{job}-True"
    totals = pq.read_table(output_dir / "control_totals.parquet").to_pylist()
    assert any(row["amount"] for row in totals)
    for row in totals:
        (path,) = output_dir.glob(f"**/{row['table_name']}.parquet")
        column = pq.read_table(path)[row["column_name"]]
        assert (row["row_count"], row["null_count"]) == (len(column), column.null_count)
        assert row["amount"] is None or row["amount"] == pc.sum(column).as_py()
    assert collect_row_counts(verify_control_totals(spark, output_dir), "finding") == {
        ("agrees",): len(totals)
    }


@pytest.mark.parametrize("job", ["keyed_update"])
@pytest.mark.parametrize("patch", [True, False])
def test_resuming_in_different_write_mode_raises(spark, runs, folder, job, patch):
    runs[job, patch].result()
    with pytest.raises(FileExistsError):
        all_jobs()[job](
            spark, folder / "in", folder / f"{job}-{patch}", patch=not patch
        )
