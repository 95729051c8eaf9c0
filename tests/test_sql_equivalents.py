"""Compare jobs with their SQL equivalents, where available, on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_same_table, expected_table
from tests.tables import save_tables
from tillwork.jobs import all_jobs, sql_files

# These jobs report row counts for their outputs, so they return rows even for empty input.
COUNTING_JOBS = {"install_reports", "load_related_rows"}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, Path]:
    empty_dir = save_tables(tmp_path_factory.mktemp("empty"), {})
    return {"sample": data_root / "sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle on such small tables."""

    def run_job(job: str, tables: str):
        return all_jobs()[job](spark.newSession(), folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(all_jobs().keys() & sql_files().keys()))
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(results, folders, tables, job):
    assert_same_table(
        results[job, tables].result(), expected_table(job, folders[tables])
    )


@pytest.mark.parametrize(
    "job", sorted(all_jobs().keys() - sql_files().keys() - COUNTING_JOBS)
)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_without_sql_returns_no_rows_for_empty_input(results, tables, job):
    assert results[job, tables].result().num_rows == 0


@pytest.mark.parametrize("job", ["load_related_rows"])
@pytest.mark.parametrize("tables", ["empty"])
def test_control_totals_are_zero_for_empty_input(results, tables, job):
    assert set(results[job, tables].result()["row_count"].to_pylist()) == {0}
