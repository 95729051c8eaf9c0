"""Load parent and child tables in one run, as if the staged rows were inserted one by one in ``row_no`` order.

A row's validity depends only on earlier rows of its own table and of that table's parents, and the foreign key
graph is acyclic. Each table is therefore validated in bulk, parents first, and a reference to a staged parent is
valid if that parent was accepted with a lower ``row_no``. The number of steps equals the depth of the graph,
however the rows are interleaved.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.claims import resolve_claims
from tillwork.operators.joins import flag_key_exists, isolated_lookup, lookup, union_all
from tillwork.plans.loading.keys import with_new_ids
from tillwork.plans.loading.loads import build_insert_changes, get_rejected_rows
from tillwork.plans.loading.staged import (
    KEY_SLOT,
    parse_staged_rows,
    first_validation_error,
    specifies_column,
    key_name,
    select_table_rows,
    get_slot_name,
)
from tillwork.sources.changes import patch_option
from tillwork.sources.control_totals import write_changes_with_totals
from tillwork.sources.counters import to_counter_rows, update_counters
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    EMPLOYEES,
    ID_COUNTERS,
    KEYED_TABLES,
    ORDERS,
    POSITIONS,
    STORED_TABLES,
    TABLES,
    Table,
)
from tillwork.sources.scratch import ScratchFolder, materialize


def seed_database(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Seed a new database from insert statements, where later rows may reference ids generated for earlier ones.

    The database starts with only the stored ``positions`` and is written in full to ``out_dir``. See
    ``load_related_rows`` for the rules and the tables written. Returns each row's verdict and primary key.
    """
    db, out = open_run(seed_database, spark, source, out_dir)
    validated, _ = _load(
        Database.from_frames(
            spark, db.rules, positions=db.positions, staged_rows=db.staged_rows
        ),
        out,
    )
    row_id = F.when(
        F.isnull("fault") & key_name(KEYED_TABLES).isNotNull(), F.col(KEY_SLOT)
    )
    return validated.select("row_no", "target_table", row_id.alias("row_id"), "verdict")


def load_related_rows(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Insert the staged rows, validating each against only the stored rows and those accepted before it.

    A well-formed row that omits its primary key consumes the next id above all those its table had used before the
    run, even if it is later rejected. An explicit key does not advance the sequence, so a generated key can also be
    a duplicate. A new bill closes its order.

    Writes the ten tables and ``frauds``, in full or as a ``patch``, plus ``quarantine`` and ``id_counters``. Also
    writes and returns ``control_totals``: each table's row count, null counts and monetary totals, collected during
    the write. For a patch, the totals cover only the patch files.
    """
    db, out = open_run(
        load_related_rows, spark, source, out_dir, options=patch_option(patch)
    )
    return _load(db, out, patch)[1]


def tables_by_dependency_level() -> Iterator[list[Table]]:
    """Yield the stored tables in topologically ordered groups, each referencing only earlier groups."""
    graph = TopologicalSorter(
        {table.name: table.parents.values() for table in STORED_TABLES}
    )
    graph.prepare()
    while names := graph.get_ready():
        yield [TABLES[name] for name in names]
        graph.done(*names)


def _load(
    db: Database, out: Folder, patch: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the staged rows. Return all rows with their ``verdict``, and the output's control totals."""
    rows, counters = _with_generated_keys(db)
    parts = [rows.filter("malformed").withColumn("fault", F.lit("malformed"))]
    present = {}
    for level in tables_by_dependency_level():
        results = run_concurrently(
            db.spark,
            *(
                partial(_validate_table_rows, db, table, rows, present)
                for table in level
            ),
        )
        for table, validated in zip(level, results):
            accepted = select_table_rows(
                validated.filter(F.isnull("fault")), table
            ).select(*table.columns, "row_no")
            present[table] = union_all([db[table], accepted])
            # A literal table name lets Spark prune this union branch when writing the other tables.
            parts.append(validated.withColumn("target_table", F.lit(table.name)))

    validated = union_all(parts).withColumn(
        "verdict", F.coalesce("fault", F.lit("accepted"))
    )
    changes = build_insert_changes(
        db, validated.filter(F.isnull("fault")), STORED_TABLES
    )
    side_outputs = {
        "quarantine": get_rejected_rows(validated),
        ID_COUNTERS.name: counters,
    }
    return validated, write_changes_with_totals(db, out, changes, patch, side_outputs)


def _with_generated_keys(db: Database) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows with omitted keys generated, and the updated id counters.

    The parsed rows are written partitioned by target table, so each table scans only its own partition.
    """
    parsed = parse_staged_rows(db, db.staged_rows, STORED_TABLES)
    routed = parsed.withColumn(
        "destination", F.expr("if(malformed, 'none', target_table)")
    )
    rows, last_ids = run_concurrently(
        db.spark,
        lambda: (ScratchFolder(db.spark) / "rows").write(
            routed, partition_by=["destination"]
        ),
        lambda: materialize(
            update_counters(
                db, *(to_counter_rows(table, db[table]) for table in KEYED_TABLES)
            )
        ),
    )
    needs_id = (
        ~F.col("malformed") & ~specifies_column(key_name(KEYED_TABLES))
    ).eqNullSafe(True)
    with_ids = with_new_ids(
        rows.filter(needs_id), last_ids.toDF("target_table", "key_value"), ["row_no"]
    )
    counters = update_counters(
        db,
        last_ids,
        with_ids.select("target_table", "new_id").toDF(*ID_COUNTERS.columns),
    )
    return (
        rows.filter(~needs_id).unionByName(
            with_ids.drop(KEY_SLOT).withColumnRenamed("new_id", KEY_SLOT)
        ),
        counters,
    )


def _validate_table_rows(
    db: Database, table: Table, rows: DataFrame, present: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the rows for ``table`` with their first validation error in ``fault``.

    ``present`` maps each parent table to its stored and newly accepted rows. Only the new rows have a ``row_no``.
    """
    checked = rows.filter(F.col("destination") == table.name)
    checked = checked.withColumns({"wrong_role": F.lit(False), "orphan": F.lit(False)})
    if table is ORDERS:
        checked = _flag_parent_exists(
            checked, get_slot_name(ORDERS, "waiter"), _get_eligible_waiters(db, present)
        )
        checked = checked.withColumn("wrong_role", ~F.col("present"))
    for column, parent_name in table.parents.items():
        slot = get_slot_name(table, column)
        parent = TABLES[parent_name]
        checked = _flag_parent_exists(
            checked, slot, present[parent].select(parent.key, "row_no")
        )
        checked = checked.withColumn(
            "orphan", F.expr(f"orphan OR ({slot} IS NOT NULL AND NOT present)")
        )
    validated = materialize(
        checked.select(*rows.columns, first_validation_error().alias("fault"))
    )
    if not table.distinct_columns:
        return validated
    accepted = materialize(
        _resolve_unique_conflicts(
            db, table, select_table_rows(validated.filter(F.isnull("fault")), table)
        )
    )
    error = F.coalesce("fault", F.when(~F.col("wins"), "duplicate"))
    return materialize(
        flag_key_exists(validated, "row_no", accepted, "wins")
        .withColumn("fault", error)
        .drop("wins")
    )


def _get_eligible_waiters(
    db: Database, present: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the employees allowed to take orders, with the ``row_no`` at which each became eligible."""
    titles = present[POSITIONS].filter(
        F.col("title_name").isin(*db.rules.server_titles)
    )
    staff = lookup(
        present[EMPLOYEES],
        titles.selectExpr("title_id AS job_title", "row_no AS titled_at"),
        "job_title",
    )
    return staff.select("employee_id", F.greatest("row_no", "titled_at"))


def _flag_parent_exists(rows: DataFrame, slot: str, parents: DataFrame) -> DataFrame:
    """Add a ``present`` flag: whether ``slot`` references a parent that is stored or was accepted earlier."""
    # Use row_no as the join key for null foreign keys, to avoid skewing them all into one partition.
    keyed = rows.withColumn("probe", F.coalesce(slot, "row_no"))
    joined = isolated_lookup(
        keyed,
        parents.toDF("probe", "since").withColumn("found", F.lit(True)),
        "probe",
        "left",
    )
    parent_exists = F.expr(
        f"found IS NOT NULL AND {slot} IS NOT NULL AND (since IS NULL OR since < row_no)"
    )
    return joined.withColumn("present", parent_exists).drop("probe", "since", "found")


def _resolve_unique_conflicts(
    db: Database, table: Table, candidates: DataFrame
) -> DataFrame:
    """Return the ``row_no`` of rows whose key and unique values duplicate no stored or previously accepted row."""
    for column in table.distinct_columns:
        stored = (
            db[table].select(column)
            if column == table.key
            else db[table].select(column).distinct()
        )
        candidates = isolated_lookup(candidates, stored, column, "left_anti")
    if not table.unique:
        return (
            candidates.groupBy(table.key)
            .agg(F.min("row_no").alias("row_no"))
            .select("row_no")
        )
    # A row rejected on one unique value leaves its other value available to a later row, so resolve claims in order.
    values = F.array_compact(
        F.array(
            *(F.expr(f"'{column}=' || {column}") for column in table.distinct_columns)
        )
    )
    claims = candidates.select(
        F.col("row_no").alias("claimant"), F.explode(values).alias("claim")
    )
    return resolve_claims(claims).select("claimant").distinct()
