"""Access to the tables that jobs read, conformed to their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.operators.joins import union_all
from tillwork.rules import ENGLISH, Rules
from tillwork.session import enable_skew_join_optimization
from tillwork.sources import schema
from tillwork.sources.batch_tables import count_committed_batches
from tillwork.sources.folders import Folder, Location
from tillwork.sources.live_tables import with_streamed_rows
from tillwork.sources.patches import FILE_COLUMN, PATCH, apply_patch, with_file_column
from tillwork.sources.schema import Table


class SchemaError(ValueError):
    """An input is missing a declared table or column."""


class MissingTable(SchemaError):
    """A required table was not found in any input folder."""


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast the declared columns of ``table`` in order, then ``extra_columns``. Raise if any is missing."""
    actual_columns = set(df.columns)
    if missing := [name for name in table.columns if name not in actual_columns]:
        raise SchemaError(f"{table.name} lacks the column(s) {', '.join(missing)}")
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return df.selectExpr(*cast_exprs, *extra_columns)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    return conform_to_schema(
        spark.range(1)
        .selectExpr(*(f"NULL AS {name}" for name in table.columns))
        .limit(0),
        table,
    )


@lru_cache(maxsize=256)
def _file_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Infer the Parquet schema. Inference runs a Spark job, so it is cached by path and modification time."""
    return spark.read.parquet(path).schema


def folder_version(folder: Folder, table_names: Iterable[str] = schema.TABLES) -> tuple:
    """Return the committed batch count and a hash of the path, length and modification time of all table files."""
    paths = [
        table.path
        for table in (*map(folder.table, table_names), folder / PATCH)
        if table.exists()
    ]
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    return (
        count_committed_batches(folder),
        *files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first(),
    )


def feed_marker(folder: Folder, feed: Table) -> Folder:
    """Return the path of the marker recording that an output folder's tables are based on ``feed``."""
    return folder / "_feed" / feed.name


def _table_property(table: Table) -> property:
    return property(lambda db: db[table], doc=f"The rows of ``{table.name}``.")


class Layer(NamedTuple):
    """One source folder of a database, with the database state ``before`` and ``after`` applying it."""

    before: Database
    folder: Folder
    after: Database


class Database:
    """A restaurant chain's tables, with their business rules and command ``feed``.

    Tables are loaded lazily on first access. ``layers`` lists the source folders, oldest first,
    going back only to the most recent table replacement.
    """

    positions = _table_property(schema.POSITIONS)
    employees = _table_property(schema.EMPLOYEES)
    time_sheet = _table_property(schema.TIME_SHEET)
    menus = _table_property(schema.MENUS)
    meals = _table_property(schema.MEALS)
    placements = _table_property(schema.PLACEMENTS)
    discounts = _table_property(schema.DISCOUNTS)
    orders = _table_property(schema.ORDERS)
    lines = _table_property(schema.LINES)
    bills = _table_property(schema.BILLS)
    frauds = _table_property(schema.FRAUDS)
    outcomes = _table_property(schema.OUTCOMES)
    id_counters = _table_property(schema.ID_COUNTERS)
    origins = _table_property(schema.ORDER_ORIGINS)
    archived_revenue = _table_property(schema.ARCHIVED_REVENUE)
    changes = property(
        lambda db: db[db.feed], doc="The commands of the feed, whether applied or not."
    )
    staged_rows = _table_property(schema.STAGED_ROWS)

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[Table], DataFrame],
        rules: Rules = ENGLISH,
        identify: Callable[[], tuple | None] = lambda: None,
        feed: Table = schema.CHANGES,
        locate: Callable[[Table], DataFrame] | None = None,
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.rules = rules
        self.feed = feed
        self.layers: tuple[Layer, ...] = ()
        self._load = load
        self._locate = locate
        self._identify = identify
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = conform_to_schema(self._load(table), table)
        return self._opened[table.name]

    def located(self, table: Table) -> DataFrame:
        """Return ``table`` with each row's source file in ``FILE_COLUMN``, for jobs that write a patch."""
        return (
            self._locate(table)
            if self._locate
            else self[table].withColumn(FILE_COLUMN, F.lit(""))
        )

    def has(self, table: Table) -> bool:
        try:
            self[table]
        except MissingTable:
            return False
        return True

    @classmethod
    def from_folders(
        cls, spark: SparkSession, *folders: Location, rules: Rules = ENGLISH
    ) -> Database:
        """Read each table from ``<table>.parquet`` in the last of ``folders`` that contains it.

        List a batch or streaming job's output folder after its input to get the resulting database state.
        """

        def load_fallback(table: Table) -> DataFrame:
            if table in schema.INPUT_TABLES:
                raise MissingTable(
                    f"no {table.name}.parquet in {', '.join(map(str, folders))}"
                )
            return empty_table(spark, table)

        return reduce(
            cls.after, folders, cls(spark, load_fallback, rules, identify=tuple)
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, rules: Rules = ENGLISH
    ) -> Database:
        """Read tables from a catalog namespace. Tables written only by jobs default to empty if missing."""

        def load(table: Table) -> DataFrame:
            name = f"{namespace}.{table.name}"
            should_read = table in schema.INPUT_TABLES or spark.catalog.tableExists(
                name
            )
            return spark.table(name) if should_read else empty_table(spark, table)

        return cls(spark, load, rules)

    @classmethod
    def from_frames(
        cls, spark: SparkSession, rules: Rules = ENGLISH, **tables: DataFrame
    ) -> Database:
        """Build a database from DataFrames keyed by table name. All other tables are empty."""
        return cls(spark, lambda table: empty_table(spark, table), rules).replace(
            **tables
        )

    def replace(self, **tables: DataFrame) -> Database:
        """Return a copy of this database with the named tables replaced."""
        if unknown := sorted(set(tables) - set(schema.TABLES)):
            raise SchemaError(f"no such table(s): {', '.join(unknown)}")

        def load(table: Table) -> DataFrame:
            return tables[table.name] if table.name in tables else self[table]

        def load_with_file_column(table: Table) -> DataFrame:
            return (
                Database(self.spark, load) if table.name in tables else self
            ).located(table)

        feed = schema.CHANGES if schema.CHANGES.name in tables else self.feed
        return Database(
            self.spark, load, self.rules, feed=feed, locate=load_with_file_column
        )

    def restricted(
        self, filter_fn: Callable[[Table, DataFrame], DataFrame]
    ) -> Database:
        """Return a copy of this database that applies ``filter_fn`` to each table on load."""
        return Database(
            self.spark,
            lambda table: filter_fn(table, self[table]),
            self.rules,
            feed=self.feed,
        )

    def following(self, feed: Table) -> Database:
        """Return a copy that reads commands from ``feed``. Outcomes reference commands by ``seq``, so do not mix feeds."""
        return Database(
            self.spark, self.__getitem__, self.rules, self._identify, feed, self._locate
        )

    def after(self, location: Location) -> Database:
        """Return a copy of this database with the batch or streaming output in ``location`` applied.

        A full table replaces the previous one, except for outcomes, which are upserted by ``seq``. A patch
        replaces individual files, and streamed rows are applied last.
        """
        folder = Folder(self.spark, location)

        def load_base(table: Table, include_file: bool) -> DataFrame:
            if not (table_dir := folder.table(table.name)).exists():
                return self.located(table) if include_file else self[table]
            raw_df = table_dir.read(
                _file_schema(self.spark, table_dir.path, table_dir.modified_at())
            )
            df = (
                conform_to_schema(with_file_column(raw_df, table), table, FILE_COLUMN)
                if include_file
                else conform_to_schema(raw_df, table)
            )
            return (
                union_all([df, self.outcomes.join(df, "seq", "left_anti")])
                if table is schema.OUTCOMES
                else df
            )

        def load(table: Table, include_file: bool = False) -> DataFrame:
            patch_dir = (folder / PATCH).table(table.name)
            df = (
                apply_patch(load_base(table, True), table, patch_dir)
                if patch_dir.exists()
                else load_base(table, include_file)
            )
            return with_streamed_rows(df, table, folder)

        def compute_fingerprint() -> tuple | None:
            previous = self._identify()
            return None if previous is None else (*previous, folder_version(folder))

        feed = (
            schema.COMMANDS
            if feed_marker(folder, schema.COMMANDS).exists()
            else self.feed
        )
        updated_db = Database(
            self.spark,
            load,
            self.rules,
            compute_fingerprint,
            feed,
            lambda table: load(table, True).fillna("", FILE_COLUMN),
        )
        updated_db.layers = (*self.layers, Layer(self, folder, updated_db))
        return updated_db

    def with_run_id(self, run_id: str) -> Database:
        """Return a copy whose current contents are identified by ``run_id``, so an interrupted job can resume."""
        return Database(
            self.spark,
            self.__getitem__,
            self.rules,
            lambda: (run_id,),
            self.feed,
            self._locate,
        )

    def version(self) -> str | None:
        """Return a hash of the rules and the files or run ID, or None for DataFrames and catalogs without a run ID."""
        fingerprint = self._identify()
        return (
            None
            if fingerprint is None
            else sha256(repr((self.rules, fingerprint)).encode()).hexdigest()[:16]
        )


Source = Location | Database


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open a folder of Parquet tables, or return ``source`` unchanged if it is already a ``Database``."""
    return (
        source if isinstance(source, Database) else Database.from_folders(spark, source)
    )
