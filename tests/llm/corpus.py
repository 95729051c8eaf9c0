"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwork.jobs import load_equivalent_sql

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "name",
    "rate",
    "count",
    "size",
    "hash",
    "place",
    "_spare",
    "_lookup__sparekey",
    "odd.name",
)


def generate_text(seed: int, num_sentences: int, words: int = 10) -> str:
    rng = Random(seed)

    def random_word() -> str:
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ner", "sto", "ul", "é", "pra"], k=rng.randint(1, 4)
            )
        )

    return " ".join(
        " ".join(random_word() for _ in range(words)).capitalize() + "."
        for _ in range(num_sentences)
    )


LONG_TEXT = generate_text(0, 2_500)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\n", "web"),
    (None, generate_text(1, 4), "web"),
    (None, generate_text(2, 4), None),
    (4, generate_text(3, 4), "books"),
    (4, generate_text(3, 4), "books"),
    (4, generate_text(4, 4), "books"),
    (-(2**63), "12345 ... \U0001f372 \0", "Web"),
    (2**63 - 1, LONG_TEXT, "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a DataFrame from rows of id, text and optional source. Each extra column is filled with its name."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", "source", *extra_columns], pa.string()),
        }
    )
    records = [
        dict(zip(schema.names, row)) | {name: name for name in extra_columns}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def run_reference_sql(name: str, data_dir: Path) -> pa.Table:
    """Run the reference query ``name`` in DuckDB against the documents and labels in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(load_equivalent_sql(name)).to_arrow_table()
