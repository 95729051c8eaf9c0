"""Lossless CSV I/O that preserves leading and trailing whitespace, quotes, line breaks, nulls and empty strings."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwork.sources.folders import Folder

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, target: Folder) -> None:
    """Write ``df`` to CSV files whose names sort in row order. Nulls are empty fields and empty strings are ``""``."""
    target.publish(df.write.options(**_DIALECT).csv)


def read_csv(source: Folder, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed record."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that won't match the data.
    return source.spark.read.options(**_DIALECT).csv(
        source.path,
        schema,
        multiLine=True,
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
