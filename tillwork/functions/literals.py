"""Strict conversion of text literals to column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format for each type. A plain cast would also accept "1e3", "12." or a date with no time.
_INTEGER = r"[+-]?[0-9]+"
_LITERAL_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "decimal": _INTEGER + r"(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?",
}


def sql_text(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated ``name`` as a Spark SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def parse_literal(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, out of range or an invalid timestamp.

    Strings are returned unchanged. For other types, leading and trailing spaces are ignored, and decimals
    are rounded half away from zero to the scale of ``data_type``.
    """
    if data_type == "string":
        return text
    pattern = _LITERAL_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A *{pattern} *\z"), F.trim(text).try_cast(data_type))
