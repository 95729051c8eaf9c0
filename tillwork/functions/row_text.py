"""Serialize rows to strings such as ``(31,6,"2023-10-09 18:40:00",,billed)`` and parse them back.

Null is written as an empty field. A value that is empty or contains whitespace, a comma, a parenthesis, a
double quote or a backslash is double-quoted, with embedded double quotes and backslashes escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_CHARS = r'\s,()"\\'
# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_FIELD_PATTERN = rf'("(?:[^"\\]++|""|\\\\)*+"|[^{_SPECIAL_CHARS}]*+)'
# Accepted field format for each non-string type.
_LITERAL_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def row_to_text(fields: Sequence[Column]) -> Column:
    """Serialize fields as a comma-separated list in parentheses. Timestamps omit fractional seconds when zero."""
    return F.concat(
        F.lit("("), F.concat_ws(",", *map(_field_to_text, fields)), F.lit(")")
    )


def text_to_fields(text: Column, num_fields: int) -> Column:
    """Parse ``row_to_text`` output into a string array; null unless it has ``num_fields`` well-formed fields."""
    is_well_formed = text.rlike(rf"\A\({','.join([_FIELD_PATTERN] * num_fields)}\)\z")
    fields = F.regexp_extract_all(text, F.lit(rf"[(,]{_FIELD_PATTERN}"), 1)
    return F.when(is_well_formed, F.transform(fields, _text_to_field))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a ``text_to_fields`` element as ``data_type``; null if malformed, out of range or an invalid timestamp."""
    if data_type == "string":
        return field
    return F.when(
        field.rlike(rf"\A{_LITERAL_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )


def _field_to_text(field: Column) -> Column:
    text = field.cast("string")
    quoted = F.concat(
        F.lit('"'), F.regexp_replace(text, r'(["\\])', "$1$1"), F.lit('"')
    )
    return F.when(text.rlike(rf"\A\z|[{_SPECIAL_CHARS}]"), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def _text_to_field(text: Column) -> Column:
    unquoted = F.regexp_replace(
        text.substr(F.lit(2), F.length(text) - 2), r'(["\\])\1', "$1"
    )
    return F.when(text.startswith('"'), unquoted).when(text != "", text)
