"""Strict CSV line parsing and type casting (RFC 4180, without multiline fields)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripflow.schemas import DOUBLE, TIMESTAMP_NTZ

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SIMPLE_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+)'
_SIMPLE_LINE_PATTERN = rf"\A{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    If a field contains a comma or a quote, the delimiters are first replaced with newlines, which cannot
    occur within a line. A higher-order function would disable whole-stage code generation for the scan.
    """
    unquoted = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_FIELD_CONTENT_PATTERN}", "\n$1$2"
    )
    newline_delimited = F.replace(F.substr(unquoted, F.lit(2)), F.lit('""'), F.lit('"'))
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(_SIMPLE_LINE_PATTERN), F.split(F.replace(line, F.lit('"')), ",")
        )
        .when(line.rlike(_LINE_PATTERN), F.split(newline_delimited, "\n"))
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as a ``TIMESTAMP_NTZ``, double or string; return null if it is empty or invalid."""
    if data_type == TIMESTAMP_NTZ:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if data_type == DOUBLE:
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    return F.when(text != "", text)


def infer_field_type(text: Column) -> Column:
    """Return the first type that matches a non-empty field: ``bigint``, ``double``, ``timestamp`` or ``string``."""
    return (
        F.when(text.rlike(r"\A-?\d{1,18}\z"), "bigint")
        .when(text.rlike(r"\A-?\d{1,18}\.\d+\z"), "double")
        .when(cast_field(text, TIMESTAMP_NTZ).isNotNull(), "timestamp")
        .otherwise("string")
    )
