"""Strict JSON parsing: a malformed document yields null, while a type mismatch nulls only that field."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
# Randomize the envelope's field names per process so that input data cannot spoof them.
_ITEMS, _END = (f"_{secrets.token_hex(6)}" for _ in range(2))
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def quote_numeric_fields(text: Column, fields: Sequence[str]) -> Column:
    """Quote numeric values in the given fields, since the parser would turn ``2041.10`` into ``2041.1``."""
    return F.regexp_replace(
        text,
        rf'("(?:{"|".join(fields)})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )


def try_parse_object(text: Column, schema_ddl: str) -> Column:
    """Try to parse a JSON object using ``schema_ddl``. Unwrap the result with ``parsed_object``.

    ``from_json`` ignores anything after the first value, so the text is parsed as the first element of
    an array. The end sentinel is the second element only if there is no trailing content.
    """
    envelope = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    return F.from_json(
        envelope,
        f"{_ITEMS} array<struct<{schema_ddl}, {_END} boolean>>, complaint string",
        _STRICT_JSON_OPTIONS,
    )


def parsed_object(parse_result: Column) -> Column:
    """Return the struct parsed by ``try_parse_object``, or null unless the text was one well-formed object.

    Spark populates the corrupt record column for both syntax errors and type mismatches. Only the few
    documents flagged as corrupt get a separate syntax check.
    """
    items = parse_result[_ITEMS]
    corrupt_record = parse_result["complaint"]
    is_well_formed = (
        corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull()
    )
    return F.when(
        F.get(items, 1)[_END] & is_well_formed, F.get(items, 0).dropFields(_END)
    )


def extract_string_or_number(as_text: Column, as_variant: Column) -> Column:
    """Return a JSON string or number as text, or null for any other JSON type.

    The text can be ambiguous (``true`` vs. ``"true"``). The more expensive variant is evaluated only in those cases.
    """
    is_ambiguous = F.substring(as_text, 1, 1).isin("{", "[") | as_text.isin(
        "true", "false"
    )
    return F.when(
        is_ambiguous, F.when(F.schema_of_variant(as_variant) == "STRING", as_text)
    ).otherwise(as_text)
