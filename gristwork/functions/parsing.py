"""Strict parsers for numbers, CSV records and JSON objects in strings. Malformed input yields null and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from gristwork.functions.arrays import let

# CSV field values treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

INTEGER = "-?[0-9]{1,18}"
DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"

# More permissive numeric formats, for CSV files from arbitrary sources.
_WHOLE_NUMBER = " *+[+-]?[0-9]++ *+"
_REAL_NUMBER = r" *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity)) *+"

_CSV_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, pattern: str = INTEGER) -> Column:
    """Parse text that fully matches ``pattern`` as a ``bigint``. A plain cast would also accept spaces and ``+``."""
    return F.when(matches(text, pattern), text.try_cast("bigint"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, rejecting numbers like ``1F`` or ``0x1p3`` that a plain cast would accept."""
    if isinstance(data_type, (IntegralType, FractionalType)):
        text = F.when(
            matches(
                text,
                _WHOLE_NUMBER if isinstance(data_type, IntegralType) else _REAL_NUMBER,
            ),
            text,
        )
    return text.try_cast(data_type)


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_MARKERS), text)


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, with missing values as null. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    is_well_formed = matches(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return F.when(
        is_well_formed, F.transform(F.transform(raw_fields, unquote), null_if_missing)
    )


def json_strings(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the given JSON string fields into a struct. Return null unless the text is exactly one JSON object.

    Missing and non-string fields are null. Spark's parser ignores anything after the first value, so the text is
    wrapped in an array with a sentinel as the second element. The sentinel only parses if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in (*field_names, "_seal"))

    def extract_string(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))

    def extract_fields(items: Column) -> Column:
        item = F.get(items, 0)
        is_valid = (
            (F.size(items) == 2)
            & item.isNotNull()
            & (F.get(items, 1)["_seal"].try_cast("bigint") == sentinel)
        )
        return F.when(
            is_valid,
            F.struct(*(extract_string(item[name]).alias(name) for name in field_names)),
        )

    return let(
        F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON),
        extract_fields,
    )
