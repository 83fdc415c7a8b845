"""CSV field splitting and strict type casting.

Spark's CSV reader is permissive: it trims numbers, accepts ``NaN`` and ``1d`` as numeric, and does
not report which field is malformed. Validating input files requires strict, per-field parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Validation regex for each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Quoting can only begin at the start of a field, and an unclosed quote runs to the end of the line.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD = rf",((?:{_QUOTED})?[^,]*+)"
_WELL_FORMED_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'

# Spark's string representations of non-finite doubles.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, removing enclosing quotes."""
    unquoted = transform(_extract_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def has_unbalanced_quotes(line: Column) -> Column:
    """Return true if the line contains an odd number of double quotes."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def is_well_formed(record: Column) -> Column:
    """Return true if quotes enclose only whole fields and all line breaks are quoted."""
    return record.rlike(rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z")


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type`` without trimming; return null if it is empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def cast_field_verbatim(
    text: Column, data_type: str, line: Column, index: Column
) -> Column:
    """Cast like ``cast_field``, but preserve NaN, infinities and quoted empty strings."""
    value = cast_field(text, data_type)
    if data_type == "double":
        return coalesce(value, when(text.isin(*_NON_FINITE), text.try_cast(data_type)))
    if data_type == "string":
        return coalesce(value, when(get(_extract_raw_fields(line), index) == '""', ""))
    return value


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf"(?s)\A{_QUOTED}(.*)", group) for group in (1, 2)
    )
    text = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), text).otherwise(field)
