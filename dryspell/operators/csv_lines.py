"""Parse lines of CSV exports into typed rows and quarantine invalid lines.

``lines`` has the columns ``file_name``, ``line_no`` and ``line_text``. Records never span lines,
so each line is validated independently and a malformed line can't affect adjacent ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from dryspell.functions.csv_fields import (
    TYPE_PATTERNS,
    split_fields,
    cast_field,
    cast_field_verbatim,
)
from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import translate
from dryspell.operators.combining import join_lookup
from dryspell.schema import LINES_SCHEMA, RAW_SCHEMA
from dryspell.sources.scratch import materialize

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
STATUSES = (ACCEPTED, QUARANTINED)

_CANDIDATE_TYPES = (*TYPE_PATTERNS, "string")
_VALIDATION_COLUMNS = ("reason", "bad_column", "status")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``read_text_lines`` without moving a file into one task."""
    # Checkpoint so that both sides of the join see the same serial numbers.
    lines = materialize(lines)
    block_size = col("size")
    lines_before = (
        F.sum(block_size).over(Window.partitionBy("file").orderBy("block")) - block_size
    )
    offsets = (
        lines.groupBy("file", "block")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "file", "block", (lines_before + 1 - col("first_serial")).alias("shift")
        )
    )
    return (
        join_lookup(lines, offsets, ["file", "block"])
        .withColumn("line_no", col("serial") + col("shift"))
        .drop("block", "serial", "shift")
    )


def validate_lines(lines: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Parse and validate lines against the schema, skipping empty lines and headers.

    Valid lines get ``status`` ``ACCEPTED`` and typed columns instead of their raw text. Invalid
    lines are ``QUARANTINED`` with their text and a ``reason``: ``field_count`` for the wrong number
    of fields, otherwise ``bad_value``, with the first invalid column named in ``bad_column``.
    """
    raw_values = {name: get("fields", index) for index, name in enumerate(schema.names)}
    typed_values = {
        column.name: cast_field(raw_values[column.name], column.dataType.simpleString())
        for column in schema
    }
    tokenized = _with_columns_no_pushdown(
        _ensure_min_partitions(_drop_empty_lines(lines)),
        fields=split_fields(col("line_text")),
    )
    records = tokenized.filter(get("fields", 0) != schema[0].name)
    validated = _with_validation_result(
        records, raw_values, typed_values, lit(len(schema))
    )
    return validated.select(*lines.columns, *schema.names, *_VALIDATION_COLUMNS)


def validate_records(records: DataFrame, verbatim: bool = False) -> DataFrame:
    """Like ``validate_lines``, but for ``get_data_lines`` output, using each file's column order.

    With ``verbatim``, NaN, infinities and quoted empty strings are preserved as values, so any
    table round-trips through CSV unchanged.
    """
    text_columns = {}
    raw_values = {}
    typed_values = {}
    for column_index, column in enumerate(RAW_SCHEMA):
        name = column.name
        data_type = column.dataType.simpleString()
        field_index = get("places", column_index)
        text_columns[f"{name}_text"] = get("fields", field_index)
        raw_values[name] = text = col(f"{name}_text")
        if verbatim:
            typed_values[name] = cast_field_verbatim(
                text, data_type, col("line_text"), field_index
            )
        else:
            typed_values[name] = cast_field(text, data_type)
    # Extract each field into a column once. Repeating the lookup at every reference makes the
    # generated method too large to JIT-compile, so the JVM would interpret it for every record.
    tokenized = records.withColumn(
        "fields", split_fields(col("line_text"))
    ).withColumns(text_columns)
    validated = _with_validation_result(
        tokenized, raw_values, typed_values, col("width")
    )
    return validated.select(
        "file", "file_name", "line_text", *RAW_SCHEMA.names, *_VALIDATION_COLUMNS
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows of the accepted lines, with their ``file_name``."""
    accepted = validated.filter(col("status") == ACCEPTED)
    return accepted.drop("line_no", "line_text", "reason", "bad_column", "status")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the quarantined lines with their raw text, location and rejection reason."""
    rejected = validated.filter(col("status") == QUARANTINED)
    return rejected.select(*LINES_SCHEMA.names, "reason", "bad_column")


def count_outcomes(validated: DataFrame, *keys: str) -> DataFrame:
    """Count accepted and rejected lines, overall or grouped by ``keys``."""
    return validated.groupBy(*keys).agg(
        count_if(col("status") == ACCEPTED).alias("n_accepted"),
        count_if(col("status") == QUARANTINED).alias("n_rejected"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, narrowest type and non-empty value count for each column of each file.

    A file's header is its first non-empty line. Data lines differ from the header and have the
    same field count. Inference uses all of them, so one mismatched value makes a column a string.
    """
    lines = _drop_empty_lines(lines)
    headers = materialize(_extract_headers(lines))
    data_lines = join_lookup(
        _ensure_min_partitions(lines), headers.drop("names"), ["file_name"]
    ).filter(col("line_text") != col("header"))
    column_stats = (
        _with_columns_no_pushdown(data_lines, fields=split_fields(col("line_text")))
        .filter(size("fields") == col("width"))
        .select("file_name", posexplode("fields").alias("place", "value"))
        .filter(col("value") != "")
        .withColumn("kind", _narrowest_type_index(col("value")))
        .groupBy("file_name", "place")
        .agg(
            count("*").alias("n_values"),
            _common_type(col("kind")).alias("inferred_type"),
        )
    )
    return (
        headers.select("file_name", posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_name", "place"], "left")
        .select(
            "file_name",
            (col("place") + 1).alias("position"),
            "column_name",
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
            zeroifnull("n_values").alias("n_values"),
        )
    )


def _with_validation_result(
    tokenized: DataFrame,
    raw_values: Mapping[str, Column],
    typed_values: Mapping[str, Column],
    n_fields: Column,
) -> DataFrame:
    """Add the typed values and validation columns. Only invalid lines keep their ``line_text``."""
    cast_failures = (
        when(isnull(name) & (text != ""), name) for name, text in raw_values.items()
    )
    field_count_matches = size("fields") == n_fields
    is_invalid = isnotnull("reason")
    reason = when(~field_count_matches, "field_count").when(
        isnotnull("bad_column"), "bad_value"
    )
    return (
        _with_columns_no_pushdown(tokenized, **typed_values)
        .withColumn("bad_column", when(field_count_matches, coalesce(*cast_failures)))
        .withColumn("reason", reason)
        .withColumn("line_text", when(is_invalid, col("line_text")))
        .withColumn("status", when(is_invalid, QUARANTINED).otherwise(ACCEPTED))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, with its column ``names`` and field count."""
    # min_by on a string column forces a sort-based aggregation, so filter out most lines first.
    header_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    (max_header_line_no,) = header_line_numbers.agg(F.max("line_no")).first()
    return (
        lines.filter(col("line_no") <= lit(max_header_line_no))
        .groupBy("file_name")
        .agg(min_by("line_text", "line_no").alias("header"))
        .withColumn("names", split_fields(col("header")))
        .withColumn("width", size("names"))
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in ``_CANDIDATE_TYPES`` that ``text`` can be cast to."""
    cast_checks = (
        cast_field(text, data_type).isNotNull() for data_type in _CANDIDATE_TYPES
    )
    return coalesce(
        *(when(can_cast, type_index) for type_index, can_cast in enumerate(cast_checks))
    )


def _common_type(type_index: Column) -> Column:
    """Aggregate to the narrowest type that fits all values. Numeric types never widen to date."""
    widest_type = translate(F.max(type_index), dict(enumerate(_CANDIDATE_TYPES)))
    return when(
        (widest_type == "date") & (F.min(type_index) < F.max(type_index)), "string"
    ).otherwise(widest_type)


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_text") != "")


def _ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame to the default parallelism if it has fewer partitions.

    Spark splits files by compressed size, and even a few megabytes of lines take seconds to parse.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= parallelism:
        return lines
    return lines.repartition(parallelism, "file_name", "line_no")


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but stop predicate pushdown from duplicating expensive expressions.

    The optimizer pushes a filter below a projection by inlining the projected expressions at every
    reference. It doesn't do this for generator output, so a single-row generator acts as a barrier.
    """
    return df.select("*", explode_structs([make_struct(**columns)]))
