"""Assemble CSV lines into records using each file's own header.

``lines`` is the output of ``read_text_lines``. A file's header is its first non-empty line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from dryspell.functions.csv_fields import (
    has_unbalanced_quotes,
    is_well_formed,
    split_fields,
)
from dryspell.operators import csv_lines
from dryspell.operators.combining import join_lookup
from dryspell.schema import RAW_SCHEMA, READING_KEY
from dryspell.sources.csv_files import file_name
from dryspell.sources.scratch import materialize

# A quote that isn't closed within this many lines is treated as a stray quote.
MAX_LINES_PER_RECORD = 1_000


def find_headers(lines: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each file's ``header``, column ``names`` and ``leaves_quote_open`` flag."""
    text = col("line_text")
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines by file.
    any_unbalanced_quotes = array_max(collect_set(has_unbalanced_quotes(text)))
    return (
        lines.filter(text != "")
        .groupBy("file", *extra_columns)
        .agg(
            min_by(text, struct("block", "serial")).alias("header"),
            any_unbalanced_quotes.alias("leaves_quote_open"),
        )
        .withColumn("names", split_fields(col("header")))
    )


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines joined with their file's column layout.

    The layout consists of the field count (``width``) and the zero-based indices of the long
    table's columns (``places``, -1 if missing). It also includes ``file_name``, so that the name
    is decoded only once per file.
    """
    field_indices = (
        array_position("names", name).cast("int") - 1 for name in RAW_SCHEMA.names
    )
    n_fields = size("names").alias("width")
    layouts = headers.select(
        "file", file_name(), "header", n_fields, array(*field_indices).alias("places")
    )
    with_layouts = join_lookup(lines, layouts, ["file"])
    return with_layouts.filter(~col("line_text").isin(lit(""), col("header"))).drop(
        "header"
    )


def merge_multiline_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Merge each record with line breaks inside quoted fields into a single row.

    ``lines`` is the output of ``read_lines_with_endings``.

    A multiline record spans from one line with unbalanced quotes to the next. The lines are merged
    only if the result is a well-formed record with the header's field count and no line in between
    is a complete record itself. A stray quote therefore invalidates only its own line. The
    per-file windows process only the line numbers of lines with unbalanced quotes.
    """
    numbered = materialize(csv_lines.with_line_numbers(lines))
    text = col("line_text")
    first = col("first")
    last = col("last")
    file_window = Window.partitionBy("file").orderBy(first)
    spans = (
        numbered.filter(has_unbalanced_quotes(text))
        .select("file", col("line_no").alias("first"))
        .withColumn("last", lead(first).over(file_window))
        .filter(last - first < MAX_LINES_PER_RECORD)
        .join(headers.select("file", size("names").alias("width")), "file")
    )

    def is_complete_record(candidate: Column) -> Column:
        return is_well_formed(candidate) & (
            size(split_fields(candidate)) == col("width")
        )

    span_line_no = explode(sequence(first, last))
    prefix = when(col("line_no") > first, col("line_start"))
    fragment = concat_ws("", prefix, text, when(col("line_no") < last, col("line_end")))
    fragments = sort_array(collect_list(struct("line_no", fragment.alias("piece"))))[
        "piece"
    ]
    # If a line ends one candidate record and starts another, the earlier record takes precedence.
    chain_start = when(~lag(last).over(file_window).eqNullSafe(first), col("rank"))
    candidate_records = materialize(
        spans.withColumn("line_no", span_line_no)
        .join(numbered, ["file", "line_no"])
        .groupBy("file", "first", "last", "width")
        .agg(
            array_join(fragments, "").alias("joined"),
            bool_or(is_complete_record(text)).alias("swallows"),
        )
        .filter(is_complete_record(col("joined")) & ~col("swallows"))
        .select("file", "first", "last", "joined")
    )
    lines_to_merge = (
        candidate_records.select("file", "first", "last")
        .withColumn("rank", row_number().over(file_window))
        .withColumn("chain_start", chain_start)
        .withColumn("chain_start", F.max("chain_start").over(file_window))
        .filter((col("rank") - col("chain_start")) % 2 == 0)
        .select("file", span_line_no.alias("line_no"), "first")
    )
    merged_texts = candidate_records.select("file", first.alias("line_no"), "joined")
    return (
        numbered.join(lines_to_merge, ["file", "line_no"], "left")
        .filter(first.isNull() | (col("line_no") == first))
        .join(merged_texts, ["file", "line_no"], "left")
        .withColumn("line_text", when(first.isNull(), text).otherwise(col("joined")))
        .drop("line_start", "line_end", "first", "joined")
    )


def is_long_file() -> Column:
    """Check whether a header's ``names`` are exactly the long table's columns, in any order."""
    return sort_array("names").eqNullSafe(lit(sorted(RAW_SCHEMA.names)))


def reconcile_file_counts(
    files: DataFrame, record_counts: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Reconcile each companion file's record count with its delivery's loaded (date, state) pairs.

    ``files`` lists each ``file`` with its ``file_name`` and header ``names``. ``record_counts`` has
    ``n_records`` and ``n_rejected`` for files that contain records, and ``loaded`` holds the
    accepted long-format rows.
    """
    delivery = substring_index("file_name", "_", 1).alias("delivery")
    reading_counts = (
        loaded.select(delivery, *READING_KEY).distinct().groupBy("delivery").count()
    )
    n_records = zeroifnull("n_records")
    expected = zeroifnull("count")
    return (
        files.select("*", delivery)
        .join(record_counts, "file", "left")
        .join(reading_counts, "delivery", "left")
        .select(
            "file_name",
            "delivery",
            when(is_long_file(), "long").otherwise("companion").alias("kind"),
            n_records.alias("n_records"),
            zeroifnull("n_rejected").alias("n_rejected"),
            expected.alias("expected"),
            when(~is_long_file(), n_records == expected).alias("ok"),
        )
    )
