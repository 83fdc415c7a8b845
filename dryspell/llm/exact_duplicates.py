"""Exact duplicate detection using distributed most-significant-digit radix partitioning."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from dryspell.functions.records import make_struct
from dryspell.llm.groups import MAX_HOT_GROUPS, with_group_totals
from dryspell.operators.combining import union_tables
from dryspell.sources.scratch import materialize

_FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 32
_MAX_DIGIT_BYTES = 1 << 20

# Maximum total size of the radix digits broadcast for hot groups.
_MAX_DIGIT_BYTES_HOT = 64 << 20


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space, treating null as an empty string."""
    # Skip single spaces to avoid one replacement per word.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    ``documents`` requires ``doc_id`` and ``text``. The result has one row per input row, with the
    passthrough columns in ``carry`` appended.

    Texts are first grouped by length. Each pass splits the groups on the next radix digit (a chunk
    of bytes) and strips it from the text. A row is resolved once it is alone in its group or its
    text is exhausted, so duplicates are compared byte for byte. Most rows resolve in the first
    pass, and the digit width grows quickly, so a megabyte of identical text takes four passes.

    The smallest ID in each group is kept. Null text equals the empty string. Duplicate rows each
    count towards ``group_size`` and get the same result. A row with a null ID is kept only if its
    group has no non-null ID.
    """
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    pending = documents.select(
        "doc_id", struct("doc_id", *carry).alias("carried"), text.alias("rest")
    ).withColumns(
        {
            # Each group is identified by one member. The hash only separates texts sharing an ID.
            "name": make_struct(doc_id=col("doc_id"), tag=xxhash64("rest")),
            "group": octet_length("rest"),
        }
    )
    aggs = {
        "subgroup": F.min("name"),
        "keep_id": F.min("doc_id"),
        "group_size": count("*"),
    }
    resolved = []
    for width in _digit_widths():
        with_digit = pending.withColumns(
            {
                "digit": substring("rest", 1, width),
                "rest": substr("rest", lit(width + 1)),
            }
        )
        max_hot_groups = min(MAX_HOT_GROUPS, _MAX_DIGIT_BYTES_HOT // width)
        is_pending = (col("group_size") > 1) & (octet_length("rest") > 0)
        regrouped = materialize(
            with_group_totals(
                with_digit, ["group", "digit"], aggs, ["name"], max_hot_groups
            )
            .withColumns(
                {"rest": when(is_pending, col("rest")), "group": col("subgroup")}
            )
            .drop("digit", "subgroup")
        )
        resolved.append(regrouped.filter(col("rest").isNull()))
        pending = regrouped.filter(col("rest").isNotNull()).select(*pending.columns)
        if not pending.count():
            break
    return union_tables(resolved).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def _digit_widths() -> Iterator[int]:
    width = _FIRST_DIGIT_BYTES
    while True:
        yield width
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
