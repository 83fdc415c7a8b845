"""Helpers for passing text batches and models to Spark's Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from dryspell.llm.arrays import counts_to_offsets, run_starts

# Arrays derived from a batch use about 20 times as much memory as its text.
BATCH_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a Python-readable string: null becomes empty and invalid UTF-8 U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` cleaned by ``sanitize_text``."""
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    batch_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``batch_bytes`` bytes of ``column`` each, never splitting a text."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        boundaries = [
            *np.flatnonzero(run_starts(byte_offsets // batch_bytes)),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.Array], Mapping[str, Any]],
    fields_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``fields_ddl``, computed per batch by ``transform``."""

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch({**passthrough, **transform(batch["text"])})

    return df.mapInArrow(
        transform_batches, f"{df.drop('text').schema.toDDL()}, {fields_ddl}"
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object along with its code. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(model)))


class _PickleByValue:
    """Unpickles to the wrapped object, whose class a plain broadcast would pickle by reference."""

    def __init__(self, pickled: bytes) -> None:
        self.pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
