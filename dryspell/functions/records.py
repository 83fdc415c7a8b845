"""Helpers for building structs, rows and nested literals."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def make_struct(**fields: Any) -> Column:
    """Build a struct from named fields, treating non-Column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, expanding the struct fields into columns."""
    return inline(array(*structs))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal of the given DDL type, e.g. for model centroids.

    The value is sent to the JVM in one call instead of one per element. The optimizer
    constant-folds the expression, so the JSON is parsed once per query.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
