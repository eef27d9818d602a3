"""Helpers for column expressions and names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``frame`` has no such column in any letter case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    An expression that a lambda function mentions is computed for every
    element that the function is applied to; a lambda's own argument is not.
    """
    return F.transform(F.array(value), use)[0]
