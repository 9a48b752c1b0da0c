"""Helpers for building large column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced.

    Spark does not eliminate common subexpressions inside array functions, and
    predicate pushdown inlines a column's expression into every pushed filter.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
