"""General-purpose column expressions that behave the same with ANSI mode on or off."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_number(value: Column) -> Column:
    """Return whether a floating-point value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def string_array(values: Sequence[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of size."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array(values: Sequence[float]) -> Column:
    """Build a constant array of finite doubles, passed to Spark as a single expression."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an array of length ``size``. A null index gives all zeros."""
    zeros = partial(F.array_repeat, F.lit(0))
    return F.coalesce(
        F.concat(zeros(index), F.lit([1]), zeros(size - 1 - index)), zeros(size)
    )
