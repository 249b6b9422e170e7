"""General-purpose column expression helpers."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
)


def constant(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single array, map or struct literal. Pass dates as ``datetime.date``."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudorandom value in the open interval (0, 1) that is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)
