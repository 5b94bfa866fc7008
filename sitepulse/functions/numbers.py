"""Parse numbers and flags from raw sensor text."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+|nan)\s*+\z"


def to_number(text: str, data_type: str = "float") -> Column:
    """Parse a string column as numbers, ignoring outer whitespace. Invalid values become null.

    A plain cast would also ignore control characters and is slow on invalid input. Values that
    start and end with a digit (nearly all) are cast directly; the rest are validated first.
    """
    boundary_bytes = (f"substring(binary(`{text}`), {pos}, 1)" for pos in (1, -1))
    fast_path = F.expr(
        " AND ".join(
            f"{byte} BETWEEN binary('0') AND binary('9')" for byte in boundary_bytes
        )
    )
    return F.when(
        fast_path | F.col(text).rlike(_NUMBER), F.col(text).try_cast(data_type)
    )


def to_flag(text: Column) -> Column:
    """Return 1 for the exact string ``true`` and 0 for anything else."""
    return text.eqNullSafe("true").cast("int")


def is_number(value: Column | str) -> Column:
    """Check that a value is neither null nor NaN. Infinities count as numbers."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    return sum_of(condition.cast("int") for condition in conditions)


def variance(value: Column | str) -> Column:
    """Return the population variance, forced to 0 for constant groups to avoid rounding error."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
