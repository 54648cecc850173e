"""Column expression helpers for time codes, scores and labels."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in SQL; needed because indicator names contain ``#``."""
    return "`" + name.replace("`", "``") + "`"


def as_column_names(columns: str | Iterable[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, avoiding ``F.lit``'s JVM call per element."""
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of strings from a single SQL expression, like :func:`double_array`."""
    literals = ("'" + re.sub(r"(['\\])", r"\\\1", value) + "'" for value in values)
    return F.expr(f"CAST(array({', '.join(literals)}) AS ARRAY<STRING>)")


def null_if_unknown_time(name: str) -> Column:
    """Replace time codes of 0 or less, the sources' sentinel for "unknown", with null."""
    return F.expr(f"CASE WHEN {quoted(name)} > 0 THEN {quoted(name)} END")


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
