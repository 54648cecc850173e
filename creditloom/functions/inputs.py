"""Expressions that derive model inputs from their names.

An input is a numeric column (``f3``), a one-hot indicator for a category level (``sex#1``) or a
missing-value flag (``f3_missing``). The name encodes how to compute the input, so a model only has
to store its input names to score any table that has the underlying columns.
"""

import re
from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted

MissingPolicy = Literal["keep", "fill"]

FLAG_SUFFIX = "_missing"
_INDICATOR = re.compile(r"(?P<column>.+)#(?P<level>-?[0-9]+)")
_NULL_REPLACEMENT_SQL = {"keep": "double('NaN')", "fill": "0D"}


def indicator_name(column: str, level: int) -> str:
    """Return the one-hot column name for one level of a categorical column."""
    return f"{column}#{level}"


def is_binary_input(name: str, columns: Collection[str]) -> bool:
    """Return whether the input is a derived 0/1 value: an indicator or a missing-value flag."""
    return name not in columns


def build_input_sql(name: str, columns: Collection[str]) -> str:
    """Build the SQL expression that computes input ``name`` from the given columns."""
    if name in columns:
        return quoted(name)
    indicator = _INDICATOR.fullmatch(name)
    if indicator and indicator["column"] in columns:
        return f"CAST({quoted(indicator['column'])} <=> {indicator['level']} AS INT)"
    if name.removesuffix(FLAG_SUFFIX) in columns:
        return f"CAST({quoted(name.removesuffix(FLAG_SUFFIX))} IS NULL AS INT)"
    raise ValueError(f"unknown feature {name!r}; the table has {', '.join(columns)}")


def build_input_array(
    names: Sequence[str], columns: Collection[str], missing: MissingPolicy
) -> Column:
    """Assemble the inputs into an array of doubles; nulls become NaN (``keep``) or 0 (``fill``)."""
    fill_value = _NULL_REPLACEMENT_SQL[missing]
    exprs = (
        f"coalesce(CAST({build_input_sql(name, columns)} AS DOUBLE), {fill_value})"
        for name in names
    )
    return F.expr(f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)")


def active_indicators(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the indicators that a row's category codes set to 1."""
    name_exprs = (f"concat('{column}#', {quoted(column)})" for column in columns)
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def active_indicators_from_encoded(indicators: Sequence[str]) -> Column:
    """Like :func:`active_indicators`, but for rows that are already one-hot encoded."""
    name_exprs = (
        f"CASE WHEN {quoted(name)} = 1 THEN '{name}' END" for name in indicators
    )
    return F.expr(f"concat_ws(',', array({', '.join(name_exprs)}))")
