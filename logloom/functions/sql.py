"""Helpers for building SQL expressions from Python values and applying them to DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifiers(name)}")
        for name, sql in expressions.items()
    ]


def extend(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns in order, dropping existing ones of the same name. Expressions may reference earlier ones.

    Added columns whose names start with an underscore are temporary and are dropped from the result.
    """
    aliased_exprs = (
        f"{sql} AS {quote_identifiers(name)}" for name, sql in expressions.items()
    )
    replaced_cols = [name for name in expressions if name in rows.columns]
    extended_df = (rows.drop(*replaced_cols) if replaced_cols else rows).selectExpr(
        "*", *aliased_exprs
    )
    temp_cols = [name for name in expressions if name.startswith("_")]
    return extended_df.drop(*temp_cols) if temp_cols else extended_df


def quote_identifiers(*names: str) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def literal(value: str | int | None) -> str:
    """Format a string, an integer or ``None`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    # Spark would substitute a configuration variable for an unescaped "${name}".
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)
