"""Helpers for aliasing columns and escaping column names that come from data, such as CSV headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name so Spark resolves it as a top-level column, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def build_named_expressions(**expressions: str) -> list[Column]:
    """Build one column per Spark SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
