"""Helpers for building expressions as SQL strings.

The jobs apply the same rule to dozens of columns. A SQL string reaches the JVM in one call, whereas
a chain of ``Column`` methods takes several calls per operator. Expression builders in this package
therefore take and return SQL strings; wrap them in ``F.expr`` where a ``Column`` is needed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Format a Python scalar or iterable as a SQL literal without losing precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${variable} substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    return f"array({', '.join(map(literal, value))})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether a non-null ``value`` equals one of ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def evaluate_once(expression: str) -> str:
    """Wrap a select expression so it is evaluated once per row, however often it is referenced.

    Spark inlines ordinary column expressions into downstream filters, but not generators.
    """
    return f"explode_outer(array({expression}))"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions)


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def select(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` followed by the named expressions."""
    return df.selectExpr(*map(quoted, columns), *alias_expressions(expressions))


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    projection = {name: quoted(name) for name in df.columns}
    projection.update(zip(expressions, alias_expressions(expressions)))
    return df.selectExpr(*projection.values())


def aggregate(data: DataFrame | GroupedData, /, **expressions: str) -> DataFrame:
    """Compute the named aggregates over a DataFrame or grouped data."""
    return data.agg(*map(expr, alias_expressions(expressions)))
