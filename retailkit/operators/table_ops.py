"""Table changes expressed as DataFrame transforms.

A database changes a table in place (``ALTER``, ``UPDATE``, ``DELETE``).  On
Spark each change is a pure step from one DataFrame to the next; the result is
written somewhere new.  Consecutive steps collapse into one projection or
filter in the optimized plan, so a chain of them costs a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alter_column_types(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns by converted values, keeping their position."""
    return df.withColumns(exprs)


def add_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Append typed, all-NULL columns."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def update_where(df: DataFrame, cond: Column, exprs: dict[str, Column]) -> DataFrame:
    """Assign new values only where ``cond`` is true (NULL keeps the old value)."""
    cond = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(cond, e).otherwise(F.col(c)) for c, e in exprs.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def filter_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is non-NULL ('' passes)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def conditional_pivot(
    df: DataFrame, keys: list[str], on: str, value: str, values: list, names: list[str]
) -> DataFrame:
    """Long to wide with ``SUM(CASE WHEN on = v THEN value ELSE 0 END)`` per value.

    Values outside ``values`` are ignored and empty cells are 0.
    """
    return df.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col(on) == F.lit(v), F.col(value)).otherwise(F.lit(0))).alias(n)
            for v, n in zip(values, names)
        ]
    )
