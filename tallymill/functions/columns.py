"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` for ``withColumn`` so that predicate pushdown cannot inline it.

    Spark pushes a filter below a projection by inlining the projected expressions, so an
    expensive one is re-evaluated for every reference. Generator output is not inlined.
    """
    return F.explode(F.array(expr))
