"""Helpers to avoid repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters and columns use it.

    The optimizer inlines a regular column's expression into each filter it pushes down, but it
    does not inline the output of a generator.
    """
    return explode_outer(array(expr))
