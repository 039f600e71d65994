"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, explode, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once_per_row(value: Column) -> Column:
    """Wrap an expensive ``value`` so that Spark cannot inline it into downstream filters and expressions."""
    return explode(array(value))


def get_cell_by_header(cells: Column, header: Column, name: str) -> Column:
    """Return the cell in the first column with header ``name``, or null if the column or cell is missing."""
    return get(cells, (array_position(header, name) - 1).cast("int"))
