"""Column expressions that classify patents by their technology codes and owners."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    exists,
    get,
    lit,
    nullif,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from inventmap import settings


def any_starts_with(codes: Column, prefix: str) -> Column:
    """Check whether any code starts with ``prefix``. Null arrays and null codes never match."""
    return coalesce(exists(codes, lambda code: code.startswith(prefix)), lit(False))


def is_aerospace(codes: Column) -> Column:
    """Check whether the array contains an aerospace code."""
    return any_starts_with(codes, settings.AEROSPACE_PREFIX)


def is_space(codes: Column) -> Column:
    """Check whether the array contains a space code."""
    return any_starts_with(codes, settings.SPACE_PREFIX)


def is_aerospace_row() -> Column:
    """Check whether a row of the flat code table is in the aerospace subsection. Never null."""
    return col("subsection_id").eqNullSafe(settings.AEROSPACE_PREFIX)


def is_space_row() -> Column:
    """Check whether a row of the flat code table is in a space group. Never null."""
    return col("group_id").isNotNull() & col("group_id").startswith(
        settings.SPACE_PREFIX
    )


def aerospace_category(has_space_code: Column) -> Column:
    """Classify an aerospace patent as space or aviation. Space takes precedence if it has both kinds of code."""
    return when(has_space_code, settings.SPACE).otherwise(settings.AVIATION)


def category_of(codes: Column) -> Column:
    """Classify a patent as space, aviation or other."""
    return when(is_aerospace(codes), aerospace_category(is_space(codes))).otherwise(
        settings.OTHER
    )


def distinct_prefixes(codes: Column, length: int) -> Column:
    """Return the distinct prefixes of the non-null codes. Use length 3 for subsections and 4 for subclasses."""
    return array_distinct(
        transform(array_compact(codes), lambda code: substring(code, 1, length))
    )


def first_owner(names: Column) -> Column:
    """Return the first owner in sort order, or null if there is none or that name is null or empty."""
    return nullif(get(sort_array(names), 0), lit(""))


def patent_of(publication_number: Column) -> Column:
    """Extract the patent id from a COUNTRY-NUMBER-KIND publication number. Return null for other formats."""
    parts = split(publication_number, "-")
    return when(size(parts) == 3, get(parts, 1))
