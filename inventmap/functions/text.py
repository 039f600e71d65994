"""Parsing and normalisation of area keys, area names and numeric strings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    trim,
    try_element_at,
    upper,
    when,
)

KEY_WIDTH = 5


def pad_key(key: Column) -> Column:
    """Restore the leading zeros of an area key. Longer keys are never truncated."""
    return lpad(key, greatest(length(key), lit(KEY_WIDTH)), "0")


def legacy_key(id_code: Column) -> Column:
    """Extract the area key from a report id: its last five characters, zero-padded."""
    return pad_key(right(btrim(id_code, lit(string.whitespace)), lit(KEY_WIDTH)))


def name_key(name: Column) -> Column:
    """Normalise a name's case and punctuation for matching. Accented letters are treated as punctuation."""
    return trim(regexp_replace(upper(name), "[^A-Z0-9]+", " "))


def name_words(name: Column) -> Column:
    """Return the distinct words of a normalised name."""
    return array_distinct(regexp_extract_all(upper(name), lit("[A-Z0-9]+"), 0))


def replace_values(value: Column, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements``, leaving unmapped values unchanged."""
    if not replacements:
        return value
    lookup = map_from_arrays(lit(list(replacements)), lit(list(replacements.values())))
    return coalesce(try_element_at(lookup, value), value)


def is_digits(text: Column) -> Column:
    """Check whether the string consists only of ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def plain_number(text: Column) -> Column:
    """Parse a decimal with optional thousands commas. Return null for anything else, including '1e3' and 'NaN'."""
    digits = replace(text, lit(","))
    return when(
        digits.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), digits.try_cast("double")
    )


def leading_year(date: Column) -> Column:
    """Extract the leading year from a 'YYYY-MM-DD' string. Return null if there is none."""
    return regexp_extract(date, r"\A[0-9]{4}", 0).try_cast("int")
