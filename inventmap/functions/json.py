"""Strict parsing of complete JSON documents."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, size, try_parse_json, when

from inventmap.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse a document into the struct type ``schema``. Return null unless the entire string is valid JSON.

    ``from_json`` alone returns partial results for a truncated document and ignores trailing content. The
    text is therefore wrapped in an envelope whose last field is only reached if the document ends correctly.
    A type mismatch makes that field null without invalidating the document. Only corrupt records are parsed
    a second time, to distinguish type mismatches from malformed JSON.
    """
    envelope = concat(lit('{"documents":['), text, lit('],"closed":true}'))
    parsed = from_json(
        envelope,
        f"documents array<{schema}>, closed boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        well_formed = (
            record["fault"].isNull() | try_parse_json(record["fault"]).isNotNull()
        )
        return when(
            record["closed"] & (size(record["documents"]) == 1) & well_formed,
            record["documents"][0],
        )

    return let(parsed, unwrap)
