"""Extract tables from saved HTML pages.

Spark has no reader for HTML that is not well-formed XML, so a Python helper parses each page into rows of
text. All further processing uses DataFrame expressions.
"""

import math
import re
from collections.abc import Iterator
from itertools import count, filterfalse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode
from pyspark.sql.types import StructType

from inventmap.runtime import spread
from inventmap.sources.html_tokens import attribute, tokens

# Tags that close the current row and any open cell.
_ROW_BOUNDARY_TAGS = {
    slash + name
    for name in ("table", "thead", "tbody", "tfoot", "tr")
    for slash in ("", "/")
}
_ROW_BOUNDARY_TAGS |= {"caption", "colgroup", "col"}
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_LEADING_NUMBER = re.compile(r"\s*\+?0*([0-9]{1,9})")

# Maximum colspan allowed by the HTML standard.
_MAX_COLSPAN = 1000

_ROW_FIELDS = "row_no int, header array<string>, cells array<string>"

# A Cell is (attributes, text fragments). A Row maps column index to cell text.
Cell = tuple[str, list[str]]
Row = dict[int, str | None]


def has_table_tag(page: Column) -> Column:
    """Return whether the page contains a table tag (case-insensitive)."""
    return page.rlike("(?i)<table")


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the rows of the largest table in each page's ``html``, passing through the other columns.

    ``header`` holds the table's first row, and ``cells`` the current row, padded or truncated to match. Empty
    and missing cells are null. ``row_no`` is 0 for the header, which is empty for a page without a table.
    """
    passthrough_schema = pages.drop("html").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(_ROW_FIELDS).fields
    )
    return spread(pages).mapInArrow(_parse_page_batches, schema)


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Explode :func:`extract_table_rows` to one row per data cell: row_no, col_no, header_text and cell_text."""
    passthrough_cols = pages.drop("html").columns
    rows = extract_table_rows(pages).filter(col("row_no") > 0)
    cells = rows.select("*", posexplode("cells").alias("position", "cell_text"))
    return cells.select(
        *passthrough_cols,
        "row_no",
        (col("position") + 1).alias("col_no"),
        get("header", "position").alias("header_text"),
        "cell_text",
    )


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        passthrough = batch.drop_columns("html")
        for index, page in enumerate(batch["html"]):
            rows = extract_largest_table(page.as_py() or "")
            columns = {
                name: pa.repeat(passthrough[name][index], len(rows))
                for name in passthrough.column_names
            }
            columns["row_no"] = pa.array(range(len(rows)), pa.int32())
            columns["header"] = pa.repeat(
                pa.scalar(rows[0], string_list_type), len(rows)
            )
            columns["cells"] = pa.array(rows, string_list_type)
            yield pa.record_batch(columns)


def extract_largest_table(page: str) -> list[list[str | None]]:
    """Return the header and data rows of the table with the most data cells. Ties go to the first table."""
    grid = max(
        filter(None, _parse_tables(page)),
        key=lambda rows: (len(rows) - 1) * len(rows[0]),
        default=[{}],
    )
    columns = range(len(grid[0]))
    return [list(map(row.get, columns)) for row in grid] if columns else [[]]


def _parse_tables(page: str) -> list[list[Row]]:
    """Parse each table in a page into a grid. As in a browser, end tags and row start tags are optional."""
    grids, grid, active_spans = [], None, []
    for tag, attributes, cells in _split_row_segments(page):
        if tag == "table":
            grids.append(grid := [])
        elif tag == "/table":
            grid = None
        if grid is None:
            continue
        # A rowspan never extends beyond its table or row group.
        active_spans = [
            (end_row, texts)
            for end_row, texts in active_spans
            if end_row > len(grid) and tag in ("tr", "/tr")
        ]
        is_visible_row = (
            not _HIDDEN_STYLE.search(attribute(attributes, "style"))
            if tag == "tr"
            else cells
        )
        if is_visible_row:
            grid.append(_lay_out_row(cells, len(grid), active_spans))
    return grids


def _split_row_segments(page: str) -> list[tuple[str, str, list[Cell]]]:
    """Return each row boundary tag with its attributes and the cells up to the next boundary."""
    segments, cells, fragments = [], [], []
    for tag, attributes, text in tokens(page):
        if tag in ("td", "th"):
            cells.append((attributes, fragments := [text]))
        elif tag in ("/td", "/th"):
            fragments = []
        elif tag in _ROW_BOUNDARY_TAGS:
            segments.append((tag, attributes, cells := []))
            fragments = []
        else:
            fragments.append(text)
    return segments


def _lay_out_row(
    cells: list[Cell], row_index: int, active_spans: list[tuple[float, Row]]
) -> Row:
    """Assign cells to the columns not covered by earlier rowspans, and append new spans to ``active_spans``.

    Where two spans overlap, the earlier cell takes precedence.
    """
    row = {
        column: text
        for _, texts in reversed(active_spans)
        for column, text in texts.items()
    }
    free_columns = filterfalse(row.__contains__, count())
    for (attributes, fragments), column in zip(cells, free_columns):
        row[column] = text = " ".join("".join(fragments).split()) or None
        if "span" in attributes.lower():
            colspan = min(_parse_span(attributes, "colspan") or 1, _MAX_COLSPAN)
            texts = dict.fromkeys(range(column, column + colspan), text)
            row.update(texts | row)
            active_spans.append(
                (row_index + (_parse_span(attributes, "rowspan") or math.inf), texts)
            )
    return row


def _parse_span(attributes: str, name: str) -> int:
    match = _LEADING_NUMBER.match(attribute(attributes, name))
    return int(match[1]) if match else 1
