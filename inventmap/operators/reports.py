"""Transform fetched class reports (one column per year) into a long-format panel by area, class and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    inline,
    length,
    lit,
    size,
    when,
)

from inventmap import settings
from inventmap.functions.arrays import get_cell_by_header
from inventmap.functions.text import is_digits, plain_number, replace_values
from inventmap.operators.crosswalk import resolve_areas
from inventmap.operators.ranking import latest
from inventmap.sources.html_tables import has_table_tag, extract_table_rows

PANEL_COLUMNS = (
    "cbsa_geoid",
    "cbsa_name",
    "grant_year",
    "patent_count",
    "class_code",
    "class_label",
    "category",
    "area_level",
)

_KEY_COLUMN_HEADERS = {
    "area_level": settings.LEVEL_HEADER,
    "id_code": settings.ID_HEADER,
    "source_title": settings.TITLE_HEADER,
}


def page_error() -> Column:
    """Return a fetched page's error code, 'fetch_failed' or 'no_table', or null if the page is usable."""
    has_table = coalesce(has_table_tag(col("html")), lit(False))
    return when(~col("http_status").eqNullSafe(200), "fetch_failed").when(
        ~has_table, "no_table"
    )


def is_usable_page() -> Column:
    """Check whether a page was fetched successfully and contains a table. Never null."""
    return (
        col("http_status").eqNullSafe(200)
        & col("html").isNotNull()
        & has_table_tag(col("html"))
    )


def latest_pages(pages_df: DataFrame) -> DataFrame:
    """Return class_code, fetched_at, page_id and html for the latest usable page of each class."""
    usable_df = pages_df.filter(is_usable_page()).select(
        "class_code", "fetched_at", "page_id", "html"
    )
    return latest(usable_df, ["class_code"], "fetched_at", "page_id")


def parse_latest_tables(pages_df: DataFrame) -> DataFrame:
    """Extract the table rows from each class's latest usable page. Superseded pages are never parsed."""
    return extract_table_rows(latest_pages(pages_df).drop("fetched_at"))


def _is_report() -> Column:
    return size(array_except(lit(list(_KEY_COLUMN_HEADERS.values())), "header")) == 0


def pages_without_report(tables_df: DataFrame) -> DataFrame:
    """Return the pages whose main table is missing a required report header, with their actual ``header``."""
    return tables_df.filter((col("row_no") == 0) & ~_is_report()).drop(
        "row_no", "cells"
    )


def report_rows(tables_df: DataFrame) -> DataFrame:
    """Return the data rows of report tables, adding area_level, id_code and source_title."""
    key_cols = {
        name: get_cell_by_header(col("cells"), col("header"), heading)
        for name, heading in _KEY_COLUMN_HEADERS.items()
    }
    return tables_df.filter((col("row_no") > 0) & _is_report()).withColumns(key_cols)


def is_area_level() -> Column:
    """Check whether a report row is at statistical area level, rather than state or national level."""
    return col("area_level").contains(settings.AREA_LEVEL_MARKER)


def area_rows(tables_df: DataFrame) -> DataFrame:
    """Return the report rows for individual areas, excluding subtotals and other roll-ups."""
    return report_rows(tables_df).filter(is_area_level() & is_digits(col("id_code")))


def unpivot_years(df: DataFrame) -> DataFrame:
    """Unpivot the cells under four-digit headers into rows with grant_year, patent_count and is_junk.

    A cell that is not a plain number is flagged with is_junk and counted as 0.
    """
    cells_df = df.select(
        "*", inline(arrays_zip("header", "cells")).alias("heading", "cell")
    )
    heading = col("heading")
    parsed_count = plain_number(col("cell"))
    return cells_df.filter(_is_year(heading)).select(
        *df.drop("header", "cells").columns,
        heading.try_cast("int").alias("grant_year"),
        coalesce(parsed_count, lit(0.0)).alias("patent_count"),
        parsed_count.isNull().alias("is_junk"),
    )


def count_yearly_cells(tables_df: DataFrame) -> int:
    """Count the cells in the year columns of area rows, which gives the panel's expected row count."""
    return (
        area_rows(tables_df).agg(F.sum(size(F.filter("header", _is_year)))).first()[0]
        or 0
    )


def _is_year(heading: Column) -> Column:
    return (length(heading) == 4) & is_digits(heading)


def resolved_rows(tables_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Resolve each area row to its current area, keeping its source identifiers and all its cells."""
    return resolve_areas(area_rows(tables_df), boundaries)


def resolved_counts(tables_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Unpivot :func:`resolved_rows` into one row per yearly count."""
    return unpivot_years(resolved_rows(tables_df, boundaries))


def to_panel(counts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the class label and category to :func:`resolved_counts` and select the panel columns."""
    label_cols = {
        "class_label": replace_values(col("class_code"), settings.CLASS_LABELS),
        "category": lit(settings.PANEL_CATEGORY),
    }
    return counts_df.withColumns(label_cols).select(*PANEL_COLUMNS, *extra_cols)
