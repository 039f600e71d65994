"""Panel data quality checks: validation rules and reconciliation with report subtotals and external control counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    size,
    trim,
    when,
)

from inventmap import settings
from inventmap.functions.numeric import sum_where
from inventmap.functions.text import is_digits
from inventmap.operators.joins import lookup_join
from inventmap.operators.leaders import area_rank_order
from inventmap.operators.ranking import top_k
from inventmap.operators.reports import is_area_level, report_rows, unpivot_years
from inventmap.sources.csv_files import parse_csv_files

BAD_YEAR, UNNAMED = "year_out_of_range", "no_name"


class DataQualityError(ValueError):
    """Raised when a table fails a data quality check required for publishing."""


def check_table(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    expected_rows: int | None = None,
    unique: bool = False,
) -> None:
    """Raise :class:`DataQualityError` on null keys, duplicate keys (if ``unique``) or an unexpected row count."""
    stats = df.agg(
        count("*").alias("rows"),
        count_if(array_contains(array(*map(isnull, keys)), True)).alias("null_keys"),
        (count_distinct(*keys) if unique else count("*")).alias("keys"),
    ).first()
    if stats.null_keys:
        raise DataQualityError(
            f"{table_name} has {stats.null_keys} rows with a null in {', '.join(keys)}"
        )
    if stats["keys"] != stats.rows:
        raise DataQualityError(
            f"{table_name} has {stats.rows - stats['keys']} rows that repeat {', '.join(keys)}"
        )
    if expected_rows not in (None, stats.rows):
        raise DataQualityError(
            f"{table_name} has {stats.rows} rows instead of {expected_rows}"
        )


def check_totals(
    df: DataFrame, keys: Sequence[str], actual_col: str, expected_col: str
) -> None:
    """Raise :class:`DataQualityError` if the two columns' sums differ beyond rounding tolerance for any key."""
    totals = df.groupBy(*keys).agg(
        F.sum(actual_col).alias(actual_col),
        F.sum(expected_col).alias(expected_col),
        F.sum(F.abs(expected_col)).alias("scale"),
    )
    within_tolerance = F.abs(col(actual_col) - col(expected_col)) <= 1e-9 * col("scale")
    if mismatch := totals.filter(~within_tolerance).drop("scale").first():
        raise DataQualityError(f"A total was not kept: {mismatch.asDict()}")


def summarize_extent(df: DataFrame) -> DataFrame:
    """Return a one-row summary of an area-year table: rows, areas, years, first_year and last_year."""
    return df.agg(
        count("*").alias("rows"),
        count_distinct("cbsa_geoid").alias("areas"),
        size(collect_set("grant_year")).alias("years"),
        F.min("grant_year").alias("first_year"),
        F.max("grant_year").alias("last_year"),
    )


def with_mapped_flag(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add a ``mapped`` flag indicating whether the row's area has a boundary."""
    mapped_areas = boundaries.select(
        col("geoid").alias("cbsa_geoid"), lit(True).alias("mapped")
    )
    return lookup_join(df, mapped_areas, ["cbsa_geoid"], "left").fillna(
        {"mapped": False}
    )


def _has_bad_year() -> Column:
    return ~col("grant_year").between(
        settings.PANEL_FIRST_YEAR, settings.PANEL_LAST_YEAR
    )


def _is_unnamed() -> Column:
    return col("cbsa_name").isNull() | (trim("cbsa_name") == "")


def split_rejected(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the panel into valid and rejected rows. Rejected rows get a ``reasons`` array."""
    is_rejected = _has_bad_year() | _is_unnamed()
    reasons = array_compact(
        array(when(_has_bad_year(), BAD_YEAR), when(_is_unnamed(), UNNAMED))
    )
    return panel.filter(~is_rejected), panel.filter(is_rejected).withColumn(
        "reasons", reasons
    )


def summarize_panel_quality(panel: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count rejected rows per class, with warning counts for duplicates, missing boundaries and missing years."""
    count_exprs = {
        "panel_rows": count("*"),
        "bad_year_rows": count_if(_has_bad_year()),
        "unnamed_rows": count_if(_is_unnamed()),
        "rejected_rows": count_if(_has_bad_year() | _is_unnamed()),
        "repeated_rows": count("*") - 1,
    }
    area_year_counts = panel.groupBy("class_code", "cbsa_geoid", "grant_year").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    year_count = settings.PANEL_LAST_YEAR - settings.PANEL_FIRST_YEAR + 1
    return (
        with_mapped_flag(area_year_counts, boundaries)
        .groupBy("class_code")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            sum_where(~col("mapped"), "panel_rows").alias("unmapped_rows"),
            (
                year_count * count_distinct("cbsa_geoid") - count_if(~_has_bad_year())
            ).alias("missing_cells"),
        )
        .withColumn("passed", col("rejected_rows") == 0)
    )


def audit_subtotals(tables: DataFrame) -> DataFrame:
    """Reconcile the sum of a report's area rows with the sum of its printed subtotals, per class and year."""
    is_area_row = is_area_level() & is_digits(col("id_code"))
    is_subtotal_row = is_area_level() & (col("id_code") == settings.SUBTOTAL_ID)
    flagged_rows = report_rows(tables).withColumns(
        {"of_area": is_area_row, "of_subtotal": is_subtotal_row}
    )
    return (
        unpivot_years(flagged_rows)
        .groupBy("class_code", "grant_year")
        .agg(
            sum_where(col("of_area"), "patent_count").alias("area_patents"),
            sum_where(col("of_subtotal"), "patent_count").alias("printed_patents"),
            count_if(col("of_area") & col("is_junk")).alias("junk_cells"),
        )
        .withColumn(
            "agrees", F.abs(col("area_patents") - col("printed_patents")) < 0.001
        )
    )


def control_counts(files: DataFrame, year: int) -> DataFrame:
    """Parse control files into file_path, control_title and control_count, keeping rows with a title and finite count."""
    parsed = parse_csv_files(
        files, {settings.TITLE_HEADER: "string", str(year): "double"}
    )
    parsed = parsed.toDF("file_path", "control_title", "control_count")
    return parsed.filter(
        col("control_title").isNotNull() & (F.abs("control_count") < float("inf"))
    )


def join_control_by_rank(
    df: DataFrame, control: DataFrame, k: int = 8, control_k: int = 5
) -> DataFrame:
    """Join the top rows of one class and one control file on rank. Only counts are compared."""
    top_areas = top_k(
        df, ["class_code"], area_rank_order("patent_count"), k, "area_rank"
    )
    top_control = top_k(
        control,
        ["file_path"],
        [desc("control_count"), "control_title"],
        control_k,
        "area_rank",
    )
    return top_areas.join(top_control, "area_rank", "full").select(
        "area_rank",
        "cbsa_geoid",
        "cbsa_name",
        "patent_count",
        "control_title",
        "control_count",
        (col("patent_count") == col("control_count")).alias("counts_match"),
    )


def summarize_metrics(metrics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Summarize a metrics table per class and year: totals, boundary coverage and per-capita rate."""
    area_totals = metrics.groupBy("class_code", "grant_year", "cbsa_geoid").agg(
        count("*").alias("rows"),
        F.sum("patent_count").alias("patents"),
        F.max("population").alias("residents"),
    )
    has_population = col("residents") > 0
    total_population = F.sum(when(has_population, col("residents")))
    return (
        with_mapped_flag(area_totals, boundaries)
        .groupBy("class_code", "grant_year")
        .agg(
            F.sum("rows").alias("panel_rows"),
            count("*").alias("areas"),
            F.sum("patents").alias("patent_count"),
            sum_where(col("mapped"), "patents").alias("mapped_patents"),
            total_population.alias("population"),
            (sum_where(has_population, "patents") / total_population * 100_000).alias(
                "per_100k"
            ),
        )
    )
