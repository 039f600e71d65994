"""Read render-ready map data from a warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from inventmap import settings
from inventmap.operators.leaders import rank_areas
from inventmap.operators.metrics import METRICS, unpivot_metrics, with_metrics
from inventmap.plans.attribution.recent import ranked_map_layers
from inventmap.plans.geography.layer import read_layer, with_stored_shapes
from inventmap.plans.panel.inputs import read_published_core_panel
from inventmap.plans.panel.report_data import PublishedSources
from inventmap.sources.tables import empty_table
from inventmap.sources.warehouse import Warehouse

RECENT_MAPS = (settings.AVIATION, settings.SPACE, settings.COMBINED_CATEGORY)
MAP_NAMES = METRICS + RECENT_MAPS

_VALUES_SCHEMA = """
    series_name string, map_name string, grant_year int, area_rank int, cbsa_geoid string, cbsa_name string,
    map_value double"""


def read_maps(
    warehouse: Warehouse, map_name: str | None = None, year: int | None = None
) -> DataFrame:
    """Return ranked map values with their stored shapes and centroids, optionally filtered by map name and year.

    The core class has one map per metric, and the recent series has one per category. The two series are
    ranked separately and never merged. Maps whose optional table is missing are skipped. Areas missing from
    the layer have ``drawn`` set to false but still count towards totals and ranks.
    """
    if map_name not in (None, *MAP_NAMES):
        raise ValueError(
            f"Unknown map {map_name!r}: choose one of {', '.join(MAP_NAMES)}"
        )
    layer = read_layer(warehouse)
    sources = PublishedSources(warehouse)
    year_filter = lit(True) if year is None else col("grant_year") == year
    series_dfs = [empty_table(warehouse.spark, _VALUES_SCHEMA)]

    def append_series(
        series_name: str, ranked: DataFrame, name_col: str, value_col: str
    ) -> None:
        series_dfs.append(
            ranked.select(
                lit(series_name), name_col, *series_dfs[0].columns[2:-1], value_col
            )
        )

    if metrics := [name for name in METRICS if map_name in (None, name)]:
        core_panel = read_published_core_panel(warehouse).filter(year_filter)
        values = unpivot_metrics(
            with_metrics(core_panel, sources.population()), metrics
        )
        ranked = rank_areas(
            values.dropna(subset="metric_value"),
            ["metric", "grant_year"],
            "metric_value",
        )
        append_series("class", ranked, "metric", "metric_value")
    categories = [name for name in RECENT_MAPS if map_name in (None, name)]
    if categories and (recent_counts := sources.recent_split()) is not None:
        ranked = ranked_map_layers(recent_counts.filter(year_filter)).filter(
            col("category").isin(categories)
        )
        append_series("recent", ranked, "category", "patent_count")
    return with_stored_shapes(reduce(DataFrame.union, series_dfs), layer)
