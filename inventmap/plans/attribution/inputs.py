"""Read and join the normalised patent records for the attribution jobs."""

from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from inventmap.operators import attribution
from inventmap.operators.boundary_grid import BoundaryGrid
from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.plans.geography.grid import grid_or_shapes
from inventmap.plans.geography.inputs import (
    Boundaries,
    boundary_version,
    read_boundaries,
)
from inventmap.plans.prepared import is_current, get_prepared_warehouse
from inventmap.runtime import materialize
from inventmap.settings import YearRange
from inventmap.sources.bucketed import read_bucketed
from inventmap.sources.tables import input_fingerprint, read_table, require_columns
from inventmap.sources.warehouse import Warehouse

# Prepared tables: the location-to-area lookup, a bucketed copy of each table keyed by patent,
# and the inventor rows of large teams, which are excluded from the buckets.
LOCATION_AREAS = "location_areas"
BUCKETED = {
    "patents": "bucketed_patents",
    "cpc_current": "bucketed_codes",
    "patent_inventors": "bucketed_inventors",
}
LARGE_TEAMS = "crowded_teams"

# Columns that attribution requires in each of the four record tables.
RECORD_COLUMNS = {
    "patents": ("patent_id", "country", "patent_date", "patent_type"),
    "cpc_current": ("patent_id", "subsection_id", "group_id"),
    "patent_inventors": ("patent_id", "location_id"),
    "locations": ("location_id", "country", "latitude", "longitude"),
}


class PatentRecords:
    """Reader for a data directory's patent, code, inventor and location tables, with an optional boundary override.

    Up-to-date ``prepared`` tables are read instead of being recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        boundaries: Boundaries | None = None,
        prepared: Warehouse | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._other_boundaries = boundaries
        self._prepared = prepared or get_prepared_warehouse(spark, data_dir)

    def boundaries(self) -> Boundaries:
        """Return the boundaries used to assign inventors to areas."""
        return self._other_boundaries or read_boundaries(self.spark, self.data_dir)

    def grid_or_shapes(self) -> BoundaryGrid | DataFrame:
        """Return the boundary grid or shapes to use in the spatial join."""
        if self._other_boundaries:
            return self._other_boundaries.shapes
        return grid_or_shapes(self.spark, self.data_dir, self._prepared)

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def check_columns(self) -> None:
        """Raise an error if a record table is missing any of its :data:`RECORD_COLUMNS`."""
        for name, columns in RECORD_COLUMNS.items():
            require_columns(self.spark, self.data_dir, name, *columns)

    @cached_property
    def is_bucketed(self) -> bool:
        """Whether all bucketed tables are up to date and share a layout, which may not hold after an interrupted build."""
        table_names = (*BUCKETED.values(), LARGE_TEAMS)
        get_versions = cache(self.record_versions)
        if not all(
            is_current(self._prepared, name, get_versions) for name in table_names
        ):
            return False
        table_metadata = (self._prepared.version(name).notes for name in table_names)
        return (
            len(
                {
                    (metadata["buckets"], metadata["max_team_rows"])
                    for metadata in table_metadata
                }
            )
            == 1
        )

    def patents(self) -> DataFrame:
        """Return one row per patent."""
        return self._by_patent("patents")

    def codes(self) -> DataFrame:
        """Return the subsection_id and group_id of each patent's codes. The result may contain duplicates."""
        return self._by_patent("cpc_current")

    def _by_patent(self, name: str) -> DataFrame:
        """Read a table keyed by patent and force shuffle joins on it.

        Its files compress so well that Spark would otherwise broadcast millions of rows.
        """
        return force_shuffle_join(
            read_bucketed(self._prepared, BUCKETED[name])
            if self.is_bucketed
            else self.table(name)
        )

    def utility_patents(self, years: YearRange) -> DataFrame:
        """Return the patent_id and grant_year of domestic utility patents granted in ``years``."""
        return attribution.utility_patents(self.patents(), years)

    def aerospace_patents(self, years: YearRange) -> DataFrame:
        """Return the :meth:`utility_patents` that have an aerospace code, with their category."""
        return attribution.with_category(self.utility_patents(years), self.codes())

    def inventors_of(self, patents: DataFrame) -> DataFrame:
        """Join ``patents`` to their inventor rows, keeping the patent columns."""
        if not self.is_bucketed:
            return lookup_join(
                self._by_patent("patent_inventors"), patents, ["patent_id"]
            )
        inventors = self._by_patent("patent_inventors").join(patents, "patent_id")
        if self._prepared.version(LARGE_TEAMS).notes["is_empty"]:
            return inventors
        return inventors.unionByName(
            lookup_join(self._prepared.read(LARGE_TEAMS), patents, ["patent_id"])
        )

    def places(self) -> DataFrame:
        """Return the location_id and geoids of every domestic location with coordinates."""
        if not self._other_boundaries and is_current(
            self._prepared, LOCATION_AREAS, self.geography_versions
        ):
            return self._prepared.read(LOCATION_AREAS)
        return attribution.location_areas(
            self.table("locations"), self.grid_or_shapes()
        )

    def record_versions(self) -> str:
        """Return a fingerprint of the data directory's current patent, code and inventor tables."""
        return input_fingerprint(self.spark, self.data_dir, *BUCKETED)

    def geography_versions(self) -> str:
        """Return a fingerprint of the data directory's current locations and boundaries."""
        source_args = self.spark, self.data_dir
        return f"{input_fingerprint(*source_args, 'locations')}; {boundary_version(*source_args)}"

    def weighted_points(self, patents: DataFrame) -> DataFrame:
        """Return the domestic inventor rows of ``patents``, with coordinates and weights that sum to 1 per patent."""
        points = attribution.domestic_points(self.table("locations"))
        return attribution.with_weights(
            materialize(
                lookup_join(self.inventors_of(patents), points, ["location_id"])
            )
        )

    def placed_inventors(self, patents: DataFrame) -> DataFrame:
        """Return the domestic inventor rows of ``patents``, with the geoids of the areas that contain them."""
        return lookup_join(self.inventors_of(patents), self.places(), ["location_id"])

    def counted_by_areas(self, patents: DataFrame) -> DataFrame:
        """Count inventor_rows per patent and list of geoids."""
        return attribution.count_by_areas(
            self.placed_inventors(patents), *patents.drop("patent_id").columns
        )

    def area_sets(self, patents: DataFrame) -> DataFrame:
        """Return the ``patents`` that have an inventor inside an area, with their distinct geoids."""
        return attribution.patent_area_sets(
            self.placed_inventors(patents), *patents.drop("patent_id").columns
        )

    def with_area_names(self, df: DataFrame) -> DataFrame:
        """Add the cbsa_name of each cbsa_geoid."""
        return attribution.with_area_names(df, self.boundaries().areas)
