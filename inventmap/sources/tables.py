"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from inventmap.sources.files import FileSystem

# Nested as polygons > rings (shell first, then holes) > vertices, where x is longitude and y is latitude.
POLYGONS_SCHEMA = "array<array<array<struct<x:double,y:double>>>>"

SCHEMAS = {
    "archive_lookups": """
        lookup_id bigint, class_code string, live_url string, asked_url string, asked_at timestamp,
        http_status int, response_body string""",
    "report_pages": """
        page_id bigint, class_code string, capture_url string, fetched_at timestamp, http_status int,
        html string""",
    "area_panel": """
        cbsa_geoid string, cbsa_name string, grant_year int, patent_count double, class_code string,
        class_label string, category string, area_level string""",
    "area_boundaries": f"""
        geoid string, area_name string, lsad string, csafp string, aland bigint, awater bigint,
        polygons {POLYGONS_SCHEMA}""",
    "population_estimates": "cbsa string, mdiv string, stcou string, area_name string, lsad string, "
    + ", ".join(f"popestimate{year} bigint" for year in range(2010, 2020)),
    "source_files": "file_path string, file_bytes binary",
    "patents": "patent_id string, country string, patent_date string, patent_type string",
    "cpc_current": "patent_id string, subsection_id string, group_id string, subgroup_id string",
    "patent_inventors": "patent_id string, inventor_id string, location_id string",
    "locations": """
        location_id string, city string, state_code string, country string, latitude double,
        longitude double""",
    "publications": """
        publication_number string, country_code string, grant_date bigint, cpc array<struct<code:string>>,
        assignee_harmonized array<struct<name:string>>, loaded_at timestamp""",
    "api_pages": """
        response_id bigint, pull_id bigint, year_from int, year_to int, page_no int, fetched_at timestamp,
        http_status int, response_body string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_tables(spark: SparkSession, data_dir: str, *names: str) -> bool:
    """Return whether all of the named tables exist."""
    fs = FileSystem(spark, str(data_dir))
    return all(fs.exists(table_path(data_dir, name)) for name in names)


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not has_tables(spark, data_dir, name):
        raise FileNotFoundError(
            f"Input table {name} is missing: expected {table_path(data_dir, name)}"
        )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _require_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects the path of a single file, but accepts a glob that matches only that file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def require_columns(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> None:
    """Raise unless the stored table has the given columns (all by default) with their declared types.

    Without this check, a declared column missing from the files would silently be read as null.
    """
    _require_table(spark, data_dir, name)
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_types[column]} but is {actual_types.get(column, 'missing')}"
        for column in columns or expected_types
        if actual_types.get(column) != expected_types[column]
    ]
    if mismatches:
        raise ValueError(
            f"Input table {name} has the wrong columns: {'; '.join(mismatches)}"
        )


def read_downloads(
    spark: SparkSession, data_dir: str, folder: str, required: bool = True
) -> DataFrame:
    """Recursively read the downloaded files under ``folder`` as (file_path, file_bytes).

    Uses the source_files table if it exists, and otherwise falls back to :func:`read_folder` on ``folder``
    within the data directory.
    """
    if has_tables(spark, data_dir, "source_files"):
        return read_table(spark, data_dir, "source_files").filter(
            col("file_path").startswith(f"{folder}/")
        )
    if FileSystem(spark, str(data_dir)).exists(f"{data_dir}/{folder}"):
        prefixed_path = concat(lit(f"{folder}/"), "file_path")
        return read_folder(spark, f"{data_dir}/{folder}").withColumn(
            "file_path", prefixed_path
        )
    if required:
        raise FileNotFoundError(
            f"{data_dir} holds neither the table source_files nor the folder {folder}"
        )
    return empty_table(spark, SCHEMAS["source_files"])


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory as file_path (relative to it), file_bytes, file_size and ``location`` (a URI).

    Files are opened only if file_bytes is used, so readers of splittable formats use ``location`` instead.
    """
    relative_path = regexp_replace(
        "path",
        f"^[^/]*(//[^/]*)?(/[^/]+){{{FileSystem(spark, folder).depth(folder)}}}/",
        "",
    )
    files_df = _read_binary_files(spark, folder).select(
        relative_path, "content", "length", "_metadata.file_path"
    )
    return files_df.toDF("file_path", "file_bytes", "file_size", "location")


def input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Fingerprint the named tables or download directories to detect added, removed or rewritten files.

    Only paths, sizes and modification times are hashed. File contents are not read.
    """
    candidate_paths = (
        path
        for name in names
        for path in (table_path(data_dir, name), f"{data_dir}/{name}")
    )
    paths = list(filter(FileSystem(spark, str(data_dir)).exists, candidate_paths))
    if not paths:
        return "no files"
    stats_df = _read_binary_files(spark, *paths).agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{} files, hash {}".format(*stats_df.first())


def _read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
