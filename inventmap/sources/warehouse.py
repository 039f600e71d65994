"""Versioned Parquet tables for job output.

Each write is staged in a new directory, ``<table>/_writes/write=<id>``, and is committed once a numbered manifest
in ``<table>/_versions`` lists it. Readers therefore never see a partial write, an interrupted job leaves the last
version intact, and a table can be overwritten by a query that reads from it. This module never deletes files.

A plain Parquet reader pointed at ``<table>`` cannot mix versions: it ignores both of those directories
and fails on a marker file whose name explains what to read instead.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inventmap.functions.names import quoted
from inventmap.operators.settling import merge_metadata_columns, resolve_changes
from inventmap.runtime import new_scratch_path
from inventmap.sources.files import FileSystem
from inventmap.sources.tables import empty_table

# Compact into one directory whenever this many appends, or compacted directories of the same tier, accumulate.
FOLDERS_PER_MERGE = 16

# Key in ``notes`` under which a keyed table stores its merge-on-read rule.
MERGE_RULE_KEY = "settling_rule"

MARKER_FILE = "versioned-table-read-the-folders-listed-in-its-last-version.txt"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version.

    ``notes`` holds arbitrary writer-supplied metadata, and ``appends`` counts the appends since the last
    full overwrite. A full overwrite resets both.
    """

    number: int
    schema: dict
    folders: list[str]
    notes: dict
    appends: int = 0


_EMPTY_VERSION = TableVersion(number=0, schema={}, folders=[], notes={})


class Warehouse:
    """Named tables stored under ``root``, which defaults to a new directory in the cluster's shared scratch space.

    Each table supports concurrent readers and a single writer: a writer fails if another one commits first.
    Column names are unrestricted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._files = FileSystem(spark, self.root)

    def version(self, name: str) -> TableVersion:
        """Return the current version of a table, or version 0 if it has never been committed."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, stride = 0, 1
        while stride:
            found = self._files.exists(self._version_file(name, number + stride))
            number, stride = (
                (number + stride, stride * 2) if found else (number, stride // 2)
            )
        return (
            TableVersion(
                **json.loads(self._files.read_text(self._version_file(name, number)))
            )
            if number
            else _EMPTY_VERSION
        )

    def exists(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return self._files.exists(self._version_file(name, 1))

    def read(self, name: str, or_empty: str | StructType | None = None) -> DataFrame:
        """Read a table. If it is missing, raise unless ``or_empty`` gives the schema for an empty result."""
        version = self.version(name)
        if version.number:
            df = self._scan(name, StructType.fromJson(version.schema), version.folders)
            if merge_rule := version.notes.get(MERGE_RULE_KEY):
                df = (
                    resolve_changes(df, **merge_rule) if version.appends else df
                ).drop(*merge_metadata_columns(merge_rule))
            return df
        if or_empty is None:
            raise FileNotFoundError(f"Table {name} has not been written to {self.root}")
        return empty_table(self.spark, or_empty)

    def unsettled_rows(self, name: str) -> DataFrame:
        """Read a keyed table's current files without merging, including superseded rows and tombstones."""
        version = self.version(name)
        return self._scan(name, StructType.fromJson(version.schema), version.folders)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored data. If ``check`` raises on the staged rows, nothing is committed."""
        base_version = self.version(name)
        folders = self._stage(name, df, partition_by)
        staged_df = self._scan(name, df.schema, folders)
        if check:
            check(staged_df)
        self._publish(name, base_version, df.schema, folders, notes or {})
        return staged_df

    def append(self, name: str, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows to an unpartitioned table and merge ``notes`` into its metadata.

        Tiered compaction keeps both the directory count and the number of rewrites per row logarithmic in
        the number of appends. The first directory is never rewritten.
        """
        base_version = self.version(name)
        appends = base_version.appends + bool(base_version.number)
        full_tiers = 0
        while appends and appends % FOLDERS_PER_MERGE ** (full_tiers + 1) == 0:
            full_tiers += 1
        num_retained = len(base_version.folders) - full_tiers * (FOLDERS_PER_MERGE - 1)
        output_df = (
            self._scan(
                name, df.schema, base_version.folders[num_retained:]
            ).unionByName(df)
            if full_tiers
            else df
        )
        folders = base_version.folders[:num_retained] + self._stage(
            name, output_df, None
        )
        self._publish(
            name,
            base_version,
            df.schema,
            folders,
            base_version.notes | (notes or {}),
            appends,
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str, clear: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``clear``, leaving the others untouched."""
        base_version = self.version(name)
        staged_folders = self._stage(name, df, partition_column)
        replaced_values = {_partition_value(folder) for folder in staged_folders} | set(
            map(str, clear)
        )
        retained_folders = [
            folder
            for folder in base_version.folders
            if _partition_value(folder) not in replaced_values
        ]
        self._publish(
            name,
            base_version,
            df.schema,
            retained_folders + staged_folders,
            base_version.notes,
        )

    def write_folder(
        self,
        name: str,
        write_fn: Callable[[str], None],
        schema: StructType | None = None,
        notes: dict | None = None,
    ) -> str:
        """Replace a directory, such as a saved model, by calling ``write_fn`` on a new path, and return that path.

        If ``schema`` is given, the directory can be read as a table.
        """
        base_version = self.version(name)
        folder = _new_folder_name()
        path = f"{self._writes(name)}/{folder}"
        write_fn(path)
        self._publish(name, base_version, schema or StructType(), [folder], notes or {})
        return path

    def paths(self, name: str) -> list[str]:
        """Return the data directories of a table's current version, for non-Spark readers."""
        return [
            f"{self._writes(name)}/{folder}" for folder in self.version(name).folders
        ]

    def superseded_paths(self, name: str) -> list[str]:
        """Return the write directories that the current version does not reference, for retention cleanup.

        The result includes in-progress writes, so call this only while no job is writing to the table.
        """
        referenced_dirs = {
            folder.partition("/")[0] for folder in self.version(name).folders
        }
        write_dirs = self._files.names(self._writes(name))
        return sorted(
            f"{self._writes(name)}/{folder}"
            for folder in write_dirs
            if folder not in referenced_dirs
        )

    def _stage(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = _new_folder_name()
        path = f"{self._writes(name)}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return sorted(
            f"{folder}/{partition}"
            for partition in self._files.names(path)
            if "=" in partition
        )

    def _scan(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        """Read ``folders``, scoping partition discovery to each write so ``write=<id>`` is not inferred as a column."""
        writes_root = self._writes(name)
        paths_by_base_path = defaultdict(list)
        for folder in folders:
            write_dir, _, partition = folder.partition("/")
            paths_by_base_path[partition and f"{writes_root}/{write_dir}"].append(
                f"{writes_root}/{folder}"
            )
        scans = []
        for write_dir, paths in paths_by_base_path.items():
            reader = (
                self.spark.read.option("basePath", write_dir)
                if write_dir
                else self.spark.read
            )
            scans.append(
                reader.schema(schema)
                .parquet(*paths)
                .selectExpr(*map(quoted, schema.names))
            )
        return (
            reduce(DataFrame.union, scans) if scans else empty_table(self.spark, schema)
        )

    def _publish(
        self,
        name: str,
        base_version: TableVersion,
        schema: StructType,
        folders: list[str],
        notes: dict,
        appends: int = 0,
    ) -> None:
        version = TableVersion(
            base_version.number + 1, schema.jsonValue(), folders, notes, appends
        )
        temp_path = f"{self.root}/{name}/_draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        self._files.rename(temp_path, self._version_file(name, version.number))
        if version.number == 1:
            marker_text = "The last file in _versions lists the current folders of _writes. So does Warehouse.paths.\n"
            self._files.write_text(f"{self.root}/{name}/{MARKER_FILE}", marker_text)

    def _writes(self, name: str) -> str:
        return f"{self.root}/{name}/_writes"

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_versions/{number:010d}.json"


def _new_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]
