"""Managed Parquet tables that can be rewritten safely.

Overwriting a Parquet partition deletes its files before the new ones are committed, so a failure
can lose rows, permanently if they were also the input. This module instead writes to a new version
folder under the table root, then updates each partition's location with a single catalog call.
Each partition is replaced atomically, and rerunning an interrupted job completes the rest.

Replaced files are cleaned up as described in :mod:`hourcast.storage.own_files`. Concurrent writers
to the same table are not supported.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from hourcast.functions.literals import sql_in_predicate, sql_string_literal
from hourcast.session import partitioned_write
from hourcast.storage import own_files
from hourcast.storage.folders import Folder, generate_unique_name

# Name prefixes for version folders (one per rewrite) and data files.
_VERSION_PREFIX = "version-"
_DATA_FILE_PREFIX = "part-"

PartitionLayout = str | Sequence[str]


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
        raise ValueError(f"{name!r} is not of the form [[catalog.]schema.]table.")
    return name


def _sql_type(field: StructField) -> str:
    # Whether a plain TIMESTAMP has a time zone depends on the session config.
    return (
        "TIMESTAMP_LTZ"
        if field.dataType == TimestampType()
        else field.dataType.simpleString()
    )


def _parse_partition_path(partition_path: str) -> dict[str, str]:
    segments = (segment.partition("=") for segment in partition_path.split("/"))
    return {column: unquote(value) for column, _, value in segments}


def _partition_spec_sql(partition_path: str) -> str:
    assignments = (
        f"{column} = {sql_string_literal(value)}"
        for column, value in _parse_partition_path(partition_path).items()
    )
    return f"PARTITION ({', '.join(assignments)})"


class Table:
    """An existing catalog table.

    Partitions are identified by the value of ``partition_column``, the last of
    ``partition_columns``, which must determine the others (as a date determines its month).
    ``schema`` uses logical column names and is refreshed only on open or by this object's
    :meth:`widen`.
    """

    # Maps logical column names (used in code) to physical names (stored), where they differ.
    stored_names: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = _validate_name(name)
        metadata = self._describe()
        self.partition_columns = tuple(metadata.get("partition_columns") or ())
        self.partition_column = (
            self.partition_columns[-1] if self.partition_columns else None
        )
        self._root = re.sub(f"/{_VERSION_PREFIX}[^/]+$", "", metadata["location"])
        self._own_files = own_files.get_file_tracker(self._root)
        self.schema = self.read().schema

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partition_by: PartitionLayout = (),
    ) -> Self:
        """Open the table, first creating it and its catalog schema if they don't exist.

        For an existing table, only the first partition column has to match ``partition_by``.
        """
        partition_columns = (
            (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)
        )
        cls._create(spark, _validate_name(name), schema, partition_columns)
        table = cls(spark, name)
        if table.partition_columns[:1] != partition_columns[:1]:
            raise ValueError(
                f"{name} exists with other partitions than this job writes."
            )
        return table

    @classmethod
    def save(cls, df: DataFrame, name: str, partition_by: PartitionLayout = ()) -> Self:
        """Overwrite the table with ``df``, creating it from the DataFrame's schema if needed."""
        table = cls.ensure(df.sparkSession, name, df.schema, partition_by)
        table.replace(df)
        return table

    @classmethod
    @partitioned_write()
    def save_apart(
        cls, df: DataFrame, split_column: str, table_names: Mapping[str, str]
    ) -> dict[str, Self]:
        """Overwrite several tables in one pass; ``table_names`` is keyed by ``split_column``."""
        spark = df.sparkSession
        schema = df.drop(split_column).schema
        tables = {
            value: cls.ensure(spark, name, schema)
            for value, name in table_names.items()
        }
        staging_path = next(iter(tables.values()))._new_version()
        df.write.partitionBy(split_column).parquet(staging_path)
        for value, table in tables.items():
            staged_folder = Folder(spark, f"{staging_path}/{split_column}={value}")
            version_path = table._new_version()
            staged_folder.create()
            staged_folder.move_to(version_path)
            table._point_at(version_path)
        return tables

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with logical column names."""
        logical_names = {
            physical: logical for logical, physical in self.stored_names.items()
        }
        df = self.spark.table(self.name).withColumnsRenamed(logical_names)
        if partitions is None:
            return df
        return df.filter(sql_in_predicate(self.partition_column, partitions))

    def widen(self, schema: StructType) -> None:
        """Add missing columns without rewriting files. Existing rows read null for them."""
        missing_fields = [
            field for field in schema if field.name not in self.schema.names
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({self._declare(missing_fields)})"
            )
            self.schema = self.read().schema

    @partitioned_write()
    def append(
        self, df: DataFrame, *, evolve: bool = False, into: Collection | None = None
    ) -> None:
        """Append rows, matching columns by name. New columns are an error unless ``evolve`` is set.

        Pass the target partitions as ``into`` to avoid listing the files of all the others.
        """
        if evolve:
            self.widen(df.schema)
        folders = self.folders(into)
        files_before = {
            value: self._data_files(folder) for value, folder in folders.items()
        }
        self._conform(df).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        if self.partition_column:
            target_partitions = self.partitions() if into is None else map(str, into)
            folders |= self.folders(set(target_partitions) - folders.keys())
        for value, folder in folders.items():
            self._own_files.add(
                value, folder, self._data_files(folder) - files_before.get(value, set())
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may read from the table itself."""
        if self.partition_column:
            self.replace_partitions(df, self.partitions())
            return
        version_path = self._new_version()
        self._conform(df).write.parquet(version_path)
        self._point_at(version_path)

    @partitioned_write()
    def replace_partitions(self, df: DataFrame, including: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of the others untouched.

        Partitions listed in ``including`` are overwritten even if that leaves them empty.
        """
        version_path = self._new_version()
        self._conform(df).write.partitionBy(*self.partition_columns).parquet(
            version_path
        )
        existing_paths = self._partition_paths()
        relative_paths = (
            folder.removeprefix(f"{version_path}/")
            for folder in self._partition_folders(version_path)
        )
        written_paths = {self._value(path): path for path in relative_paths}
        for value in sorted(
            existing_paths.keys() & set(map(str, including)) - written_paths.keys()
        ):
            written_paths[value] = existing_paths[value]
            Folder(self.spark, f"{version_path}/{written_paths[value]}").create()

        add_clauses = {}
        for value, path in written_paths.items():
            if value in existing_paths:
                self._point_at(f"{version_path}/{path}", path)
            else:
                add_clauses[path] = (
                    f"{_partition_spec_sql(path)} LOCATION {sql_string_literal(f'{version_path}/{path}')}"
                )
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(add_clauses.values())}"
            )
            for path in add_clauses:
                self._take_over(self._value(path), f"{version_path}/{path}")

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        return list(self._partition_paths())

    def folders(self, partitions: Collection | None = None) -> dict[str | None, str]:
        """Map each partition to its current location. An unpartitioned table uses the key None."""
        if not self.partition_column:
            return {None: self._describe()["location"]}
        paths = self._partition_paths() if partitions is None or partitions else {}
        selected = (
            paths
            if partitions is None
            else sorted(paths.keys() & set(map(str, partitions)))
        )
        return {
            value: self._describe(_partition_spec_sql(paths[value]))["location"]
            for value in selected
        }

    def free_replaced(self, grace_seconds: float | None = None) -> None:
        """Delete files that this run wrote and replaced, if their grace period has expired."""
        self._own_files.free(self.spark, grace_seconds)

    def retired_files(self) -> list[str]:
        """List the unreferenced data files left by rewrites and interrupted writes.

        They are safe to delete once no job is writing and no earlier query is still running.
        """
        live_folders = set(self.folders().values())
        base_paths = [self._root, *self._children(self._root, _VERSION_PREFIX)]
        all_folders = {
            folder
            for base_path in base_paths
            for folder in self._partition_folders(base_path)
        }
        if not live_folders <= all_folders:
            raise ValueError(
                f"{self.name} reads files that are not found below {self._root}."
            )
        return [
            file
            for folder in sorted(all_folders - live_folders)
            for file in self._children(folder, _DATA_FILE_PREFIX)
        ]

    @classmethod
    def _create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partition_columns: Sequence[str],
    ) -> None:
        namespace, _, _ = name.rpartition(".")
        if namespace:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        columns_ddl = cls._declare(list(fields))
        create_sql = f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause}"
        try:
            spark.sql(create_sql)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # Dropping a rewritten table deletes only its latest version. Create the new table in
            # a version folder alongside the older ones, which remain unreferenced.
            root = unquote(error.getMessageParameters()["location"].strip("'"))
            if not Folder(spark, root).names(
                (_VERSION_PREFIX, _DATA_FILE_PREFIX, "_SUCCESS")
            ):
                raise
            version_path = f"{root}/{generate_unique_name(_VERSION_PREFIX)}"
            Folder(spark, version_path).create()
            spark.sql(f"{create_sql} LOCATION {sql_string_literal(version_path)}")

    def _partition_paths(self) -> dict[str, str]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {self._value(path): path for (path,) in partition_rows}

    def _partition_folders(self, base_path: str) -> list[str]:
        folders = [base_path]
        for column in self.partition_columns:
            folders = [
                child
                for parent in folders
                for child in self._children(parent, f"{column}=")
            ]
        return folders

    def _children(self, parent: str, prefix: str) -> list[str]:
        return [f"{parent}/{name}" for name in Folder(self.spark, parent).names(prefix)]

    def _data_files(self, folder: str) -> set[str]:
        return set(Folder(self.spark, folder).names(_DATA_FILE_PREFIX))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's column order, types and physical column names."""
        input_columns = set(df.columns)
        unknown_columns = sorted(input_columns - set(self.schema.names))
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}.")
        select_exprs = []
        for field in self.schema:
            value = f"`{field.name}`" if field.name in input_columns else "NULL"
            select_exprs.append(
                f"CAST({value} AS {_sql_type(field)}) AS {self._stored(field.name)}"
            )
        return df.selectExpr(*select_exprs)

    def _describe(self, partition_spec: str = "") -> dict:
        statement = f"DESCRIBE TABLE EXTENDED {self.name} {partition_spec} AS JSON"
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _point_at(self, folder: str, partition_path: str | None = None) -> None:
        partition_spec = _partition_spec_sql(partition_path) if partition_path else ""
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {sql_string_literal(folder)}"
        )
        self._take_over(partition_path and self._value(partition_path), folder)

    def _take_over(self, partition: str | None, folder: str) -> None:
        self._own_files.retire(partition)
        self._own_files.add(partition, folder, self._data_files(folder))
        self.free_replaced()

    def _new_version(self) -> str:
        version_path = f"{self._root}/{generate_unique_name(_VERSION_PREFIX)}"
        self._own_files.add_folder(version_path)
        return version_path

    def _value(self, partition_path: str) -> str:
        return _parse_partition_path(partition_path)[self.partition_column]

    @classmethod
    def _stored(cls, column: str) -> str:
        return f"`{cls.stored_names.get(column, column)}`"

    @classmethod
    def _declare(cls, fields: list[StructField]) -> str:
        return ", ".join(
            f"{cls._stored(field.name)} {_sql_type(field)}" for field in fields
        )
