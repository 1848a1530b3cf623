"""Named Parquet tables and materialized views in Spark's catalog."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.folders import (
    ManagedFolder,
    ensure_folder,
    list_folder,
    resolve_job_folder,
    read_file,
    write_file,
)
from martwright.operators.changes import conform
from martwright.operators.constraints import REASON_COLUMN
from martwright.session import run_concurrently


class Warehouse:
    """A catalog database whose tables are stored under one root folder.

    Spark cannot overwrite files that the same query reads, and an interrupted overwrite loses the
    table. Each snapshot is therefore written to a new folder, and the catalog entry is updated only
    after the write completes. Existing DataFrames keep reading their original snapshot.

    Table definitions are also persisted in the folder, so a later session that opens the same
    `location` can restore the tables without a metastore. If `location` is omitted, the tables last
    until the application ends. If `database` is omitted, its name is derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = resolve_job_folder(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"martwright_{digest[:16]}"
        self._written: dict[str, list[ManagedFolder]] = defaultdict(list)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": self.database, "location": self.location},
        )
        self._notes = f"{self.location}/_definitions"
        for name, version in self._versions().items():
            self._register(
                name, **json.loads(read_file(spark, f"{self._notes}/{name}.{version}"))
            )

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self._qualified(name))

    def create(self, name: str, schema: str) -> None:
        """Create an empty table from a DDL schema, replacing any existing table of that name."""
        self._publish(name, self._new_folder(name), StructType.fromDDL(schema))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        folder = self._new_folder(name)
        df.write.partitionBy(*partition_by).parquet(folder)
        self._publish(name, folder, df.schema, partition_by)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently. The operation is not atomic across tables."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)

    def replace_screened(
        self, name: str, quarantine_table: str, df: DataFrame
    ) -> DataFrame:
        """Write rows with a null `reason` to `name` and the rest to `quarantine_table` in one pass.

        Only the quarantine table keeps the `reason` column. Returns the valid rows.
        """
        folder = ManagedFolder(self.spark, f"{self.location}/{name}", "screened").path
        flagged_df = df.withColumn("refused", col(REASON_COLUMN).isNotNull())
        flagged_df.write.partitionBy("refused").parquet(folder)
        self._publish(quarantine_table, f"{folder}/refused=true", df.schema)
        self._publish(name, f"{folder}/refused=false", df.drop(REASON_COLUMN).schema)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, defaults: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Append `df`, matching columns by name. Missing columns get their default or null."""
        conform(df, self.read(name).schema, defaults).write.insertInto(
            self._qualified(name)
        )
        return self.read(name)

    def add_column(self, name: str, column: str, data_type: str) -> DataFrame:
        """Add a column that is null for existing rows, without rewriting data files."""
        definition_path = f"{self._notes}/{name}.{self._versions(name)[name]}"
        definition = json.loads(read_file(self.spark, definition_path))
        definition["columns"] += f", `{column}` {data_type}"
        self._define(name, **definition)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop the table if it exists and delete the files this instance wrote exclusively for it.

        Files from earlier runs are not deleted.
        """
        self._define(name)
        for folder in self._written.pop(name, []):
            folder.remove()

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_folder(self, name: str) -> str:
        folder = ManagedFolder(self.spark, f"{self.location}/{name}", "state")
        self._written[name].append(folder)
        return folder.path

    def _publish(
        self,
        name: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        ensure_folder(self.spark, folder)
        self._define(
            name,
            folder=folder.removeprefix(f"{self.location}/"),
            columns=schema.toNullable().toDDL(),
            partition_by=list(partition_by),
        )

    def _define(self, name: str, **definition: object) -> None:
        """Register and persist a new table definition. An empty definition drops the table."""
        self._register(name, **definition)
        version = self._versions(name).get(name, 0) + 1
        write_file(
            self.spark,
            f"{self._notes}/{name}.{version}",
            json.dumps(definition).encode(),
        )

    def _versions(self, prefix: str = "") -> dict[str, int]:
        """Return the latest definition version for each table whose name starts with `prefix`."""
        entries = (
            filename.rpartition(".")
            for filename in list_folder(self.spark, self._notes, prefix)
        )
        return dict(
            sorted(
                (name, int(version)) for name, _, version in entries if name[0] != "."
            )
        )

    def _register(
        self,
        name: str,
        folder: str = "",
        columns: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Point the catalog entry for `name` at `folder`.

        An unpartitioned table with an unchanged schema is updated atomically. Other tables are
        dropped and recreated. The tables are external, so dropping one does not delete its files.
        """
        table = self._qualified(name)
        args = {"folder": f"{self.location}/{folder}"}
        if (
            folder
            and not partition_by
            and self._is_plain_table(name, StructType.fromDDL(columns))
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", args)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        if not folder:
            return
        table_spec = f"({columns}) USING parquet"
        if partition_by:
            table_spec += f" PARTITIONED BY ({', '.join(partition_by)})"
        self.spark.sql(f"CREATE TABLE {table} {table_spec} LOCATION :folder", args)
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _is_plain_table(self, name: str, schema: StructType) -> bool:
        """Return whether the table exists, has exactly this schema and is unpartitioned."""
        if not self.exists(name) or self.read(name).schema != schema:
            return False
        [(ddl,)] = self.spark.sql(
            f"SHOW CREATE TABLE {self._qualified(name)}"
        ).collect()
        return "PARTITIONED BY" not in ddl


@dataclass(frozen=True)
class MaterializedView:
    """A stored query result. Source changes are not visible until the view is refreshed."""

    warehouse: Warehouse
    name: str
    definition: Callable[[], DataFrame]

    def refresh(self) -> DataFrame:
        """Fully recompute the view and overwrite any table stored under its name."""
        return self.warehouse.replace(self.name, self.definition())

    def read(self) -> DataFrame:
        """Return the rows as of the last refresh."""
        return self.warehouse.read(self.name)
