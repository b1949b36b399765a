"""Catalog tables that analysts can query with SQL."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from plumeline.events import log_event
from plumeline.filesystem import Location
from plumeline.sinks.upsert_table import UpsertTable


class TableStore:
    """A catalog database whose tables are Parquet directories under one root path.

    The filesystem is the source of truth for whether a table exists, so a session without a
    persistent metastore still finds tables from earlier runs.
    """

    def __init__(self, spark: SparkSession, database: str, path: str):
        self.database, self.path = database, path
        self._spark = spark
        self._folder = Location(spark, path)
        escaped_location = (
            self._folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_location}'",
            args={"name": database},
        )

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, database: str | None = None
    ) -> "TableStore":
        """Create a store at `path`. The default database name uses a path hash to avoid collisions."""
        path_hash = hashlib.blake2s(
            Location(spark, path).absolute().encode(), digest_size=8
        )
        return cls(spark, database or f"plumeline_{path_hash.hexdigest()}", path)

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises if it is missing or its files are unreadable."""
        qualified_name = f"{self.database}.{name}"
        if self._spark.catalog.tableExists(qualified_name):
            self._spark.catalog.refreshTable(qualified_name)
        else:
            self._spark.catalog.createTable(
                qualified_name, self._folder.child(name).absolute(), "parquet"
            )
        return self._spark.table(qualified_name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with `df`."""
        writer = (
            df.write.mode("overwrite").format("parquet").option("compression", "zstd")
        )
        writer.saveAsTable(
            f"{self.database}.{name}", path=self._folder.child(name).absolute()
        )
        log_event("table_replaced", database=self.database, table=name)

    def register(self, name: str, upsert_table: UpsertTable) -> None:
        """Register an `UpsertTable` in the catalog, or refresh it if it is already registered."""
        qualified_name = f"{self.database}.{name}"
        catalog = self._spark.catalog
        if catalog.tableExists(qualified_name):
            return catalog.refreshTable(qualified_name)
        table_dir = Location(self._spark, upsert_table.path)
        table_dir.make_folder()
        catalog.createTable(
            qualified_name,
            table_dir.absolute(),
            "parquet",
            upsert_table.schema,
            recursiveFileLookup="true",
        )

    def load_or_init(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read a table, initializing it from `default_df` only if it does not exist.

        An existing but unreadable table raises and is never treated as missing. The default is
        written to a staging directory and then moved, so a failed first run leaves no partial table.
        """
        table_dir = self._folder.child(name)
        is_new = not table_dir.exists()
        if is_new:
            staging_dir = self._folder.child(f"_draft-{uuid.uuid4().hex}")
            default_df.write.parquet(staging_dir.path)
            staging_dir.move_to(table_dir)
        table_df = self.read(name)
        event = "table_created" if is_new else "table_loaded"
        log_event(event, database=self.database, table=name, rows=table_df.count())
        return table_df
