"""A namespace of Parquet tables and views in Spark's catalog."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.session import new_work_folder
from airshed.sources.editions import Editions
from airshed.sources.files import Folder


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """Manages tables named ``<namespace>.<name>``, stored under ``folder``, and views named ``<namespace>_<name>``.

    ``folder`` is the source of truth for which tables exist, so a persistent metastore is not required.
    """

    spark: SparkSession
    namespace: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in the shared scratch folder, isolated from other runs."""
        return cls(
            spark, f"airshed_{uuid.uuid4().hex}", new_work_folder(spark, "warehouse")
        )

    def _editions(self, name: str) -> Editions:
        return Editions(self.spark, f"{self.folder}/{name}")

    def _location(self, folder: str) -> str:
        # Use a fully qualified URI, since the catalog resolves relative paths against its own directory.
        return f"LOCATION {_sql_string_literal(Folder(self.spark, folder).uri())}"

    def _register(self, name: str, folder: str, schema: StructType) -> DataFrame:
        table = f"`{self.namespace}`.{name}"
        catalog = self.spark.catalog
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` {self._location(self.folder)}"
        )
        if not catalog.tableExists(table):
            catalog.createTable(
                table, Folder(self.spark, folder).uri(), "parquet", schema.toNullable()
            )
        elif self.spark.table(table).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {table} SET {self._location(folder)}")
        else:
            raise ValueError(
                f"the catalog has other columns for {table} than are stored; drop its entry"
            )
        return self.spark.table(table)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored table."""
        with self._editions(name).replacing() as folder:
            df.write.parquet(folder)
        return self._register(name, folder, df.schema)

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a session-scoped temporary view."""
        df.createOrReplaceTempView(f"{self.namespace}_{name}")
        return self.view(name)

    def has_table(self, name: str) -> bool:
        return self._editions(name).exists()

    def table(self, name: str) -> DataFrame:
        """Register the table's latest edition in the catalog and return it, regardless of which process wrote it."""
        folder = self._editions(name).current()
        return self._register(name, folder, self.spark.read.parquet(folder).schema)

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}_{name}")
