"""The input to the named queries: a directory with one Parquet table per input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockflow import schema
from stockflow.session import apply_scale_settings
from stockflow.sinks.csv_export import CsvExporter
from stockflow.storage import require_path, new_scratch_path
from stockflow.transforms.master_data import (
    SOURCE_TABLE_NAMES,
    rename_to_warehouse_columns,
)
from stockflow.warehouse.catalog import Catalog
from stockflow.warehouse.store import TableMetadata, Tables, Warehouse

SOURCE_TABLES = {
    f"src_{name}": columns for name, columns in schema.SOURCE_TABLES.items()
}

STORED_TABLES = {
    "wh_produits": schema.PRODUCTS,
    "wh_productions": schema.PRODUCTIONS,
    "wh_commandes": schema.ORDERS,
    "wh_lignes": schema.LINES,
    "wh_mouvements": schema.MOVEMENTS,
}

ALL_STORED_TABLES = {
    "wh_regions": schema.REGIONS,
    "wh_revendeurs": schema.RESELLERS,
    **STORED_TABLES,
}

# Duplicate orders and lines that repeated loads inserted under new ids.
RELOADED_TABLES = {"reload_commandes": schema.ORDERS, "reload_lignes": schema.LINES}

TABLE_COLUMNS = {
    **SOURCE_TABLES,
    "order_feed": schema.ORDER_FEED_SCHEMA,
    "keyed_feed": schema.KEYED_FEED_SCHEMA,
    "order_files": schema.UPLOADS_SCHEMA,
    **{
        name: spec.columns
        for name, spec in (ALL_STORED_TABLES | RELOADED_TABLES).items()
    },
}


class Dataset:
    """Source tables (``src_*``), feeds and a warehouse extract (``wh_*``) in one directory.

    The directory is treated as read-only.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_scale_settings(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(TABLE_COLUMNS[name])).parquet(
            self.path(name)
        )

    def as_found(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared schema."""
        require_path(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def master(self, spec: schema.TableSpec) -> DataFrame:
        """Read a master table from the source and rename its columns to the warehouse names."""
        return rename_to_warehouse_columns(
            self[f"src_{SOURCE_TABLE_NAMES[spec.name]}"], spec.name
        )

    def stored(self, tables: Mapping[str, schema.TableSpec] = STORED_TABLES) -> Tables:
        """Return the warehouse extract as a snapshot that uses the warehouse table names."""
        table_metadata = {
            spec.name: TableMetadata(dict(spec.columns), attached=self.path(name))
            for name, spec in tables.items()
        }
        return Tables(Catalog(self.spark, self.folder), table_metadata)

    def exporter(self, stamp: str = "second") -> CsvExporter:
        return CsvExporter(new_scratch_path(self.spark, "exports"), stamp)

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def warehouse_copy(
        self, tables: Mapping[str, schema.TableSpec] = STORED_TABLES
    ) -> Warehouse:
        """Create a shallow clone of the warehouse extract in scratch storage. No rows are copied."""
        warehouse = self.empty_warehouse()
        with warehouse.transaction() as txn:
            for name, spec in tables.items():
                txn.attach(spec.name, spec.columns, self.path(name))
        return warehouse
