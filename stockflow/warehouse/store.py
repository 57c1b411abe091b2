"""A Parquet warehouse with atomic multi-table commits.

Plain Parquet has no transactions: a job that fails between two appends leaves orders without
lines, and a failed overwrite loses the table. Every write therefore goes to new partitions, and a job
commits by writing a small JSON manifest that lists the current partitions of each table. Readers filter
the catalog table (see :mod:`stockflow.warehouse.catalog`) by that list::

    warehouse/Produits/stockflow_write=<id>/part-*.parquet
    warehouse/Commandes/stockflow_write=<id>/by_month=2025-07-01/part-*.parquet
    warehouse/_versions/00000042.json

Committed files are never modified or deleted, so readers are isolated from running loads. Only one
writer is supported at a time; a job whose version number is already taken fails without committing.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import storage
from stockflow.errors import ConcurrentWriteError, MissingInputError, ValidationError
from stockflow.functions.measures import month_start
from stockflow.operators.columns import create_empty_df
from stockflow.schema import Columns, TableSpec, to_ddl, quoted
from stockflow.session import apply_scale_settings
from stockflow.warehouse.catalog import (
    MONTH_PARTITION_COLUMN,
    UNDATED_PARTITION,
    Catalog,
    Layout,
    Observer,
    build_in_predicate,
)

# Month start dates. None selects the rows with a null date.
Months = Iterable[date | None]


def to_folder_name(table: str) -> str:
    """Escape a table name for use in a path, since mirrored table names can contain any character."""
    return re.sub(r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", table)


class TableMetadata(NamedTuple):
    """A table's schema, committed partitions, and the path of any ``attached`` external data.

    ``highest_id`` caches the maximum of the first column, if known, to avoid a table scan on each load.
    """

    columns: dict[str, str]
    layout: Layout = Layout()
    partitions: Sequence[str] = ()
    attached: str | None = None
    highest_id: int | None = None


class Tables:
    """A point-in-time view of the warehouse tables."""

    def __init__(self, catalog: Catalog, metadata_by_table: dict[str, TableMetadata]):
        self.spark = catalog.spark
        self._catalog = catalog
        self._stored = metadata_by_table

    def names(self) -> list[str]:
        return list(self._stored)

    def __contains__(self, name: str) -> bool:
        return name in self._stored

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, or an empty list if it has no data."""
        metadata = self._stored.get(name, TableMetadata({}))
        managed_paths = [
            f"{self._catalog.root}/{to_folder_name(name)}/{partition}"
            for partition in metadata.partitions
        ]
        return (
            [metadata.attached, *managed_paths] if metadata.attached else managed_paths
        )

    def write_count(self, name: str) -> int:
        """Return the number of distinct writes that a table's current partitions come from."""
        return len(
            {partition.partition("/")[0] for partition in self._table(name).partitions}
        )

    def layout(self, name: str) -> Layout:
        return self._table(name).layout

    def read(self, table: TableSpec | str, months: Months | None = None) -> DataFrame:
        """Read a table. If ``months`` is given, Spark prunes the partitions of all other months."""
        return reduce(lambda acc, df: acc.union(df), self.parts(table, months))

    def parts(
        self, table: TableSpec | str, months: Months | None = None
    ) -> list[DataFrame]:
        """Return managed and then attached data as separate DataFrames, since a union would lose bucketing."""
        name = table if isinstance(table, str) else table.name
        columns, layout, partitions, attached_path, _ = self._table(name)
        dfs = []
        if partitions:
            df = self.spark.table(self._declared(name)).filter(
                layout.holding(partitions)
            )
            if layout.by_month and months is not None:
                df = df.filter(
                    build_in_predicate(
                        MONTH_PARTITION_COLUMN, _to_month_partition_names(months)
                    )
                )
            dfs.append(df.select(*map(quoted, columns)))
        if attached_path:
            dfs.append(self.spark.read.schema(to_ddl(columns)).parquet(attached_path))
        return dfs or [create_empty_df(self.spark, columns)]

    def register(self, database: str) -> None:
        """Register each table in this snapshot as a view for SQL clients that share the session's catalog."""
        self._catalog.create_database(database)
        for name, (
            columns,
            layout,
            partitions,
            attached_path,
            _,
        ) in self._stored.items():
            sources = [f"{self._declared(name)} WHERE {layout.holding(partitions)}"]
            if attached_path:
                sources.append(self._catalog.plain_table(attached_path, columns))
            selects = (
                f"SELECT {', '.join(map(quoted, columns))} FROM {source}"
                for source in sources
            )
            view = (
                f"{quoted(database)}.{quoted(to_folder_name(name).replace('-', '_'))}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
            )

    def next_id(self, spec: TableSpec) -> int:
        """Return the maximum stored id plus one, or 1 if the table is empty."""
        if not self.paths(spec.name):
            return 1
        columns, *_, max_id = self._stored[spec.name]
        if max_id is None or next(iter(columns)) != spec.key:
            max_id = self.read(spec).agg(F.max(spec.key)).first()[0] or 0
        return max_id + 1

    def _table(self, name: str) -> TableMetadata:
        if name not in self._stored:
            raise MissingInputError(
                f"the warehouse at {self._catalog.root} has no table {name}"
            )
        return self._stored[name]

    def _declared(self, name: str) -> str:
        columns, layout, partitions, *_ = self._stored[name]
        return self._catalog.table(to_folder_name(name), columns, layout, partitions)


class Transaction(Tables):
    """Staged changes that are visible only to this job until they are committed atomically.

    Different tables may be written from different threads. ``last_batches`` tracks each stream's
    progress and is committed with the tables.
    """

    def __init__(
        self,
        catalog: Catalog,
        metadata_by_table: dict[str, TableMetadata],
        last_batches: dict[str, int],
    ):
        super().__init__(catalog, metadata_by_table)
        self.last_batches = last_batches
        self._before = dict(metadata_by_table), dict(last_batches)

    def declare(
        self, name: str, columns: Columns, layout: Layout | None = None
    ) -> None:
        """Create a table if it does not exist, or add missing columns. Existing data keeps its layout."""
        metadata = self._stored.get(name, TableMetadata({}))
        for column, data_type in columns.items():
            if metadata.columns.get(column, data_type) != data_type:
                raise ValidationError(
                    f"{name}.{column} is {metadata.columns[column]}, not {data_type}"
                )
        metadata = metadata._replace(columns={**metadata.columns, **columns})
        if layout and not metadata.partitions:
            metadata = metadata._replace(
                layout=layout.fitted(self.spark, metadata.columns)
            )
        self._stored[name] = metadata

    def ensure(self, *specs: TableSpec) -> None:
        for spec in specs:
            self.declare(spec.name, spec.columns, Layout.of(spec))

    def attach(self, name: str, columns: Columns, path: str) -> None:
        """Point a table at existing Parquet data without copying or modifying it."""
        storage.require_path(self.spark, path)
        self._stored[name] = TableMetadata(
            dict(columns), attached=storage.qualify_path(self.spark, path)
        )

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows, creating the table if needed. Return the number of rows written."""
        self.declare(name, dict(df.dtypes))
        metadata = self._stored[name]
        df = TableSpec(name, metadata.columns).conform(df)
        write_stats, partitions = self._catalog.write(
            df, to_folder_name(name), metadata.layout
        )
        if partitions:
            max_ids = (
                [metadata.highest_id, write_stats.highest_id]
                if self.paths(name)
                else [write_stats.highest_id]
            )
            max_id = None if None in max_ids else max(max_ids)
            self._stored[name] = metadata._replace(
                partitions=[*metadata.partitions, *partitions], highest_id=max_id
            )
        return write_stats.row_count

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        observer: Observer | None = None,
    ) -> int:
        """Overwrite a table's data and schema. ``df`` may be derived from the table itself."""
        columns = dict(df.dtypes)
        layout = (layout or self._stored.get(name, TableMetadata({})).layout).fitted(
            self.spark, columns
        )
        write_stats, partitions = self._catalog.write(
            df, to_folder_name(name), layout, observer
        )
        self._stored[name] = TableMetadata(
            columns, layout, partitions, highest_id=write_stats.highest_id
        )
        return write_stats.row_count

    def replace_months(self, name: str, df: DataFrame, months: Months) -> int:
        """Overwrite the rows returned by ``read(name, months)`` with ``df``, leaving other months unchanged."""
        metadata = self._table(name)
        month_suffixes = tuple(
            f"={month}" for month in _to_month_partition_names(months)
        )
        retained_partitions = [
            partition
            for partition in metadata.partitions
            if metadata.layout.by_month and not partition.endswith(month_suffixes)
        ]
        self._stored[name] = TableMetadata(
            metadata.columns, metadata.layout, retained_partitions
        )
        return self.append(name, df)

    def added(self, name: str) -> DataFrame:
        """Return the rows written to a table in this transaction."""
        metadata = self._table(name)
        base_partitions = set(self._earlier(name).partitions)
        new_partitions = [
            partition
            for partition in metadata.partitions
            if partition not in base_partitions
        ]
        return Tables(
            self._catalog,
            {name: TableMetadata(metadata.columns, metadata.layout, new_partitions)},
        ).read(name)

    def replace_added(self, name: str, df: DataFrame) -> int:
        """Replace the rows written to a table in this transaction with ``df``."""
        metadata = self._table(name)
        base_partitions = set(self._earlier(name).partitions)
        retained_partitions = [
            partition
            for partition in metadata.partitions
            if partition in base_partitions
        ]
        max_id = None if self.has_replaced(name) else self._earlier(name).highest_id
        self._stored[name] = metadata._replace(
            partitions=retained_partitions, highest_id=max_id
        )
        return self.append(name, df)

    def has_replaced(self, name: str) -> bool:
        """Return whether this transaction may have removed previously committed rows."""
        base_metadata = self._earlier(name)
        metadata = self._table(name)
        return base_metadata.attached != metadata.attached or not set(
            base_metadata.partitions
        ) <= set(metadata.partitions)

    def has_changes(self) -> bool:
        return (self._stored, self.last_batches) != self._before

    def manifest(self) -> dict:
        tables = {
            name: metadata._asdict() | {"layout": metadata.layout._asdict()}
            for name, metadata in self._stored.items()
        }
        return {"tables": tables, "last_batches": dict(self.last_batches)}

    def _earlier(self, name: str) -> TableMetadata:
        return self._before[0].get(name, TableMetadata({}))


def _to_month_partition_names(months: Months) -> list[str]:
    return [str(month or UNDATED_PARTITION) for month in months]


def collect_distinct_months(df: DataFrame, column: str) -> list[date | None]:
    """Return a column's distinct month start dates. Their cardinality is bounded, so collecting is safe."""
    return [month for (month,) in df.select(month_start(column)).distinct().collect()]


class Warehouse:
    """A versioned warehouse under a root directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_scale_settings(spark)
        self.root = storage.qualify_path(spark, str(root))
        self._catalog = Catalog(spark, self.root)
        file_names = storage.list_names(spark, f"{self.root}/_versions")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._last_seen = max(versions, default=0)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        while storage.exists(self.spark, self._manifest_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def tables(self) -> Tables:
        metadata_by_table, _ = self._load(self.version())
        return Tables(self._catalog, metadata_by_table)

    def read(self, table: TableSpec | str) -> DataFrame:
        return self.tables().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made inside the block atomically, or none of them if it raises."""
        version = self.version()
        txn = Transaction(self._catalog, *self._load(version))
        yield txn
        if txn.has_changes():
            try:
                storage.write_json_atomic(
                    self.spark, self._manifest_path(version + 1), txn.manifest()
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} changed during this job"
                ) from error

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _load(self, version: int) -> tuple[dict[str, TableMetadata], dict[str, int]]:
        if version == 0:
            return {}, {}
        manifest = storage.read_json(self.spark, self._manifest_path(version))
        metadata_by_table = {
            name: TableMetadata(**entry | {"layout": Layout(**entry["layout"])})
            for name, entry in manifest["tables"].items()
        }
        return metadata_by_table, manifest["last_batches"]
