"""Register warehouse directories as external tables in the Spark catalog.

Every table is partitioned by write id, dated tables are also partitioned by month, and tables loaded
by key are bucketed on that key. This lets Spark prune month partitions before listing files, and join
a batch to the stored keys without shuffling them.

The catalog holds only metadata. Missing tables and partitions are registered again on demand, so it
can be either a shared metastore or the session's in-memory catalog.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from stockflow import storage
from stockflow.functions.measures import month_start
from stockflow.schema import Columns, TableSpec, to_ddl, quoted

WRITE_ID_COLUMN = "stockflow_write"
MONTH_PARTITION_COLUMN = "by_month"
UNDATED_PARTITION = "undated"

# Bucket count for new or replaced tables. Defaults to one bucket per cluster core.
KEY_BUCKETS_SETTING = "spark.stockflow.keyBuckets"

# Attaches an observation after the final shuffle, where task retries cannot double-count rows.
Observer = Callable[[DataFrame], DataFrame]


class Layout(NamedTuple):
    """A table's physical layout: its month partitioning column, bucket key and bucket count."""

    by_month: str | None = None
    bucket_key: str | None = None
    buckets: int = 0

    @classmethod
    def of(cls, spec: TableSpec) -> "Layout":
        return cls(spec.by_month, spec.key if spec.bucketed else None)

    def fitted(self, spark: SparkSession, columns: Columns) -> "Layout":
        """Resolve the layout for a new or replaced table with the given columns."""
        by_month, bucket_key = (
            name if name in columns else None
            for name in (self.by_month, self.bucket_key)
        )
        num_buckets = (
            spark.conf.get(KEY_BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        return Layout(by_month, bucket_key, int(num_buckets) if bucket_key else 0)

    @property
    def partition_columns(self) -> list[str]:
        return (
            [WRITE_ID_COLUMN, MONTH_PARTITION_COLUMN]
            if self.by_month
            else [WRITE_ID_COLUMN]
        )

    def holding(self, partitions: Sequence[str]) -> str:
        """Build a SQL predicate on the partition columns that selects the given partition directories."""
        path_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in self.partition_columns
        )
        return build_in_predicate(f"({path_expr})", partitions)


def build_in_predicate(expr: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(_quote_sql_literal, values))
    return f"{expr} IN ({literals})" if literals else "false"


class Catalog:
    """Manages the catalog database for the tables under one ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._database = f"stockflow_{_compute_digest(root)}"
        self._partitions: dict[str, set[str]] = {}
        self._lock = Lock()

    def table(
        self,
        directory: str,
        columns: Columns,
        layout: Layout,
        partitions: Sequence[str] = (),
    ) -> str:
        """Register a directory as a table, add any missing partitions, and return the table name.

        The name is derived from the schema and layout, so changing either does not affect active readers.
        """
        name = self._name(directory, dict(columns), layout)
        # Spark would treat a missing directory as empty.
        if partitions:
            storage.require_path(self.spark, f"{self.root}/{directory}")
        with self._lock:
            if name not in self._partitions:
                self._create(name, f"{self.root}/{directory}", columns, layout)
                registered = (
                    self.spark.sql(f"SHOW PARTITIONS {name}").collect()
                    if partitions
                    else []
                )
                self._partitions[name] = {partition for (partition,) in registered}
            if unregistered := [
                partition
                for partition in partitions
                if partition not in self._partitions[name]
            ]:
                for partition in unregistered:
                    storage.require_path(
                        self.spark, f"{self.root}/{directory}/{partition}"
                    )
                self.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_build_partition_clause, unregistered))}"
                )
                self._partitions[name].update(unregistered)
        return name

    def plain_table(self, path: str, columns: Columns) -> str:
        """Register externally written Parquet data as a table and return the table name."""
        name = self._name("attached", path, dict(columns))
        with self._lock:
            self._create(name, path, columns)
        return name

    def create_database(self, name: str) -> None:
        """Create a database located in an empty directory, so dropping it cannot delete table data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_quote_sql_literal(self.root + '/_catalog')}"
        )

    def write(
        self,
        df: DataFrame,
        directory: str,
        layout: Layout,
        observer: Observer | None = None,
    ) -> tuple[storage.WriteMetrics, list[str]]:
        """Write ``df`` as new partitions in a table's directory; return the write metrics and partition names.

        Each write has its own output directory. Inserts into the table would share a staging
        directory, where two concurrent jobs could delete each other's uncommitted files.
        """
        write_partition = f"{WRITE_ID_COLUMN}={storage.generate_unique_name()}"
        path = f"{self.root}/{directory}/{write_partition}"
        month_columns = layout.partition_columns[1:]
        df, get_metrics = storage.observe_write_metrics(
            _rebalance_for_write(df, layout)
        )
        writer = (
            (observer(df) if observer else df)
            .write.format("parquet")
            .partitionBy(month_columns)
        )
        if layout.buckets:
            # Bucketed writes require saveAsTable. The temporary table is external, so dropping it keeps its files.
            self.table(directory, dict(df.drop(*month_columns).dtypes), layout)
            temp_table = self._name("writing", path)
            writer.bucketBy(layout.buckets, layout.bucket_key).sortBy(
                layout.bucket_key
            ).saveAsTable(temp_table, path=path)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save(path)
        if not month_columns:
            return get_metrics(), [write_partition] if get_metrics().row_count else []
        return get_metrics(), [
            f"{write_partition}/{name}"
            for name in storage.list_names(self.spark, path)
            if "=" in name
        ]

    def _name(self, directory: str, *hash_inputs) -> str:
        return f"{self._database}.{re.sub('[^a-z0-9]', '_', directory.lower())[:64]}_{_compute_digest(directory, *hash_inputs)}"

    def _create(
        self, name: str, path: str, columns: Columns, layout: Layout | None = None
    ) -> None:
        clauses = [f"LOCATION {_quote_sql_literal(path)}"]
        if layout:
            columns = {**columns, **dict.fromkeys(layout.partition_columns, "string")}
            clauses.append(f"PARTITIONED BY ({', '.join(layout.partition_columns)})")
        if layout and layout.buckets:
            bucket_key = quoted(layout.bucket_key)
            clauses.append(
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {layout.buckets} BUCKETS"
            )
        self.create_database(self._database)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet {' '.join(clauses)}"
        )


def _rebalance_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by month and bucket to avoid small files. Spark splits any oversized partition."""
    partition_exprs = {}
    if layout.by_month:
        partition_exprs[MONTH_PARTITION_COLUMN] = coalesce(
            month_start(layout.by_month).cast("string"), lit(UNDATED_PARTITION)
        )
    if layout.buckets:
        partition_exprs["_bucket"] = pmod(
            F.hash(quoted(layout.bucket_key)), lit(layout.buckets)
        )
    return (
        df.withColumns(partition_exprs)
        .hint("rebalance", *partition_exprs)
        .drop("_bucket")
        if partition_exprs
        else df
    )


def _build_partition_clause(partition: str) -> str:
    segments = (segment.partition("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_quote_sql_literal(value)}' for name, _, value in segments)})"


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def _compute_digest(*hash_inputs) -> str:
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]
