"""Data sources that expose named tables, such as master data."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockflow import storage
from stockflow.errors import MissingInputError
from stockflow.session import run_parallel_by_name


class Source(ABC):
    """Base class for a data source with named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the user table names in their original case."""

    @abstractmethod
    def _extract(self, name: str) -> DataFrame:
        """Read all rows of an existing table."""

    def read_tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the given tables (default: all), keyed by lowercase name. Matching is case-insensitive."""
        original_names = {name.lower(): name for name in self.table_names()}
        requested = (
            list(original_names) if names is None else [name.lower() for name in names]
        )
        if missing := [name for name in requested if name not in original_names]:
            raise MissingInputError(f"the source has no table {', '.join(missing)}")
        return run_parallel_by_name(
            self.spark,
            {name: partial(self._extract, original_names[name]) for name in requested},
        )

    def read(self, name: str) -> DataFrame:
        return self.read_tables([name])[name.lower()]


class ParquetFolder(Source):
    """A source backed by a folder of ``<prefix><name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "src_"):
        super().__init__(spark)
        storage.require_path(spark, folder)
        self._paths = {
            name.removeprefix(prefix).removesuffix(".parquet"): f"{folder}/{name}"
            for name in storage.list_names(spark, folder)
            if name.startswith(prefix) and name.endswith(".parquet")
        }

    def table_names(self) -> list[str]:
        return list(self._paths)

    def _extract(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._paths[name])
