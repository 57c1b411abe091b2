"""Open a location as a JDBC database, a SQLite file or a folder of Parquet tables."""

from pyspark.sql import SparkSession

from stockflow.databases.base import Database
from stockflow.databases.jdbc import JdbcDatabase
from stockflow.databases.sqlite import SqliteDatabase
from stockflow.sources.tables import ParquetFolder, Source


def open_database(spark: SparkSession, location: str, create: bool = False) -> Database:
    """Open a ``jdbc:`` URL or a SQLite file. The file must exist unless ``create`` is true."""
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location)
    return SqliteDatabase(spark, location, create=create)


def open_target(spark: SparkSession, location: str) -> Database:
    return open_database(spark, location, create=True)


def open_source(spark: SparkSession, location: str) -> Source:
    """Open a ``jdbc:`` URL, a SQLite file, or a folder of ``src_<table>.parquet`` tables."""
    if location.startswith("jdbc:") or location.endswith(
        (".sqlite", ".sqlite3", ".db")
    ):
        return open_database(spark, location)
    return ParquetFolder(spark, location)
