"""Read multiple CSV files, resolving columns by each file's own header.

Spark's CSV source binds the columns of all files by position, so one sender's reordered header
would silently swap values. It also cannot number a file's records, or split a file that has line
breaks inside cells. This reader attaches the file's header and a record number to every record.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sha2,
    size,
)

from stockflow import storage
from stockflow.errors import ValidationError
from stockflow.functions.csv_text import first_record, split_cells, split_records
from stockflow.operators.columns import create_empty_df
from stockflow.operators.joins import broadcast_if_small
from stockflow.operators.ordering import number_rows
from stockflow.schema import UPLOADS_SCHEMA, to_ddl
from stockflow.session import ensure_min_partitions
from stockflow.sources.folders import (
    LISTING_SCHEMA,
    describe_file,
    read_small_file_texts,
    scan_folder,
    scan_listed,
    scan_many,
    sweep,
)
from stockflow.sources.records import (
    AssembledRecords,
    assemble_records,
    split_texts_into_records,
    materialise_lines,
)

OnMissing = Literal["error", "empty"]

_FILE_COLUMNS = ["file_id", "file_path", "received_at", "header"]


@dataclass(frozen=True)
class CsvFiles:
    """File metadata and parsed records for a set of CSV files.

    Both DataFrames have ``file_id``, ``file_path``, ``received_at`` and the ``header`` cells. ``files``
    adds ``record_count``, a content ``digest``, and an ``unclosed`` flag for an unterminated quote, in
    which case a file read from storage has no header or records. ``records`` has one row per data
    record, with its ``record_no``, ``record_text`` and ``cells``.
    """

    files: DataFrame
    records: DataFrame


def raw_cell(name: str) -> Column:
    """Return a record's raw cell for a header name, or null if the column or cell is absent."""
    return get("cells", array_position("header", name).cast("int") - 1)


def is_order_file() -> Column:
    """Match top-level ``.csv`` files, which excludes archived, partial and unrelated uploads."""
    return expr("endswith(file_path, '.csv') AND NOT contains(file_path, '/')")


def is_parquet_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than CSV files."""
    return location.rstrip("/").endswith(".parquet")


def open_csv_files(
    spark: SparkSession, location: str, on_missing: OnMissing = "error"
) -> CsvFiles:
    """Read a CSV file, a folder of CSV files, or a ``.parquet`` table with one upload per row."""
    if on_missing == "empty" and not storage.exists(spark, location):
        return parse_uploads(create_empty_df(spark, UPLOADS_SCHEMA))
    storage.require_path(spark, location)
    if is_parquet_table(location):
        return parse_uploads(
            spark.read.schema(to_ddl(UPLOADS_SCHEMA)).parquet(location)
        )
    return read_folder(spark, location)


def parse_uploads(uploads: DataFrame) -> CsvFiles:
    """Parse the order files in a table with one upload per row and its content in ``file_text``."""
    texts = uploads.filter(is_order_file()).select(
        *UPLOADS_SCHEMA, first_record("file_text").alias("header")
    )
    texts = texts.withColumn("header", split_cells(col("header")))
    metadata_columns = {
        "record_count": greatest(size(split_records("file_text")) - 1, lit(0)).cast(
            "long"
        ),
        "digest": sha2("file_text", 256),
        "unclosed": lit(False),
    }
    records = _explode_data_records(texts, split_records("file_text"))
    return CsvFiles(
        texts.withColumns(metadata_columns).drop("file_text"),
        _with_cells(ensure_min_partitions(records)),
    )


def read_folder(spark: SparkSession, location: str, swept: bool = True) -> CsvFiles:
    """Read one file or a folder's top-level ``*.csv`` files, numbered by modification time, then name.

    Spark lists, splits and reads the files. If ``swept`` is true, the empty and hidden files that
    Spark skips are added afterwards. Raises ``ValidationError`` if a file ends inside a quoted cell.
    """
    if storage.is_folder(spark, location):
        lines = materialise_lines(scan_folder(spark, location, "*.csv"))
        extra_files = (
            sweep(spark, location).select(*LISTING_SCHEMA)
            if swept
            else create_empty_df(spark, LISTING_SCHEMA)
        )
        extra_files = extra_files.filter(is_order_file())
        if not extra_files.filter("file_bytes > 0").isEmpty():
            lines = lines.unionByName(
                materialise_lines(scan_listed(extra_files, location))
            )
    else:
        extra_files, folder = describe_file(spark, location)
        lines = materialise_lines(scan_listed(extra_files, folder))
    assembled = assemble_records(lines)
    listing = assembled.files.select(*LISTING_SCHEMA).union(
        extra_files.join(assembled.files, "file_path", "left_anti")
    )
    csv = _attach_headers(
        number_rows(listing, ["received_at", "file_path"], "file_id"), assembled
    )
    if malformed_file := csv.files.filter("unclosed").select("file_path").first():
        raise ValidationError(f"unclosed quote in {malformed_file.file_path}")
    return csv


def read_listed_files(listing: DataFrame, folder: str) -> CsvFiles:
    """Read the files in a folder listing that already has file IDs.

    Each small file is split into records by the task that reads it. This avoids shuffling its lines
    to join them with the file ID and header, regardless of the number of files.
    """
    split_files = split_texts_into_records(read_small_file_texts(listing, folder))
    split_files = storage.checkpoint(
        split_files.withColumn("header", split_cells(get("records", 0)))
    )
    parsed = _from_record_arrays(split_files.filter("records IS NOT NULL"))
    unparsed_files = split_files.filter("records IS NULL")
    if not unparsed_files.count():
        return parsed
    unparsed_files = storage.checkpoint(unparsed_files.select(*listing.columns))
    scanned = _attach_headers(
        unparsed_files,
        assemble_records(materialise_lines(scan_many(unparsed_files, folder))),
    )
    return CsvFiles(
        parsed.files.unionByName(scanned.files),
        parsed.records.unionByName(scanned.records),
    )


def _from_record_arrays(split_files: DataFrame) -> CsvFiles:
    files = split_files.withColumn(
        "record_count", expr("greatest(size(records) - 1, 0L)")
    ).drop("records")
    return CsvFiles(
        _with_size_in_digest(files),
        _with_cells(_explode_data_records(split_files, col("records"))),
    )


def _explode_data_records(files: DataFrame, records: Column) -> DataFrame:
    return (
        files.select(
            *_FILE_COLUMNS, posexplode(records).alias("record_no", "record_text")
        )
        .withColumn("record_no", col("record_no").cast("long"))
        .filter("record_no > 0")
    )


def _attach_headers(listing: DataFrame, assembled: AssembledRecords) -> CsvFiles:
    headers = _with_cells(assembled.records.filter("record_no = 0")).select(
        "file_path", "cells"
    )
    files = storage.checkpoint(
        listing.join(
            assembled.files.select("file_path", "records", "unclosed"),
            "file_path",
            "left",
        )
        .join(headers, "file_path", "left")
        .selectExpr(
            *listing.columns,
            "nvl(cells, array()) AS header",
            "greatest(records - 1, 0) AS record_count",
            "unclosed IS TRUE AS unclosed",
        )
    )
    file_lookup = broadcast_if_small(files.select(*_FILE_COLUMNS), files.count())
    return CsvFiles(
        _with_size_in_digest(files.join(assembled.digests, "file_path", "left")),
        _with_cells(
            assembled.records.filter("record_no > 0").join(file_lookup, "file_path")
        ),
    )


def _with_size_in_digest(files: DataFrame) -> DataFrame:
    """Prefix the digest with the file size, since line hashes miss a byte order mark or trailing newline."""
    return files.withColumn("digest", concat_ws("-", "file_bytes", "digest")).drop(
        "file_bytes"
    )


def _with_cells(records: DataFrame) -> DataFrame:
    return records.withColumn("cells", split_cells(col("record_text")))
