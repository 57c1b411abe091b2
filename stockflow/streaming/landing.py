"""Watch a landing folder of raw uploads, stage the valid order files, and log each file's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, expr, lit, size, when

from stockflow.operators.columns import filled
from stockflow.operators.joins import broadcast_if_small, join_aggregate
from stockflow.schema import TableSpec
from stockflow.session import run_parallel
from stockflow.sources.csv_files import CsvFiles
from stockflow.sources.order_files import REQUIRED_COLUMNS, align_records
from stockflow.storage import checkpoint
from stockflow.streaming.runner import declare
from stockflow.streaming.uploads import Uploads, run_on_uploads
from stockflow.warehouse.store import Transaction, Warehouse

STAGED_RECORDS = "StagedRecords"
FILE_LOG = TableSpec(
    "FileLog",
    {
        "file_id": "bigint",
        "file_path": "string",
        "outcome": "string",
        "staged_records": "bigint",
        "digest": "string",
    },
)


def watch_landing_folder(
    uploads: Uploads, warehouse: Warehouse, watch: str | None = None
) -> DataFrame:
    """Stage the records of each new order file, and return the log of all files.

    A file is ``ignored`` if it is not an order file, a ``duplicate`` if an earlier order file had the
    same content, ``refused`` if it lacks a required column or cannot be read, and otherwise ``staged``.
    """
    declare(warehouse, FILE_LOG.name, FILE_LOG.columns)
    run_on_uploads(uploads, warehouse, FILE_LOG.name, _stage_batch, watch)
    return warehouse.read(FILE_LOG).drop("digest")


def _stage_batch(tables: Transaction, uploads: DataFrame, csv: CsvFiles) -> None:
    files = checkpoint(csv.files.select("file_id", "header", "digest", "record_count"))
    first_file_ids = files.groupBy("digest").agg(F.min("file_id").alias("first_id"))
    # Broadcast the batch's digests when small enough, to avoid shuffling the file log.
    logged_files = tables.read(FILE_LOG).join(
        broadcast_if_small(first_file_ids, files.count()), "digest", "left_semi"
    )
    first_file_ids = first_file_ids.join(
        logged_files.select("digest").distinct(), "digest", "left_anti"
    )
    outcome = (
        when(expr("NOT (first_id <=> file_id)"), "duplicate")
        .when(size(array_except(lit(list(REQUIRED_COLUMNS)), "header")) > 0, "refused")
        .otherwise("staged")
    )
    classified_files = checkpoint(
        join_aggregate(files, first_file_ids, ["digest"], "left").withColumn(
            "outcome", outcome
        )
    )
    log_entries = (
        uploads.join(classified_files, "file_id", "left")
        .fillna({"outcome": "ignored"})
        .withColumn("staged_records", expr("if(outcome = 'staged', record_count, 0)"))
    )
    # Most files are staged, so an anti join against the rest usually avoids shuffling the records.
    staged_flags = classified_files.groupBy("file_id").agg(
        expr("bool_or(outcome = 'staged') AS staged")
    )
    excluded_files = checkpoint(staged_flags.filter("NOT staged"))
    excluded_files = broadcast_if_small(excluded_files, excluded_files.count())
    staged_records = filled(align_records(csv), "file_id").join(
        excluded_files, "file_id", "left_anti"
    )
    run_parallel(
        tables.spark,
        lambda: tables.append(FILE_LOG.name, FILE_LOG.conform(log_entries)),
        lambda: tables.append(STAGED_RECORDS, staged_records),
    )
