"""Exactly-once processing of raw uploads, from an uploads table or a landing folder.

On each trigger, executor tasks scan the folder for unprocessed files, and all ready files form one
batch. A backlog is therefore listed a fixed number of times, and never on the driver.

If the batch size is limited, or tasks cannot list the folder, Spark's file source discovers the new
files. It reports each path only once and skips some, so every batch also includes what a folder scan
finds: empty, hidden and rewritten files. A file that is still being written can be deferred. It is
then recorded in a pending files table, because the file source will not report it again.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, xxhash64

from stockflow import storage
from stockflow.operators.columns import create_empty_df
from stockflow.operators.joins import broadcast_if_small
from stockflow.operators.ordering import number_rows
from stockflow.schema import UPLOADS_SCHEMA, TableSpec
from stockflow.sources.csv_files import (
    CsvFiles,
    is_order_file,
    is_parquet_table,
    parse_uploads,
    read_listed_files,
)
from stockflow.sources.folders import (
    LISTING_SCHEMA,
    stream_listing,
    sweep,
    tasks_can_open,
    time_literal,
)
from stockflow.streaming.runner import read_stream, run_stream
from stockflow.warehouse.store import Transaction, Warehouse

# Default batch size when only Spark's file scan can open the files, since its paths go through the driver.
FILES_PER_BATCH = 10_000

_ARRIVAL_ORDER = ["received_at", "file_path"]

# Receives the `file_id` and `file_path` of every upload in a batch, and the parsed order files among them.
UploadJob = Callable[[Transaction, DataFrame, CsvFiles], object]

# Metadata stored for each processed upload, to distinguish an appended file from a replaced one.
_PROCESSED_FILES_SCHEMA = {
    "file_id": "bigint",
    **LISTING_SCHEMA,
    "records": "bigint",
    "all_hash": "bigint",
    "all_but_last_hash": "bigint",
}


@dataclass(frozen=True)
class LandingFolder:
    """A file system folder into which senders upload files.

    A file is processed only after it has been unmodified for the ``quiet`` period. This prevents a slow
    upload from being loaded with a truncated last record or an incomplete last order.
    Every batch lists the whole folder, so a small ``files_per_batch`` makes a large backlog slow.
    """

    location: str
    files_per_batch: int | None = None
    quiet: timedelta = timedelta(0)


Uploads = DataFrame | LandingFolder


def read_uploads(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    quiet: timedelta = timedelta(0),
) -> Uploads:
    """Return an upload source: a stream over a ``.parquet`` table of complete uploads, or a landing folder."""
    if is_parquet_table(location):
        return read_stream(spark, location, UPLOADS_SCHEMA, files_per_batch)
    storage.require_path(spark, location)
    return LandingFolder(location, files_per_batch, quiet)


def pending_files_spec(name: str) -> TableSpec:
    """Return the table spec for a job's pending files: those still in the quiet period or over the batch limit."""
    return TableSpec(f"{name}Waiting", LISTING_SCHEMA)


def run_on_uploads(
    uploads: Uploads, warehouse: Warehouse, name: str, job: UploadJob, watch: str | None
) -> None:
    """Run the job on each batch of new uploads, oldest first, in its own transaction.

    A rewritten order file counts as a new upload. If it was only appended to, the job receives just
    the new records. A partially written last record is delivered again once it is complete, so set
    a quiet period on the folder unless senders upload under a temporary name and then rename.
    """
    if not isinstance(uploads, LandingFolder):

        def process_table_batch(tables: Transaction, batch: DataFrame) -> None:
            job(tables, batch.select("file_id", "file_path"), parse_uploads(batch))

        return run_stream(uploads, warehouse, name, process_table_batch, watch)

    spark = warehouse.spark
    if not uploads.files_per_batch and not tasks_can_open(spark, uploads.location):
        uploads = replace(uploads, files_per_batch=FILES_PER_BATCH)
    process_folder_batch = partial(_process_next_batch, uploads, name, job)
    # This stream emits no rows, but forces a micro-batch, and therefore a folder scan, on every trigger.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).filter("value < 0")
    heartbeat = TableSpec("ticks", LISTING_SCHEMA).conform(heartbeat)
    if uploads.files_per_batch:
        announced = stream_listing(spark, uploads.location, uploads.files_per_batch)
        run_stream(
            announced.union(heartbeat), warehouse, name, process_folder_batch, watch
        )
    else:
        # A checkpoint is tied to its sources. The processed files table is shared, so a job can switch modes.
        run_stream(heartbeat, warehouse, f"{name}Sweeps", process_folder_batch, watch)
    has_backlog = True
    while has_backlog:
        with warehouse.transaction() as tables:
            has_backlog = process_folder_batch(
                tables, create_empty_df(spark, LISTING_SCHEMA)
            )


def _process_next_batch(
    folder: LandingFolder,
    name: str,
    job: UploadJob,
    tables: Transaction,
    announced: DataFrame,
) -> bool:
    """Run the job on the oldest ready files and record the rest as pending. Return whether ready files remain."""
    processed_spec = TableSpec(f"{name}Uploads", _PROCESSED_FILES_SCHEMA)
    pending_spec = pending_files_spec(name)
    tables.ensure(processed_spec, pending_spec)
    pending_files = tables.read(pending_spec)
    listed_files = storage.checkpoint(
        _with_swept_files(
            folder, announced.union(pending_files), tables.read(processed_spec)
        )
    )
    if not (file_count := listed_files.count()) and not tables.paths(pending_spec.name):
        return False
    # Broadcast the batch's paths when small enough, to avoid shuffling the processed files table.
    previous_versions = tables.read(processed_spec).join(
        broadcast_if_small(listed_files, file_count), "file_path", "left_semi"
    )
    previous_versions = storage.checkpoint(previous_versions)
    changed_files = listed_files.join(
        previous_versions, list(LISTING_SCHEMA), "left_anti"
    )
    new_files = storage.checkpoint(
        changed_files.join(
            previous_versions.filter(~is_order_file()), "file_path", "left_anti"
        )
    )
    new_count, ready_count = new_files.selectExpr("count(*)", "count_if(quiet)").first()

    batch_size = min(ready_count, folder.files_per_batch or ready_count)
    batch_files = new_files.filter("quiet").select(*LISTING_SCHEMA)
    deferred_files = new_files.filter("NOT quiet")
    if batch_size < ready_count:
        batch_files = batch_files.orderBy(*_ARRIVAL_ORDER).limit(batch_size)
        deferred_files = new_files.join(batch_files, "file_path", "left_anti")
    if (new_count > batch_size or tables.paths(pending_spec.name)) and _paths_differ(
        deferred_files, pending_files
    ):
        tables.replace(pending_spec.name, pending_spec.conform(deferred_files))
    if batch_size:
        batch_files = number_rows(
            batch_files,
            _ARRIVAL_ORDER,
            processed_spec.key,
            tables.next_id(processed_spec),
        )
        csv = read_listed_files(batch_files.filter(is_order_file()), folder.location)
        # Records are joined only to rewritten files, which are few even in a large backlog.
        rewritten_files = previous_versions.join(batch_files, "file_path", "left_semi")
        rewritten_count = rewritten_files.select("file_path").distinct().count()
        file_hashes = storage.checkpoint(
            _compare_records(csv, rewritten_files, rewritten_count)
        )
        appended_files = broadcast_if_small(
            file_hashes.filter("known > 0"), rewritten_count
        )
        job(
            tables,
            batch_files.select("file_id", "file_path"),
            _drop_processed_records(csv, appended_files),
        )
        tables.append(
            processed_spec.name,
            processed_spec.conform(batch_files.join(file_hashes, "file_id", "left")),
        )
    return ready_count > batch_size


def _with_swept_files(
    folder: LandingFolder, expected: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Return the current listing of expected and scanned files, with ``quiet`` flagging those that are ready.

    A scanned file that is newer than the ready expected files is deferred to a later scan, so that
    files are processed in arrival order.
    """
    now, received_at = _now(), col("received_at")
    # A far-future timestamp from a sender must neither delay that file nor hide changes to other files.
    high_water_mark = _get_latest_received_at(
        processed_files.filter(received_at <= time_literal(now))
    )
    is_ready = (received_at <= time_literal(now - folder.quiet)) | (
        received_at >= time_literal(now + folder.quiet)
    )
    spark = expected.sparkSession
    expected = storage.checkpoint(expected)
    known_files = None if folder.files_per_batch else processed_files
    listing = sweep(
        spark,
        folder.location,
        recursive=True,
        changed_since=high_water_mark,
        expected=expected,
        known=known_files,
    )
    if cutoff := _get_latest_received_at(listing.filter(is_ready & col("expected"))):
        listing = listing.filter(col("expected") | (received_at < time_literal(cutoff)))
    return listing.select(*LISTING_SCHEMA, is_ready.alias("quiet"))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _get_latest_received_at(files: DataFrame) -> datetime | None:
    return files.agg(F.max("received_at")).first()[0]


def _paths_differ(left: DataFrame, right: DataFrame) -> bool:
    paths = left.select("file_path").union(right.select("file_path"))
    return not paths.groupBy("file_path").count().filter("count = 1").isEmpty()


def _compare_records(
    csv: CsvFiles, previous_versions: DataFrame, file_count: int
) -> DataFrame:
    """Hash each file's records, and count in ``known`` the leading records unchanged since its last version."""
    latest_version = max_by(
        struct("records", "all_hash", "all_but_last_hash"), "file_id"
    ).alias("last")
    versions = broadcast_if_small(
        previous_versions.filter("records > 0")
        .groupBy("file_path")
        .agg(latest_version),
        file_count,
    )
    return (
        csv.records.select(
            "file_id",
            "file_path",
            "record_no",
            xxhash64("record_no", "record_text").alias("hash"),
        )
        .join(versions, "file_path", "left")
        .groupBy("file_id", "last")
        .agg(
            expr("count(*) AS records"),
            expr("bit_xor(hash) AS all_hash"),
            expr("bit_xor(hash) ^ max_by(hash, record_no) AS all_but_last_hash"),
            expr(
                """CASE WHEN bit_xor(if(record_no <= last.records, hash, 0)) = last.all_hash THEN last.records
                           WHEN bit_xor(if(record_no < last.records, hash, 0)) = last.all_but_last_hash
                           THEN last.records - 1 ELSE 0 END AS known"""
            ),
        )
        .drop("last")
    )


def _drop_processed_records(csv: CsvFiles, appended_files: DataFrame) -> CsvFiles:
    processed_counts = appended_files.select("file_id", "known")
    files = csv.files.join(processed_counts, "file_id", "left").withColumn(
        "record_count", expr("record_count - nvl(known, 0)")
    )
    records = csv.records.join(processed_counts, "file_id", "left").filter(
        "record_no > nvl(known, 0)"
    )
    return CsvFiles(files.drop("known"), records.drop("known"))
