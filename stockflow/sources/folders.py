"""Discover files and read them as lines of text, using Spark's splittable scan and file stream source.

Spark skips empty files and names that start with ``_`` or ``.``, and Hadoop cannot open a name with
a colon. Uploads can have any name and must all be accounted for, so :func:`sweep` lists those files
separately. They are copied to safe names and then scanned like the rest.

Spark's scan and stream both hold every path on the driver. For a folder with very many small uploads,
:func:`sweep` can discover all new files instead, and executors can read them from that listing.
"""

import codecs
import logging
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    decode,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    substr,
    timestamp_add,
    unix_millis,
    url_decode,
    when,
)

from stockflow import storage
from stockflow.functions.csv_text import decode_line, split_lines
from stockflow.operators.columns import create_empty_df, union_by_name
from stockflow.operators.joins import broadcast_if_small
from stockflow.schema import TIMESTAMP_TYPE, to_ddl

log = logging.getLogger(__name__)

# One row per file: path relative to the folder, modification time in UTC, and size.
LISTING_SCHEMA = {
    "file_path": "string",
    "received_at": TIMESTAMP_TYPE,
    "file_bytes": "bigint",
}

# One row per line, including its line ending. Line IDs are consecutive within a split.
LINES_SCHEMA = {
    **LISTING_SCHEMA,
    "split_start": "bigint",
    "line_id": "bigint",
    "line": "string",
}

_IGNORED_PATH_PATTERN = r"(^|/)[_.]|:|\._COPYING_$"
_EPOCH = datetime(1970, 1, 1)
_ENTRIES_PER_BATCH = 10_000

# Files up to this size are not worth splitting, and one batch of them fits in memory.
_SMALL_FILE_BYTES = 2**20
_FILES_PER_BATCH = 64

# Target bytes per task when reading small files, and the estimated cost in bytes of opening a file.
_BYTES_PER_TASK = 2**25
_FILE_OPEN_COST_BYTES = 2**10

# By default a stream ignores files a week older than the newest, but late-arriving files must be read.
_MAX_FILE_AGE = "365000d"


def scan_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the lines of a folder's top-level files that match a glob and are visible to Spark."""
    # Recursive lookup disables partition discovery for subfolders such as year=2024.
    text = spark.read.text(
        _escape_glob(folder),
        lineSep="\n",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    path = _relative_path(spark, folder)
    return _extract_lines(text.filter(~path.rlike(f"/|{_IGNORED_PATH_PATTERN}")), path)


def scan_listed(files: DataFrame, folder: str) -> DataFrame:
    """Read the lines of the listed files, including those with names that Spark ignores."""
    spark, files = files.sparkSession, files.filter("file_bytes > 0")
    is_ignored = col("file_path").rlike(_IGNORED_PATH_PATTERN)
    line_dfs = [create_empty_df(spark, LINES_SCHEMA)]
    if paths := [
        _escape_glob(f"{folder}/{path}")
        for (path,) in files.filter(~is_ignored).select("file_path").collect()
    ]:
        line_dfs.append(
            _extract_lines(
                spark.read.text(paths, lineSep="\n"), _relative_path(spark, folder)
            )
        )
    if not files.filter(is_ignored).isEmpty():
        line_dfs.append(_scan_copies(files.filter(is_ignored), folder))
    return union_by_name(line_dfs)


def scan_many(files: DataFrame, folder: str) -> DataFrame:
    """Like :func:`scan_listed`, for any number of uncompressed files. Collects only large files' paths to the driver."""
    spark = files.sparkSession
    files = files.filter("file_bytes > 0")
    if not tasks_can_open(spark, folder):
        return scan_listed(files, folder)
    is_small = col("file_bytes") <= _SMALL_FILE_BYTES
    large_count, small_count = files.agg(
        count_if(~is_small), count_if(is_small)
    ).first()
    line_dfs = [
        (
            scan_listed(files.filter(~is_small), folder)
            if large_count
            else create_empty_df(spark, LINES_SCHEMA)
        )
    ]
    if small_count:
        line_dfs.append(
            _read_small_file_lines(
                files.filter(is_small).select(*LISTING_SCHEMA), folder
            )
        )
    return union_by_name(line_dfs)


def read_small_file_texts(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``text`` column to a listing, holding the full content of each small UTF-8 file.

    ``text`` is null for other files, which must be split or decoded by :func:`scan_many`.
    """
    if not tasks_can_open(files.sparkSession, folder):
        return files.withColumn("text", lit(None).cast("string"))
    return (
        _with_content(files, folder)
        .withColumn("text", expr("try_validate_utf8(string(content))"))
        .drop("content")
    )


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow supports a folder's file system, so tasks can list and read it from Python."""
    try:
        FileSystem.from_uri(storage.arrow_uri(spark, folder))
    except (pa.ArrowException, OSError):
        return False
    return True


def describe_file(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return a single-row listing for a file, and its parent folder."""
    folder, _, name = storage.qualify_path(spark, path).rpartition("/")
    mtime_ms, size = storage.status(spark, path)
    return (
        spark.range(1, numPartitions=1)
        .select(lit(name), _millis_to_utc(lit(mtime_ms)), lit(size))
        .toDF(*LISTING_SCHEMA),
        folder,
    )


def stream_listing(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream a recursive listing of new files in a folder, oldest first, without reading their content.

    Files that disappear before their micro-batch runs, such as renamed temporary uploads, are skipped.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.load(
        _escape_glob(folder), "binaryFile", schema, ignoreMissingFiles=True, **options
    )
    return files.select(*_listing_columns(_relative_path(spark, folder)))


def sweep(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    changed_since: datetime | None = None,
    expected: DataFrame | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """List files that Spark skips, and files modified since ``changed_since``, which a stream does not re-emit.

    Files in the earlier ``expected`` listing that still exist are returned with current metadata and flagged
    ``expected``. If ``known`` is given, so is every file not in it, which removes the need for a stream.
    Each folder is listed by one task, folders at the same depth in parallel, and only matching
    files are kept. If Arrow cannot open the file system, the expected files are returned unchanged.
    """
    expected = (
        create_empty_df(spark, LISTING_SCHEMA)
        if expected is None
        else expected.dropDuplicates(["file_path"])
    )
    expected = expected.select(*LISTING_SCHEMA, lit(True).alias("expected"))
    try:
        file_system, root = FileSystem.from_uri(storage.arrow_uri(spark, folder))
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "cannot look for empty, hidden or rewritten files in %s: %s", folder, error
        )
        return expected

    expected_flags = expected.select("file_path", "expected")
    if known is None:
        expected_flags = broadcast_if_small(expected_flags, expected.count())
    else:
        expected_flags = expected_flags.union(known.select("file_path", lit(False)))
        # Force a sort-merge join: stored paths compress so well that Spark would broadcast millions of them.
        expected_flags = (
            expected_flags.groupBy("file_path")
            .agg(bool_or("expected").alias("expected"))
            .hint("merge")
        )
    should_include = expr("is_folder OR expected OR file_bytes = 0") | col(
        "file_path"
    ).rlike(_IGNORED_PATH_PATTERN)
    if changed_since:
        should_include |= col("received_at") >= time_literal(changed_since)
    # Seed from an RDD, whose size is unknown. Otherwise Spark estimates the listing's size from the one seed row.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize([("",)], 1), "file_path string"
    )
    files = []
    while True:
        entries = _entries(folders, file_system, root).join(
            expected_flags, "file_path", "left"
        )
        entries = storage.checkpoint(
            entries.fillna({"expected": known is not None}).filter(should_include)
        )
        files.append(entries.filter("NOT is_folder").drop("is_folder"))
        if not (folder_count := recursive and entries.filter("is_folder").count()):
            return union_by_name(files)
        folders = entries.filter("is_folder").repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )


def time_literal(moment: datetime) -> Column:
    """Build a timezone-naive timestamp literal, as used in listings, independent of session and system time zones."""
    return lit(moment.isoformat(" ")).cast(TIMESTAMP_TYPE)


def _entries(folders: DataFrame, file_system: FileSystem, root: str) -> DataFrame:
    """List the direct children of the given folders. Every ``file_path`` is relative to the root."""

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            # A subfolder may have been moved since its parent was listed.
            selector = (
                FileSelector(f"{root}/{name}", allow_not_found=True)
                if name
                else FileSelector(root)
            )
            entries = [
                e
                for e in file_system.get_file_info(selector)
                if e.type in (FileType.File, FileType.Directory)
            ]
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                chunk = entries[start : start + _ENTRIES_PER_BATCH]
                mtimes_ms = pa.array(
                    [(entry.mtime_ns or 0) // 10**6 for entry in chunk],
                    pa.timestamp("ms"),
                )
                yield pa.record_batch(
                    {
                        "file_path": [entry.path[len(root) + 1 :] for entry in chunk],
                        "received_at": mtimes_ms.cast(pa.timestamp("us")),
                        "file_bytes": [entry.size or 0 for entry in chunk],
                        "is_folder": [not entry.is_file for entry in chunk],
                    }
                )

    return folders.select("file_path").mapInArrow(
        list_batches, to_ddl({**LISTING_SCHEMA, "is_folder": "boolean"})
    )


def _scan_copies(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    scratch_dir = storage.new_scratch_path(spark, "copies")
    (source_fs, source_root), (target_fs, target_root) = (
        FileSystem.from_uri(storage.arrow_uri(spark, path))
        for path in (folder, scratch_dir)
    )

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs.create_dir(target_root)
        for batch in batches:
            for path, name in zip(
                batch["file_path"].to_pylist(), batch["copy"].to_pylist()
            ):
                copy_files(
                    f"{source_root}/{path}",
                    f"{target_root}/{name}",
                    source_fs,
                    target_fs,
                )
            yield batch

    manifest = files.select(*LISTING_SCHEMA, sha2("file_path", 256).alias("copy"))
    copied = storage.checkpoint(
        manifest.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
            copy_batches, manifest.schema
        )
    )
    lines = (
        scan_folder(spark, scratch_dir, "*")
        .withColumnRenamed("file_path", "copy")
        .drop(*LISTING_SCHEMA)
    )
    return lines.join(copied, "copy").select(*LINES_SCHEMA)


def _read_small_file_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read the lines of small files, treating each file as a single split."""
    # Latin-1 maps every byte to a character, so text in any encoding can be split losslessly.
    raw_lines = regexp_extract_all(
        decode("content", "ISO-8859-1"), lit(r"([^\n]*+)\n"), 1
    )
    text = _with_content(files, folder).withColumn("value", explode(raw_lines))
    return _split_line_endings(
        text.selectExpr(
            *LISTING_SCHEMA,
            "0L AS split_start",
            "string(encode(value, 'ISO-8859-1')) AS value",
        )
    )


def _with_content(files: DataFrame, folder: str) -> DataFrame:
    """Repartition a listing and read each small file's bytes into a ``content`` column on the executors."""
    spark = files.sparkSession
    file_system, root = FileSystem.from_uri(storage.arrow_uri(spark, folder))

    def read_content(path: str, size: int) -> bytes | None:
        if not 0 < size <= _SMALL_FILE_BYTES:
            return None if size else b""
        # Match Spark's scan: strip the byte order mark and terminate the last line with a newline.
        with file_system.open_input_file(f"{root}/{path}") as file:
            content = file.read().removeprefix(codecs.BOM_UTF8)
        return content and content.removesuffix(b"\n") + b"\n"

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = list(
                    map(
                        read_content,
                        chunk["file_path"].to_pylist(),
                        chunk["file_bytes"].to_pylist(),
                    )
                )
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    small_files = files.filter(col("file_bytes") <= _SMALL_FILE_BYTES)
    file_count, cost_bytes = small_files.agg(
        count("*"), F.sum(col("file_bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    if file_count:
        files = files.repartition(
            min(
                file_count,
                max(
                    spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK
                ),
            )
        )
    return files.mapInArrow(
        read_batches, to_ddl({**dict(files.dtypes), "content": "binary"})
    )


def _extract_lines(text: DataFrame, path: Column) -> DataFrame:
    return _split_line_endings(
        text.select(
            *_listing_columns(path),
            col("_metadata.file_block_start").alias("split_start"),
            "value",
        )
    )


def _split_line_endings(text: DataFrame) -> DataFrame:
    """Split lines at lone carriage returns. The scan splits only at line feeds, so line endings can be restored."""
    terminated_line = concat("value", lit("\n"))
    sublines = split_lines(terminated_line)
    has_lone_cr = expr(r"contains(value, '\r') AND instr(value, '\r') < length(value)")
    return (
        text.withColumn("value", decode_line(col("value")))
        .withColumn(
            "line",
            explode(when(has_lone_cr, sublines).otherwise(array(terminated_line))),
        )
        .drop("value")
        .withColumn("line_id", monotonically_increasing_id())
    )


def _listing_columns(path: Column) -> list[Column]:
    values = (
        path,
        _millis_to_utc(unix_millis("_metadata.file_modification_time")),
        col("_metadata.file_size"),
    )
    return [value.alias(name) for value, name in zip(values, LISTING_SCHEMA)]


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Convert a scanned file's URI to a path relative to the folder."""
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(
        decoded, lit(len(storage.qualify_path(spark, folder).rstrip("/")) + 2)
    )


def _millis_to_utc(millis: Column) -> Column:
    return timestamp_add("MILLISECOND", millis, time_literal(_EPOCH))


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
