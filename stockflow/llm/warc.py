"""Write web pages to dictionary-compressed WARC files and read them back.

Each record is compressed separately to allow random access by offset. A Zstandard dictionary,
trained on a sample of the records and stored at the start of every file, compensates for the poor
compression ratio of small frames. Identical payloads are deduplicated using revisit records.

Each task streams its partition to a temporary file and renames it on completion. A retried task
overwrites its own output, so executor failures cannot drop or duplicate records.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    sha2,
    substring,
    substring_index,
    unhex,
    xxhash64,
)

from stockflow import storage
from stockflow.llm.tables import (
    hash_sample_filter,
    broadcast_or_salted_join,
    map_partition_rows,
)
from stockflow.llm.warc_format import (
    CorruptArchiveError,
    Record,
    build_dictionary_frame,
    payload_digest,
    read_records,
    split_message,
)

SUFFIX = ".warc.zst"

# Non-alphanumeric characters that are allowed in a URI without percent-encoding.
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_NO_URI = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Dictionary training needs a minimum number of samples, so pad the input with blank records.
_BLANK_SAMPLES = 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary: bytes | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page to a new directory and return an index of ``path``, ``offset`` and ``length``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the largest ID is written as a response
    record and the rest as revisit records. Every row produces a record, so rows that share that ID
    are all responses. Null IDs sort lowest, and null IDs and URLs are read back as null. Characters
    that are invalid in a URI are percent-encoded.
    """
    spark = pages.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_dir, warc_date = storage.qualify_path(spark, output_dir), _format_timestamp(
        captured_at
    )
    dictionary = dictionary or train_dictionary(pages, captured_at)
    file_system, resolved_dir = _resolve_path(spark, output_dir)
    file_system.create_dir(resolved_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
        temp_path = f"{resolved_dir}/.{filename}.{uuid.uuid4().hex}"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        ).compress
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(
                build_dictionary_frame(dictionary)
                + compress(_build_warcinfo_record(filename, warc_date).to_bytes())
            )
            for row in chain([first_row], rows):
                length = file.write(
                    compress(_build_page_record(*row, warc_date).to_bytes())
                )
                yield row[0], f"{output_dir}/{filename}", offset, length
                offset += length
        file_system.move(temp_path, f"{resolved_dir}/{filename}")

    records_df = _with_original_page_id(_select_payloads(pages), min_revisit_bytes)
    return storage.stored(
        map_partition_rows(
            records_df,
            write_partition,
            "page_id long, path string, offset long, length long",
        ),
        "warc-index",
    )


def train_dictionary(
    pages: DataFrame,
    captured_at: datetime | None = None,
    dict_size: int = 112_640,
    max_samples: int = 2_000,
    sample_bytes: int = 32_768,
) -> bytes:
    """Train a Zstandard dictionary of at most ``dict_size`` bytes on a deterministic sample of page records.

    Training uses the first ``sample_bytes`` of at most ``max_samples`` payloads. These limits affect
    only the compression ratio, never the archive contents.
    """
    sample_df = _select_payloads(pages).filter(
        hash_sample_filter(col("page_id"), max_samples, pages.count())
    )
    truncated_df = sample_df.withColumn(
        "payload", substring("payload", 1, sample_bytes)
    )
    rows = truncated_df.orderBy(xxhash64("page_id")).limit(max_samples).collect()
    rows += [(i, None, b"") for i in range(_BLANK_SAMPLES)]
    warc_date = _format_timestamp(captured_at)
    records = [
        _build_page_record(page_id, url, payload, page_id, warc_date).to_bytes()
        for page_id, url, payload in rows
    ]
    return zstandard.train_dictionary(dict_size, records, k=256, d=8).as_bytes()


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the archives in a directory, returning one row per response or revisit record.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the ID of the page a revisit
    references), ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload, and
    ``payload``, which is null for revisits. Reading fails if a response does not match its digest.
    """
    file_system, resolved_dir = _resolve_path(spark, input_dir)

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (filename,) in rows:
            with file_system.open_input_file(f"{resolved_dir}/{filename}") as archive:
                for record in read_records(archive):
                    if record.fields["warc-type"] in ("response", "revisit"):
                        *metadata, payload = _record_to_row(record)
                        yield *metadata, payload if with_payloads else None

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    return map_partition_rows(
        files_df.select(substring_index("path", "/", -1)),
        read_partition,
        "page_id long, url string, record_type string, refers_to long,"
        " payload_bytes long, payload_digest string, payload binary",
    )


def fetch_record(spark: SparkSession, path: str, offset: int) -> Record:
    """Read the record at a path and offset returned by :func:`write_archives`, without scanning the file."""
    file_system, resolved_path = _resolve_path(spark, path)
    with file_system.open_input_file(resolved_path) as archive:
        return next(read_records(archive, offset))


def _select_payloads(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")


def _with_original_page_id(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column with the ID of the page whose record stores the payload."""
    # Deduplicate on SHA-256, which has no known collisions, unlike the SHA-1 digest used by WARC.
    hashed_df = payloads.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups_df = (
        hashed_df.filter(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("members"))
    )
    joined_df = broadcast_or_salted_join(
        hashed_df,
        storage.stored(payload_groups_df.filter("members > 1"), "payloads"),
        ["content"],
        "page_id",
    )
    return joined_df.selectExpr(
        "page_id", "url", "payload", "nvl(original, page_id) AS original"
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    warc_date: str,
) -> Record:
    digest = payload_digest(payload)
    is_revisit = original_page_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS) if url else _NO_URI,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return Record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_page_id, digest, warc_date),
        "Refers-To-Page-ID": original_page_id,
    }
    return Record(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _build_warcinfo_record(filename: str, warc_date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, warc_date),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: stockflow\r\nformat: WARC File Format 1.1\r\n")


def _record_to_row(record: Record) -> tuple:
    fields = record.fields
    http_headers, payload = split_message(record.block)
    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        size = int(http_headers.get("content-length", 0))
        digest = declared_digest.removeprefix("sha1:")
        payload = None
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise CorruptArchiveError(
                f"record {fields['warc-record-id']} does not match its digest"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = fields["warc-target-uri"]
    return (
        page_id,
        None if url == _NO_URI else url,
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _format_timestamp(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(storage.arrow_uri(spark, path))
