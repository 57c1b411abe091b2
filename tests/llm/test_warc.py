"""Test that pages round-trip through WARC archives readable by a standard Zstandard decoder."""

import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from stockflow.llm import jobs, tables
from stockflow.llm.warc import fetch_record, read_archives, write_archives
from tests.llm.support import (
    assert_job_matches_its_sql,
    collect_by_id,
    pages,
    generate_text,
)
from tests.support import get_data_dir

LONG_TEXT = generate_text(0, 100_000)

# Page ID, URL, HTML and the page ID its revisit record should refer to (None for a response record).
EDGE_CASE_PAGES = [
    (
        1,
        "http://a.example/é x\r\nWARC-Type: revisit",
        "<p>é😀\r\n\r\nWARC/1.1\0</p>",
        None,
    ),
    (2, None, "same", 2**62),
    (2**62, "http://a.example/", "same", None),
    (None, "http://a.example/", "same", 2**62),
    (4, "http://a.example/", None, 5),
    (5, "http://a.example/", "", None),
    (-6, "http://a.example/", LONG_TEXT, None),
    (-6, "http://a.example/", LONG_TEXT, None),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("broadcast_cells", [0, 1000])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_cells):
    monkeypatch.setattr(tables, "MAX_BROADCAST_CELLS", broadcast_cells)
    archive_dir = str(tmp_path / "web archives")
    write_archives(pages(spark, EDGE_CASE_PAGES), archive_dir)
    records_df = read_archives(spark, archive_dir)
    expected = Counter()
    for page_id, _, html, original_id in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected[
            page_id,
            record_type,
            original_id,
            len(payload),
            digest(html),
            stored_payload,
        ] += 1
    assert Counter(map(tuple, records_df.drop("url").collect())) == expected
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[1], urls[2]) == (
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        None,
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        pages(spark, EDGE_CASE_PAGES), str(tmp_path / "out"), min_revisit_bytes=4
    )
    revisits_df = read_archives(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert set(collect_by_id(revisits_df)) == {2, None}


def test_archive_has_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{generate_text(0, 200)}</nav><p>{generate_text(n + 1, 20)}</p>",
        )
        for n in range(200)
    ]
    index_entry = collect_by_id(
        write_archives(pages(spark, rows), str(tmp_path / "out"))
    )[77]
    archive_path = Path(index_entry.path.removeprefix("file:"))
    data = archive_path.read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.ZstdCompressionDict(
        data[8 : 8 + int.from_bytes(data[4:8], "little")]
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        data[index_entry.offset :][: index_entry.length]
    )
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        rows[77][2].encode() + b"\r\n\r\n"
    )
    assert index_entry.length < len(zstandard.compress(record)) / 3
    assert (
        fetch_record(spark, index_entry.path, index_entry.offset).fields["page-id"]
        == "77"
    )

    archive_path.write_bytes(data[:-3])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path / "out")).collect()


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "out")).isEmpty()
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path / "out"))


def test_job_round_trips_all_pages(spark, tmp_path):
    sample_df = jobs.read_table(spark, get_data_dir("sf0.001"), "pages").filter(
        "page_id > 5"
    )
    edge_case_df = pages(spark, [page for page in EDGE_CASE_PAGES if page[0]]).select(
        sample_df.columns
    )
    assert_job_matches_its_sql(
        jobs.archived_pages, "pages", sample_df.union(edge_case_df), str(tmp_path)
    )
