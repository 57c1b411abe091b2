"""Uploads that are slow, renamed or oddly dated. The cut-off files are made up for the tests."""

import os
import random
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number
from stockflow.operators import joins
from stockflow.operators.ordering import number_rows
from stockflow.schema import LINES, MOVEMENTS
from stockflow.sources import folders
from stockflow.sources.csv_files import read_listed_files
from stockflow.sources.folders import LISTING_SCHEMA, stream_listing, sweep
from stockflow.streaming import uploads
from stockflow.streaming.ingest import ingest_orders
from stockflow.streaming.landing import STAGED_RECORDS, watch_landing_folder
from stockflow.streaming.runner import run_stream
from stockflow.streaming.uploads import read_uploads, run_on_uploads, pending_files_spec
from stockflow.warehouse.store import Transaction
from tests.awkward import CSV_HEADER
from tests.support import column, frame, settings, to_sorted_tuples

NOON = datetime(2025, 7, 1, 12)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def poll(spark, folder, warehouse, monkeypatch):
    """Return a function that polls the folder at `minutes` past noon and returns the records passed to the job."""

    def run(minutes: float, quiet: timedelta = 5 * MINUTE) -> list[str]:
        monkeypatch.setattr(uploads, "_now", lambda: NOON + minutes * MINUTE)
        received_records = []

        def job(tables, files, csv):
            received_records.extend(
                text for (text,) in to_sorted_tuples(csv.records.select("record_text"))
            )

        run_on_uploads(
            read_uploads(spark, str(folder), quiet=quiet),
            warehouse,
            "test",
            job,
            watch=None,
        )
        return received_records

    return run


def upload(path: Path, text: str, minutes: float) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    mtime = (NOON + minutes * MINUTE).replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def listed(spark, folder: Path):
    files_df = sweep(spark, str(folder), known=frame(spark, LISTING_SCHEMA, [])).select(
        *LISTING_SCHEMA
    )
    return number_rows(files_df, ["file_path"], "file_id")


def test_slow_upload_is_ingested_in_full_after_quiet_period(
    spark, folder, warehouse, monkeypatch
):
    full_text = (
        f"{CSV_HEADER}\nA,2025-07-01,1,1,7,5,12.50\nA,2025-07-01,1,1,7,3,11.00\n"
    )
    dimension_dfs = spark.sql("SELECT 1L AS revendeur_id"), spark.sql(
        "SELECT 7L AS product_id"
    )

    def ingest(minutes):
        monkeypatch.setattr(uploads, "_now", lambda: NOON + minutes * MINUTE)
        with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
            return ingest_orders(
                read_uploads(spark, str(folder), quiet=5 * MINUTE),
                *dimension_dfs,
                warehouse,
            )

    upload(folder / "a.csv", full_text[: full_text.index("2.50")], 0)
    assert ingest(1).isEmpty()
    assert column(warehouse.read(pending_files_spec("ingest")), "file_path") == [
        "a.csv"
    ]
    upload(folder / "a.csv", full_text, 4)
    version = warehouse.version()
    assert ingest(6).isEmpty() and warehouse.version() == version
    assert column(ingest(9), "line_count") == [2]
    assert list(map(str, column(warehouse.read(LINES), "prix_unitaire_vente"))) == [
        "12.50",
        "11.00",
    ]
    assert column(warehouse.read(MOVEMENTS), "quantite") == [-5, -3]
    assert warehouse.read(pending_files_spec("ingest")).isEmpty()


def test_pending_files_are_processed_after_backdating_renaming_or_disabling_quiet_period(
    folder, warehouse, poll
):
    for name, minutes in {
        "old.csv": -60,
        "backdated.csv": 0,
        "renamed.csv.tmp": 0,
        "fresh.csv": 0,
    }.items():
        upload(folder / name, f"n\n{name}\n", minutes)
    assert poll(1) == ["old.csv"]
    upload(folder / "backdated.csv", "n\nbackdated.csv\n", -600)
    (folder / "renamed.csv.tmp").rename(folder / "renamed.csv")
    assert poll(2, quiet=timedelta(0)) == [
        "backdated.csv",
        "fresh.csv",
        "renamed.csv.tmp",
    ]
    assert warehouse.read(pending_files_spec("test")).isEmpty()


def test_files_hidden_from_stream_are_processed_in_bounded_batches_oldest_first(
    spark, folder, warehouse
):
    for minutes, name in enumerate(["_c", "_b", "_a"]):
        upload(folder / name, "x", minutes)
    batches = []

    def job(tables, files, csv):
        batches.append(to_sorted_tuples(files))

    run_on_uploads(
        read_uploads(spark, str(folder), files_per_batch=2),
        warehouse,
        "test",
        job,
        watch=None,
    )
    assert batches == [[(1, "_c"), (2, "_b")], [(3, "_a")]]
    assert warehouse.read(pending_files_spec("test")).isEmpty()


def test_future_dated_file_is_not_delayed_and_does_not_mask_appends_to_other_files(
    folder, poll
):
    upload(folder / "ahead.csv", "n\nA\n", 10**6)
    upload(folder / "growing.csv", "n\nB\n", -10)
    assert poll(0) == ["A", "B"]
    upload(folder / "growing.csv", "n\nB\nC\n", 1)
    assert poll(10) == ["C"]


def test_stream_tolerates_file_renamed_after_listing(spark, folder, warehouse):
    upload(folder / "a.csv.tmp", "n\n", 0)
    upload(folder / "b.csv", "n\n", 0)
    streamed_paths = []

    def rename_then_collect(tables, batch_df):
        (folder / "a.csv.tmp").rename(folder / "a.csv")
        streamed_paths.extend(column(batch_df, "file_path"))

    run_stream(
        stream_listing(spark, str(folder), 10), warehouse, "test", rename_then_collect
    )
    assert streamed_paths == ["b.csv"]


def test_sweep_lists_recursively_and_refreshes_expected_file_metadata(
    spark, folder, monkeypatch
):
    names = [
        f"{month}/{day}/{name}"
        for month in range(3)
        for day in range(4)
        for name in ("_hidden", "plain")
    ]
    for name in names:
        upload(folder / name, "x", 0)
    upload(folder / "1" / "changed", "xyz", 7)
    upload(folder / "empty", "", 0)
    original_entries = folders._entries
    partition_counts = []

    def entries_spy(level_df, *args):
        partition_counts.append(level_df.rdd.getNumPartitions())
        return original_entries(level_df, *args)

    monkeypatch.setattr(folders, "_entries", entries_spy)
    expected_files_df = frame(
        spark,
        LISTING_SCHEMA,
        [("2/3/plain", "2000-01-01", 99), ("gone", "2000-01-01", 99)],
    )
    listing_df = sweep(
        spark,
        str(folder),
        recursive=True,
        changed_since=NOON + 7 * MINUTE,
        expected=expected_files_df,
    )
    hidden_files = [(name, NOON, 1, False) for name in names if "_" in name]
    other_files = [
        ("1/changed", NOON + 7 * MINUTE, 3, False),
        ("empty", NOON, 0, False),
        ("2/3/plain", NOON, 1, True),
    ]
    assert to_sorted_tuples(listing_df) == sorted(hidden_files + other_files)
    assert partition_counts == [
        min(count, spark.sparkContext.defaultParallelism) for count in (1, 3, 12)
    ]


def test_slow_upload_backlog_is_listed_at_most_twice_per_run(folder, poll, monkeypatch):
    sweep_calls = []

    def sweep_spy(*args, **kwargs):
        sweep_calls.append(kwargs)
        return sweep(*args, **kwargs)

    monkeypatch.setattr(uploads, "sweep", sweep_spy)
    monkeypatch.setattr(uploads, "FILES_PER_BATCH", 1)
    for name in "abc":
        upload(folder / f"{name}.csv", f"n\n{name}\n", 0)
    assert poll(1) == [] and len(sweep_calls) <= 2
    assert poll(9) == ["a", "b", "c"] and len(sweep_calls) <= 4


def test_executor_reads_of_small_files_match_file_scan(spark, folder, monkeypatch):
    # Synthetic edge cases for encodings and line endings.
    bom = b"\xef\xbb\xbf"
    contents = [b"", b"\n", b"a", b"a\n\n", b"a\r\nb\rc\r", b"\xe9\x80\n\0"]
    contents += [bom, bom + b"\n", bom * 2 + b"a\n" + bom]
    for i, content in enumerate(contents):
        (folder / f"{i} é+%41.csv").write_bytes(content)
    for name, text in {
        "_small.csv": "a\n",
        "_large.csv": "a\n" * 20,
        "large.csv": "a\n" * 20,
    }.items():
        upload(folder / name, text, 0)
    monkeypatch.setattr(folders, "_SMALL_FILE_BYTES", 20)
    files_df = sweep(spark, str(folder), known=frame(spark, LISTING_SCHEMA, [])).select(
        *LISTING_SCHEMA
    )
    line_number = row_number().over(Window.partitionBy("file_path").orderBy("line_id"))
    scan_fns = (folders.scan_many, folders.scan_listed)
    actual, expected = (
        to_sorted_tuples(scan(files_df, str(folder)).withColumn("line_id", line_number))
        for scan in scan_fns
    )
    assert actual == expected and len(actual) == 53


def test_uses_bounded_batches_when_executors_cannot_list_folder(
    spark, folder, warehouse, monkeypatch
):
    monkeypatch.setattr(
        folders.storage, "arrow_uri", lambda spark, path: f"unknown://{path}"
    )
    monkeypatch.setattr(uploads, "FILES_PER_BATCH", 1)
    for minutes, name in enumerate("ab"):
        upload(folder / f"{name}.csv", f"n\n{name}\n", minutes)
    batches = []

    def job(tables, files, csv):
        batches.append(to_sorted_tuples(csv.records.select("file_id", "record_text")))

    run_on_uploads(read_uploads(spark, str(folder)), warehouse, "test", job, watch=None)
    assert batches == [[(1, "a")], [(2, "b")]]


def test_order_file_backlog_is_ingested_in_single_pass(
    spark, folder, warehouse, monkeypatch
):
    monkeypatch.setattr(uploads, "FILES_PER_BATCH", 1)
    for minutes, (name, order) in enumerate(
        {"c.csv": "A", "b.csv": "A", "a.csv": "B"}.items()
    ):
        upload(
            folder / name, f"{CSV_HEADER}\n{order},2025-07-01,1,1,7,5,12.50\n", minutes
        )
    dimension_dfs = spark.sql("SELECT 1L AS revendeur_id"), spark.sql(
        "SELECT 7L AS product_id"
    )
    orders_df = ingest_orders(
        read_uploads(spark, str(folder)), *dimension_dfs, warehouse
    )
    assert to_sorted_tuples(orders_df.select("commande_id", "source_file")) == [
        (1, "c.csv"),
        (2, "a.csv"),
    ]
    assert warehouse.tables().write_count(LINES.name) == 1


def test_small_uploads_are_logged_without_collecting_paths_to_driver(
    spark, folder, warehouse, monkeypatch
):
    for minutes, name in enumerate(["a.csv", "_b.csv", "archive/c.csv"]):
        upload(folder / name, f"{CSV_HEADER}\nA\n", minutes)
    expected_log = [
        (1, "a.csv", "staged", 1),
        (2, "_b.csv", "duplicate", 0),
        (3, "archive/c.csv", "ignored", 0),
    ]
    with monkeypatch.context() as patch:
        patch.delattr(uploads, "stream_listing")
        patch.delattr(folders, "scan_listed")
        assert (
            to_sorted_tuples(
                watch_landing_folder(read_uploads(spark, str(folder)), warehouse)
            )
            == expected_log
        )
    assert (
        to_sorted_tuples(
            watch_landing_folder(
                read_uploads(spark, str(folder), files_per_batch=5), warehouse
            )
        )
        == expected_log
    )


def test_records_reach_job_without_shuffle_when_file_count_exceeds_broadcast_limit(
    spark, folder, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    batches = []

    def job(tables, files, csv):
        csv.records.explain()
        batches.append(
            to_sorted_tuples(csv.records.select("file_id", "record_no", "record_text"))
        )

    upload_batches = [
        {"a.csv": "n\nA\n"},
        {"a.csv": "n\nA\nB\n", "b.csv": 'n\n\n"C\nD"\n', "c.csv": "n\nE"},
    ]
    for start, texts in enumerate(upload_batches):
        for minutes, (name, text) in enumerate(texts.items(), start):
            upload(folder / name, text, minutes)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            run_on_uploads(
                read_uploads(spark, str(folder)), warehouse, "test", job, watch=None
            )
    assert batches == [[(1, 1, "A")], [(2, 2, "B"), (3, 1, '"C\nD"'), (4, 1, "E")]]
    plans = capsys.readouterr().out
    assert (
        plans.count("== Physical Plan ==") == 2
        and "Exchange hashpartitioning" not in plans
    )


def test_whole_file_parsing_matches_file_scan_records_and_digests(
    spark, folder, monkeypatch
):
    # Synthetic files with stray quotes, byte order marks and mixed line endings, plus one in Windows-1252.
    fragments = ["a", "é", ",", '"', '""', "\n", "\r", "\r\n", "\ufeff", " ", "\u2028"]
    rng = random.Random(1)
    contents = ["".join(rng.choices(fragments, k=i % 20)).encode() for i in range(200)]
    contents += [
        "\ufeff".encode(),
        '\ufeff\ufeff"a\nb'.encode(),
        b"n\n\xe9\x80\n",
        b"large\n" * 20,
    ]
    for i, content in enumerate(contents):
        (folder / f"{i}.csv").write_bytes(content)
    monkeypatch.setattr(folders, "_SMALL_FILE_BYTES", 100)
    listing_df = listed(spark, folder)
    actual = read_listed_files(listing_df, str(folder))
    monkeypatch.setattr(folders, "tasks_can_open", lambda spark, folder: False)
    expected = read_listed_files(listing_df, str(folder))
    assert to_sorted_tuples(actual.files) == to_sorted_tuples(
        expected.files
    ) and actual.files.count() == len(contents)
    assert to_sorted_tuples(actual.records) == to_sorted_tuples(expected.records)
    assert {"é€", "large"} < set(column(actual.records, "record_text"))


def test_records_are_staged_without_shuffle_when_file_count_exceeds_broadcast_limit(
    spark, folder, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    original_append = Transaction.append

    def explain_and_append(tables, name, df):
        if name == STAGED_RECORDS:
            df.explain()
        return original_append(tables, name, df)

    monkeypatch.setattr(Transaction, "append", explain_and_append)
    for minutes, text in enumerate(
        ["n\nrefused\n", *(f"{CSV_HEADER}\n{order}\n" for order in "ABAC")]
    ):
        upload(folder / f"{minutes}.csv", text, minutes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        log_df = watch_landing_folder(read_uploads(spark, str(folder)), warehouse)
    assert column(log_df, "outcome") == [
        "refused",
        "staged",
        "staged",
        "duplicate",
        "staged",
    ]
    assert to_sorted_tuples(
        warehouse.read(STAGED_RECORDS).select("file_id", "numero_commande")
    ) == [(2, "A"), (3, "B"), (5, "C")]
    plan = capsys.readouterr().out
    assert "== Physical Plan ==" in plan and "Exchange hashpartitioning" not in plan
