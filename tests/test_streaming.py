"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockflow.dataset import TABLE_COLUMNS, Dataset
from stockflow.quality.screening import REJECTED_LINES, REJECTED_RECORDS
from stockflow.schema import KEYED_FEED_SCHEMA, LINES, MOVEMENTS
from stockflow.statements import load_statement
from stockflow.streaming import ingest, landing, orders, stock
from stockflow.streaming.runner import read_stream
from stockflow.streaming.uploads import read_uploads
from stockflow.warehouse import live
from stockflow.warehouse.store import Warehouse
from tests.awkward import CSV_HEADER
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    column,
    run_concurrently,
    run_duckdb,
    get_selected_param_values,
    settings,
    to_sorted_tuples,
)

# Maps each reference SQL statement name to (job, streaming input tables, static input tables).
JOBS = {
    "ingest_new_files": (
        ingest.ingest_orders,
        ["order_feed"],
        ["src_revendeur", "src_produit"],
    ),
    "stream_landing_folder": (landing.watch_landing_folder, ["order_files"], []),
    "stream_dedupe_lines": (orders.dedupe_lines, ["order_feed"], []),
    "stream_daily_revenue": (orders.daily_revenue, ["order_feed"], ["src_revendeur"]),
    "stream_sliding_demand": (orders.sliding_demand, ["order_feed"], []),
    "stream_order_totals": (orders.order_totals, ["keyed_feed"], []),
    "stream_stock_levels": (
        stock.stock_levels,
        ["order_feed", "src_production"],
        ["src_produit"],
    ),
    "stream_stock_alerts": (stock.stock_alerts, ["wh_mouvements"], []),
    "stream_demand_after_restock": (
        stock.demand_after_restock,
        ["src_production", "order_feed"],
        [],
    ),
}
NUM_PARTS = 3


class Stopped(Exception):
    pass


class FailAfterPublish(Warehouse):
    """Warehouse that fails a job after a batch is committed but before Spark records it in the checkpoint."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            previous_batches = dict(txn.last_batches)
            yield txn
        if txn.last_batches != previous_batches:
            raise Stopped


def write_input_part(table: pa.Table, output_dir: Path, part_index: int) -> None:
    """Write one of NUM_PARTS consecutive parts of a table, keeping each source file's rows together."""
    split_column = (
        "source_file" if "source_file" in table.column_names else table.column_names[0]
    )
    keys = pc.unique(table[split_column])
    part_keys = keys[
        len(keys) * part_index // NUM_PARTS : len(keys) * (part_index + 1) // NUM_PARTS
    ]
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.filter(pc.is_in(table[split_column], part_keys)),
        output_dir / f"{part_index}.parquet",
    )
    os.utime(output_dir / f"{part_index}.parquet", (1e9 + part_index, 1e9 + part_index))


def run_with_a_stop(data: Dataset, folder: Path, job, streamed, static) -> pa.Table:
    def run_job(warehouse_cls: type[Warehouse], part_indices):
        for name in streamed:
            for part_index in part_indices:
                write_input_part(
                    pq.read_table(data.path(name)), folder / name, part_index
                )
        streams = [
            read_stream(data.spark, str(folder / name), TABLE_COLUMNS[name], 1)
            for name in streamed
        ]
        return job(
            *streams,
            *(data[name] for name in static),
            warehouse_cls(data.spark, str(folder / "warehouse")),
        )

    run_job(Warehouse, [0])
    with pytest.raises(Exception, match="Stopped"):
        run_job(FailAfterPublish, range(1, NUM_PARTS))
    return run_job(Warehouse, []).toArrow()


@pytest.fixture(scope="module")
def restarted(request, spark, awkward_dir, tmp_path_factory):
    run_job = partial(run_with_a_stop, Dataset(spark, awkward_dir))
    job_names = get_selected_param_values(request, "name")
    runs = {
        name: partial(run_job, tmp_path_factory.mktemp(name), *JOBS[name])
        for name in job_names
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        return run_concurrently(runs)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_failure_and_replay(
    restarted, awkward_dir, name
):
    actual = restarted[name].result()
    expected = run_duckdb(awkward_dir, load_statement(name))
    if name == "ingest_new_files":
        assert sorted(actual["commande_id"].to_pylist()) == list(
            range(1, len(actual) + 1)
        )
        actual = actual.drop_columns("commande_id")
        expected = expected.drop_columns("commande_id")
    assert_tables_equal(actual, expected)


def test_stock_alerts_fail_on_out_of_order_movements(
    spark, awkward_dir, tmp_path, warehouse
):
    ledger = pq.read_table(Dataset(spark, awkward_dir).path("wh_mouvements"))
    input_dir = tmp_path / "ledger"
    write_input_part(ledger, input_dir, 1)
    alerts = to_sorted_tuples(
        stock.stock_alerts(
            read_stream(spark, str(input_dir), MOVEMENTS.columns), warehouse
        )
    )
    write_input_part(ledger, input_dir, 0)
    with pytest.raises(Exception, match="out of order"):
        stock.stock_alerts(
            read_stream(spark, str(input_dir), MOVEMENTS.columns), warehouse
        )
    assert to_sorted_tuples(warehouse.read(stock.STOCK_ALERTS)) == alerts


def test_landing_folder_files_are_logged_and_staged(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "archive").mkdir(parents=True)
    assert landing.watch_landing_folder(
        read_uploads(spark, str(landing_dir)), warehouse
    ).isEmpty()
    order_csv = f"{CSV_HEADER}\nA,2025-01-02,1,1,7,5,1\n"
    files = {
        "a.csv": order_csv,
        "archive/b.csv": order_csv,
        "c.csv": order_csv,
        "d.csv": "x\n1\n",
        "empty.csv": "",
    }
    files |= {
        "_f.csv": order_csv + "B\n",
        ".g.csv": order_csv + "C\n",
        "open.csv": order_csv + '"D\n',
    }
    for index, (name, content) in enumerate(files.items()):
        (landing_dir / name).write_text(content)
        os.utime(landing_dir / name, (1e9 + index, 1e9 + index))
    for _ in range(2):
        file_log_df = landing.watch_landing_folder(
            read_uploads(spark, str(landing_dir), files_per_batch=5), warehouse
        )
    assert to_sorted_tuples(file_log_df) == [
        (1, "a.csv", "staged", 1),
        (2, "archive/b.csv", "ignored", 0),
        (3, "c.csv", "duplicate", 0),
        (4, "d.csv", "refused", 0),
        (5, "empty.csv", "refused", 0),
        (6, "_f.csv", "staged", 2),
        (7, ".g.csv", "staged", 2),
        (8, "open.csv", "refused", 0),
    ]
    staged_df = warehouse.read(landing.STAGED_RECORDS).select("file_id", "quantity")
    assert to_sorted_tuples(staged_df) == [
        (1, "5"),
        (6, None),
        (6, "5"),
        (7, None),
        (7, "5"),
    ]


def test_appended_file_is_staged_incrementally_and_replaced_file_in_full(
    spark, tmp_path, warehouse
):
    upload_path = tmp_path / "landing" / "a.csv"
    upload_path.parent.mkdir()
    versions = ["", "A\n", 'A\nB\n"C', 'A\nB\n"C"\nA\n', "D\nB\n"]
    for records in versions:
        upload_path.write_text(records and f"{CSV_HEADER}\n{records}")
        file_log_df = landing.watch_landing_folder(
            read_uploads(spark, str(upload_path.parent)), warehouse
        )
    expected = [
        ("refused", 0),
        ("staged", 1),
        ("refused", 0),
        ("staged", 3),
        ("staged", 2),
    ]
    assert [row[2:] for row in to_sorted_tuples(file_log_df)] == expected
    staged_df = warehouse.read(landing.STAGED_RECORDS).select(
        "file_id", "record_no", "numero_commande"
    )
    assert "".join(row[2] for row in to_sorted_tuples(staged_df)) == "ABCADB"


def test_landing_stream_recovers_from_failure_and_ingests_late_files(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def upload_and_read(name, mtime):
        (landing_dir / name).write_text(f"{CSV_HEADER}\n{name}\n")
        os.utime(landing_dir / name, (mtime, mtime))
        return read_uploads(spark, str(landing_dir), files_per_batch=1)

    upload_and_read("a [1].csv", 1.5e9)
    with pytest.raises(Exception, match="Stopped"):
        landing.watch_landing_folder(
            upload_and_read("b.csv", 1.6e9), FailAfterPublish(spark, warehouse.root)
        )
    landing.watch_landing_folder(upload_and_read("late.csv", 1e9), warehouse)
    assert column(warehouse.read(landing.STAGED_RECORDS), "numero_commande") == [
        "a [1].csv",
        "late.csv",
        "b.csv",
    ]
    assert "late.csv" in "".join(
        log.read_text() for log in tmp_path.glob("*/_streams/FileLog/sources/0/[0-9]*")
    )


def test_landing_stream_detects_hidden_file_and_commits_nothing_while_idle(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def wait_for(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert time.monotonic() < deadline and not (
                future.done() and future.result()
            )
            time.sleep(0.1)

    def count_batches():
        return max(
            (len(query.recentProgress) for query in spark.streams.active), default=0
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            landing.watch_landing_folder,
            read_uploads(spark, str(landing_dir)),
            warehouse,
            "1 second",
        )
        try:
            wait_for(count_batches)
            version = warehouse.version()
            batch_count = count_batches()
            wait_for(lambda: count_batches() > batch_count)
            assert warehouse.version() == version
            (tmp_path / "upload").write_text(f"{CSV_HEADER}\nA\n")
            (tmp_path / "upload").rename(landing_dir / "_a.csv")
            wait_for(lambda: warehouse.version() > version)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_tuples(warehouse.read(landing.FILE_LOG).drop("digest")) == [
        (1, "_a.csv", "staged", 1)
    ]


def test_write_volume_scales_with_batch_size_not_table_size(
    spark, tmp_path, warehouse, monkeypatch
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def ingest_part(part_index, order_ids):
        rows = [
            (10_000 * part_index + n, "f", n, 1, None, 1, 1, "1.00") for n in order_ids
        ]
        pq.write_table(
            make_arrow_table(KEYED_FEED_SCHEMA, rows),
            feed_dir / f"{part_index}.parquet",
        )
        totals_df = orders.order_totals(
            read_stream(spark, str(feed_dir), KEYED_FEED_SCHEMA), warehouse
        )
        rows_per_file = [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("*/OrderTotalsChanges/*/*.parquet")
        ]
        return to_sorted_tuples(totals_df.groupBy("line_count").count()), rows_per_file

    with settings(spark, {"spark.sql.shuffle.partitions": 4}):
        assert len(ingest_part(0, range(2000))[1]) == 4
        counts, rows_per_file = ingest_part(1, range(0, 2000, 100))
        assert counts == [(1, 1980), (2, 20)] and sum(rows_per_file) == 2020
        monkeypatch.setattr(live, "MAX_CHANGES", 2)
        assert ingest_part(2, [0])[0] == [(1, 1980), (2, 19), (3, 1)]
    assert len(warehouse.tables().paths(live.ORDER_TOTALS.changes.name)) == 1


def test_csv_files_are_ingested_incrementally(spark, awkward_dir, tmp_path, warehouse):
    dataset = Dataset(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "first.csv": ["A,2025-01-02,1,1,7,5,1", "A,2025-01-02,1,1,7,five,1"],
        "second.csv": [
            "A,2025-01-02 10:00:00,1,1,7,9,1",
            "B,2025-01-02,1,1,7,-2,1",
            "C,2025-01-02,404,1,7,1,1",
        ],
    }
    for name, records in files.items():
        (landing_dir / name).write_text("\n".join([CSV_HEADER, *records]))
        uploads = read_uploads(spark, str(landing_dir))
        ingest.ingest_orders(
            uploads, dataset["src_revendeur"], dataset["src_produit"], warehouse
        )
    assert column(warehouse.read(LINES), "commande_id") == [1, 2]
    assert column(warehouse.read(MOVEMENTS), "quantite") == [-5, -2]
    assert column(warehouse.read(REJECTED_LINES), "reason") == [
        "order loaded before",
        "unknown revendeur_id",
    ]
    assert column(warehouse.read(REJECTED_RECORDS), "quantity") == ["five"]
