"""Test report exports and stock allocation on fixed inputs."""

from functools import partial

import pytest

from stockflow.dataset import Dataset
from stockflow.reports.exports import REPORTS
from stockflow.schema import (
    EVENTS,
    LINES,
    MOVEMENTS,
    PRODUCTIONS,
    PRODUCTS,
    REGIONS,
    RESELLERS,
)
from stockflow.sinks.csv_export import CsvExporter
from stockflow.transforms.allocation import allocate_stock
from stockflow.transforms.ledger import build_stock_events
from tests.support import (
    column,
    read_csv_rows,
    frame,
    run_concurrently,
    to_sorted_tuples,
)


def test_all_reports_export_from_warehouse(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    with dataset.warehouse_copy().transaction() as txn:
        txn.ensure(REGIONS, RESELLERS)
        txn.append(
            EVENTS,
            build_stock_events(dataset["keyed_feed"], dataset.master(PRODUCTIONS)),
        )
    exporter = CsvExporter(str(tmp_path))
    futures = run_concurrently(
        {
            name: partial(report.export, txn, exporter)
            for name, report in REPORTS.items()
        }
    )
    for export in (future.result() for future in futures.values()):
        header, *records = read_csv_rows(export.path)
        assert header == export.rows.columns and records


def test_allocation_depends_on_seed_but_not_partitioning(spark):
    productions_df = frame(
        spark, PRODUCTIONS.columns, [(n, 1, 40 * n, None) for n in range(-1, 6)]
    )
    resellers_df = frame(
        spark, {"revendeur_id": "bigint"}, [(n * n,) for n in range(11)]
    )
    allocations = to_sorted_tuples(allocate_stock(productions_df, resellers_df))
    assert len({row[0] for row in allocations}) == len(allocations)
    assert (
        to_sorted_tuples(
            allocate_stock(productions_df.repartition(3), resellers_df.repartition(2))
        )
        == allocations
    )
    assert (
        to_sorted_tuples(allocate_stock(productions_df, resellers_df, seed=1))
        != allocations
    )
