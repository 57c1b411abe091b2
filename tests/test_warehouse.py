"""Test warehouse transactions, load modes, maintenance and snapshots."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from stockflow.dataset import Dataset
from stockflow.errors import ConcurrentWriteError, MissingInputError, ValidationError
from stockflow.quality.reconcile import reconcile_ledger
from stockflow.reports.exports import REPORTS
from stockflow.schema import (
    LINES,
    MOVEMENTS,
    ORDER_FEED_SCHEMA,
    ORDERS,
    PRODUCTIONS,
    PRODUCTS,
    REGIONS,
    RESELLERS,
)
from stockflow.warehouse import demand, duplicates, loads, upkeep
from stockflow.warehouse.adhoc import run_sql
from stockflow.warehouse.live import ORDER_TOTALS
from stockflow.warehouse.store import Warehouse
from tests.support import column, frame, to_sorted_tuples


@pytest.fixture
def load(spark, warehouse):
    """Return a function that loads (id, name) rows into the regions table, using one transaction per call."""

    def load_regions(load_fn, rows, **options):
        batch_df = frame(
            spark,
            {**REGIONS.columns, "place": "bigint"},
            [(*row, i) for i, row in enumerate(rows)],
        )
        with warehouse.transaction() as txn:
            return load_fn(txn, REGIONS, batch_df, **options)

    return load_regions


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_transaction_is_atomic_and_isolated_from_readers(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(2))
    snapshot_df = warehouse.read("a")
    with warehouse.transaction() as txn:
        txn.replace("a", txn.read("a").selectExpr("string(id + 5) AS text"))
        txn.append("b", spark.range(1))
        assert warehouse.tables().names() == ["a"]
    assert to_sorted_tuples(warehouse.read("a")) == [("5",), ("6",)]
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]


def test_second_concurrent_commit_fails_and_rolls_back(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_txn:
        slow_txn.append("slow", spark.range(1))
        with Warehouse(spark, warehouse.root).transaction() as fast_txn:
            fast_txn.append("fast", spark.range(1))
    assert warehouse.tables().names() == ["fast"]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.sql("SELECT 1L AS id, 'x' AS note"))
        assert to_sorted_tuples(txn.read("a")) == [(0, None), (1, "x")]
        with pytest.raises(ValidationError):
            txn.append("a", spark.sql("SELECT 'one' AS id"))


def test_registered_views_show_only_committed_rows(spark, data):
    warehouse = data.warehouse_copy()
    existing_rows = to_sorted_tuples(data["wh_commandes"])
    new_df = frame(spark, ORDERS.columns, [(10**15, "N", "2025-01-01", 1)])
    with warehouse.transaction() as txn:
        txn.ensure(ORDERS, REGIONS)
        txn.append(ORDERS.name, new_df)
    warehouse.tables().register("shop")
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.append(ORDERS.name, new_df)
        txn.read(ORDERS).count() / 0
    other_session = spark.newSession()
    assert to_sorted_tuples(
        other_session.table("shop.Commandes")
    ) == existing_rows + to_sorted_tuples(new_df)
    assert other_session.table("shop.Regions").isEmpty()


def test_live_table_upsert_replaces_row_with_null_key(spark, warehouse):
    with warehouse.transaction() as txn:
        for rows in ([(None, "old"), (1, "old")], [(None, "new")]):
            ORDER_TOTALS.upsert(
                txn, frame(spark, {"commande_id": "bigint", "note": "string"}, rows)
            )
    expected = [(None, "new"), (1, "old")]
    assert to_sorted_tuples(ORDER_TOTALS.current(warehouse.tables())) == expected
    assert to_sorted_tuples(run_sql(warehouse.tables(), "FROM OrderTotals")) == expected
    assert upkeep.compact(warehouse, max_writes=1) == [ORDER_TOTALS.changes.name]
    assert (
        to_sorted_tuples(warehouse.read(ORDER_TOTALS.changes).drop("change_no"))
        == expected
    )


def test_append_new_keys_rejects_duplicate_or_null_new_keys_before_writing(
    load, warehouse
):
    assert load(loads.append_new_keys, [(1, "a")]) == (1, 0)
    for invalid_rows in ([(1, "b"), (2, "c"), (2, "d")], [(None, "b")]):
        with pytest.raises(ValidationError):
            load(loads.append_new_keys, invalid_rows)
    assert load(loads.append_new_keys, []) == (0, 0)
    assert warehouse.version() == 1
    assert load(loads.append_new_keys, [(1, "b"), (1, "b"), (2, "c")]) == (1, 2)
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [(1, "a"), (2, "c")]


def test_load_fails_when_existing_keys_are_unreadable(load, tmp_path):
    load(loads.append_new_keys, [(1, "a")])
    (table_dir,) = tmp_path.glob("*/Regions")
    table_dir.rename(table_dir.with_name("Misplaced"))
    with pytest.raises(MissingInputError):
        load(loads.append_new_keys, [(1, "b")])


def test_insert_ignore_prefers_existing_row_then_first_in_batch(load, warehouse):
    load(loads.insert_ignore, [(1, "a")])
    assert load(
        loads.insert_ignore,
        [(1, "b"), (2, "d"), (2, "c"), (None, "e")],
        position="place",
    ) == (1, 3)
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [(1, "a"), (2, "d")]


def test_refresh_preserves_rows_with_keys_up_to_limit(load, warehouse):
    load(loads.recreate, [(n, "old") for n in range(1, 6)])
    load(loads.recreate, [])
    assert load(loads.refresh_above, [(3, "new"), (4, "new")], limit=3) == (1, 1)
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (4, "new"),
    ]


def test_upsert_skips_write_when_nothing_changes(load, warehouse):
    load(loads.upsert, [(1, "a")])
    load(loads.upsert, [(2, None), (3, "c")])
    for _ in range(2):
        load(loads.upsert, [(1, "a"), (2, "b")])
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [(1, "a"), (2, "b"), (3, "c")]
    assert warehouse.version() == 3


def test_upsert_into_attached_table_persists_merged_rows(data):
    warehouse = data.warehouse_copy()
    with warehouse.transaction() as txn:
        merged_df = loads.upsert(txn, PRODUCTS, data.master(PRODUCTS))
    assert to_sorted_tuples(warehouse.read(PRODUCTS)) == to_sorted_tuples(
        PRODUCTS.conform(merged_df)
    )


def test_repair_productions_is_idempotent(data):
    warehouse = data.warehouse_copy()
    repaired = to_sorted_tuples(
        PRODUCTIONS.conform(
            upkeep.repair_productions(warehouse, data.master(PRODUCTIONS))
        )
    )
    upkeep.repair_productions(warehouse, data.master(PRODUCTIONS))
    assert to_sorted_tuples(warehouse.read(PRODUCTIONS)) == repaired


def test_resume_load_and_period_close_are_idempotent(data):
    warehouse = data.warehouse_copy()
    new_movements = to_sorted_tuples(upkeep.resume_stopped_load(warehouse))
    ledger = to_sorted_tuples(warehouse.read(MOVEMENTS))
    assert (
        new_movements
        and ledger == to_sorted_tuples(data["wh_mouvements"]) + new_movements
    )
    assert "missing quantite" in {
        row[2] for row in to_sorted_tuples(warehouse.read(upkeep.UNBOOKABLE_ROWS_TABLE))
    }

    cutoff = datetime(2024, 10, 1)
    upkeep.close_ledger_period(warehouse, cutoff)
    assert to_sorted_tuples(warehouse.read(upkeep.LEDGER_ARCHIVE)) == [
        row for row in ledger if row[4] < cutoff
    ]
    version = warehouse.version()
    assert upkeep.close_ledger_period(warehouse, cutoff) == 0
    assert upkeep.resume_stopped_load(warehouse).isEmpty()
    assert warehouse.version() == version


def test_correct_ledger_reconciles_all_dated_orders_and_is_idempotent(data):
    warehouse = data.warehouse_copy()
    assert not upkeep.correct_ledger(warehouse).isEmpty()
    mismatches_df = reconcile_ledger(data["wh_lignes"], warehouse.read(MOVEMENTS))
    assert (
        mismatches_df.join(data["wh_commandes"], "commande_id")
        .filter("date_commande IS NOT NULL")
        .isEmpty()
    )
    assert upkeep.correct_ledger(warehouse).isEmpty()


def test_successive_period_closes_archive_each_original_movement_once(data):
    warehouse = data.warehouse_copy()
    ledger = to_sorted_tuples(data["wh_mouvements"])
    for month in (4, 7):
        upkeep.close_ledger_period(warehouse, datetime(2024, month, 1))
    assert to_sorted_tuples(warehouse.read(upkeep.LEDGER_ARCHIVE)) == [
        row for row in ledger if row[4].month < 7
    ]
    assert set(
        column(warehouse.read(upkeep.ARCHIVED_OPENINGS_TABLE), "date_mouvement")
    ) == {datetime(2024, 4, 1)}
    assert sum(column(warehouse.read(MOVEMENTS), "quantite")) == sum(
        row[3] for row in ledger
    )


@pytest.fixture
def booked_twice(spark, warehouse):
    """Return a warehouse with a 10-unit inflow in January and a duplicated 3-unit order outflow in March."""
    outflow = (1, "SORTIE", -3, "2024-03-01", "CMD-A", 1)
    seed_tables = {
        PRODUCTS.name: (PRODUCTS, [(1, "Cable", 1)]),
        ORDERS.name: (ORDERS, [(1, "A", "2024-03-01", 1)]),
        LINES.name: (LINES, [(1, 1, 1, 3, 1)]),
        MOVEMENTS.name: (
            MOVEMENTS,
            [
                (1, 1, "ENTREE", 10, "2024-01-01", None, None),
                (2, *outflow),
                (3, *outflow),
            ],
        ),
    }
    with warehouse.transaction() as txn:
        for name, (spec, rows) in seed_tables.items():
            txn.append(name, frame(spark, spec.columns, rows))
    return warehouse


def test_reversed_outflow_is_not_counted_as_restock(booked_twice):
    assert column(upkeep.correct_ledger(booked_twice), "quantite") == [3]
    assert to_sorted_tuples(REPORTS["match_lots"].rows(booked_twice.tables())) == [
        (2, 1, 1, 3, 60)
    ]
    assert to_sorted_tuples(REPORTS["stock_ageing"].rows(booked_twice.tables())) == [
        (1, 7, 0, 7, 0, 0, 7)
    ]


def test_correction_is_not_backdated_into_closed_period(booked_twice):
    upkeep.close_ledger_period(booked_twice, datetime(2024, 7, 1))
    corrections_df = upkeep.correct_ledger(booked_twice).select(
        "mouvement_id", "quantite", "date_mouvement"
    )
    assert to_sorted_tuples(corrections_df) == [(4, 3, datetime(2024, 7, 1))]
    assert upkeep.correct_ledger(booked_twice).isEmpty()


def test_merge_duplicate_orders_keeps_largest_line_set_per_item_and_remaps_movements(
    spark, booked_twice
):
    with booked_twice.transaction() as txn:
        txn.append(
            ORDERS.name, frame(spark, ORDERS.columns, [(0, "A", "2024-03-01", 1)])
        )
        txn.append(
            LINES.name,
            frame(
                spark,
                LINES.columns,
                [(2, 1, 1, 3, 1), (3, 0, 1, 3, 1), (4, 0, 2, 1, 1)],
            ),
        )
    merged_df = duplicates.merge_duplicate_orders(booked_twice)
    assert to_sorted_tuples(
        merged_df.select("commande_id", "group_size", "ligne_id")
    ) == [(0, 2, 1), (0, 2, 2), (0, 2, 4)]
    assert column(booked_twice.read(duplicates.DROPPED_LINES_TABLE), "ligne_id") == [3]
    assert to_sorted_tuples(booked_twice.read(duplicates.MERGED_ORDERS_TABLE)) == [
        (1, 0)
    ]
    assert column(booked_twice.read(MOVEMENTS), "commande_id") == [None, 0, 0]
    version = booked_twice.version()
    duplicates.merge_duplicate_orders(booked_twice)
    assert booked_twice.version() == version


def test_next_id_is_correct_after_append_replace_and_compaction(load, warehouse):
    for key in (2, 9, 4):
        load(loads.append_new_keys, [(key, "a")])
    assert upkeep.compact(warehouse, max_writes=3) == []
    assert warehouse.tables().next_id(REGIONS) == 10
    assert upkeep.compact(warehouse, max_writes=2) == [REGIONS.name]
    assert len(warehouse.tables().paths(REGIONS.name)) == 1
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [(2, "a"), (4, "a"), (9, "a")]
    load(loads.refresh_above, [], limit=5)
    assert warehouse.tables().next_id(REGIONS) == 5


def test_demand_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, data):
    warehouse = data.warehouse_copy()
    demand.build_daily_demand(warehouse)
    before_df = demand.read_daily_demand(warehouse)
    batch_df = frame(
        spark,
        ORDER_FEED_SCHEMA,
        [(1, "late.csv", "2026-01-01", "LATE", "2024-03-05", 1, 1, 7, 1000, 1)],
    )
    for _ in range(2):
        demand.merge_daily_demand(warehouse, batch_df, "late")
    after_df = demand.read_daily_demand(warehouse)
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert len(changed_files) == 2 and all(
        "2024-03-01" in file for file in changed_files
    )
    assert (
        sum(row[3] for row in to_sorted_tuples(after_df))
        == sum(row[3] for row in to_sorted_tuples(before_df)) + 1000
    )


def test_run_sql_binds_parameters_preserves_order_and_is_read_only(spark, data):
    statement = """WITH p AS (FROM produits)
                   SELECT produit_id, '{x}' FROM p WHERE produit_id < :n ORDER BY 1 DESC;"""
    rows = run_sql(data.stored(), statement, {"n": 2}).collect()
    assert rows == [(1, "{x}"), (0, "{x}"), (-4, "{x}")]
    assert not spark.catalog.tableExists("Produits")
    with pytest.raises(AnalysisException):
        run_sql(data.stored(), "INSERT OVERWRITE Produits SELECT 1, 'a', 1")
