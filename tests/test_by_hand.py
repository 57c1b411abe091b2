"""Test inventory, sales and quality reports on small synthetic inputs against hand-computed results."""

from functools import partial

import pytest

from stockflow.dataset import Dataset
from stockflow.queries import discover_queries
from stockflow.transforms import ledger, orders
from tests.support import (
    run_concurrently,
    get_selected_param_values,
    to_sorted_tuples,
    write_dataset,
)

# Source file, arrival time, order number, order time, reseller, reported region, product, quantity and price.
FEED_ROWS = [
    ("a", "2025-01-12", "A", "2025-01-05", 1, 1, 1, 8, "10.00"),
    ("a", "2025-01-12", "A", "2025-01-05", 1, 2, 2, 2, "5.00"),
    ("b", "2025-03-09", "B", "2025-03-01", 1, 1, 1, 5, "8.00"),
    ("c", "2025-03-09", "B", "2025-03-01", 1, 1, 1, 5, "8.00"),
    ("d", "2025-03-02", "C", "2025-03-02", 1, 1, 1, 1, "10.00"),
    ("e", "2025-03-02", "C", "2025-03-02", 2, 2, 1, 3, "10.00"),
    ("e", "2025-03-02", "D", "2025-01-20", 2, 2, 3, 6, "5.00"),
    ("f", "2025-03-02", "D", "2025-01-20 09:00:00", None, 1, 99, -1, None),
]
# Product ID, signed quantity, timestamp and order ID. The sixth movement is a late-arriving record.
LEDGER_ROWS = [
    (1, 10, "2024-01-01", None),
    (1, -4, "2024-01-11", 1),
    (1, -9, "2024-01-21", 2),
    (1, 20, "2024-05-01", None),
    (2, -2, "2024-05-31", 3),
    (1, 1, "2024-01-25", None),
]
INPUT_TABLES = {
    "src_region": [(1, "North"), (2, "South")],
    "src_revendeur": [(1, "One", 1), (2, "Two", 2)],
    "src_produit": [(1, "Cable", "10.00"), (2, "Plug", "5.00"), (3, "Gift", "0.00")],
    "src_production": [
        (1, 1, 12, "2025-01-01"),
        (2, 1, -2, "2025-01-02"),
        (3, 2, 7, "2025-01-01"),
    ],
    "order_feed": [(n, *row) for n, row in enumerate(FEED_ROWS, 1)],
    "wh_produits": [(1, "Cable", "2.50"), (2, "Plug", None)],
    "wh_productions": [
        (1, 1, 30, "2024-01-01"),
        (2, 1, -1, "2024-01-25"),
        (3, 2, 5, "2024-02-01"),
    ],
    "wh_commandes": [
        (1, "A", "2025-01-05", 1),
        (2, "B", "2025-03-01", 1),
        (3, "C", "2025-03-02", 1),
        (4, "OLD", "2024-01-25", None),
    ],
    "wh_lignes": [
        (1, 1, 1, 8, "10.00"),
        (2, 1, 2, 2, "5.00"),
        (3, 2, 1, 5, "8.00"),
        (4, 4, 1, None, None),
    ],
    "wh_mouvements": [
        (
            n,
            product_id,
            "ENTREE" if quantity > 0 else "SORTIE",
            quantity,
            timestamp,
            None,
            order_id,
        )
        for n, (product_id, quantity, timestamp, order_id) in enumerate(LEDGER_ROWS, 1)
    ],
}

# Rows are separated by "|", nulls are written as "-", and midnight timestamps omit the time.
EXPECTED = {
    "stock_running_balance": """1 1 2024-01-01 10 10 FAIBLE | 2 1 2024-01-11 -4 6 FAIBLE
        | 3 1 2024-01-21 -9 -3 RUPTURE | 6 1 2024-01-25 1 -2 RUPTURE | 4 1 2024-05-01 20 18 OK
        | 5 2 2024-05-31 -2 -2 RUPTURE""",
    "stock_month_end": """1 2024-01-01 0 11 -13 -2 -5.00 | 1 2024-05-01 -2 20 0 18 45.00
        | 2 2024-01-01 0 0 0 0 - | 2 2024-05-01 0 0 -2 -2 -""",
    "stock_turnover": "1 152 51 13 4.724 2.752 | 2 1 0 2 0.0 -",
    "stockout_periods": "1 2024-01-21 2024-05-01 101 -3 | 2 2024-05-31 - - -2",
    "stock_at_order": """1 1 2025-01-05 18 2024-05-01 True | 2 2 2025-01-05 -2 - False
        | 3 1 2025-03-01 18 2024-05-01 True | 4 1 2024-01-25 -3 2024-01-01 -""",
    "fifo_lot_matching": "2 1 1 4 10 | 3 1 1 6 20 | 3 6 1 1 -4 | 3 4 1 2 -101 | 5 - 2 2 -",
    "stock_ageing": "1 18 18 0 0 0 45.00",
    "reorder_proposal": "1 18 0 - 0 | 2 -2 2 0.0 3",
    "unfilled_demand": "1 13 3 1 21 | 2 2 2 1 0",
    "fair_share_allocation": "1 1 19 7 | 1 2 3 3 | 2 1 2 2 | 3 2 6 0",
    "revenue_rollup": """region_month 1 2025-01-01 1 10 90.00 | region_month 1 2025-03-01 2 11 90.00
        | region_month 2 2025-01-01 1 6 30.00 | region_month 2 2025-03-01 1 3 30.00
        | region 1 - 3 21 180.00 | region 2 - 2 9 60.00 | month - 2025-01-01 2 16 120.00
        | month - 2025-03-01 2 14 120.00 | total - - 4 30 240.00""",
    "top_products_by_region": """1 1 North 1 Cable 19 170.00 | 1 2 North 2 Plug 2 10.00
        | 2 1 South 1 Cable 3 30.00 | 2 2 South 3 Gift 6 30.00""",
    "abc_classes": "1 200.00 1 200.00 A | 3 30.00 2 230.00 B | 2 10.00 3 240.00 C",
    "reseller_price_gaps": """1 2025-01-01 90.00 90.00 0.0 0 | 1 2025-03-01 90.00 110.00 -0.182 2
        | 2 2025-01-01 30.00 0.00 - 0 | 2 2025-03-01 30.00 30.00 0.0 0""",
    "price_periods": """1 1 1 10.00 2025-01-05 2025-03-01 1 | 1 1 2 8.00 2025-03-01 2025-03-02 2
        | 1 1 3 10.00 2025-03-02 - 1 | 1 2 1 5.00 2025-01-05 - 1 | 2 1 1 10.00 2025-03-02 - 1
        | 2 3 1 5.00 2025-01-20 - 1""",
    "reseller_cohorts": "2025-01-01 0 2 2 1.0 | 2025-01-01 2 2 2 1.0",
    "order_conflicts": "C 2 1 1 2 5 reseller | D 1 1 2 2 7 time",
    "resent_files": "c b 1",
    "feed_quality_by_reseller": "1 True 5 0 0 0 1 2 | 2 True 2 0 0 0 0 1 | - False 1 1 1 1 0 1",
    "reconcile_ledger": """1 1 -8 -4 4 mismatch | 1 2 -2 0 2 not_booked | 2 1 -5 -9 -4 mismatch
        | 3 2 0 -2 -2 no_line""",
    "reconcile_feed": """A 2025-01-05 1 2 2 same | B 2025-03-01 2 2 1 changed | C 2025-03-02 3 2 0 no_lines
        | D 2025-01-20 - 1 0 new | D 2025-01-20 09:00:00 - 1 0 new""",
    "reconcile_stock": "1 16 18 0 0 2 | 2 3 -2 -5 0 0",
}

# Ten orders of product 1, with values at and just beyond the outlier thresholds; three also contain product 2.
_BASELINE_AND_OUTLIER_LINES = [(2, "10.00")] * 6 + [
    (40, "50.00"),
    (41, "2.00"),
    (2, "50.01"),
    (3, "1.99"),
]
_BASKET_LINES = [
    (f"N{n}", 1, *line) for n, line in enumerate(_BASELINE_AND_OUTLIER_LINES)
] + [(f"N{n}", 2, 1, "1.00") for n in range(3)]
BASKET_FEED_ROWS = [
    (n, "a", "2025-01-01", row[0], "2025-01-01", 1, 1, *row[1:])
    for n, row in enumerate(_BASKET_LINES)
]
EXPECTED_BASKET_RESULTS = {
    "unusual_order_lines": """7 1 41 2.00 2 10.00 True False | 8 1 2 50.01 2 10.00 False True
        | 9 1 3 1.99 2 10.00 False True""",
    "products_ordered_together": "1 2 3 10 3 1.0",
}

# Order count per basket. Products 11 and 12 have a Jaccard similarity of exactly 0.2; 20 and 21 fall just below.
_BASKET_COUNTS = {
    (2, 9, 10): 5,
    (10, 11, 11): 4,
    (11, 12): 3,
    (12,): 8,
    (20, 21): 3,
    (21,): 13,
    (30, 31): 2,
}
_CHAIN_LINES = [
    (f"{basket}{n}", product_id)
    for basket, count in _BASKET_COUNTS.items()
    for n in range(count)
    for product_id in basket
]
CHAIN_FEED_ROWS = [
    (n, "a", "2025-01-01", row[0], "2025-01-01", 1, 1, row[1], 1, "1.00")
    for n, row in enumerate(_CHAIN_LINES)
]
EXPECTED_CHAIN_RESULTS = {
    "product_families": "2 2 5 | 9 2 5 | 10 2 5 | 11 2 5 | 12 2 5 | 20 20 1 | 21 21 1 | 30 30 1 | 31 31 1",
    "frequent_bundles": "2,9 2 5 | 2,10 2 5 | 9,10 2 5 | 2,9,10 3 5",
}
ALL_EXPECTED = EXPECTED | EXPECTED_BASKET_RESULTS | EXPECTED_CHAIN_RESULTS


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("by-hand"), INPUT_TABLES)


@pytest.fixture(scope="module")
def results(request, spark, folder, tmp_path_factory):
    baskets_dir = write_dataset(
        tmp_path_factory.mktemp("baskets"), {"order_feed": BASKET_FEED_ROWS}
    )
    chain_dir = write_dataset(
        tmp_path_factory.mktemp("chain"), {"order_feed": CHAIN_FEED_ROWS}
    )
    data_dir_by_query = dict.fromkeys(
        EXPECTED_BASKET_RESULTS, baskets_dir
    ) | dict.fromkeys(EXPECTED_CHAIN_RESULTS, chain_dir)

    def run_query(name):
        return to_sorted_tuples(
            discover_queries()[name](spark, data_dir_by_query.get(name, folder))
        )

    return run_concurrently(
        {
            name: partial(run_query, name)
            for name in get_selected_param_values(request, "name")
        }
    )


def written(value) -> str:
    value = round(value, 3) if isinstance(value, float) else value
    return "-" if value is None else str(value).removesuffix(" 00:00:00")


@pytest.mark.parametrize("name", ALL_EXPECTED)
def test_report_matches_expected_rows(results, name):
    expected = [row.strip() for row in ALL_EXPECTED[name].split("|")]
    assert sorted(
        " ".join(map(written, row)) for row in results[name].result()
    ) == sorted(expected)


def test_line_and_order_ids_start_at_given_values(spark, folder):
    lines_df = discover_queries()["order_lines"](
        spark, folder, first_line=4, first_order=30
    )
    assert to_sorted_tuples(lines_df.select("ligne_id", "commande_id")) == [
        (4 + n, 30 + n // 2) for n in range(8)
    ]


def test_builds_stock_movements_without_restocks(spark, folder):
    lines_df = orders.feed_lines(Dataset(spark, folder)["order_feed"]).selectExpr(
        "*", "7L AS commande_id"
    )
    movements_df = ledger.build_stock_movements(lines_df, start=10).select(
        "mouvement_id", "type_mouvement", "quantite"
    )
    assert to_sorted_tuples(movements_df) == [
        (10 + n, "SORTIE", -quantity)
        for n, quantity in enumerate([8, 2, 5, 5, 1, 3, 6, 1])
    ]
