"""Test the generic operators against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stockflow.operators import columns
from stockflow.operators.baskets import BLOCK_SIZE_SETTING, Baskets
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.graph import label_connected_components
from stockflow.operators.ordering import (
    MIN_SPLIT_ROWS_SETTING,
    OrderedGroups,
    WindowFrame,
    number_rows,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from tests.support import column, frame, settings, to_sorted_tuples

MANY_SLICES_CONF = {
    MIN_SPLIT_ROWS_SETTING: 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def integers(spark, column_names, rows):
    return frame(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_row_numbers_are_consecutive_for_any_partition_count(spark, partitions):
    values = random.Random(0).sample(range(-(2**40), 2**40), 30)
    with settings(
        spark, {**MANY_SLICES_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        numbered_df = number_rows(
            integers(spark, "value", [(v,) for v in values]), ["value"], "n", start=4
        )
    assert column(numbered_df, "n") == list(range(4, 34))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices_of_skewed_groups(spark, keys):
    rng = random.Random(1)
    values = [None, -3, 1, 2]
    rows = [
        (n, rng.choice([None, 1, rng.randrange(20)]), rng.choice(values))
        for n in range(300)
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[1] == row[1]]
        index = group.index(row)
        balances = [
            sum(other[2] or 0 for other in group[: end + 1])
            for end in range(len(group))
        ]
        following = [other[2] for other in group[index + 1 :] if other[2] is not None]
        preceding_min = min(balances[:index], default=None)
        expected.append(
            (
                *row,
                balances[index],
                len(group) - index - 1,
                max(following, default=None),
                preceding_min,
            )
        )

    with settings(spark, MANY_SLICES_CONF):
        result = (
            OrderedGroups(integers(spark, "place key value", rows), keys, ["place"])
            .accumulate(
                balance=running_sum("value"),
                remaining=running_count(WindowFrame.AFTER),
                later_high=running_max("value", WindowFrame.AFTER),
            )
            .accumulate(earlier_low=running_min("balance", WindowFrame.BEFORE))
        )
        assert to_sorted_tuples(result.rows()) == expected


def test_deduplicate_keeps_entire_first_row_including_nulls(spark):
    df = integers(
        spark, "key place value", [(None, 2, 5), (None, 1, None), (1, 4, 1), (1, 3, 9)]
    )
    assert to_sorted_tuples(deduplicate_keep_first(df, ["key"], "place")) == [
        (None, 1, None),
        (1, 3, 9),
    ]


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_pair_counts_are_exact_with_large_baskets(spark, min_shared):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(25), k=size)
        for size in [2, 3, 4] * 15 + [9, 12, 12, 30, 40, 60]
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    items_df = integers(
        spark,
        "basket item",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    with settings(spark, {BLOCK_SIZE_SETTING: 4}):
        actual = to_sorted_tuples(Baskets(items_df).pairs(min_shared).counts)
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def test_large_basket_yields_only_frequent_pairs(spark):
    large_basket = [(0, item) for item in range(20_000)]
    items_df = integers(
        spark, "basket item", [*large_basket, (1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    cooccurrences_df = Baskets(items_df).pairs(3).meetings
    assert to_sorted_tuples(cooccurrences_df.filter("basket = 0")) == [(0, 5, 6)]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (70, 70),
        (71, 72),
        (72, 71),
    ]
    nodes_df = integers(spark, "node", [(n,) for n in range(200)])
    expected = {
        **dict.fromkeys(range(60), 0),
        **dict.fromkeys([*range(100, 150), 199], 100),
        72: 71,
    }
    labels = column(
        label_connected_components(nodes_df, integers(spark, "a b", edges), "root"),
        "root",
    )
    assert labels == [expected.get(node, node) for node in range(200)]


def test_map_columns_ignores_missing_columns(spark):
    df = integers(spark, "a b c", [(1, 2, 3)])
    assert columns.map_columns(df, {"c": "first", "x": "none", "a": "a"}).columns == [
        "first",
        "a",
    ]
    assert columns.map_columns(df, None) is df
    assert columns.map_columns(df, {"x": "none"}).count() == 0


def test_nan_becomes_null(spark):
    df = spark.sql("SELECT double('NaN') AS a, float('NaN') AS b, 1D AS c, 'NaN' AS d")
    assert to_sorted_tuples(columns.nan_to_null(df)) == [(None, None, 1.0, "NaN")]
