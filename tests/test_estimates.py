"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import math
from collections import Counter
from itertools import combinations

import pytest

from stockflow.catalogue.queries import similar_product_names
from stockflow.dataset import Dataset
from stockflow.estimates import audit, queries, sketches
from tests.support import get_data_dir, run_duckdb, to_sorted_tuples

DATED_ORDER_FILTER = "numero_commande IS NOT NULL AND commande_date IS NOT NULL"


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    return {
        "generated": get_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def compute_exact_results(data_dir, sql):
    return to_sorted_tuples(run_duckdb(data_dir, sql))


def test_orders_per_product(spark, folder):
    exact_rows = compute_exact_results(
        folder,
        f"""SELECT product_id, count(*), count(DISTINCT (numero_commande, commande_date::DATE))
            FROM order_feed WHERE {DATED_ORDER_FILTER} AND product_id IS NOT NULL GROUP BY ALL""",
    )
    for approx, exact in zip(
        to_sorted_tuples(queries.approx_orders_per_product(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert approx[:2] == exact[:2] and abs(approx[2] - exact[2]) <= max(
            2, 0.05 * exact[2]
        )


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    feed_df = Dataset(spark, get_data_dir("sf0.01"))["order_feed"]
    baseline_df, duplicated_df = (
        sketches.estimate_orders_per_product(df)
        for df in (feed_df, feed_df.union(feed_df).repartition(5))
    )
    assert to_sorted_tuples(baseline_df.drop("line_count")) == to_sorted_tuples(
        duplicated_df.drop("line_count")
    )


def test_order_value_quantiles(spark, folder):
    exact_rows = compute_exact_results(
        folder,
        f"""SELECT date_trunc('month', day)::DATE, list(amount ORDER BY amount)
            FROM (SELECT commande_date::DATE AS day, sum(quantity * unit_price) AS amount
                  FROM order_feed WHERE {DATED_ORDER_FILTER} GROUP BY day, numero_commande)
            WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = to_sorted_tuples(queries.approx_order_value_quantiles(spark, folder))
    for (month, count, *quantiles), (expected_month, values) in zip(
        estimates, exact_rows, strict=True
    ):
        assert (month, count) == (expected_month, len(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            within_tolerance = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - probability * count) <= count / 200 + 1
            ]
            assert estimate in within_tolerance


def test_heavy_hitter_products(spark, folder):
    count_sql = "SELECT product_id, count(*) FROM order_feed WHERE product_id IS NOT NULL GROUP BY ALL"
    line_counts = dict(compute_exact_results(folder, count_sql))
    total = sum(line_counts.values())
    heavy_hitters = to_sorted_tuples(queries.approx_heavy_products(spark, folder))
    assert {row[0] for row in heavy_hitters} >= {
        product for product, n in line_counts.items() if n >= 0.005 * total
    }
    for product, estimate, total_lines in heavy_hitters:
        assert (
            line_counts[product] >= 0.004 * total
            and abs(estimate - line_counts[product]) <= 0.001 * total
        )
        assert total_lines == total


def test_distinct_products_by_region(spark, folder):
    exact_rows = compute_exact_results(
        folder,
        """SELECT v.region_id, date_trunc('month', commande_date)::DATE AS m,
                  count(*), count(DISTINCT product_id)
           FROM order_feed JOIN src_revendeur v USING (revendeur_id)
           WHERE product_id IS NOT NULL AND commande_date IS NOT NULL
           GROUP BY ROLLUP (v.region_id, m) HAVING count(*) > 0""",
    )
    estimates = to_sorted_tuples(
        queries.approx_range_by_region(spark, folder).drop("grain")
    )
    for approx, exact in zip(estimates, exact_rows, strict=True):
        assert approx[:3] == exact[:3] and abs(approx[3] - exact[3]) <= max(
            3, 0.06 * exact[3]
        )


def test_audit_sample_has_exact_size_and_is_unbiased(spark, folder):
    ranked = compute_exact_results(
        folder,
        """SELECT commande_id, revendeur_id, count(*) OVER (PARTITION BY revendeur_id),
                  (SELECT count(*) FROM wh_lignes l WHERE l.commande_id = c.commande_id),
                  row_number() OVER (PARTITION BY revendeur_id ORDER BY commande_id)
           FROM wh_commandes c""",
    )
    percentile_ranks = {row[:4]: (row[4] - 0.5) / row[2] for row in ranked}
    sample = to_sorted_tuples(queries.sample_orders_for_audit(spark, folder))
    assert Counter(row[1] for row in set(sample)) == {
        row[1]: math.ceil(row[2] / 50) for row in ranked
    }
    assert abs(sum(percentile_ranks[row] - 0.5 for row in sample)) <= 1.5 * math.sqrt(
        len(sample)
    )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    orders_df = Dataset(spark, awkward_dir)["wh_commandes"]
    sample = to_sorted_tuples(audit.sample_orders_by_reseller(orders_df, rate=0.3))
    assert (
        to_sorted_tuples(
            audit.sample_orders_by_reseller(orders_df.repartition(5), rate=0.3)
        )
        == sample
    )
    assert (
        to_sorted_tuples(audit.sample_orders_by_reseller(orders_df, rate=0.3, seed=1))
        != sample
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    orders_sql = f"SELECT numero_commande, commande_date, count(*) FROM order_feed WHERE {DATED_ORDER_FILTER} GROUP BY ALL"
    incoming_orders = compute_exact_results(folder, orders_sql)
    stored_keys = set(
        compute_exact_results(
            folder, "SELECT numero_commande, date_commande FROM wh_commandes"
        )
    )
    screened = to_sorted_tuples(queries.screen_stored_orders(spark, folder))
    assert [row[:3] for row in screened] == incoming_orders
    assert all(row[3] for row in screened if row[:2] in stored_keys)
    false_positive_flags = [row[3] for row in screened if row[:2] not in stored_keys]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_similar_names_against_brute_force_jaccard(spark, folder):
    trigrams = {}
    for product, name in compute_exact_results(
        folder, "SELECT product_id, product_name FROM src_produit"
    ):
        if len(normalised := " ".join(name.lower().split())) >= 3:
            trigrams[product] = {
                normalised[n : n + 3] for n in range(len(normalised) - 2)
            }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}
    actual = to_sorted_tuples(similar_product_names(spark, folder))
    missed = expected - set(actual)
    assert len(actual) == len(expected) - len(missed)
    assert len(missed) <= 0.05 * len(expected) and all(pair[2] < 1 for pair in missed)
