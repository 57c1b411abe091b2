"""Tests that the models beat simple baselines on holdout data, with no data leakage."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from stockflow.dataset import Dataset
from stockflow.models import demand, queries, recommendations, stockout
from stockflow.models.segments import SegmentModel
from stockflow.schema import ORDER_COLUMNS
from stockflow.storage import checkpoint
from tests import awkward
from tests.support import (
    column,
    get_data_dir,
    frame,
    run_duckdb,
    to_sorted_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def past_dir(tmp_path_factory):
    """Write the edge-case dataset without the holdout months and return its directory."""
    tables = awkward.tables()
    tables["order_feed"] = [
        row for row in tables["order_feed"] if row[4] and row[4].month < 11
    ]
    tables["wh_mouvements"] = [
        row for row in tables["wh_mouvements"] if row[4].month < 9
    ]
    return write_dataset(tmp_path_factory.mktemp("past"), tables)


def test_forecast_beats_previous_month_baseline(spark):
    result = (
        queries.demand_forecast(spark, get_data_dir("sf0.01")).toArrow().to_pandas()
    )
    error = (result.actual_units - result.forecast_units).abs().sum()
    assert error <= 0.95 * (result.actual_units - result.previous_units).abs().sum()
    assert (result.forecast_units >= 0).all()


def test_forecast_reports_actual_demand_without_leakage(spark, awkward_dir, past_dir):
    full_df, past_df = (
        queries.demand_forecast(spark, d, date(2025, 11, 1))
        for d in (awkward_dir, past_dir)
    )
    assert column(full_df, "forecast_units") == pytest.approx(
        column(past_df, "forecast_units")
    )
    actuals_sql = """SELECT product_id, sum(if(month(commande_date) = 10 AND quantity > 0, quantity, 0)),
                         sum(if(month(commande_date) = 11 AND quantity > 0, quantity, 0))
                  FROM src_produit LEFT JOIN order_feed USING (product_id) GROUP BY ALL"""
    assert to_sorted_tuples(full_df.drop("forecast_units")) == to_sorted_tuples(
        run_duckdb(awkward_dir, actuals_sql)
    )


def test_forecast_uses_demand_older_than_one_year(spark):
    def forecast(old_quantity):
        lines = [
            ("A", "2024-06-01", 1, 1, 0, old_quantity, 1),
            ("B", "2025-11-01", 1, 1, 0, 5, 1),
        ]
        feed_df = frame(spark, ORDER_COLUMNS, lines)
        products_df = spark.range(1).toDF("product_id")
        return (
            demand.DemandModel()
            .forecast(
                demand.aggregate_monthly_demand(feed_df, products_df, date(2025, 12, 1))
            )
            .first()[1]
        )

    assert forecast(50) > forecast(5)


def test_segments_are_compact_and_converged(spark):
    result = (
        queries.product_segments(spark, get_data_dir("sf0.01")).toArrow().to_pandas()
    )
    features = np.log(
        result[["line_count", "mean_quantity", "mean_price"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(6))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


def test_identical_products_share_one_segment(spark):
    features_df = spark.range(5).selectExpr(
        "id", "3 AS line_count", "0.1D AS mean_quantity", "7D AS mean_price"
    )
    assert (
        column(SegmentModel.fit(features_df).assign(features_df), "segment") == [0] * 5
    )


def get_train_test_purchases(data_dir):
    """Return each reseller's purchases before November 2025, and the (reseller, product) pairs from then on."""
    sql = """SELECT DISTINCT revendeur_id, product_id, commande_date < '2025-11-01' FROM order_feed
             JOIN src_revendeur USING (revendeur_id) JOIN src_produit USING (product_id)
             WHERE quantity > 0 AND commande_date IS NOT NULL"""
    history, holdout = defaultdict(set), set()
    for reseller, product, is_history in to_sorted_tuples(run_duckdb(data_dir, sql)):
        if is_history:
            history[reseller].add(product)
        else:
            holdout.add((reseller, product))
    return history, holdout


def test_recommendations_beat_popularity_baseline(spark):
    history, holdout = get_train_test_purchases(get_data_dir("sf0.01"))
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (r, p)
        for r, purchased in history.items()
        for p in [p for p in popular if p not in purchased][:10]
    }
    recs_df = queries.product_recommendations(spark, get_data_dir("sf0.01")).select(
        recommendations.USER_ITEM_KEY
    )
    assert len(set(to_sorted_tuples(recs_df)) & holdout) > len(baseline & holdout)

    pairs = [
        (reseller, product)
        for reseller, purchased in history.items()
        for product in purchased
    ]
    schema = dict.fromkeys(recommendations.USER_ITEM_KEY, "bigint")
    most_popular_df = recommendations.most_popular(frame(spark, schema, pairs))
    assert (
        set(to_sorted_tuples(most_popular_df.select(recommendations.USER_ITEM_KEY)))
        == baseline
    )


def test_saved_model_recommendations_match_brute_force_top_ten(
    spark, tmp_path, monkeypatch
):
    dataset, (purchased, _) = Dataset(
        spark, get_data_dir("sf0.01")
    ), get_train_test_purchases(get_data_dir("sf0.01"))
    source_dfs = (
        dataset[name] for name in ("order_feed", "src_revendeur", "src_produit")
    )
    history_df, _ = recommendations.split_purchases(*source_dfs, date(2025, 11, 1))
    recommendations.Recommender.fit(history_df).save(str(tmp_path / "model"))
    model = recommendations.Recommender.load(spark, str(tmp_path / "model"))
    products, item_factors = zip(*to_sorted_tuples(model.profiles))
    expected = []
    for reseller, user_factors in to_sorted_tuples(model.tastes):
        ranked = sorted(
            zip(
                -(np.array(item_factors) * user_factors).cumsum(axis=1)[:, -1], products
            )
        )
        candidates = [
            product for _, product in ranked if product not in purchased[reseller]
        ]
        expected += [
            (reseller, rank, product)
            for rank, product in enumerate(candidates[:10], start=1)
        ]
    assert to_sorted_tuples(model.recommend(history_df).drop("score")) == expected
    monkeypatch.setattr(recommendations, "_BLOCK_SIZE", 50)
    assert to_sorted_tuples(model.recommend(history_df).drop("score")) == expected


def test_catalogue_sized_tables_are_not_broadcast(spark, monkeypatch, capsys):
    user_factors_df = spark.range(4).selectExpr(
        "id AS revendeur_id", "array(float(id), 1F) AS taste"
    )
    item_factors_df = spark.range(60).selectExpr(
        "id AS product_id", "array(float(id % 7), float(id % 5)) AS profile"
    )
    history_df = item_factors_df.selectExpr(
        "product_id % 4 AS revendeur_id", "product_id"
    )

    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(recommendations, "checkpoint", explain_and_checkpoint)
    for recommend in (
        recommendations.Recommender(user_factors_df, item_factors_df).recommend,
        recommendations.most_popular,
    ):
        assert explain_and_checkpoint(recommend(history_df)).count() == 40
    assert not re.findall(
        r"BroadcastHashJoin .*(?:product_id|place)#", capsys.readouterr().out
    )


def test_recommendations_rank_unpurchased_products_without_leakage(
    spark, awkward_dir, past_dir
):
    history, _ = get_train_test_purchases(awkward_dir)
    full_recs, past_recs = (
        to_sorted_tuples(queries.product_recommendations(spark, d))
        for d in (awkward_dir, past_dir)
    )
    assert full_recs == past_recs
    for reseller, purchased in history.items():
        candidates = set().union(*history.values()) - purchased
        reseller_recs = [row for row in full_recs if row[0] == reseller]
        assert [row[1] for row in reseller_recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row[2] for row in reseller_recs} & candidates) == len(reseller_recs)
        assert all(
            math.inf > a[3] >= b[3] for a, b in zip(reseller_recs, reseller_recs[1:])
        )


def test_stockout_risk_meets_roc_auc_threshold(spark):
    scored_df = queries.stockout_risk(spark, get_data_dir("sf0.1"))
    result = scored_df.toArrow().to_pandas()
    positive_scores, negative_scores = (
        result.risk[result.ran_out == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7 and result.risk.between(0, 1).all()
    assert stockout.compute_roc_auc(scored_df) == pytest.approx(auc)


def test_stockout_risk_reports_actual_outcomes_without_leakage(
    spark, awkward_dir, past_dir
):
    full_df, past_df = (
        queries.stockout_risk(spark, d) for d in (awkward_dir, past_dir)
    )
    assert column(full_df, "risk") == pytest.approx(column(past_df, "risk"))
    actuals_sql = """WITH closings AS (
                      SELECT produit_id, day, sum(quantite) AS stock
                      FROM wh_mouvements,
                           range(DATE '2024-08-31', DATE '2024-11-01', INTERVAL 1 DAY) days(day)
                      WHERE date_mouvement::DATE <= day GROUP BY ALL)
                  SELECT produit_id, max(stock) FILTER (day < '2024-09-01') AS opening, min(stock) <= 0
                  FROM closings GROUP BY ALL HAVING opening > 0"""
    assert to_sorted_tuples(full_df.drop("risk")) == to_sorted_tuples(
        run_duckdb(awkward_dir, actuals_sql)
    )


@pytest.mark.parametrize(
    "name",
    ["demand_forecast", "product_segments", "product_recommendations", "stockout_risk"],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
