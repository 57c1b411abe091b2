"""Named queries that fit, save, reload and apply the models on a dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.inventory.balances import compute_daily_balances
from stockflow.models import demand, recommendations, segments, stockout
from stockflow.session import run_parallel
from stockflow.storage import checkpoint, new_scratch_path

log = logging.getLogger(__name__)


def intermittent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed daily demand rate of each product."""
    return demand.estimate_intermittent_demand(Dataset(spark, data_dir)["order_feed"])


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    dataset = Dataset(spark, data_dir)
    return demand.estimate_price_elasticity(
        dataset["order_feed"], dataset["src_produit"]
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2025, 12, 1)
) -> DataFrame:
    """Forecast each product's demand in ``month`` from prior months and return it with the actual demand."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "demand-model")
    monthly_demand_df = demand.aggregate_monthly_demand(
        dataset["order_feed"], dataset["src_produit"], month
    )
    demand.DemandModel.fit(monthly_demand_df).save(spark, model_path)
    model = demand.DemandModel.load(spark, model_path)
    forecasts_df = checkpoint(
        demand.backtest(model, monthly_demand_df, dataset["src_produit"])
    )
    log.info(
        "absolute error %.0f, against %.0f for repeating last month",
        *demand.sum_absolute_errors(forecasts_df)
    )
    return forecasts_df


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six segments by their order patterns."""
    features_df = segments.build_order_features(Dataset(spark, data_dir)["order_feed"])
    model_path = new_scratch_path(spark, "segment-model")
    segments.SegmentModel.fit(features_df).save(spark, model_path)
    return segments.SegmentModel.load(spark, model_path).assign(features_df)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 1)
) -> DataFrame:
    """Recommend ten unpurchased products to each reseller, training on purchases before ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "recommender")
    train_df, holdout_df = recommendations.split_purchases(
        dataset["order_feed"], dataset["src_revendeur"], dataset["src_produit"], cutoff
    )

    def fit_and_recommend() -> DataFrame:
        recommendations.Recommender.fit(train_df).save(model_path)
        return checkpoint(
            recommendations.Recommender.load(spark, model_path).recommend(train_df)
        )

    def count_baseline_hits() -> int:
        return recommendations.count_hits(
            recommendations.most_popular(train_df), holdout_df
        )

    recommendations_df, baseline_hits = run_parallel(
        spark, fit_and_recommend, count_baseline_hits
    )
    log.info(
        "%d hits, against %d for popularity",
        recommendations.count_hits(recommendations_df, holdout_df),
        baseline_hits,
    )
    return recommendations_df


def stockout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict the risk of a stockout within two months for each product in stock at ``cutoff``."""
    daily_balances_df = checkpoint(
        compute_daily_balances(Dataset(spark, data_dir)["wh_mouvements"])
    )
    model_path = new_scratch_path(spark, "stockout-model")
    stockout.StockoutModel.fit(daily_balances_df, cutoff).save(spark, model_path)
    scored_df = checkpoint(
        stockout.StockoutModel.load(spark, model_path).score(daily_balances_df, cutoff)
    )
    log.info(
        "area under the ROC curve on the held-back months: %s",
        stockout.compute_roc_auc(scored_df),
    )
    return scored_df
