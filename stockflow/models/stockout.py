"""Predict the probability that an in-stock product runs out within the next two months."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit

from stockflow.models.saved import JsonModelMixin
from stockflow.storage import checkpoint

HORIZON_DAYS = 61
LOOKBACK_DAYS = 120

_RECENT_DAYS = 30

_LOOKBACK_CONDITION = "age BETWEEN 1 AND lookback"

# Per-product aggregates over the days before the cutoff.
_AGGREGATE_EXPRS = {
    "stock": "sum(if(age > 0, inflow + outflow, 0))",
    "sold": f"-sum(if({_LOOKBACK_CONDITION}, outflow, 0D))",
    "sold_recently": f"-sum(if(age BETWEEN 1 AND {_RECENT_DAYS}, outflow, 0D))",
    "received": f"sum(if({_LOOKBACK_CONDITION}, inflow, 0D))",
    "busiest_day": f"-min(if({_LOOKBACK_CONDITION}, outflow, 0D))",
    "selling_days": f"count_if({_LOOKBACK_CONDITION} AND outflow < 0)",
    "restock_days": f"count_if({_LOOKBACK_CONDITION} AND inflow > 0)",
    "empty_days": f"count_if({_LOOKBACK_CONDITION} AND closing <= 0)",
    "since_restock": f"min(if({_LOOKBACK_CONDITION} AND inflow > 0, age, lookback))",
}
# The horizon is half the default lookback window, so stock is compared with half the quantity sold.
_FEATURE_EXPRS = {
    "stock": "ln(stock)",
    "received": "log1p(received)",
    "selling_days": "log1p(selling_days)",
    "restock_days": "log1p(restock_days)",
    "pressure": "sold / (sold + 2D * stock)",
    "recent_pressure": "sold_recently / (sold_recently + stock)",
    "peak_pressure": "busiest_day / (busiest_day + stock)",
    "net_pressure": "greatest(sold - received, 0) / (greatest(sold - received, 0) + 2D * stock)",
    "was_empty": "double(empty_days > 0)",
    "since_restock": "since_restock / lookback",
}


def build_stockout_examples(
    daily_df: DataFrame, *cutoffs: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build historical aggregates and a ``ran_out`` label for products in stock at the start of each cutoff day.

    ``daily_df`` is the output of :func:`~stockflow.inventory.balances.compute_daily_balances`.
    """
    return (
        daily_df.withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("age", datediff("cutoff", "day"))
        .filter(col("age") > -HORIZON_DAYS)
        .withColumn("lookback", lit(lookback_days))
        .groupBy("produit_id", "cutoff", "lookback")
        .agg(
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _AGGREGATE_EXPRS.items()
            ),
            expr("bool_or(age <= 0 AND closing <= 0) AS ran_out"),
        )
        .filter("stock > 0")
    )


@dataclass(frozen=True)
class StockoutModel(JsonModelMixin):
    """Logistic regression on a product's stock level relative to its recent inflows and outflows.

    Stock is computed over the full ledger history, and flows over the last ``lookback_days``.
    """

    intercept: float
    weights: dict[str, float]
    lookback_days: int = LOOKBACK_DAYS

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        cutoff: date,
        max_cutoffs: int = 24,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> "StockoutModel":
        """Train on earlier cutoffs, one month apart, whose labels were known by ``cutoff``.

        ``max_cutoffs`` limits the training examples per product, keeping the most recent.
        """
        train_cutoffs = [
            cutoff - timedelta(HORIZON_DAYS + _RECENT_DAYS * n)
            for n in range(max_cutoffs)
        ]
        first_day = daily_df.agg(F.min("day")).first()[0] or cutoff
        train_cutoffs = [
            day for day in train_cutoffs if day > first_day
        ] or train_cutoffs[:1]
        train_df = checkpoint(
            build_stockout_examples(
                daily_df.filter(col("day") < cutoff),
                *train_cutoffs,
                lookback_days=lookback_days,
            ).select(
                array_to_vector(
                    expr(f"array({', '.join(_FEATURE_EXPRS.values())})")
                ).alias("features"),
                expr("double(ran_out) AS label"),
            )
        )
        positive_count, negative_count = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not positive_count or not negative_count:
            # Fitting needs both classes, so fall back to an intercept-only model of the smoothed base rate.
            return cls(
                math.log((positive_count + 1) / (negative_count + 1)), {}, lookback_days
            )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=0.01
        ).fit(train_df)
        return cls(
            model.intercept,
            dict(zip(_FEATURE_EXPRS, model.coefficients.toArray().tolist())),
            lookback_days,
        )

    def score(self, daily_df: DataFrame, cutoff: date) -> DataFrame:
        """Return the predicted ``risk`` and the observed outcome for each product in stock at ``cutoff``."""
        terms = [
            f"{weight}D * ({_FEATURE_EXPRS[name]})"
            for name, weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept}D", *terms])
        return build_stockout_examples(
            daily_df, cutoff, lookback_days=self.lookback_days
        ).selectExpr(
            "produit_id",
            "stock AS stock_at_cutoff",
            "ran_out",
            f"1 / (1 + exp(-({log_odds}))) AS risk",
        )


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``ran_out``, or None unless both classes are present."""
    if scored_df.select("ran_out").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(scored_df.selectExpr("risk", "double(ran_out) AS label"))
