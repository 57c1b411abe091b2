"""Per-product demand forecasting and price elasticity estimation."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lit,
    ln,
    row_number,
    to_date,
)

from stockflow.models.saved import JsonModelMixin
from stockflow.operators.columns import filled
from stockflow.storage import checkpoint

_PARAM_GRID = {
    "decay": [0.5, 0.7, 0.85],
    "shrink": [0.0, 0.3, 0.6],
    "scale": [step / 20 for step in range(16, 41)],
}
_FORECAST_EXPR = "scale * line_size * greatest(line_rate - shrink, 0)"


def _filter_demand_lines(feed: DataFrame) -> DataFrame:
    return filled(feed, "product_id", "commande_date").filter("quantity > 0")


def estimate_intermittent_demand(feed: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand with Croston's method: smoothed demand size divided by smoothed demand interval.

    Exponential smoothing with factor ``alpha`` is a weighted sum whose weights depend only on a day's
    rank, so it is computed as an aggregation rather than a loop. Each window partition has at most
    one row per calendar day.
    """
    product_window = Window.partitionBy("product_id")

    def build_smoothing_expr(column: str, first_rank: int) -> str:
        weight = (
            f"pow(1 - {alpha}D, days - rank) * if(rank = {first_rank}, 1, {alpha}D)"
        )
        return f"sum({column} * {weight}) AS smoothed_{column}"

    return (
        _filter_demand_lines(feed)
        .groupBy("product_id", to_date("commande_date").alias("day"))
        .agg(F.sum(col("quantity").cast("double")).alias("size"))
        .withColumns(
            {
                "rank": row_number().over(product_window.orderBy("day")),
                "gap": datediff("day", lag("day").over(product_window.orderBy("day"))),
                "days": count("*").over(product_window),
            }
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("demand_days"),
            expr(build_smoothing_expr("size", 1)),
            expr(build_smoothing_expr("gap", 2)),
        )
        .withColumn("daily_rate", expr("smoothed_size / smoothed_gap"))
    )


def estimate_price_elasticity(
    feed: DataFrame, products: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit a log-log regression of quantity on price for each product whose price has varied by at least 5%.

    Prices below half or above twice the catalogue price are excluded as data entry errors. Returns
    the predicted quantity at catalogue price and the quantity multiplier for a 10% discount. Order
    lines are pre-aggregated by price so that best sellers do not skew the join with ``products``.
    """
    return (
        feed.filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("n"), avg(ln("quantity")).alias("y"))
        .join(products, "product_id")
        .filter("2 * unit_price >= cout_unitaire AND unit_price <= 2 * cout_unitaire")
        .withColumn("x", expr("ln(double(unit_price) / double(cout_unitaire))"))
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("line_count"),
            expr("sum(n * x) / sum(n) AS mean_x"),
            expr("sum(n * y) / sum(n) AS mean_y"),
            expr("sum(n * x * x) / sum(n) AS mean_xx"),
            expr("sum(n * x * y) / sum(n) AS mean_xy"),
            expr("max(unit_price) >= 1.05 * min(unit_price) AS varied"),
        )
        .filter(f"line_count >= {min_lines} AND varied")
        .withColumn(
            "slope", expr("(mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x)")
        )
        .selectExpr(
            "product_id",
            "line_count",
            "exp(mean_y - slope * mean_x) AS base_quantity",
            "pow(0.9D, slope) AS discount_factor",
        )
    )


def aggregate_monthly_demand(
    feed: DataFrame, products: DataFrame, target_month: date
) -> DataFrame:
    """Aggregate demand per catalogue product and ``month``, an offset from ``target_month`` (month 0)."""
    month_offset_expr = f"(year(commande_date) - {target_month.year}) * 12 + month(commande_date) - {target_month.month} AS month"
    return checkpoint(
        _filter_demand_lines(feed)
        .groupBy("product_id", expr(month_offset_expr))
        .agg(
            F.sum("quantity").alias("units"),
            count("*").alias("lines"),
            F.sum(ln("quantity")).alias("log_units"),
        )
        .filter("month <= 0")
        .join(products, "product_id", "left_semi")
    )


@dataclass(frozen=True)
class DemandModel(JsonModelMixin):
    """Forecasts next month's demand as the smoothed order line count times the typical line quantity.

    The line quantity is a geometric mean, which is robust to outliers such as 100x data entry errors.
    Monthly weights decay exponentially by a factor of ``decay``. ``shrink`` is subtracted from the
    line count because a rarely ordered product will most likely have no orders, and ``scale``
    corrects the downward bias from the geometric mean and the shrinkage.
    """

    decay: float = 0.7
    shrink: float = 0.0
    scale: float = 1.0

    @classmethod
    def fit(cls, monthly_demand: DataFrame, backtest_months: int = 3) -> "DemandModel":
        """Grid search for the parameters with the lowest absolute error in the ``backtest_months`` before month 0.

        Each of these months is forecast from the full history before it (expanding window).
        """
        rates_df = _compute_demand_rates(
            monthly_demand, range(-backtest_months, 0), _PARAM_GRID["decay"]
        )
        best_params = (
            rates_df.withColumn("shrink", explode(lit(_PARAM_GRID["shrink"])))
            .withColumn("scale", explode(lit(_PARAM_GRID["scale"])))
            .groupBy(*_PARAM_GRID)
            .agg(expr(f"sum(abs(actual - {_FORECAST_EXPR})) AS error"))
            .orderBy("error", *_PARAM_GRID)
            .first()
        )
        return (
            cls(best_params.decay, best_params.shrink, best_params.scale)
            if best_params
            else cls()
        )

    def forecast(self, monthly_demand: DataFrame) -> DataFrame:
        """Return ``forecast_units`` for month 0 for each product with prior demand."""
        return (
            _compute_demand_rates(monthly_demand, [0], [self.decay])
            .withColumns({"shrink": lit(self.shrink), "scale": lit(self.scale)})
            .selectExpr("product_id", f"{_FORECAST_EXPR} AS forecast_units")
        )


def _compute_demand_rates(
    monthly_demand: DataFrame, target_months: Iterable[int], decays: list[float]
) -> DataFrame:
    """Compute ``line_rate`` and ``line_size`` from prior months, plus ``actual`` demand, per product, target and decay."""
    prior_months_filter = "FILTER (WHERE month < target)"
    return (
        monthly_demand.filter("month < 0")
        .withColumn("target", explode(lit(list(target_months))))
        .filter("month <= target")
        .withColumn("decay", explode(lit(decays)))
        .groupBy("product_id", "target", "decay")
        .agg(
            expr(
                f"sum(lines * (1 - decay) * pow(decay, target - month - 1)) {prior_months_filter} AS weighted"
            ),
            expr(
                f"nvl(exp(sum(log_units) {prior_months_filter} / sum(lines) {prior_months_filter}), 0) AS line_size"
            ),
            expr("sum(if(month = target, units, 0)) AS actual"),
        )
        .withColumn("line_rate", expr("nvl(weighted, 0)"))
    )


def backtest(
    model: DemandModel, monthly_demand: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's forecast for month 0 with its actual demand in that month and the previous one."""
    actuals_df = monthly_demand.groupBy("product_id").agg(
        expr("sum(if(month = -1, units, 0)) AS previous_units"),
        expr("sum(if(month = 0, units, 0)) AS actual_units"),
    )
    return (
        products.select("product_id")
        .join(actuals_df, "product_id", "left")
        .join(model.forecast(monthly_demand), "product_id", "left")
        .fillna(0)
    )


def sum_absolute_errors(forecasts: DataFrame) -> tuple[float, float]:
    """Return the total absolute error of the forecast and of a naive previous-month baseline."""
    error_exprs = (
        f"nvl(sum(abs(actual_units - {prediction_col})), 0D)"
        for prediction_col in ("forecast_units", "previous_units")
    )
    return tuple(forecasts.selectExpr(*error_exprs).first())
