"""Product segmentation by order behaviour, as a basis for stocking policies."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit, ln, stddev_pop

from stockflow.models.saved import JsonModelMixin
from stockflow.operators.columns import filled
from stockflow.storage import checkpoint

FEATURES = ("line_count", "mean_quantity", "mean_price")

# Below this, a log feature's standard deviation is rounding noise that scaling would amplify.
_MIN_STDDEV = 1e-9


def build_order_features(feed_df: DataFrame) -> DataFrame:
    """Compute the order line count, mean quantity and mean price for each product."""
    return checkpoint(
        filled(feed_df, "product_id")
        .filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            avg("quantity").alias("mean_quantity"),
            expr("double(sum(unit_price)) / count(*) AS mean_price"),
        )
    )


@dataclass(frozen=True)
class SegmentModel(JsonModelMixin):
    """K-means model over log-transformed, standardised order features."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_segments: int = 6, seed: int = 0
    ) -> "SegmentModel":
        row_count, means, stddevs = features_df.agg(
            count("*"),
            array(*(avg(ln(name)) for name in FEATURES)),
            array(*(stddev_pop(ln(name)) for name in FEATURES)),
        ).first()
        if not row_count:
            zeros = [0.0] * len(FEATURES)
            return cls(zeros, zeros, [zeros])
        train_df = features_df.select(
            array_to_vector(array(*_standardise_features(means, stddevs))).alias(
                "features"
            )
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(train_df)
        return cls(
            means, stddevs, [centre.tolist() for centre in model.clusterCenters()]
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the nearest cluster's index. Also works for unseen products."""
        scaled_cols = _standardise_features(self.means, self.spreads)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_cols, centre))
                for centre in self.centres
            )
        )
        return features_df.withColumn("distances", distances).selectExpr(
            *features_df.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment"
        )


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (ln(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
