"""The sales analyses as named queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.sales import affinity, prices, revenue


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by region and month, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_rollup(dataset["order_feed"], dataset["src_revendeur"])


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each region."""
    dataset = Dataset(spark, data_dir)
    return revenue.top_products_by_region(
        dataset["order_feed"],
        dataset["src_revendeur"],
        dataset["src_region"],
        dataset["src_produit"],
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    dataset = Dataset(spark, data_dir)
    return revenue.abc_classes(dataset["order_feed"], dataset["src_produit"])


def reseller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reseller retention by first-order cohort."""
    dataset = Dataset(spark, data_dir)
    return revenue.reseller_cohorts(
        dataset["wh_commandes"], dataset["order_feed"], dataset["src_revendeur"]
    )


def reseller_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reseller's monthly spend with the catalogue value."""
    dataset = Dataset(spark, data_dir)
    return prices.compute_price_variance(
        dataset["order_feed"], dataset["src_revendeur"], dataset["src_produit"]
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history for each reseller and product."""
    return prices.price_periods(Dataset(spark, data_dir)["order_feed"])


def unusual_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with an outlier quantity or price, which suggests a data entry error."""
    return prices.find_outlier_lines(Dataset(spark, data_dir)["order_feed"])


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders."""
    return affinity.find_frequent_product_pairs(
        affinity.build_order_baskets(Dataset(spark, data_dir)["order_feed"])
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families based on their co-occurrence in orders."""
    return affinity.product_families(
        affinity.build_order_baskets(Dataset(spark, data_dir)["order_feed"])
    )


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two to four products."""
    return affinity.frequent_bundles(
        affinity.build_order_baskets(Dataset(spark, data_dir)["order_feed"])
    )
