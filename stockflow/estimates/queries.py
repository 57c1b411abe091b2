"""Named approximate queries over a dataset. Sketches and samples are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.dataset import Dataset
from stockflow.estimates import audit, key_filter, sketches
from stockflow.storage import new_scratch_path

RANGE_SUMMARIES = "RangeSummaries"


def approx_orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders per product."""
    return sketches.estimate_orders_per_product(Dataset(spark, data_dir)["order_feed"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return sketches.estimate_order_value_quantiles(
        Dataset(spark, data_dir)["order_feed"]
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that appear on at least half a percent of order lines."""
    return sketches.find_frequent_products(Dataset(spark, data_dir)["order_feed"])


def approx_range_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per region and month, then merge them to estimate distinct products per region."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    with warehouse.transaction() as txn:
        txn.append(
            RANGE_SUMMARIES,
            sketches.build_product_sketches(
                dataset["order_feed"], dataset["src_revendeur"]
            ),
        )
    return sketches.estimate_distinct_products(warehouse.read(RANGE_SUMMARIES))


def sample_orders_for_audit(
    spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = 0
) -> DataFrame:
    """Export a deterministic sample of each reseller's stored orders, and return the sampled orders."""
    dataset = Dataset(spark, data_dir)
    return audit.export_audit_sample(
        dataset["wh_commandes"], dataset["wh_lignes"], dataset.exporter(), rate, seed
    )


def screen_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored order keys, and check the feed's orders against it."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "order-filter")
    key_filter.build_stored_order_filter(dataset["wh_commandes"]).save(path)
    return key_filter.flag_possibly_stored_orders(
        dataset["order_feed"], key_filter.KeyFilter.load(spark, path)
    )
