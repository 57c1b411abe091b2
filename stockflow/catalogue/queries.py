"""Named catalogue deduplication queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.catalogue.duplicates import merge_duplicates
from stockflow.catalogue.similar import find_similar_names
from stockflow.dataset import Dataset


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's master id and the total quantity produced across its group of duplicates."""
    dataset = Dataset(spark, data_dir)
    return merge_duplicates(dataset["src_produit"], dataset["src_production"])


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products with near-duplicate names."""
    return find_similar_names(Dataset(spark, data_dir)["src_produit"])
