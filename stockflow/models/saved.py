"""JSON persistence for models with a small number of parameters."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from stockflow import storage


@dataclass(frozen=True)
class JsonModelMixin:
    """Mixin that saves a model's fields to a single JSON file in a new directory and loads them back."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**storage.read_json(spark, f"{path}/model.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json_atomic(spark, f"{path}/model.json", asdict(self))
