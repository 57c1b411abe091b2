"""Test that joins preserve all rows and distribute skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stockflow.llm import tables
from tests.support import settings, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 500 END AS key"
    )
    return df, df.groupBy("key").agg(
        F.count("*").alias("members"), F.min("id").alias("first")
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = tables.join_salted(*skewed, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        partition_row_counts = [
            count
            for _, count in joined_df.filter("first = 0")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_row_counts) == 2000 and max(partition_row_counts) < 1000


def test_broadcast_and_salted_joins_return_same_rows(skewed, monkeypatch):
    broadcast_rows = to_sorted_tuples(
        tables.broadcast_or_salted_join(*skewed, ["key"], "id")
    )
    monkeypatch.setattr(tables, "MAX_BROADCAST_CELLS", 0)
    assert (
        to_sorted_tuples(tables.broadcast_or_salted_join(*skewed, ["key"], "id"))
        == broadcast_rows
    )
