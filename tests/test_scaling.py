"""Test the physical plan properties that jobs rely on to scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stockflow.dataset import Dataset
from stockflow.inventory.balances import running_balance
from stockflow.operators.joins import join_aggregate, filter_to_key_range
from stockflow.quality.constraints import drop_orphans
from stockflow.sales.queries import top_products_by_region
from stockflow.schema import LINES, MOVEMENTS, ORDER_FEED_SCHEMA, ORDERS, PRODUCTS
from stockflow.session import apply_scale_settings
from stockflow.storage import checkpoint, new_scratch_path
from stockflow.streaming.runner import read_stream, run_stream
from stockflow.transforms.orders import ORDER_TIME_KEY, feed_lines
from stockflow.warehouse.catalog import KEY_BUCKETS_SETTING
from stockflow.warehouse.loads import append_new_keys, filter_new_rows
from stockflow.warehouse.queries import load_new_keys
from stockflow.warehouse.store import Warehouse
from tests.support import column, frame, settings, write_dataset

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed_ledger(spark):
    """Return a ledger in which one product has a third of the movements, all with the same timestamp."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id AS mouvement_id",
        "if(id % 3 = 0, 7, id % 1000) AS produit_id",
        "TIMESTAMP_NTZ '2024-01-01' AS date_mouvement",
        "xxhash64(id) % 9 AS quantite",
    )


def test_top_products_are_limited_before_shuffle(spark, awkward_dir, final_plan):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        final_plan(top_products_by_region(spark, awkward_dir)),
    )


def test_running_balance_splits_skewed_key_across_partitions(spark, skewed_ledger):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        balances_df = running_balance(skewed_ledger).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            row[1]
            for row in balances_df.filter("produit_id = 7")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_join_aggregate_uses_skew_join_for_hot_key(spark, skewed_ledger, final_plan):
    counts_df = skewed_ledger.groupBy("produit_id").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in final_plan(
            join_aggregate(skewed_ledger, counts_df, ["produit_id"])
        )


def test_load_new_keys_uses_skew_join_for_hot_production_id(
    spark, tmp_path, final_plan
):
    data_dir = write_dataset(tmp_path / "data", {})
    existing_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS production_id", "xxhash64(id) AS product_id"
    )
    existing_df.write.mode("overwrite").parquet(f"{data_dir}/wh_productions.parquet")
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in final_plan(load_new_keys(spark, data_dir))


def test_catalog_table_read_prunes_month_partitions(spark, warehouse, final_plan):
    rows = [(1, "A", "2024-01-05", 1), (2, "B", "2024-02-05", 1), (3, "C", None, 1)]
    with warehouse.transaction() as txn:
        txn.ensure(ORDERS)
        txn.append(ORDERS.name, frame(spark, ORDERS.columns, rows))
    pruned_df = (
        Warehouse(spark, warehouse.root).tables().read(ORDERS, [date(2024, 2, 1), None])
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = final_plan(pruned_df)
    assert re.search(
        r"spark_catalog\S+commandes.*PartitionFilters: .*by_month#\d+ IN \(2024-02-01,undated\)",
        plan,
    )
    assert "(2 paths)" in plan and column(pruned_df, "commande_id") == [2, 3]


def test_filter_new_rows_does_not_shuffle_bucketed_table(spark, warehouse, final_plan):
    def make_products(start, end):
        return PRODUCTS.conform(spark.range(start, end).toDF(PRODUCTS.key))

    with settings(
        spark, {KEY_BUCKETS_SETTING: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        with warehouse.transaction() as txn:
            counts = [
                append_new_keys(txn, PRODUCTS, make_products(start, start + 500))
                for start in (0, 400)
            ]
        new_df = filter_new_rows(
            warehouse.tables(), PRODUCTS, make_products(890, 905).distinct()
        )
        plan = final_plan(new_df)
    assert counts == [(500, 0), (400, 100)] and column(new_df, PRODUCTS.key) == list(
        range(900, 905)
    )
    batch_plan, table_plan = re.split(r"Range \(890", plan)
    assert (
        "Exchange" in batch_plan
        and "Exchange" not in table_plan
        and "Bucketed: true" in table_plan
    )
    assert len(warehouse.read(PRODUCTS).inputFiles()) == 6


def test_filter_new_rows_skips_existing_lines_below_batch_key_range(
    spark, warehouse, final_plan
):
    existing_df, batch_df = (
        LINES.conform(spark.range(*bounds).toDF(LINES.key))
        for bounds in ((0, 100), (99, 102))
    )
    with warehouse.transaction() as txn:
        append_new_keys(txn, LINES, existing_df)
    new_df = filter_new_rows(warehouse.tables(), LINES, batch_df)
    assert column(new_df, LINES.key) == [
        100,
        101,
    ] and "GreaterThanOrEqual(ligne_id,99)" in final_plan(new_df)


def test_batch_key_range_is_pushed_down_to_table_scan(spark, awkward_dir, final_plan):
    existing_df = Dataset(spark, awkward_dir)["wh_lignes"]
    plan = final_plan(
        filter_to_key_range(existing_df, spark.range(5, 8).toDF("ligne_id"))
    )
    assert (
        "[Or(And(GreaterThanOrEqual(ligne_id,5),LessThanOrEqual(ligne_id,7)),IsNull(ligne_id))]"
        in plan
    )


@pytest.mark.parametrize("aggregated", [False, True])
def test_micro_batches_use_adaptive_query_execution(
    spark, awkward_dir, warehouse, final_plan, aggregated
):
    stream_df = read_stream(
        spark, Dataset(spark, awkward_dir).path("wh_mouvements"), MOVEMENTS.columns
    )
    plans = []

    def capture_plan(_, batch_df):
        plans.append(
            final_plan(checkpoint(batch_df).groupBy(col("produit_id") + 1).count())
        )

    run_stream(
        stream_df.groupBy("produit_id").count() if aggregated else stream_df,
        warehouse,
        "plans",
        capture_plan,
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_external_session_forces_skew_join_unless_explicitly_disabled(spark):
    external_session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    external_session.conf.unset(conf_key)
    assert apply_scale_settings(external_session).conf.get(conf_key) == "true"
    external_session.conf.set(conf_key, "false")
    assert apply_scale_settings(external_session).conf.get(conf_key) == "false"


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_drop_orphans_avoids_shuffle_when_orphans_are_few(spark, final_plan):
    df = spark.range(100).selectExpr("id", "nullif(id % 10, 0) AS parent")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        valid_df = drop_orphans(df, "parent", spark.range(9))
        assert "Exchange hashpartitioning" not in final_plan(valid_df)
    assert column(valid_df, "id") == [n for n in range(100) if n % 10 != 9]
