"""Feed split: normalise the order feed into a small relational model, with no other inputs."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from stockflow.operators.columns import union_by_name
from stockflow.plans import steps
from stockflow.quality.profile import log_preview
from stockflow.schema import ORDER_COLUMNS
from stockflow.session import run_parallel_by_name
from stockflow.transforms.orders import normalize_feed
from stockflow.warehouse.loads import report_load
from stockflow.warehouse.store import Warehouse


def run(
    spark: SparkSession,
    feed: str,
    target: str,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Overwrite the reseller, product, order and item tables, and report the union of their rows."""
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as txn:
        normalized_dfs = normalize_feed(strictness.feed(txn, feed))
        row_counts = run_parallel_by_name(
            spark,
            {
                name: partial(txn.replace, name, df)
                for name, df in normalized_dfs.items()
            },
        )
    snapshot = warehouse.tables()
    log_preview(snapshot.read("orders"), "orders", size=5)
    union_df = union_by_name(
        snapshot.read(name).withColumn("table_name", lit(name))
        for name in normalized_dfs
    )
    return steps.JobResult(
        report=union_df.select("table_name", *ORDER_COLUMNS),
        loads={
            name: report_load(name, count, count) for name, count in row_counts.items()
        },
        row_counts=row_counts,
    )
