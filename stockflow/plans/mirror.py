"""Mirror job: a raw copy of all source tables and the feed, for inspection before any rules are applied."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockflow.operators.columns import union_by_name, compute_metrics
from stockflow.plans import steps
from stockflow.schema import ORDER_COLUMNS, quoted
from stockflow.session import run_parallel_by_name
from stockflow.sinks.database import TextWidth, write_table
from stockflow.sources.csv_files import is_parquet_table, open_csv_files
from stockflow.sources.databases import open_source, open_target
from stockflow.sources.feeds import read_feed
from stockflow.sources.order_files import to_inferred_table
from stockflow.warehouse.loads import report_load
from stockflow.warehouse.store import Warehouse

FEED_TABLE = "csv_data"


def run(
    spark: SparkSession,
    source: str,
    feed_path: str,
    target: str,
    declared: bool = True,
    strictness: steps.Strictness = steps.Strictness(),
) -> steps.JobResult:
    """Append all source tables and the feed to the target unchanged. Each run adds a full copy.

    If ``declared`` is false, a CSV feed keeps its own columns and its schema is inferred.
    The report contains the row, distinct row and null cell counts of each target table.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tables:
        batches = _read_input_tables(
            spark,
            source,
            feed_path,
            partial(strictness.feed, tables) if declared else None,
        )
        row_counts = run_parallel_by_name(
            spark,
            {name: partial(tables.append, name, df) for name, df in batches.items()},
        )
    snapshot = warehouse.tables()
    return _build_job_result(
        {name: snapshot.read(name) for name in batches}, row_counts
    )


def mirror_to_database(
    spark: SparkSession,
    source: str,
    feed_path: str,
    database: str,
    load_name: str | None = None,
    replace: bool = False,
    text_width: TextWidth = "unlimited",
) -> steps.JobResult:
    """Copy the source tables and the feed to a relational database. A CSV feed keeps its own columns.

    Each table is appended to or overwritten in a single commit. Rerunning an interrupted load with the
    same ``load_name`` appends only to the tables that were not written yet.
    """
    batches = _read_input_tables(
        spark,
        source,
        feed_path,
        partial(read_feed, spark) if is_parquet_table(feed_path) else None,
    )
    target = open_target(spark, database)
    mode = "overwrite" if replace else "append"
    row_counts = {
        name: write_table(df, target, name, mode, text_width, load_name)
        for name, df in batches.items()
    }
    return _build_job_result(target.read_tables(batches), row_counts)


def _read_input_tables(
    spark: SparkSession,
    source: str,
    feed_path: str,
    feed_reader: Callable[[str], DataFrame] | None,
) -> dict[str, DataFrame]:
    tables = open_source(spark, source).read_tables()
    if feed_reader:
        return tables | {FEED_TABLE: feed_reader(feed_path).select(*ORDER_COLUMNS)}
    return tables | {FEED_TABLE: to_inferred_table(open_csv_files(spark, feed_path))}


def _build_job_result(
    target_tables: dict[str, DataFrame], row_counts: dict[str, int]
) -> steps.JobResult:
    return steps.JobResult(
        report=union_by_name(
            _compute_table_stats(df, name) for name, df in target_tables.items()
        ),
        loads={
            name: report_load(name, count, count) for name, count in row_counts.items()
        },
    )


def _compute_table_stats(df: DataFrame, table_name: str) -> DataFrame:
    columns = [quoted(name) for name in df.columns]
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in columns)
    count_exprs = (
        "nvl(sum(_copies), 0)",
        "count(*)",
        f"nvl(sum(_copies * ({null_count_expr})), 0)",
    )
    return compute_metrics(
        df.groupBy(*columns).agg(F.count("*").alias("_copies")),
        ["table_name", "row_count", "distinct_rows", "null_cells"],
        [(table_name, *map(expr, count_exprs))],
    )
