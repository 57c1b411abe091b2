"""Table profiling: schema, null and distinct counts, and sample rows."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from stockflow.errors import MissingInputError
from stockflow.operators.columns import create_empty_df, union_by_name, compute_metrics
from stockflow.schema import quoted
from stockflow.session import run_parallel_by_name

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = {
    "table_name": "string",
    "column_no": "int",
    "column_name": "string",
    "data_type": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "distinct_count": "bigint",
}


def log_preview(df: DataFrame, table_name: str, size: int = 3) -> None:
    """Log the first ``size`` rows of a table."""
    for row in df.take(size):
        log.info("%s: %s", table_name, row.asDict())


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column, with its data type and exact row, null and distinct counts."""
    row_count = count("*")
    metrics = [
        (
            table_name,
            position,
            name,
            data_type,
            row_count,
            expr(f"count(*) - count({quoted(name)})"),
            expr(f"count(DISTINCT {quoted(name)})"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return compute_metrics(df, list(_PROFILE_SCHEMA), metrics)


def profile_tables(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Profile and preview each table. Missing tables are logged and skipped."""

    def read_and_profile(name: str) -> DataFrame:
        try:
            df = readers[name]()
        except MissingInputError as error:
            log.warning("cannot profile %s: %s", name, error)
            return create_empty_df(spark, _PROFILE_SCHEMA)
        log_preview(df, name)
        return profile_table(df, name)

    profiles = run_parallel_by_name(
        spark, {name: partial(read_and_profile, name) for name in readers}
    )
    return union_by_name([create_empty_df(spark, _PROFILE_SCHEMA), *profiles.values()])
