"""Join helpers that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, isnull, lit

from stockflow.operators.columns import filled
from stockflow.schema import quoted

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    key_aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by the same keys.

    AQE only splits a skewed partition if both join sides come directly from a shuffle. In a plain
    join the aggregate does not, because it is already partitioned by the join keys. A null-safe join
    partitions differently, which forces another shuffle. Null keys still never match.
    """
    return join_null_safe(rows, filled(agg_df, *keys), keys, how)


def filter_to_key_range(target_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that, for every column of ``keys``, are null or within that column's min/max range.

    Apply before joining a large table to a small batch, so predicate pushdown can skip the other data.
    """
    bounds_df = keys.select(
        *(
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys.columns
        )
    )
    for (name, dtype), min_max in zip(keys.dtypes, bounds_df.first()):
        lower_bound, upper_bound = (lit(value).cast(dtype) for value in min_max)
        target_df = target_df.filter(
            col(name).between(lower_bound, upper_bound) | isnull(name)
        )
    return target_df


def flag_parent_exists(
    rows: DataFrame, foreign_key: str, parent_keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether ``foreign_key`` exists in ``parent_keys_df``, whose keys must be unique."""
    parents_df = parent_keys_df.toDF("_parent")
    return (
        rows.join(parents_df, expr(f"{quoted(foreign_key)} = _parent"), "left")
        .withColumn(flag_col, expr("_parent IS NOT NULL"))
        .drop("_parent")
    )
