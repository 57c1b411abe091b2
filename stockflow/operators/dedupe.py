"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stockflow.schema import quoted


def deduplicate_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    position: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the lowest ``position`` per key, adding ``extra_aggs`` over all of the key's rows.

    Null keys compare equal. ``position`` must be non-null and unique within a key; if omitted, the
    row that sorts first is kept, whereas ``dropDuplicates`` would keep an arbitrary one. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    order_expr = quoted(position) if position else f"struct({', '.join(value_cols)})"
    agg_exprs = [expr(f"min_by({name}, {order_expr}) AS {name}") for name in value_cols]
    agg_exprs += [agg.alias(name) for name, agg in extra_aggs.items()]
    if not agg_exprs:
        return df.distinct()
    return (
        df.groupBy(*keys).agg(*agg_exprs).select(*map(quoted, df.columns), *extra_aggs)
    )
