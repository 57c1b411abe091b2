"""Helpers for mapping, casting and cleaning multiple columns at once."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, isnan, lit, struct, when

from stockflow.functions.text import strip
from stockflow.schema import Columns, quoted


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are optimised away."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def filled(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Select and rename the mapped columns that exist, in mapping order.

    Returns ``df`` unchanged if ``mapping`` is None, and an empty DataFrame if no mapped column exists.
    """
    if mapping is None:
        return df
    select_exprs = [
        f"{quoted(old)} AS {quoted(new)}"
        for old, new in mapping.items()
        if old in df.columns
    ]
    return df.selectExpr(*select_exprs) if select_exprs else df.select().limit(0)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since databases cannot store NaN."""
    return df.withColumns(
        {
            name: when(~isnan(quoted(name)), col(quoted(name)))
            for name in get_columns_by_type(df, "float", "double")
        }
    )


def clean_text(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Strip whitespace and replace nulls with empty strings in all string columns not in ``exclude``."""
    return df.withColumns(
        {
            name: strip(coalesce(quoted(name), lit("")))
            for name in get_columns_by_type(df, "string")
            if name not in exclude
        }
    )


def compute_metrics(
    df: DataFrame, output_columns: Sequence[str], metrics: Iterable[Sequence]
) -> DataFrame:
    """Compute multiple metrics in a single scan and return one row per metric.

    Each metric is a sequence of literals and aggregate expressions, one for each of ``output_columns``.
    """
    structs = [
        struct(
            *(value if isinstance(value, Column) else lit(value) for value in metric)
        )
        for metric in metrics
    ]
    return (
        df.agg(array(*structs).alias("facts"))
        .select(inline("facts"))
        .toDF(*output_columns)
    )
