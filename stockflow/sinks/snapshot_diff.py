"""Diff two warehouse snapshots to find the keys that a load added, removed, changed or duplicated."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from stockflow.operators.columns import create_empty_df, union_by_name
from stockflow.operators.joins import join_null_safe
from stockflow.schema import quoted
from stockflow.session import run_parallel_by_name
from stockflow.sinks.snapshot import read_snapshot
from stockflow.storage import checkpoint
from stockflow.warehouse.store import to_folder_name

log = logging.getLogger(__name__)

_FINDINGS_SCHEMA = {
    "table_name": "string",
    "row_key": "string",
    "finding": "string",
    "changed_columns": "string",
    "old_rows": "bigint",
    "new_rows": "bigint",
}


class SnapshotDiff(NamedTuple):
    """The differences between two snapshots.

    ``findings`` has one row per table and differing key, and ``counts`` totals them by table and finding.
    ``only_old`` and ``only_new`` list the tables and columns (as ``table.column``) present on only one side.
    """

    findings: DataFrame
    counts: dict[tuple[str, str], int]
    only_old: list[str]
    only_new: list[str]


def diff_snapshots(
    spark: SparkSession, old: str, new: str, output: str
) -> SnapshotDiff:
    """Compare the tables and columns common to both snapshots, using the first common column as the key.

    A key is reported as ``added`` or ``removed`` if it exists on only one side, ``changed`` if its distinct
    rows differ, and ``copies`` if only their duplicate counts differ. Comparisons are exact and null-safe.
    Rows for differing keys are written to ``<output>/<table>/old`` and ``new``, which must not already exist.
    """
    old_tables = read_snapshot(spark, old)
    new_tables = read_snapshot(spark, new)
    diff_actions = {
        name: partial(
            _diff_table,
            name,
            old_df,
            new_tables[name],
            f"{output}/{to_folder_name(name)}",
        )
        for name, old_df in old_tables.items()
        if name in new_tables and set(old_df.columns) & set(new_tables[name].columns)
    }
    findings_df = union_by_name(
        [
            create_empty_df(spark, _FINDINGS_SCHEMA),
            *run_parallel_by_name(spark, diff_actions).values(),
        ]
    )
    finding_counts = sorted(
        findings_df.groupBy("table_name", "finding").count().collect()
    )
    diff = SnapshotDiff(
        findings_df,
        {row[:2]: row[2] for row in finding_counts},
        _find_missing_tables_and_columns(old_tables, new_tables),
        _find_missing_tables_and_columns(new_tables, old_tables),
    )
    log.info(
        "keys by table and finding: %s; only in the old snapshot: %s; only in the new one: %s",
        *diff[1:],
    )
    return diff


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``row_key``, ``finding``, ``changed_columns`` and row counts of each key that differs.

    Both inputs must have the same columns. Identical rows are counted before aggregating by key, so
    the rows of a hot key are never collected in a single task.
    """
    aliases = [f"value_{position}" for position in range(len(old.columns))]
    tagged_dfs = (
        df.toDF(*aliases).withColumn("is_old", lit(is_old))
        for df, is_old in ((old, True), (new, False))
    )
    row_versions = union_by_name(tagged_dfs).groupBy(*aliases)
    row_versions = row_versions.agg(
        expr("count_if(is_old) AS old_rows"), expr("count_if(NOT is_old) AS new_rows")
    )
    changed_column_exprs = (
        when(
            expr(
                f"min({alias}) != max({alias}) OR count({alias}) NOT IN (0, count(*))"
            ),
            name,
        )
        for alias, name in zip(aliases, old.columns)
    )
    return (
        row_versions.groupBy(col(aliases[0]).alias("row_key"))
        .agg(
            expr(
                """CASE WHEN sum(old_rows) = 0 THEN 'added' WHEN sum(new_rows) = 0 THEN 'removed'
                           WHEN bool_or(old_rows = 0 OR new_rows = 0) THEN 'changed'
                           WHEN bool_or(old_rows != new_rows) THEN 'copies' END AS finding"""
            ),
            concat_ws(",", *changed_column_exprs).alias("changed_columns"),
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
        )
        .filter("finding IS NOT NULL")
        .withColumn(
            "changed_columns", expr("if(finding = 'changed', changed_columns, NULL)")
        )
    )


def _diff_table(name: str, old: DataFrame, new: DataFrame, output: str) -> DataFrame:
    """Diff one table and write the rows of differing keys. Columns whose type changed are compared as strings."""
    new_types = dict(new.dtypes)
    common_columns = [
        col(quoted(column))
        .cast(old_type if old_type == new_types[column] else "string")
        .alias(column)
        for column, old_type in old.dtypes
        if column in new_types
    ]
    findings_df = checkpoint(
        diff_rows(old.select(*common_columns), new.select(*common_columns))
    )
    diff_keys_df = findings_df.selectExpr("row_key AS _key")
    for side, df in (("old", old), ("new", new)):
        affected_df = join_null_safe(
            df.withColumn("_key", common_columns[0]),
            diff_keys_df,
            ["_key"],
            "left_semi",
        )
        affected_df.drop("_key").write.parquet(f"{output}/{side}")
    return findings_df.withColumns(
        {"table_name": lit(name), "row_key": col("row_key").cast("string")}
    )


def _find_missing_tables_and_columns(
    tables: dict[str, DataFrame], other_tables: dict[str, DataFrame]
) -> list[str]:
    missing = [name for name in tables if name not in other_tables]
    for name in (name for name in tables if name in other_tables):
        missing += [
            f"{name}.{column}"
            for column in tables[name].columns
            if column not in other_tables[name].columns
        ]
    return missing
