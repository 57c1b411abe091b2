"""Table-level checks for constraints that a database would enforce but Parquet does not."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stockflow.errors import ValidationError
from stockflow.operators.columns import (
    clean_text,
    create_empty_df,
    filled,
    compute_metrics,
)
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.joins import broadcast_if_small
from stockflow.schema import Rule
from stockflow.storage import checkpoint

log = logging.getLogger(__name__)

_VIOLATIONS_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "rule_name": "string",
    "violations": "bigint",
}


def require_columns(
    df: DataFrame, table_name: str, required_columns: Iterable[str]
) -> None:
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise ValidationError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def compute_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the counts of all rows, null keys, and duplicates beyond the first row per key.

    Bigint keys are counted in 64-bit bitmaps, which minimises the shuffle for sequential IDs.
    """
    if dict(df.dtypes)[key] == "bigint":
        group_expr = f"shiftright({key}, 6)"
        distinct_count_expr = f"bit_count(bit_or(shiftleft(1L, int({key} & 63))))"
    else:
        group_expr, distinct_count_expr = key, "1"
    return (
        df.groupBy(expr(f"{group_expr} AS _group"))
        .agg(expr("count(*) AS copies"), expr(f"{distinct_count_expr} AS keys"))
        .selectExpr(
            "nvl(sum(copies), 0) AS row_count",
            "nvl(sum(copies) FILTER (WHERE _group IS NULL), 0) AS null_keys",
            "nvl(sum(copies - keys) FILTER (WHERE _group IS NOT NULL), 0) AS surplus_rows",
        )
    )


def build_key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return the key counts with a ``verdict``: ``fail`` for null keys, ``warn`` for duplicates, otherwise ``ok``."""
    return compute_key_counts(df, key).select(
        lit(table_name).alias("table_name"),
        lit(key).alias("key_column"),
        "*",
        expr("""CASE WHEN null_keys > 0 THEN 'fail' WHEN surplus_rows > 0 THEN 'warn'
                    ELSE 'ok' END AS verdict"""),
    )


def require_unique_key(df: DataFrame, table_name: str, key: str) -> int:
    """Raise ``ValidationError`` unless ``key`` is unique and non-null. Returns the row count."""
    row_count, null_key_count, duplicate_count = compute_key_counts(df, key).first()
    if null_key_count or duplicate_count:
        raise ValidationError(
            f"{table_name}.{key} has {null_key_count} nulls and {duplicate_count} repeats"
        )
    return row_count


class ValidationResult(NamedTuple):
    rows: DataFrame
    row_count: int
    surplus_rows: int
    without_key: DataFrame


def validate(
    df: DataFrame,
    table_name: str,
    required_columns: Iterable[str],
    key: str,
    order_column: str | None = None,
    strict: bool = True,
    verbatim_columns: Sequence[str] = (),
) -> ValidationResult:
    """Validate columns and keys, deduplicate by key keeping the first row, then clean the text columns.

    Cleaning runs last, so keys that differ only in padding are both kept. Null keys raise an error in
    strict mode and are returned separately otherwise. Without an ``order_column``, the row that sorts
    lowest is kept for each key. Text in ``verbatim_columns`` is not cleaned.
    """
    require_columns(df, table_name, [key, *required_columns])
    row_count, null_key_count, duplicate_count = compute_key_counts(df, key).first()
    if null_key_count and strict:
        raise ValidationError(f"{table_name}.{key} is null in {null_key_count} rows")
    valid_df = filled(df, key)
    if duplicate_count:
        log.warning(
            "%s: %d surplus rows for the key %s", table_name, duplicate_count, key
        )
        valid_df = deduplicate_keep_first(valid_df, [key], order_column)
    null_key_df = df.filter(col(key).isNull())
    return ValidationResult(
        clean_text(valid_df, verbatim_columns),
        row_count - null_key_count - duplicate_count,
        duplicate_count,
        null_key_df,
    )


def count_orphans_by_key(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Count the rows for each ``foreign_key`` value that is missing from ``parent_keys``. Nulls are ignored."""
    return (
        filled(df, foreign_key)
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("orphan_rows"))
        .join(parent_keys.toDF("missing_id"), "missing_id", "left_anti")
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the IDs from :func:`count_orphans_by_key`, checkpointed and marked for broadcast if small enough."""
    orphan_keys = checkpoint(
        count_orphans_by_key(df, foreign_key, parent_keys).select("missing_id")
    )
    return broadcast_if_small(orphan_keys, orphan_keys.count())


def drop_orphans(df: DataFrame, foreign_key: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``foreign_key`` is null or present in ``parent_keys``.

    Only distinct key values are joined to the parent. Orphan keys are broadcast if small enough, to avoid shuffling ``df``.
    """
    orphan_keys = checkpoint(
        count_orphans_by_key(df, foreign_key, parent_keys)
        .select("missing_id")
        .toDF("_missing")
    )
    return df.join(
        broadcast_if_small(orphan_keys, orphan_keys.count()),
        col(foreign_key) == col("_missing"),
        "left_anti",
    )


def require_referential_integrity(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> None:
    """Raise ``ValidationError`` if any row references a parent that does not exist."""
    orphans = count_orphans_by_key(df, foreign_key, parent_keys)
    orphan_count, example_key = orphans.agg(
        F.sum("orphan_rows"), F.min("missing_id")
    ).first()
    if orphan_count:
        raise ValidationError(
            f"{orphan_count} rows have an unknown {foreign_key}, such as {example_key}"
        )


def count_rule_violations(
    df: DataFrame, table_name: str, rules: Iterable[Rule]
) -> DataFrame:
    """Count the rows that violate each rule in a single scan. Rules guaranteed by the column type are skipped."""
    column_types = dict(df.dtypes)
    metrics = [
        (table_name, rule.column, rule.name, expr(f"count_if({rule.broken})"))
        for rule in rules
        if column_types[rule.column] != rule.implied_by
    ]
    if not metrics:
        return create_empty_df(df.sparkSession, _VIOLATIONS_SCHEMA)
    return compute_metrics(df, list(_VIOLATIONS_SCHEMA), metrics)
