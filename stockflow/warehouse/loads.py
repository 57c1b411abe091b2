"""Load modes, which define how a batch is combined with a table's existing rows.

Plain append and overwrite are methods of :class:`~stockflow.warehouse.store.Transaction`.
Every mode here is idempotent: reloading the same batch leaves the table unchanged.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from stockflow.errors import ValidationError
from stockflow.operators.columns import filled
from stockflow.operators.dedupe import deduplicate_keep_first
from stockflow.operators.joins import broadcast_if_small, filter_to_key_range
from stockflow.quality.constraints import (
    drop_orphans,
    compute_key_counts,
    require_unique_key,
)
from stockflow.schema import TableSpec
from stockflow.storage import checkpoint
from stockflow.warehouse.catalog import Layout
from stockflow.warehouse.store import Tables, Transaction

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    inserted: int
    skipped: int = 0


def report_load(table: str, inserted_count: int, input_count: int) -> LoadCounts:
    counts = LoadCounts(inserted_count, input_count - inserted_count)
    log.info("%s: %d rows inserted, %d skipped", table, *counts)
    return counts


def filter_new_rows(tables: Tables, spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Return the batch rows whose key is not in the table. The batch's keys must not be heavily skewed.

    The batch is repartitioned to match the table's buckets, so the anti join shuffles only the
    batch and not the stored keys. Unbucketed tables have increasing keys, so only the batch's key
    range is read from them.
    """
    stored_key_dfs = [part.select(spec.key) for part in tables.parts(spec)]
    if tables.write_count(spec.name):
        if num_buckets := tables.layout(spec.name).buckets:
            batch = batch.repartition(num_buckets, spec.key)
        else:
            stored_key_dfs[0] = filter_to_key_range(
                stored_key_dfs[0], batch.select(spec.key)
            )
    for stored_keys in stored_key_dfs:
        batch = batch.join(stored_keys.distinct(), spec.key, "left_anti")
    return batch


def append_new_keys(
    tables: Transaction, spec: TableSpec, batch: DataFrame
) -> LoadCounts:
    """Append the rows whose key is not in the table. Existing rows are never updated.

    Like a primary key constraint, this fails before writing if a new key is null or duplicated.
    """
    tables.ensure(spec)
    df = spec.conform(batch)
    input_count, null_count, duplicate_count = compute_key_counts(df, spec.key).first()
    if null_count or duplicate_count:
        new_rows = checkpoint(
            filter_new_rows(
                tables, spec, deduplicate_keep_first(df, [spec.key], _copies=count("*"))
            )
        )
        if invalid_count := new_rows.filter(
            f"_copies > 1 OR {spec.key} IS NULL"
        ).count():
            raise ValidationError(
                f"{spec.name}: {invalid_count} new values of {spec.key} are null or repeat"
            )
    else:
        new_rows = filter_new_rows(tables, spec, df)
    return report_load(
        spec.name, tables.append(spec.name, spec.conform(new_rows)), input_count
    )


def insert_ignore(
    tables: Transaction,
    spec: TableSpec,
    batch: DataFrame,
    position: str | None = None,
    check_parents: bool = True,
) -> LoadCounts:
    """Insert valid rows, skipping null keys, orphans, existing keys and duplicates within the batch.

    Among the valid rows for a key, the one with the lowest ``position`` is kept. Without a position
    column the batch is unordered, so the row that sorts first by value is kept.
    """
    tables.ensure(spec, *spec.references.values())
    ordered_spec = spec.extended(**{position: "bigint"}) if position else spec
    df = ordered_spec.conform(batch)
    input_count, _, duplicate_count = compute_key_counts(df, spec.key).first()
    df = filled(df, spec.key)
    if check_parents:
        for foreign_key, parent in spec.references.items():
            df = drop_orphans(df, foreign_key, tables.read(parent).select(parent.key))
    if duplicate_count:
        df = deduplicate_keep_first(df, [spec.key], position)
    new_rows = filter_new_rows(tables, spec, spec.conform(df))
    return report_load(spec.name, tables.append(spec.name, new_rows), input_count)


def recreate(
    tables: Transaction, spec: TableSpec, batch: DataFrame, declared: bool = True
) -> LoadCounts:
    """Overwrite the table's data and schema, unless the batch is empty.

    An empty extract usually indicates an upstream failure, so it leaves an existing table unchanged.
    If ``declared`` is false, the table takes the batch's schema instead of the declared one.
    """
    df = spec.conform(batch) if declared else batch
    row_count = require_unique_key(df, spec.name, spec.key)
    if row_count or spec.name not in tables:
        tables.replace(spec.name, df, Layout.of(spec))
    return report_load(spec.name, row_count, row_count)


def refresh_above(
    tables: Transaction,
    spec: TableSpec,
    batch: DataFrame,
    limit: int,
    keys: DataFrame | None = None,
) -> LoadCounts:
    """Retain the existing rows with a key up to ``limit``, and replace all others with the batch.

    Retained rows take precedence on key conflicts. If the batch is expensive to compute, pass ``keys``,
    a DataFrame with exactly the same keys (such as the batch before a lookup), to validate instead.
    """
    tables.ensure(spec)
    batch = spec.conform(batch)
    input_count = require_unique_key(
        batch if keys is None else spec.conform(keys), spec.name, spec.key
    )
    retained_rows = tables.read(spec).filter(col(spec.key) <= limit)
    # Spark estimates the retained rows at the size of the full table, and would shuffle the batch for the join.
    retained_count = retained_rows.count()
    new_rows = batch.join(
        broadcast_if_small(retained_rows.select(spec.key), retained_count),
        spec.key,
        "left_anti",
    )
    row_count = tables.replace(
        spec.name, retained_rows.unionByName(new_rows, allowMissingColumns=True)
    )
    return report_load(spec.name, row_count - retained_count, input_count)


def upsert(tables: Transaction, spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Insert new keys, update changed rows and retain rows that are absent from the batch.

    Returns the merged rows with their ``outcome`` (inserted, updated, unchanged or kept) and, for
    updated rows, the ``previous`` values. The table is rewritten only if something changed.
    """
    tables.ensure(spec)
    batch = spec.conform(batch)
    require_unique_key(batch, spec.name, spec.key)
    existing_rows = tables.read(spec)
    value_struct = struct(*(name for name in spec.columns if name != spec.key))
    undeclared_columns = [
        name for name in existing_rows.columns if name not in spec.columns
    ]
    merged = checkpoint(
        existing_rows.select(spec.key, value_struct.alias("old"), *undeclared_columns)
        .join(batch.select(spec.key, value_struct.alias("new")), spec.key, "full")
        .selectExpr(
            "*",
            "nvl(new, old) AS merged",
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                    WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome""",
        )
        .selectExpr(
            spec.key,
            "merged.*",
            *undeclared_columns,
            "outcome",
            "if(outcome = 'updated', old, NULL) AS previous",
        )
    )
    outcome_counts = dict(merged.groupBy("outcome").count().collect())
    if outcome_counts.keys() & {"inserted", "updated"}:
        tables.replace(spec.name, merged.drop("outcome", "previous"))
    log.info("%s: %s", spec.name, outcome_counts)
    return merged
