"""Test that the range refresh avoids unnecessary shuffles of the batch and handles null and duplicate keys."""

import pytest

from stockflow.errors import ValidationError
from stockflow.operators import joins
from stockflow.schema import LINES, REGIONS
from stockflow.warehouse import loads
from stockflow.warehouse.store import Transaction
from tests.support import frame, settings, to_sorted_tuples


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few_kept", [True, False])
def test_batch_is_shuffled_only_when_retained_rows_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, few_kept
):
    existing_rows = [
        (None, "no key"),
        (-1, None),
        (2, "kept"),
        (2, "kept twice"),
        (7, "old"),
    ]
    plans, original_replace = [], Transaction.replace

    def replace_spy(txn, name, df):
        plans.append(get_physical_plan(df))
        return original_replace(txn, name, df)

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3 if few_kept else 2)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), warehouse.transaction() as txn:
        txn.append(REGIONS.name, frame(spark, REGIONS.columns, existing_rows))
        batch_df = frame(spark, REGIONS.columns, [(1, None), (2, "new"), (8, "new")])
        assert loads.refresh_above(txn, REGIONS, batch_df, limit=3) == (2, 1)
    assert to_sorted_tuples(warehouse.read(REGIONS)) == [
        (-1, None),
        (1, None),
        (2, "kept"),
        (2, "kept twice"),
        (8, "new"),
    ]
    assert ("Exchange hashpartitioning" not in plans[0]) == few_kept


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_explicit_batch_keys_must_be_unique_and_non_null(spark, warehouse, keys):
    batch_df = frame(spark, REGIONS.columns, [(key, "a") for key in keys])
    with pytest.raises(ValidationError), warehouse.transaction() as txn:
        loads.refresh_above(
            txn, REGIONS, batch_df, limit=0, keys=batch_df.select(REGIONS.key)
        )
