"""Test the data quality constraints checked before a load."""

import pytest

from stockflow.errors import ValidationError
from stockflow.quality import constraints
from stockflow.quality.queries import validate_order_headers
from stockflow.schema import PRODUCTS
from tests.support import frame, to_sorted_tuples

COLUMNS = {"place": "bigint", "key": "string", "note": "string"}


def test_validation_keeps_first_row_per_key_before_cleaning_text(spark):
    df = frame(
        spark,
        COLUMNS,
        [(1, "k", None), (2, "k", "b"), (3, "k", "c"), (4, " k", "\td ")],
    )
    result = constraints.validate(df, "t", ["note"], "key", "place")
    assert (result.row_count, result.surplus_rows) == (2, 2)
    assert to_sorted_tuples(result.rows) == [(1, "k", ""), (4, "k", "d")]


def test_validation_fails_on_missing_columns_and_null_keys(spark, awkward_dir):
    with pytest.raises(ValidationError, match="lacks the columns absent"):
        constraints.validate(frame(spark, COLUMNS, []), "t", ["absent"], "key")
    with pytest.raises(ValidationError, match="numero_commande is null"):
        validate_order_headers(spark, awkward_dir, strict=True)


def test_key_counts_are_exact_across_bigint_range(spark):
    keys = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1]
    df = frame(spark, {"key": "bigint"}, [(key,) for key in keys])
    assert to_sorted_tuples(constraints.compute_key_counts(df, "key")) == [(13, 2, 3)]


def test_orphan_rows_are_counted_dropped_or_raise(spark):
    child_df = frame(spark, {"parent": "bigint"}, [(None,), (0,), (0,), (1,)])
    parent_df = spark.range(1, 3)
    assert to_sorted_tuples(
        constraints.count_orphans_by_key(child_df, "parent", parent_df)
    ) == [(0, 2)]
    valid_df = constraints.drop_orphans(child_df, "parent", parent_df)
    assert to_sorted_tuples(valid_df) == [(None,), (1,)]
    constraints.require_referential_integrity(valid_df, "parent", parent_df)
    with pytest.raises(ValidationError, match="2 rows"):
        constraints.require_referential_integrity(child_df, "parent", parent_df)


def test_decimal_range_is_checked_when_not_enforced_by_column_type(spark):
    df = spark.sql(
        "SELECT 'a' AS nom_produit, explode(array(1e8, 99999999.99D, NULL)) AS prix_unitaire"
    )
    violations = to_sorted_tuples(
        constraints.count_rule_violations(df, "t", PRODUCTS.rules)
    )
    assert violations[-1] == ("t", "prix_unitaire", "decimal_range", 1)
