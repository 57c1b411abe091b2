"""Gap-free row numbering and running totals without sorting a whole table or large group in one task.

A window function processes each window partition in a single task, which does not scale to global
row numbering or to a product that accounts for a third of the ledger. Instead, such rows are
range-partitioned into ordered slices. Each slice is processed independently, and a small table
with one row per slice supplies the offsets from the other slices.

Range partition boundaries are sampled and may change between evaluations, so sliced rows are
always checkpointed before they are reused.
"""

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from stockflow.functions.measures import zero_if_null
from stockflow.operators.joins import join_null_safe
from stockflow.session import get_shuffle_partitions
from stockflow.storage import checkpoint

# Groups with at most this many rows are too small to be worth splitting.
MIN_SPLIT_ROWS_SETTING = "spark.stockflow.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = "10000"

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above.
_ROW_BITS = 33

_SLICE_COLUMN = "_slice"
_GLOBAL_KEY_COLUMN = "_whole_table"


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add a column of consecutive row numbers from ``start``, in ascending ``order_by`` order.

    If ``order_by`` has no ties, the result is independent of the input partitioning.
    """
    indexed_df = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, monotonically_increasing_id())
    )
    partition_id_col = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id_col).count().collect())
    offsets = []
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(start - (partition_id << _ROW_BITS))
        start += partition_sizes.get(partition_id, 0)
    offset_col = from_json(lit(str(offsets)), "array<bigint>")[partition_id_col]
    return indexed_df.withColumn(name, col(name) + offset_col)


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    THROUGH = "the earlier rows and this one"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        sort_cols = (
            [desc(name) for name in order_by] if self is WindowFrame.AFTER else order_by
        )
        frame_end = Window.currentRow if self is WindowFrame.THROUGH else -1
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate. ``combine`` merges two partial results, either of which may be null."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running sum over ``frame``. An empty frame sums to 0."""
    return RunningAggregate(
        value,
        frame,
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def running_count(frame: WindowFrame = WindowFrame.THROUGH) -> RunningAggregate:
    return running_sum(lit(1), frame)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, frame, F.min, least)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, frame, F.max, greatest)


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group, for skew-safe running aggregates.

    ``order_by`` is ascending and must be unique within a group. If ``keys`` is empty, the whole
    table is one group. Group sizes are counted first, and only groups larger than the average
    shuffle partition are split into slices; all others use a regular window.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys) or [_GLOBAL_KEY_COLUMN]
        self._order_by = list(order_by)
        self._sliced = True
        null_slice_id = lit(None).cast("int")
        if not keys:
            self._rows = self._slice(rows.withColumn(_GLOBAL_KEY_COLUMN, lit(True)))
        elif (hot_keys_df := _find_hot_keys(rows, keys)) is None:
            self._rows = rows.withColumn(_SLICE_COLUMN, null_slice_id)
            self._sliced = False
        else:
            non_skewed_df = join_null_safe(
                rows, hot_keys_df, keys, "left_anti"
            ).withColumn(_SLICE_COLUMN, null_slice_id)
            self._rows = non_skewed_df.union(
                self._slice(join_null_safe(rows, hot_keys_df, keys, "left_semi"))
            )

    def accumulate(self, **aggs: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate. Subsequent calls may reference these columns."""
        df = self._rows
        slice_keys = [*self._keys, _SLICE_COLUMN]
        if self._sliced:
            # Safe to broadcast: one row per slice of a hot key, fewer than twice the shuffle partition count.
            df = join_null_safe(df, broadcast(self._carried(aggs)), slice_keys, "left")
        agg_cols = {
            name: agg.combine(
                agg.aggregate(agg.value).over(
                    agg.span.window(slice_keys, self._order_by)
                ),
                col(f"_carried_{name}") if self._sliced else lit(None),
            )
            for name, agg in aggs.items()
        }
        result = copy.copy(self)
        result._rows = df.withColumns(agg_cols).drop(
            *(f"_carried_{name}" for name in aggs)
        )
        return result

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN, _GLOBAL_KEY_COLUMN)

    def _slice(self, rows: DataFrame) -> DataFrame:
        partitioned_df = rows.repartitionByRange(*self._keys, *self._order_by)
        return checkpoint(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )

    def _carried(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the partial aggregates that each slice carries over from the other slices in its group."""
        slice_totals_df = (
            self._rows.filter(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        )
        carry_cols = []
        for name, agg in aggs.items():
            carry_frame = (
                WindowFrame.AFTER
                if agg.span is WindowFrame.AFTER
                else WindowFrame.BEFORE
            )
            carry_col = agg.aggregate(name).over(
                carry_frame.window(self._keys, [_SLICE_COLUMN])
            )
            carry_cols.append(carry_col.alias(f"_carried_{name}"))
        return slice_totals_df.select(*self._keys, _SLICE_COLUMN, *carry_cols)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates that do not depend on each other; see :class:`OrderedGroups`."""
    return OrderedGroups(rows, keys, order_by).accumulate(**aggs).rows()


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose row count exceeds the skew threshold, or None if there are none."""
    spark = rows.sparkSession
    group_sizes_df = rows.groupBy(*keys).agg(expr("count(*) AS _size"))
    row_count, max_group_size = group_sizes_df.selectExpr(
        "nvl(sum(_size), 0)", "nvl(max(_size), 0)"
    ).first()
    skew_threshold = max(
        row_count // get_shuffle_partitions(spark),
        int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, _DEFAULT_MIN_SPLIT_ROWS)),
    )
    if max_group_size <= skew_threshold:
        return None
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    return broadcast(
        checkpoint(group_sizes_df.filter(col("_size") > skew_threshold).select(*keys))
    )
