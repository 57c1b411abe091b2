"""Joins that no large group can overload, and streaming rows through Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.operators.joins import join_null_safe
from stockflow.session import get_shuffle_partitions

# The most narrow rows, or array elements, that are ever broadcast.
MAX_BROADCAST_CELLS = 500_000

_SLICES_PER_TASK = 4
_BATCH_ROWS = 512


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count stored, narrow rows, and ask for a broadcast only if they are few."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_CELLS else rows


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join rows to facts about their groups, sharing each large group among several tasks.

    ``groups`` is stored, and its column ``members`` counts the rows that have the key. A group is
    cut by the hash of ``spread_by`` into slices well below one task's share. Null keys match.
    """
    total = groups.agg(F.sum("members")).first()[0] or 0
    slice_rows = (
        total // (_SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)) + 1
    )
    groups = groups.withColumn("_slices", ceil(col("members") / slice_rows)).drop(
        "members"
    )
    # There are fewer of these than slices, however many rows there are.
    large = broadcast(groups.where("_slices > 1").select(*keys, "_slices").distinct())
    salt = pmod(xxhash64(spread_by), coalesce("_slices", lit(1)))
    salted = (
        join_null_safe(rows, large, keys, "left")
        .withColumn("_salt", salt)
        .drop("_slices")
    )
    copies = groups.withColumn("_salt", expr("explode(sequence(0, _slices - 1))")).drop(
        "_slices"
    )
    return join_null_safe(salted, copies, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    cells: Column | None = None,
) -> DataFrame:
    """A left :func:`join_salted` for rows that are wide or many: they stay put if the groups are few.

    ``cells`` is the number of array elements in a row of ``groups``, if it has any.
    """
    size = groups.agg(count("*") if cells is None else F.sum(cells + 1)).first()[0] or 0
    if size <= MAX_BROADCAST_CELLS:
        return join_null_safe(rows, broadcast(groups.drop("members")), keys, "left")
    return join_salted(rows, groups, keys, spread_by)


def hash_sample_filter(key: Column, wanted: float, total: float) -> Column:
    """A repeatable filter that passes about ``wanted`` of ``total`` distinct keys, or all if they are fewer."""
    return shiftrightunsigned(xxhash64(key), 11) / 2.0**53 < wanted / max(total, 1)


def map_partition_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a Python generator, in small Arrow batches."""
    columns = StructType.fromDDL(schema)
    layout = to_arrow_schema(columns)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_ROWS).columns
                    )
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(work(unpack(batches)))
        while made := list(islice(results, _BATCH_ROWS)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*made), layout)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=layout)

    return rows.mapInArrow(run, columns)
