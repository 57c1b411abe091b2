"""Pack document pieces into fixed-length training sequences with little padding.

Layouts are computed from the length histogram (see :mod:`stockflow.llm.layouts`). Pieces are then
ranked by descending length, and the rank alone determines a piece's sequence. This avoids skew from
common lengths, and the token ids are shuffled only once.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from stockflow.llm.layouts import best_fit_decreasing, find_exact_fit_layouts
from stockflow.llm.tokens import Vocabulary
from stockflow.operators.ordering import number_rows
from stockflow.storage import stored

_RUN_COLUMNS = ("bin", "first_rank", "piece_count", "first_sequence", "per_sequence")


def pack_pieces(
    pieces: DataFrame, max_seq_len: int, max_depth: int = 4, num_bins: int = 256
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``max_seq_len``; any other
    length raises ValueError. Extra columns are passed through, and duplicate pieces are each packed.
    The least-squares fit combines up to ``max_depth`` lengths, rounded up into ``num_bins`` bins. The
    remaining pieces are packed greedily by exact length, with no depth limit.
    """
    stored_pieces = stored(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("piece")),
        "pieces",
    )
    stored_pieces = stored_pieces.selectExpr(
        "piece", "xxhash64(_metadata.file_name) AS file", "_metadata.row_index AS row"
    )
    keys = stored_pieces.select(
        "file", "row", "piece.doc_id", "piece.start", "piece.length"
    )

    histogram = dict(
        keys.groupBy(when(col("length").between(1, max_seq_len), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not from 1 to {max_seq_len} ids long"
        )
    bin_width = -(-max_seq_len // num_bins)
    runs = [
        dict(zip(_RUN_COLUMNS, run))
        for run in _iter_rank_runs(histogram, max_seq_len, bin_width, max_depth)
    ]
    runs = pa.Table.from_pylist(
        runs, pa.schema((name, pa.int64()) for name in _RUN_COLUMNS)
    )

    ranked = number_rows(
        keys.withColumn("room", max_seq_len - col("length")),
        ["room", "doc_id", "start", "file", "row"],
        "rank",
    ).withColumn("bin", ceil(col("length") / bin_width))
    # Safe to broadcast: there are only a few runs per length, and lengths are bounded by max_seq_len.
    assigned = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(runs)), "bin"
    ).filter("rank >= first_rank AND rank < first_rank + piece_count")
    sequence_window = Window.partitionBy("sequence_id").orderBy("rank")
    placements = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    ).select(
        "file",
        "row",
        "sequence_id",
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )
    return stored_pieces.join(placements, ["file", "row"]).select(
        "piece.*", "sequence_id", "offset"
    )


def _iter_rank_runs(
    histogram: Mapping[int, int], max_seq_len: int, bin_width: int, max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Split the one-based ranks into contiguous runs, one for each piece size in each layout."""

    def get_bin(length: int) -> int:
        return -(-length // bin_width)

    lengths = sorted(histogram, reverse=True)
    first_ranks = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    bin_counts, next_rank_by_bin = Counter(), {}
    for length in lengths:
        bin_counts[get_bin(length)] += histogram[length]
        next_rank_by_bin.setdefault(get_bin(length), first_ranks[length])

    next_sequence_id = 0
    for layout, num_sequences in find_exact_fit_layouts(
        bin_counts, max_seq_len // bin_width, max_depth
    ):
        for size, per_sequence in layout.items():
            yield size, next_rank_by_bin[
                size
            ], per_sequence * num_sequences, next_sequence_id, per_sequence
            next_rank_by_bin[size] += per_sequence * num_sequences
        next_sequence_id += num_sequences

    # The exact-fit layouts used the longest pieces in each bin, which need the least padding.
    next_rank_by_length = {
        length: max(first_ranks[length], next_rank_by_bin[get_bin(length)])
        for length in lengths
    }
    remaining = {
        length: max(
            first_ranks[length] + histogram[length] - next_rank_by_length[length], 0
        )
        for length in lengths
    }
    for layout, num_sequences in best_fit_decreasing(remaining, max_seq_len):
        for length, per_sequence in layout.items():
            yield get_bin(length), next_rank_by_length[
                length
            ], per_sequence * num_sequences, next_sequence_id, per_sequence
            next_rank_by_length[length] += per_sequence * num_sequences
        next_sequence_id += num_sequences


def assemble_sequences(
    packed: DataFrame, vocabulary: Vocabulary, max_seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` as bytes, unpadded ``length`` and ordered ``pieces``.

    Each sequence is padded to ``max_seq_len`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("members"), F.sum("length").alias("length")
    )
    ids = aggregate(
        "members.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    bytes_per_id = vocabulary.id_type.itemsize
    padded_ids = rpad(
        ids, max_seq_len * bytes_per_id, lit(pad_id.to_bytes(bytes_per_id, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("length") == 1, ids).otherwise(padded_ids).alias("ids"),
        "length",
        transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
