"""Assemble the lines of CSV files into numbered records, supporting multiline cells.

Whether a line starts a record depends on every quote before it. But a line has only four possible
effects on the quote state: preserve it, toggle it, or force it to inside or outside quotes. The same
holds for a *section*, the lines of one input split. So each task aggregates its sections, and a window
over one row per section computes each section's initial state.

In most sections every line is one record. Those are numbered in place, without a shuffle.
Only sections with a blank line or a multiline cell need line-by-line state tracking.

A file that is already loaded as a single string skips all this and is split within its row.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    lag,
    last,
    lit,
    rtrim,
    shiftright,
    sort_array,
    struct,
    when,
)

from stockflow.functions.csv_text import ends_inside_quotes, split_lines, split_records
from stockflow.operators.joins import broadcast_if_small
from stockflow.sources.folders import LISTING_SCHEMA
from stockflow.storage import checkpoint, stored

# A split with more than 2**_SECTION_BITS lines is divided into several sections.
_SECTION_BITS = 20

_SECTION_KEY = ["file_path", "split_start", "section"]


class AssembledRecords(NamedTuple):
    """Assembled ``records``, keyed by ``file_path`` and ``record_no``, with the header as record 0.

    ``files`` has each file's ``records`` count and an ``unclosed`` flag for an unterminated quote, in which
    case it has no records. ``digests`` match for files with identical lines, regardless of split boundaries.
    """

    files: DataFrame
    records: DataFrame
    digests: DataFrame


def materialise_lines(lines: DataFrame) -> DataFrame:
    """Materialise lines with their quote flags, since a rescan could use different splits or see appended data."""
    line = col("line")
    derived_columns = {
        "section": shiftright("line_id", _SECTION_BITS),
        "blank": line.isin("\n", "\r\n", "\r"),
        # Prepend a newline so the first character is not mistaken for a byte order mark.
        "opens": line.contains('"') & ends_inside_quotes(concat(lit("\n"), line)),
        "closes": line.contains('"') & ~ends_inside_quotes(concat(lit('"'), line)),
    }
    return stored(lines.withColumns(derived_columns), "lines")


def assemble_records(lines: DataFrame) -> AssembledRecords:
    """Assemble numbered records from the output of :func:`materialise_lines`."""
    sections = checkpoint(_summarise_sections(lines))
    section_count, needs_line_tracking = sections.selectExpr(
        "count(*)", "bool_or(tangled)"
    ).first()
    maybe_broadcast = partial(broadcast_if_small, row_count=section_count)

    def get_section_lines(selected_sections: DataFrame, *columns: str) -> DataFrame:
        return lines.join(
            maybe_broadcast(selected_sections.select(*_SECTION_KEY, *columns)),
            _SECTION_KEY,
        )

    fragments = get_section_lines(
        sections.filter("NOT tangled AND NOT unclosed"), "first_line"
    ).selectExpr(
        *_SECTION_KEY,
        "line_id",
        "line",
        "line_id - first_line AS place",
        "true AS whole",
    )
    record_counts = sections.withColumn(
        "records", expr("if(tangled OR unclosed, 0, line_count)")
    )
    if needs_line_tracking:
        assigned_lines = stored(
            _assign_lines_to_records(
                get_section_lines(sections.filter("tangled"), "starts_open")
            ),
            "lines",
        )
        last_positions = assigned_lines.groupBy(*_SECTION_KEY).agg(
            F.max("place").alias("last_place")
        )
        record_counts = record_counts.join(
            last_positions, _SECTION_KEY, "left"
        ).withColumn("records", expr("nvl(last_place + 1, records)"))
        fragments = fragments.union(assigned_lines)
    record_counts = checkpoint(
        record_counts.withColumn(
            "before",
            F.sum("records").over(_cumulative_section_window()) - col("records"),
        )
    )
    fragments_with_offsets = fragments.join(
        maybe_broadcast(record_counts.select(*_SECTION_KEY, "before")), _SECTION_KEY
    )

    digest = _digest(
        "bit_xor(xxhash64({seed}, lines_before + line_id - first_line, line))"
    ).alias("digest")
    return AssembledRecords(
        record_counts.groupBy(*LISTING_SCHEMA, "unclosed").agg(
            F.sum("records").alias("records")
        ),
        _concat_record_fragments(
            fragments_with_offsets.withColumn("record_no", expr("before + place"))
        ),
        get_section_lines(sections, "lines_before", "first_line")
        .groupBy("file_path")
        .agg(digest),
    )


def split_texts_into_records(files: DataFrame) -> DataFrame:
    """Replace each file's ``text`` with a ``records`` array, a ``digest`` and an ``unclosed`` flag.

    All three match what :func:`assemble_records` produces for the same lines, and are null if ``text`` is null.
    """
    # Prepend a newline so the first character is not mistaken for a byte order mark.
    text = concat(lit("\n"), "text")
    line_hashes_sql = (
        "transform(lines, (line, place) -> xxhash64({seed}, bigint(place), line))"
    )
    digest = _digest(
        f"aggregate({line_hashes_sql}, 0L, (so_far, hash) -> so_far ^ hash)"
    )
    return (
        files.withColumns(
            {"unclosed": ends_inside_quotes(text), "lines": split_lines(col("text"))}
        )
        .withColumn(
            "records", when(col("unclosed"), array()).otherwise(split_records(text))
        )
        .withColumn("digest", when(col("text") != "", digest))
        .drop("text", "lines")
    )


def _digest(hash_template: str) -> Column:
    """Concatenate two 64-bit hashes in hex, built from a SQL template with a ``{seed}`` placeholder."""
    return format_string(
        "%016x%016x", *(expr(hash_template.format(seed=seed)) for seed in range(2))
    )


def _cumulative_section_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("split_start", "section")


def _summarise_sections(lines: DataFrame) -> DataFrame:
    """Aggregate lines per section, with flags ``starts_open``, ``tangled`` (needs line tracking) and file-level ``unclosed``."""
    sections = (
        lines.groupBy(*dict.fromkeys([*_SECTION_KEY, *LISTING_SCHEMA]))
        .agg(
            expr("min(line_id) AS first_line"),
            expr("count(*) AS line_count"),
            expr("bool_or(opens OR blank) AS tangled"),
            expr("max((line_id, opens)) FILTER (WHERE opens != closes) AS settled"),
            expr("collect_list(line_id) FILTER (WHERE opens AND closes) AS flips"),
        )
        .withColumn(
            "flipped",
            expr("size(filter(flips, id -> id > nvl(settled.line_id, -1))) % 2 = 1"),
        )
        .withColumn("opens", expr("nvl(settled.opens, false) != flipped"))
        .withColumn("closes", expr("nvl(settled.opens, true) = flipped"))
        .drop("settled", "flips", "flipped")
    )
    cumulative_window = _cumulative_section_window()
    file_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _propagate_quote_state(
            sections.withColumn("starts_open", lit(False)), cumulative_window
        )
        .withColumn(
            "lines_before",
            F.sum("line_count").over(cumulative_window) - col("line_count"),
        )
        .withColumn("unclosed", last("ends_open").over(file_window))
        .withColumn("tangled", expr("(tangled OR starts_open) AND NOT unclosed"))
    )


def _propagate_quote_state(df: DataFrame, cumulative_window: WindowSpec) -> DataFrame:
    """Compute ``starts_open`` and ``ends_open`` for consecutive lines or sections from the first one's initial state.

    A row ``opens`` if it ends inside quotes when it starts outside them, and ``closes`` in the opposite case.
    """
    toggle_count = count_if(expr("opens AND closes")).over(cumulative_window)
    last_reset = last(
        expr("if(opens != closes, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(cumulative_window)
    return (
        df.withColumn("flips", toggle_count)
        .withColumn(
            "ends_open",
            (coalesce(last_reset, expr("int(starts_open)")) + col("flips")) % 2 == 1,
        )
        .withColumn(
            "starts_open",
            coalesce(lag("ends_open").over(cumulative_window), "starts_open"),
        )
        .drop("flips")
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Add each line's record index in its section (``place``, -1 if begun earlier) and flag single-line records as ``whole``."""
    cumulative_window = Window.partitionBy(*_SECTION_KEY).orderBy("line_id")
    return (
        _propagate_quote_state(lines, cumulative_window)
        .filter("starts_open OR NOT blank")
        .withColumn("place", count_if(~col("starts_open")).over(cumulative_window) - 1)
        .selectExpr(
            *_SECTION_KEY,
            "line_id",
            "line",
            "place",
            "NOT starts_open AND NOT ends_open AS whole",
        )
    )


def _concat_record_fragments(fragments: DataFrame) -> DataFrame:
    record_key = ["file_path", "record_no"]
    sorted_lines = sort_array(collect_list(struct("split_start", "line_id", "line")))[
        "line"
    ]
    multiline_records = (
        fragments.filter("NOT whole")
        .groupBy(*record_key)
        .agg(array_join(sorted_lines, ""))
    )
    records = (
        fragments.filter("whole").select(*record_key, "line").union(multiline_records)
    )
    return records.select(*record_key, rtrim("line", lit("\r\n")).alias("record_text"))
