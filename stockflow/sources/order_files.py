"""Validate order file records and cast them to typed values."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from stockflow.errors import ValidationError
from stockflow.functions import parsing
from stockflow.functions.dates import COMMON_FORMATS, DateFormats
from stockflow.functions.measures import zero_if_null
from stockflow.quality.screening import REASON_COLUMN, REJECTED_RECORDS, quarantine
from stockflow.schema import (
    AMOUNT_TYPE,
    MONEY_TYPE,
    ORDER_COLUMNS,
    TIMESTAMP_TYPE,
    Columns,
    quoted,
)
from stockflow.session import run_parallel
from stockflow.sources.csv_files import CsvFiles, raw_cell
from stockflow.storage import checkpoint
from stockflow.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# region_id is optional because the reseller's region is authoritative for an order.
REQUIRED_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "region_id")
TEXT_COLUMNS = (*ORDER_COLUMNS, "commentaire")
LINEAGE_COLUMNS = ("file_id", "file_path", "received_at", "record_no")

TYPED_RECORDS = "OrderRecords"

_MAX_LOGGED_FILES = 10

# Ordered from narrowest to widest, so a column's type is the maximum over its cells.
_INFERRED_TYPES = ["empty", "integer", "float", "text"]


def align_records(
    csv: CsvFiles, column_names: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Select each record's lineage columns and the given columns as strings, matched by header name.

    Absent cells and missing-value tokens become null.
    """
    raw_records = csv.records.select(
        *LINEAGE_COLUMNS, *(raw_cell(name).alias(name) for name in column_names)
    )
    return raw_records.withColumns(
        {name: parsing.null_if_missing(col(quoted(name))) for name in column_names}
    )


def to_text_table(csv: CsvFiles) -> DataFrame:
    """Combine all files into one table of strings, with each record's source file and record number."""
    return align_records(csv).selectExpr(
        "file_path AS source_file", "record_no", *TEXT_COLUMNS
    )


def cast_records(
    csv: CsvFiles,
    columns: Columns = ORDER_COLUMNS,
    strict: bool = False,
    dates: DateFormats = DateFormats(),
) -> DataFrame:
    """Cast records to the declared types, keeping the original cells in ``raw``.

    A cell that fails to cast becomes null and its column is listed in ``bad_columns``; with
    ``strict``, it raises ``ValidationError``. Timestamps are parsed with the formats in ``dates``.
    """
    parsers = {
        "bigint": parsing.strict_integer,
        MONEY_TYPE: parsing.strict_money,
        TIMESTAMP_TYPE: dates.read,
    }
    typed_columns = {
        name: parsers[dtype](col(quoted(name)))
        for name, dtype in columns.items()
        if dtype != "string"
    }
    cast_failures = [
        when(expr(f"raw.{quoted(name)} IS NOT NULL AND {quoted(name)} IS NULL"), name)
        for name in columns
    ]
    records = checkpoint(
        align_records(csv, list(columns))
        .withColumns({"raw": struct(*map(quoted, columns)), **typed_columns})
        .withColumn("bad_columns", nullif(concat_ws(",", *cast_failures), lit("")))
    )
    if strict and (bad_record := records.filter("bad_columns IS NOT NULL").first()):
        raise ValidationError(
            f"{bad_record.file_path}, record {bad_record.record_no}: bad {bad_record.bad_columns}"
        )
    return records


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the typed records with no cast failures."""
    return records.filter("bad_columns IS NULL").drop("raw", "bad_columns")


def filter_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records with cast failures, with their raw cells and the rejection reason."""
    return records.filter("bad_columns IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS, "raw.*", f"'unreadable ' || bad_columns AS {REASON_COLUMN}"
    )


def stage_records(
    csv: CsvFiles,
    warehouse: Warehouse,
    strict: bool = False,
    dates: DateFormats = DateFormats(),
) -> DataFrame:
    """Overwrite the typed staging table with valid records, and quarantine malformed ones with their raw cells."""
    records = cast_records(csv, strict=strict, dates=dates)
    with warehouse.transaction() as tables:
        run_parallel(
            tables.spark,
            lambda: tables.replace(TYPED_RECORDS, filter_valid_records(records)),
            lambda: quarantine(
                tables, REJECTED_RECORDS, filter_malformed_records(records)
            ),
        )
    return records.drop("raw")


def check_dates(
    csv: CsvFiles,
    warehouse: Warehouse,
    dates: DateFormats = COMMON_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Report how each record's order date parses with the given formats, for review before a load.

    Records with an ``impossible`` or ``unreadable`` date are quarantined with their raw cells; with
    ``strict`` they raise ``ValidationError``, and nothing is written.
    """
    records = checkpoint(
        align_records(csv).withColumn("reading", dates.explain(col("commande_date")))
    )
    invalid_records = records.filter(
        "reading.outcome IN ('impossible', 'unreadable')"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *TEXT_COLUMNS,
        f"reading.outcome || ' commande_date' AS {REASON_COLUMN}",
    )
    if strict and (bad_record := invalid_records.first()):
        raise ValidationError(
            f"{bad_record.file_path}, record {bad_record.record_no}: {bad_record[REASON_COLUMN]} '{bad_record.commande_date}'"
        )
    with warehouse.transaction() as tables:
        quarantine(tables, REJECTED_RECORDS, invalid_records)
    parse_results = records.selectExpr(
        "file_id", "record_no", "commande_date AS raw_text", "reading.*"
    )
    return parse_results.withColumnRenamed("time", "commande_date")


def check_headers(
    csv: CsvFiles, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report each file's missing required columns and its number of extra columns.

    Files with missing columns log a warning rather than raising an error.
    """
    missing_columns = array_except(lit(list(required)), "header")
    extra_columns = F.filter(
        "header", lambda name: ~name.isin(*{*required, *ORDER_COLUMNS})
    )
    report = checkpoint(
        csv.files.select(
            "file_id",
            "file_path",
            array_join(missing_columns, ",").alias("missing_columns"),
            size(extra_columns).alias("extra_columns"),
        ).withColumn("accepted", expr("missing_columns = ''"))
    )
    rejected_files = report.filter("NOT accepted")
    examples = rejected_files.take(_MAX_LOGGED_FILES)
    for file in examples:
        log.warning("%s lacks the columns %s", file.file_path, file.missing_columns)
    if len(examples) == _MAX_LOGGED_FILES:
        log.warning("%d files in all lack required columns", rejected_files.count())
    return report


def infer_types(csv: CsvFiles) -> DataFrame:
    """Infer the narrowest compatible type and count the nulls for each column of each file."""
    value = col("value")
    type_rank = (
        when(value.isin(*parsing.MISSING_TOKENS), _INFERRED_TYPES.index("empty"))
        .when(
            parsing.strict_integer(value).isNotNull(), _INFERRED_TYPES.index("integer")
        )
        .when(parsing.is_decimal_literal(value), _INFERRED_TYPES.index("float"))
        .otherwise(_INFERRED_TYPES.index("text"))
    )
    column_stats = (
        csv.records.selectExpr(
            "file_id", "size(header) AS columns", "posexplode(cells) AS (place, value)"
        )
        .filter("place < columns")
        .withColumn("width", type_rank)
        .groupBy("file_id", "place")
        .agg(
            F.max("width").alias("width"),
            count("*").alias("cells"),
            expr("count_if(width > 0) AS filled"),
        )
    )
    # Every record has a first cell, so the highest per-column cell count is the file's row count.
    row_count = zero_if_null(F.max("cells").over(Window.partitionBy("file_id")))
    return (
        csv.files.select("file_id", posexplode("header").alias("place", "column_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            expr("place + 1 AS column_no"),
            "column_name",
            get(lit(_INFERRED_TYPES), zero_if_null("width")).alias("inferred_type"),
            row_count.alias("row_count"),
            (row_count - zero_if_null("filled")).alias("null_count"),
        )
    )


def _candidate_casts(cell: Column) -> Mapping[str, Column]:
    """Cast a cell to each type that could be inferred for its column."""
    text = parsing.null_if_missing(cell)
    return {
        "integer": text.try_cast("bigint"),
        "float": text.try_cast("double"),
        "text": text,
    }


def to_inferred_cells(csv: CsvFiles) -> DataFrame:
    """Unpivot records to one row per header column, with each value cast to its column's inferred type."""
    cells = csv.records.selectExpr(
        "file_id", "record_no", "cells", "posexplode(header) AS (place, name)"
    ).selectExpr(
        "file_id", "record_no", "place + 1 AS column_no", "get(cells, place) AS cell"
    )
    value_columns = [
        when(col("inferred_type") == inferred_type, value).alias(
            f"{inferred_type}_value"
        )
        for inferred_type, value in _candidate_casts(col("cell")).items()
    ]
    typed_cells = cells.join(infer_types(csv), ["file_id", "column_no"])
    return typed_cells.select(
        "file_id",
        "record_no",
        "column_no",
        "column_name",
        "inferred_type",
        *value_columns,
    )


def to_inferred_table(csv: CsvFiles) -> DataFrame:
    """Combine the files into one table with a merged schema, using each column's narrowest compatible type.

    Columns are matched by name, and an all-null column is typed as text. Blank names and
    case-insensitive duplicates get underscores appended.
    """
    name_window = Window.partitionBy("file_id", "column_name").orderBy("column_no")
    merged_schema = (
        infer_types(csv)
        .withColumn("repeat", row_number().over(name_window) - 1)
        .groupBy("column_name", "repeat")
        .agg(
            max_by(
                "inferred_type",
                array_position(lit(_INFERRED_TYPES), col("inferred_type")),
            ),
            F.min(struct("file_id", "column_no")).alias("first_seen"),
        )
    )
    columns = {}
    for name, occurrence, inferred_type, _ in merged_schema.orderBy(
        "first_seen"
    ).collect():
        positions = array_compact(
            transform(
                "header", lambda header_name, index: when(header_name == name, index)
            )
        )
        casts = _candidate_casts(get("cells", get(positions, occurrence)))
        while not name or name.lower() in columns:
            name += "_"
        columns[name.lower()] = casts.get(inferred_type, casts["text"]).alias(name)
    return csv.records.select(*columns.values())


def parse_leniently(
    aligned_records: DataFrame, dates: DateFormats = DateFormats()
) -> DataFrame:
    """Parse aligned records with lenient type coercion, keeping the original cells in ``raw``.

    An unparseable reseller, quantity or price becomes 0; an unparseable product or date becomes null.
    """
    return aligned_records.withColumn("raw", struct(*ORDER_COLUMNS)).withColumns(
        {
            "commande_date": dates.read(col("commande_date")),
            "revendeur_id": zero_if_null(parsing.lenient_integer(col("revendeur_id"))),
            "product_id": parsing.lenient_integer(col("product_id")),
            "quantity": zero_if_null(parsing.lenient_integer(col("quantity"))),
            "unit_price": zero_if_null(parsing.lenient_money(col("unit_price"))).cast(
                MONEY_TYPE
            ),
        }
    )


def profile_numeric_formats(csv: CsvFiles) -> DataFrame:
    """Report each distinct raw value in the numeric columns, with its count and leniently parsed value."""
    numeric_columns = ("revendeur_id", "quantity", "unit_price")
    raw_text = col("raw_text")
    is_price = col("column_name") == "unit_price"
    return (
        csv.records.select(
            *(coalesce(raw_cell(name), lit("")).alias(name) for name in numeric_columns)
        )
        .unpivot([], list(numeric_columns), "column_name", "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("records"))
        .withColumn(
            "value",
            when(is_price, parsing.lenient_money(raw_text)).otherwise(
                parsing.lenient_integer(raw_text)
            ),
        )
        .selectExpr(
            "column_name",
            "raw_text",
            "value IS NOT NULL AS readable",
            f"CAST(nvl(value, 0) AS {AMOUNT_TYPE}) AS coerced",
            "records",
        )
    )
