"""CSV exports that other tools can read back without loss."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockflow import storage
from stockflow.operators.ordering import number_rows
from stockflow.sources.csv_files import read_folder

log = logging.getLogger(__name__)

# strftime formats for the timestamp suffix of an export name.
TIMESTAMP_SUFFIX_FORMATS = {"none": "", "day": "_%Y%m%d", "second": "_%Y%m%d_%H%M%S"}

# By default Spark trims whitespace, escapes quotes with a backslash and writes empty strings as "".
_RFC_4180_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class Export(NamedTuple):
    """The output path and rows of an exported report."""

    path: str
    rows: DataFrame


@dataclass(frozen=True)
class CsvExporter:
    """Writes reports to a folder as CSV.

    An export is a folder of UTF-8 part files, each with a header. Reading them in file name order
    preserves row order. ``single_file`` produces one ``.csv`` file instead, written by a single task.
    """

    folder: str
    stamp: str = "second"
    single_file: bool = False

    def write(
        self,
        report_df: DataFrame,
        name: str,
        order_by: Sequence[str] = (),
        sort_only_columns: Sequence[str] = (),
    ) -> Export:
        """Export a report, sorted with nulls first. ``sort_only_columns`` are dropped after sorting.

        The export is staged and only moved into place once complete. Any previous export with the
        same name is archived in the ``_superseded`` subfolder.
        """
        spark = report_df.sparkSession
        name += datetime.now().strftime(TIMESTAMP_SUFFIX_FORMATS[self.stamp])
        # Checkpoint because a global sort reads its input twice, first to sample range boundaries.
        df = storage.checkpoint(report_df) if order_by else report_df
        output_df = df.orderBy(*order_by) if order_by else df
        if self.single_file:
            output_df = output_df.coalesce(1)
        staging_path = f"{self.folder}/_drafts/{storage.generate_unique_name()}"
        output_df.drop(*sort_only_columns).write.options(**_RFC_4180_OPTIONS).csv(
            staging_path
        )

        if self.single_file:
            (part_file,) = (
                file
                for file in storage.list_names(spark, staging_path)
                if file.endswith(".csv")
            )
            staging_path, name = f"{staging_path}/{part_file}", f"{name}.csv"
        path = f"{self.folder}/{name}"
        if storage.exists(spark, path):
            storage.move(
                spark,
                path,
                f"{self.folder}/_superseded/{storage.generate_unique_name()}/{name}",
            )
        storage.move(spark, staging_path, path)
        log.info("exported %s", path)
        return Export(path, df.drop(*sort_only_columns))


def read_exported_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's data records as raw text, numbered consecutively across its files."""
    records_df = read_folder(spark, path, swept=False).records.selectExpr(
        "file_path", "record_no AS place", "record_text"
    )
    return number_rows(records_df, ["file_path", "place"], "record_no").select(
        "record_no", "record_text"
    )
