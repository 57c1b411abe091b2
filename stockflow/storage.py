"""File utilities for any Hadoop file system, and helpers for the shared scratch directory."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stockflow.errors import MissingInputError, StockflowError
from stockflow.schema import quoted


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow file system URI, for tasks that open files from Python."""
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)), ":/@")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def status(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's modification time in epoch milliseconds and its size in bytes."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_status = file_system.getFileStatus(hadoop_path)
    return file_status.getModificationTime(), file_status.getLen()


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"{path} does not exist")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    file_system, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_path(spark, source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{generate_unique_name()}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class WriteMetrics(NamedTuple):
    row_count: int
    highest_id: int | None


def observe_write_metrics(
    df: DataFrame,
) -> tuple[DataFrame, Callable[[], WriteMetrics]]:
    """Return the observed DataFrame and a callable that fetches its metrics after the write.

    The first column is treated as the id if it is a ``bigint``.
    """
    first_column, dtype = df.dtypes[0]
    max_id_expr = f"max({quoted(first_column) if dtype == 'bigint' else 'bigint(NULL)'}) AS highest_id"
    observation = Observation()
    return df.observe(
        observation, expr("count(*) AS row_count"), expr(max_id_expr)
    ), lambda: WriteMetrics(**observation.get)


def write_parquet(df: DataFrame, path: str) -> WriteMetrics:
    """Write a DataFrame to a new Parquet folder and return the write metrics."""
    df, get_metrics = observe_write_metrics(df)
    df.write.parquet(path)
    return get_metrics()


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise StockflowError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="stockflow-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage without creating the folder."""
    return f"{_get_shared_folder(spark)}/{purpose}-{generate_unique_name()}"


def create_mounted_folder(spark: SparkSession, purpose: str) -> Path:
    """Create a folder on mounted shared storage, for files that require local file system access."""
    scheme, _, path = new_scratch_path(spark, purpose).partition(":")
    if scheme != "file":
        raise StockflowError(
            f"{purpose} needs a spark.checkpoint.dir that is mounted, not one on {scheme}"
        )
    Path(path).mkdir(parents=True)
    return Path(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame as Parquet on shared storage. Unlike a checkpoint, it supports pruned reads."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_shared_folder(df.sparkSession)
    # Spark 4.1's optimiser can fail on a union directly over a checkpoint that is used twice.
    # Dropping a dummy column keeps a projection between the two.
    return df.selectExpr("*", "false AS _spare").checkpoint().drop("_spare")
