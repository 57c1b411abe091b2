"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.statements import load_statement
from tests.support import assert_tables_equal

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, added to test inputs to catch name collisions.
_CLASHING_NAMES = """_salt _slices bucket codes component_id content copies document draw fingerprint host kept
    label length members new paragraph payload row_no runs score size spans start target text_hash toxic votes weight
    words""".split()


def generate_text(seed: int, length: int = 60) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(length)
    ]
    return " ".join(
        f"{word}." if n % 12 == 0 or n == length else word
        for n, word in enumerate(words, 1)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


# Nulls in every column, blank and very long texts, a duplicate row, and identical text under two ids.
EDGE_CASE_DOCUMENTS = [
    (None, generate_text(900), "a"),
    (-5, None, "a"),
    (901, "", None),
    (902, " \n\t\x0b", "b"),
    (903, generate_text(903, 30_000), "b"),
    (904, generate_text(904), None),
    (904, generate_text(904), None),
    (905, generate_text(905), "a"),
    (2**62, generate_text(905), "é"),
    (906, "É é 😀 İ\x1cx", "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text) or (id, text, source), plus columns with colliding or special names."""
    return _table(spark, _DOCUMENTS_SCHEMA, rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return _table(spark, _PAGES_SCHEMA, rows)


def _table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = (lit("extra").alias(name) for name in [*_CLASHING_NAMES, "a.b c"])
    return df.coalesce(3).select("*", *extra_columns)


def assert_job_matches_its_sql(
    job: Callable, table_name: str, df: DataFrame, data_dir: str
) -> None:
    """Assert that a job matches its reference SQL on DuckDB, with ``df`` as input table ``table_name``."""
    df.write.parquet(f"{data_dir}/{table_name}.parquet")
    with duckdb.connect() as connection:
        connection.register(table_name, df.toArrow())
        assert_tables_equal(
            job(df.sparkSession, data_dir),
            connection.sql(load_statement(job.__name__)).to_arrow_table(),
        )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
