"""Turn raw documents into packed training tokens: filter, deduplicate, redact, mix and pack.

Every stage takes a Spark session, the output of the previous stage, and the dataset directory.
All stages but the last preserve their input columns, regardless of column names, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import jobs
from stockflow.llm.minmax import LshConfig
from stockflow.llm.mixing import mix_sources
from stockflow.llm.near_duplicates import drop_near_duplicates
from stockflow.llm.packing import pack_pieces
from stockflow.llm.quality import filter_by_quality
from stockflow.llm.secret_scan import redact_secrets
from stockflow.llm.tokens import tokenize_and_chunk
from stockflow.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and drop exact duplicate rows."""
    return drop_near_duplicates(docs, LshConfig(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, meets its target."""
    return mix_sources(docs, jobs.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into sequences."""
    chunks_df = tokenize_and_chunk(
        docs, jobs.load_default_vocabulary(), jobs.CONTEXT_LENGTH, jobs.EOS_TOKEN_ID
    )
    return pack_pieces(chunks_df, jobs.CONTEXT_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
