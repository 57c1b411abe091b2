"""Corpus processing jobs that run the operators with production settings on a dataset folder.

Each job takes a SparkSession and a folder containing ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and returns results for every input row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from stockflow.llm.extraction import extract_main_text
from stockflow.llm.fingerprints import fingerprint_texts
from stockflow.llm.jaccard import JaccardThreshold, similarity_self_join
from stockflow.llm.licenses import fit_license_model, scan_licenses
from stockflow.llm.minmax import LshConfig
from stockflow.llm.mixing import MixConfig, compute_copy_counts, cyclic_weights
from stockflow.llm.near_duplicates import find_near_duplicates
from stockflow.llm.packing import pack_pieces
from stockflow.llm.periodic_runs import find_runs
from stockflow.llm.quality import score_quality
from stockflow.llm.secret_scan import PLAIN_KINDS, scan_secrets
from stockflow.llm.tokens import Vocabulary, tokenize_and_chunk
from stockflow.llm.toxicity import fit_toxicity, score_toxicity
from stockflow.llm.warc import read_archives, write_archives
from stockflow.llm.whitening import quantise_embedding, whiten_embeddings
from stockflow.storage import new_scratch_path

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(cyclic_weights((1, 2, 3)), share=1.0, max_epochs=3.0)
NEAR_DUPLICATE_CONFIG = LshConfig(shingle_words=3, percent=85)
SIMILARITY_THRESHOLD = JaccardThreshold(shingle_words=4, percent=85)
TOXICITY_THRESHOLD = 0.7
GRID_STEPS = 64
GRID_OFFSET = 1_000_000
COMPONENTS = 32


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_quality(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups_df = find_near_duplicates(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group from an exact Jaccard similarity self-join."""
    return similarity_self_join(
        read_table(spark, folder, "documents"), SIMILARITY_THRESHOLD
    ).groups


def collapsed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions removed."""
    return find_runs(read_table(spark, folder, "documents"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top whitened components of each quantised embedding, one per row, with fit diagnostics.

    ``deviation`` is the squared distance from the mean multiplied by the squared row count. It is
    an integer, or null on 64-bit overflow.
    """
    quantised = quantise_embedding("embedding", GRID_STEPS, GRID_OFFSET).alias(
        "embedding"
    )
    whitened_df, model, identity_error = whiten_embeddings(
        read_table(spark, folder, "embeddings").select("vec_id", quantised), COMPONENTS
    )
    n = lit(model.weight).cast("long")
    sums = lit(model.sums.tolist()).try_cast("array<long>")
    diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    return (
        whitened_df.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            expr("place + 1 AS component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
                "explained"
            ),
            lit(identity_error).alias("identity_error"),
        )
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a SHA-256 digest of the ``PLAIN_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        sha2(format_spans(filter_spans(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    copy_counts_df = compute_copy_counts(
        read_table(spark, folder, "documents"), MIX_CONFIG
    )
    return copy_counts_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    chunks_df = tokenize_and_chunk(
        read_table(spark, folder, "documents"),
        load_default_vocabulary(),
        CONTEXT_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack_pieces(chunks_df.drop("ids"), CONTEXT_LENGTH)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license that each document declares, if any."""
    docs_df = read_table(spark, folder, "documents")
    return scan_licenses(docs_df, fit_license_model(docs_df))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for model evaluation."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("sentences").cast("long").alias("n_offending"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives on shared storage and read back the record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records_df = read_archives(spark, archive_path, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_template"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint for each document that can be used to identify later versions of it."""
    return fingerprint_texts(read_table(spark, folder, "documents"))


JOBS = (
    archived_pages,
    page_texts,
    quality_verdicts,
    toxicity_scores,
    document_licenses,
    secret_findings,
    document_fingerprints,
    near_duplicate_groups,
    similar_documents,
    collapsed_repeats,
    whitened_components,
    source_mix,
    packed_pieces,
)
