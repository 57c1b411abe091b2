"""A blocked Bloom filter of stored keys, held in a DataFrame so that it scales beyond one machine.

All bits of a key fall in one 64-bit word. Building the filter is therefore an aggregation by word, and
probing it is a regular join, which Spark runs as a broadcast join while the filter is small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, count

from stockflow import storage
from stockflow.operators.columns import filled

# Allocating 16 bits per key and setting 5 gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def _with_bloom_bits(
    df: DataFrame, key_cols: Sequence[str], word_count: int
) -> DataFrame:
    key_sql = ", ".join(key_cols)
    # Each 6-bit slice of the hash selects one bit position in the mask.
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return df.selectExpr("*", f"xxhash64(1, {key_sql}) AS _hash").selectExpr(
        *df.columns,
        f"pmod(xxhash64({key_sql}), {word_count}) AS _word",
        f"{mask} AS _mask",
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter for key membership: false positives are possible, false negatives are not."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, keys_df: DataFrame) -> "KeyFilter":
        """Build a filter from ``keys_df``, using all of its columns as a composite key."""
        word_count = keys_df.count() // _KEYS_PER_WORD + 1
        hashed_keys = _with_bloom_bits(keys_df, keys_df.columns, word_count)
        return cls(
            hashed_keys.groupBy("_word").agg(bit_or("_mask").alias("_bits")), word_count
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        metadata = storage.read_json(spark, f"{path}/filter.json")
        words = spark.read.schema("_word bigint, _bits bigint").parquet(f"{path}/words")
        return cls(words, metadata["word_count"])

    def save(self, path: str) -> None:
        self.words.write.parquet(f"{path}/words")
        storage.write_json_atomic(
            self.words.sparkSession,
            f"{path}/filter.json",
            {"word_count": self.word_count},
        )

    def probe(self, df: DataFrame, key_cols: Sequence[str], flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the key may be in the filter. Key types must match the stored types."""
        return (
            _with_bloom_bits(df, key_cols, self.word_count)
            .join(self.words, "_word", "left")
            .selectExpr(*df.columns, f"(_bits & _mask) <=> _mask AS {flag_col}")
        )


def build_stored_order_filter(orders: DataFrame) -> KeyFilter:
    return KeyFilter.build(orders.select("numero_commande", "date_commande"))


def flag_possibly_stored_orders(feed: DataFrame, bloom_filter: KeyFilter) -> DataFrame:
    """Return one row per feed order. Only those flagged ``maybe_stored`` need the exact duplicate check."""
    key_cols = ["numero_commande", "commande_date"]
    orders = (
        filled(feed, *key_cols).groupBy(*key_cols).agg(count("*").alias("line_count"))
    )
    return bloom_filter.probe(orders, key_cols, "maybe_stored")
