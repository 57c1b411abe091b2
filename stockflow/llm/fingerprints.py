"""Document fingerprinting by consistent weighted sampling, a weighted MinHash (Ioffe, 2010).

A text is a bag of lower-cased words weighted by term frequency. For every sample, two gamma variates
are derived from each word's hash. One quantises the word's weight down to a random level, and both
determine its cost. The sample is the minimum-cost word and its level, identified by that cost. Two
texts agree on a sample with probability equal to their generalised Jaccard similarity: the sum over
all words of the smaller count, divided by the sum of the larger.

Only built-in SQL functions are used. Words are counted within each row and samples are aggregated
map-side, so only one small row per text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stockflow.llm.words import hash_elements, once, words

_SAMPLE_DIGITS = 6
_SAMPLE_MASK = 16**_SAMPLE_DIGITS - 1

# The minimum cost times the text's total weight is exponentially distributed, so it exceeds this cutoff
# about once in a billion samples. Words certain to cost more are pruned without computing logarithms.
_HIGHEST_COST = 21.0

# The (offset, width) bit fields that split one hash into four uniform variates.
_VARIATE_BIT_FIELDS = ((0, 22), (22, 16), (38, 13), (51, 13))


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return the ``keys`` and a hexadecimal ``fingerprint`` of each document's full text.

    Identical texts have identical fingerprints; null, empty and blank texts get an all-zero one. Null
    keys are passed through, and rows with the same keys and text are deduplicated.
    """
    key_aliases = [f"key_{position}" for position in range(len(keys))]
    tokenized = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        xxhash64("text").alias("text_hash"),
        sort_array(hash_elements(words(lower("text")))).alias("codes"),
    )
    terms = tokenized.withColumn("total", size("codes")).select(
        *key_aliases,
        "text_hash",
        "total",
        inline_outer(once(col("codes"), _term_frequencies)),
    )
    costs = {
        f"cost_{sample}": _sample_cost((seed << 32) + sample)
        for sample in range(samples)
    }
    min_costs = (
        terms.withColumn("reach", try_divide(lit(_HIGHEST_COST), "total"))
        .groupBy(*key_aliases, "text_hash")
        .agg(*(F.min(cost).alias(name) for name, cost in costs.items()))
    )

    def encode_sample(cost: Column) -> Column:
        sample_hash = when(cost.isNull(), 0).otherwise(
            xxhash64(cost).bitwiseAND(_SAMPLE_MASK)
        )
        return lpad(F.hex(sample_hash), _SAMPLE_DIGITS, "0")

    hex_samples = transform(array(*costs), encode_sample)
    return min_costs.select(
        *(col(alias).alias(key) for key, alias in zip(keys, key_aliases)),
        lower(array_join(hex_samples, "")).alias("fingerprint"),
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of samples on which their fingerprints match."""
    left_samples, right_samples = (
        regexp_extract_all(side, lit("." * _SAMPLE_DIGITS), 0) for side in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda x, y: x == y), False
    )
    return size(matches) * _SAMPLE_DIGITS / length(left)


def _term_frequencies(codes: Column) -> Column:
    """Run-length encode a sorted array into structs of each distinct ``term`` and its count, ``weight``."""

    def encode_runs(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size(boundaries)),
            lambda end, i: struct(
                codes[end - 1].alias("term"), (end - boundaries[i]).alias("weight")
            ),
        )

    indices = sequence(lit(0), size(codes))
    return once(
        F.filter(indices, lambda i: ~get(codes, i).eqNullSafe(get(codes, i - 1))),
        encode_runs,
    )


def _sample_cost(salt: int) -> Column:
    """Return a term's cost for one sample, or null if it is certain to exceed the cutoff in ``reach``.

    The negative logarithm of a product of two uniform variates is Gamma(2, 1), and either variate's
    share of it is uniform. So ``u_above`` and ``u_below`` give both the gamma-distributed step between
    the quantisation levels of the log weight, and their offset. The cost is a second gamma variate
    divided by the weight at the next level.
    """
    term_hash = f"xxhash64(term, {salt}L)"
    u_above, u_below, *cost_uniforms = (
        f"(((shiftright({term_hash}, {offset}) & {2**width - 1}) + 0.5D) * {2**-width}D)"
        for offset, width in _VARIATE_BIT_FIELDS
    )
    step = f"({u_above} * {u_below})"
    cost_product = f"({' * '.join(cost_uniforms)})"
    level = f"floor(log({step}, {u_below} / weight))"
    # The inner conditions test lower bounds on the cost. Most words occur once and take the level 0 fast path.
    return expr(
        f"""if(weight * {u_above} < 1,
               if((1 - {cost_product}) * {u_above} <= reach, -ln({cost_product}) * {u_above}, NULL),
               if((1 - {cost_product}) * {step} <= reach * weight, -ln({cost_product}) * {u_above} * pow({step}, {level}), NULL))"""
    )
