"""Quality filtering by weak supervision.

Each labeling rule checks one text metric and votes good, votes bad or abstains. No labels are
needed: expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and
on bad documents from the agreement between rules. Each document is then scored by its posterior
probability of being good, so a single noisy rule cannot reject it.

The texts are scanned once, using only built-in SQL functions. The model is fitted on the counts of
the distinct vote patterns across all documents, of which there are at most ``3 ** len(rules)``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from stockflow.llm.tables import broadcast_if_small
from stockflow.llm.words import hash_elements, once, null_to_empty, words
from stockflow.operators.joins import join_null_safe
from stockflow.storage import stored

GOOD, ABSTAIN, BAD = 1, 0, -1

WINDOW_WORDS = 5

# Hard filter: reject documents that are too short or too repetitive, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_MAX_EM_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates on the columns of :func:`compute_text_metrics`. If neither holds, the rule abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("length", "n_words < 10", "n_words >= 50"),
    LabelingRule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.35 * n_lines",
        "n_lines > 1 AND n_dup_lines = 0",
    ),
    LabelingRule(
        "stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.65)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters",
        "n_non_letters > 0.3 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    LabelingRule(
        "real_words",
        "n_letterless_words > 0.25 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    LabelingRule(
        "punctuation",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines > 0.95 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds of being good. Rules no better than chance add zero."""
        good_accuracy = self.accuracy_on_good[rule_index]
        bad_accuracy = self.accuracy_on_bad[rule_index]
        if vote == ABSTAIN or good_accuracy + bad_accuracy <= 1:
            return 0.0
        return math.log(
            good_accuracy / (1 - bad_accuracy)
            if vote == GOOD
            else (1 - good_accuracy) / bad_accuracy
        )

    def probability(self, votes: Sequence[int]) -> float:
        log_odds = self.prior + sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior(self, votes: Column) -> Column:
        """Return :meth:`probability` as a column expression."""
        log_odds = lit(self.prior)
        for rule_index in range(len(self.accuracy_on_good)):
            log_odds += lit(
                [self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule_index] - BAD]
        return (1 + tanh(log_odds / 2)) / 2


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the document count for each vote pattern."""
    posteriors = {votes: 0.5 ** votes.count(BAD) for votes in sorted(pattern_counts)}
    for _ in range(_MAX_EM_ITERATIONS):
        good_counts = {
            votes: pattern_counts[votes] * prob for votes, prob in posteriors.items()
        }
        bad_counts = {
            votes: pattern_counts[votes] * (1 - prob)
            for votes, prob in posteriors.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            [
                _smoothed_accuracy(good_counts, rule_index, GOOD, presumed=0.9)
                for rule_index in range(rule_count)
            ],
            [
                _smoothed_accuracy(bad_counts, rule_index, BAD, presumed=0.5)
                for rule_index in range(rule_count)
            ],
        )
        previous, posteriors = posteriors, {
            votes: model.probability(votes) for votes in posteriors
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
            for votes in posteriors
        ):
            break
    return model


def _smoothed_accuracy(
    counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    label: int,
    presumed: float,
) -> float:
    """Return a rule's accuracy on one class, smoothed with two pseudo-votes of prior accuracy ``presumed``."""
    total = sum(
        weight for votes, weight in counts.items() if votes[rule_index] != ABSTAIN
    )
    correct = sum(
        weight for votes, weight in counts.items() if votes[rule_index] == label
    )
    return (correct + 2 * presumed) / (total + 2)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the labeling rules, one row per input row. Null text has zero words.

    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words inside five-word windows that occur more than once, including the first occurrence.
    """
    text = F.col("text")
    lines = F.col("lines")
    codes = F.col("codes")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    metrics = {
        "n_words": size(codes),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": once(codes, _count_repeated_words),
        "n_lines": size(lines),
        "n_closed_lines": regexp_count(
            text, lit(r"[.!?…。！？\"'”»)][ \t\r]*+(?:\n|\z)")
        ),
        "n_distinct_words": size(array_distinct(codes)),
        "n_stutters": once(
            codes,
            lambda hashes: size(F.filter(hashes, lambda x, i: x == get(hashes, i - 1))),
        ),
        "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
    }
    tokenized_df = docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        null_to_empty(text).alias("text"),
        words(text).alias("words"),
        F.filter(
            split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S")
        ).alias("lines"),
    ).withColumn("codes", hash_elements(F.col("words")))
    return tokenized_df.select(
        "doc_id",
        "text_hash",
        *(col.cast("long").alias(name) for name, col in metrics.items()),
    )


def _count_repeated_words(codes: Column) -> Column:
    starts = sequence(lit(0), size(codes) - WINDOW_WORDS)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(codes, start + 1, WINDOW_WORDS))
    )
    return when(
        size(codes) > WINDOW_WORDS, once(windows, _count_words_in_repeated_windows)
    ).otherwise(0)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows. The sort is skipped if all windows are distinct."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            return (entry.code == prev_entry.code) | (entry.code == next_entry.code)

        spans = transform(
            F.filter(sorted_windows, is_repeated),
            lambda entry: sequence(entry.start, entry.start + WINDOW_WORDS - 1),
        )
        return size(array_distinct(flatten(spans)))

    indexed_windows = transform(
        windows, lambda code, start: struct(code.alias("code"), start.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        once(sort_array(indexed_windows), count_covered_words)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's metrics, with ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    A document is kept if it does not match :data:`BASE_FAILURE_CONDITION` and its quality is at least
    ``threshold``. Null and empty texts fail the minimum word count, and long texts are not truncated.
    Scores depend only on the text: null ids are passed through, and duplicate rows get the same score
    and each count towards the model fit.
    """
    votes_df = stored(compute_text_metrics(docs), "text-measures").withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    scored_df = votes_df.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged."""
    join_keys = ["doc_id", "text_hash"]
    rejected_df = (
        score_quality(docs, rules, threshold).filter("NOT kept").select(*join_keys)
    )
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    return join_null_safe(
        keyed_df, broadcast_if_small(rejected_df), join_keys, "left_anti"
    ).select("document.*")
