"""Document- and sentence-level toxicity detection by multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. A logistic model scores each
sentence from its words and their stems, and a document is toxic if any sentence is: its score is the
noisy-or of the sentence scores. Fitting that score to the labels learns which sentences are toxic.

Weights are non-negative and sparse, so benign text around an insult cannot offset it. The model
is fitted on a bounded sample, whose features are counted and selected on the cluster. Scoring
reads each text once, in full, and needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from stockflow.llm.near_duplicates import find_near_duplicates
from stockflow.llm.tables import (
    broadcast_if_small,
    hash_sample_filter,
    map_partition_rows,
)
from stockflow.llm.words import null_to_empty
from stockflow.storage import stored

_SENTENCE = re.compile(r"(?=\S)(?:[^.!?\n]++|[.!?](?=\S))*+[.!?]?")
_WORD = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 9)

_WORD_CACHE_SIZE = 2**19
_COUNT_BATCH_SIZE = 2000

_TRAINING_STEPS = 800
_LEARNING_RATE = 0.2

# Fraction of a toxic document's sentences dropped from the weight gradient at each step. Otherwise one
# known insult would explain the label, and co-occurring insults would never be learned.
_DROPOUT = 0.6
# Dropped sentences retain up to this much hazard, so the label is not attributed to the remaining benign words.
_HIDDEN_HAZARD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose sentence log-odds are a prior plus the weights of the words' features.

    The prior is ``bias`` plus ``dilution`` times the log of the document's sentence count, so that
    length alone does not make a document toxic.
    """

    weights: Mapping[str, float]
    bias: float
    dilution: float

    def sentence_scorer(
        self,
    ) -> Callable[[str], tuple[list[tuple[int, int]], np.ndarray]]:
        """Return a function that maps a text to its sentence spans and their log-odds."""

        @lru_cache(_WORD_CACHE_SIZE)
        def get_word_weight(word: str) -> float:
            return sum(
                self.weights.get(feature, 0.0) for feature in _word_features(word)
            )

        def score_sentences(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
            spans = _sentence_spans(text)
            weight_sums = [
                sum(map(get_word_weight, _tokenize(text[start:end])))
                for start, end in spans
            ]
            return spans, self.bias + self.dilution * math.log(len(spans)) + np.array(
                weight_sums
            )

        return score_sentences


def _sentence_spans(text: str) -> list[tuple[int, int]]:
    """Split at line breaks and at ``.``, ``!`` or ``?`` before whitespace. Blank text yields one empty span."""
    return [match.span() for match in _SENTENCE.finditer(text)] or [(0, 0)]


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _word_features(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length < len(word)),
    ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, l1_penalty: float = 0.15
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most ``max_rows`` ``labels`` (doc_id, toxic as 0 or 1).

    Features come only from the text. Every sampled word and stem associated with toxic documents may
    get a weight, regularised by ``l1_penalty``. Labels with a null id or value, or with no matching
    document, are ignored, and duplicates count once. With no labels, the model flags nothing as toxic.
    """
    valid_df = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample_df = stored(
        valid_df.filter(hash_sample_filter(col("doc_id"), max_rows, valid_df.count())),
        "sampled-labels",
    )
    sample_df = sample_df.orderBy(xxhash64("doc_id"), "toxic").limit(max_rows)
    examples_df = _deduplicate_examples(
        docs.select("doc_id", "text").join(broadcast_if_small(sample_df), "doc_id")
    )
    features = _select_features(examples_df)
    weights, bias, dilution = _fit_noisy_or(
        _build_sentence_bags(examples_df, features), len(features), l1_penalty
    )
    return ToxicityModel(
        {name: value for name, value in zip(features, weights.tolist()) if value},
        bias,
        dilution,
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per label from each cluster of verified exact or near duplicates, plus all unique texts.

    Otherwise every word of a heavily duplicated toxic text would look more predictive than actual insults.
    """
    # Derive ids from content, since different texts with the same id would be treated as versions of one document.
    texts_df = labelled_df.select(
        null_to_empty("text").alias("text"), "toxic"
    ).distinct()
    texts_df = stored(
        texts_df.withColumn("doc_id", xxhash64("text", "toxic")), "examples"
    )
    clusters_df = find_near_duplicates(texts_df).join(
        texts_df.select("doc_id", "toxic"), "doc_id"
    )
    deduped_df = stored(
        clusters_df.groupBy("component_id", "toxic").agg(
            F.min("doc_id").alias("doc_id")
        ),
        "kept-examples",
    )
    return texts_df.join(
        broadcast_if_small(deduped_df.select("doc_id")), "doc_id", "left_semi"
    ).select("text", "toxic")


def _select_features(examples_df: DataFrame) -> list[str]:
    """Return the features that are much more frequent in toxic than in clean documents, sorted alphabetically."""

    def count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_features = lru_cache(_WORD_CACHE_SIZE // 4)(_word_features)
        while batch := list(islice(rows, _COUNT_BATCH_SIZE)):
            counts_by_label = {False: Counter(), True: Counter()}
            for text, toxic in batch:
                counts_by_label[toxic].update(
                    set(chain.from_iterable(map(get_features, set(_tokenize(text)))))
                )
            yield from (
                (name, toxic, n)
                for toxic, counts in counts_by_label.items()
                for name, n in counts.items()
            )

    toxic_count, clean_count = examples_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    doc_freq_df = (
        map_partition_rows(
            examples_df, count_features, "feature string, toxic boolean, docs long"
        )
        .groupBy("feature")
        .agg(
            expr("sum(if(toxic, docs, 0)) AS in_toxic"),
            expr("sum(if(toxic, 0, docs)) AS in_clean"),
        )
    )
    lift = (col("in_toxic") / (toxic_count + 1)) / (
        (col("in_clean") + 0.5) / (clean_count + 1)
    )
    selected_df = doc_freq_df.filter((col("in_toxic") > 1) & (lift > 2))
    return sorted(selected_df.select("feature").toArrow()["feature"].to_pylist())


def _build_sentence_bags(examples_df: DataFrame, features: list[str]) -> pa.Table:
    """Return each example's label, its sentence count, and the feature ids of each sentence that has any."""
    feature_to_id = {name: index for index, name in enumerate(features)}

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        @lru_cache(_WORD_CACHE_SIZE)
        def get_feature_ids(word: str) -> tuple[int, ...]:
            return tuple(
                feature_to_id[name]
                for name in _word_features(word)
                if name in feature_to_id
            )

        for text, toxic in rows:
            spans = _sentence_spans(text)
            encoded = (
                list(
                    chain.from_iterable(
                        map(get_feature_ids, _tokenize(text[start:end]))
                    )
                )
                for start, end in spans
            )
            yield toxic, len(spans), list(filter(None, encoded))

    bags_df = map_partition_rows(
        examples_df,
        encode_partition,
        "toxic boolean, sentences int, marked array<array<int>>",
    )
    return bags_df.withColumn("order", xxhash64("*")).toArrow().sort_by("order")


def _fit_noisy_or(
    bags: pa.Table, feature_count: int, l1_penalty: float
) -> tuple[np.ndarray, float, float]:
    """Minimise document-level log loss plus an L1 penalty, using Adam with projection onto the parameter bounds."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    encoded = bags["marked"].combine_chunks()
    parent_idx = pc.list_parent_indices(encoded).to_numpy()
    instance_idx = pc.list_parent_indices(encoded.flatten()).to_numpy()
    feature_idx = encoded.flatten().flatten().to_numpy()
    # A document's featureless sentences all have the same score, so collapse them into one weighted instance.
    doc_idx = np.concatenate([parent_idx, np.arange(len(bags))])
    counts = np.concatenate(
        [
            np.ones(len(parent_idx)),
            sentence_counts - np.bincount(parent_idx, minlength=len(bags)),
        ]
    )
    log_bag_size = np.log(sentence_counts)[doc_idx]

    def compute_logit_grad(logits: np.ndarray, active_counts: np.ndarray) -> np.ndarray:
        """Return the loss gradient with respect to each instance's logit, given its count after any dropout."""
        instance_hazard = np.logaddexp(0, logits)
        dropped_hazard = np.minimum(
            np.bincount(doc_idx, (counts - active_counts) * instance_hazard, len(bags)),
            1,
        )
        doc_hazard = (
            np.bincount(doc_idx, active_counts * instance_hazard, len(bags))
            + _HIDDEN_HAZARD * dropped_hazard
        )
        hazard_grad = np.where(
            is_toxic, -1 / np.expm1(np.clip(doc_hazard, 1e-12, 50)), 1.0
        )
        return hazard_grad[doc_idx] * active_counts * _sigmoid(logits)

    params = np.append(np.zeros(feature_count), [-4.0, -1.0])
    lower_bounds = np.append(np.zeros(feature_count), [-np.inf, -1.0])
    upper_bounds = np.append(np.full(feature_count, np.inf), [0.0, 0.0])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = (
            params[-2]
            + params[-1] * log_bag_size
            + np.bincount(instance_idx, params[feature_idx], len(doc_idx))
        )
        active_counts = np.where(
            is_toxic[doc_idx] & (rng.random(len(doc_idx)) < _DROPOUT), 0, counts
        )
        weight_grad = (
            np.bincount(
                feature_idx,
                compute_logit_grad(logits, active_counts)[instance_idx],
                feature_count,
            )
            + l1_penalty
        )
        logit_grad = compute_logit_grad(logits, counts)
        gradient = np.append(
            weight_grad, [logit_grad.sum(), (logit_grad * log_bag_size).sum()]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.clip(
            params - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction,
            lower_bounds,
            upper_bounds,
        )
    return params[:-2], float(params[-2]), float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, its toxicity ``score`` from 0 to 1, and its flagged ``sentences``.

    Sentences are (start, end, score), with offsets in code points and the end exclusive. All sentences
    that reach ``sentence_threshold`` are flagged; if only the document's noisy-or score reaches it, the
    highest-scoring sentence is. Null or empty text gets the low prior score, and long texts are not
    truncated. Rows are scored independently, so null and duplicate ids are passed through.
    """

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scorer = model.sentence_scorer()
        for doc_id, text in rows:
            spans, logits = scorer(text or "")
            doc_score = -math.expm1(-np.logaddexp(0, logits).sum())
            flagged_sentences = []
            if doc_score >= sentence_threshold:
                probs = _sigmoid(logits).tolist()
                cutoff = min(sentence_threshold, max(probs))
                flagged_sentences = [
                    (*span, prob) for span, prob in zip(spans, probs) if prob >= cutoff
                ]
            yield doc_id, doc_score, flagged_sentences

    return map_partition_rows(
        docs.select("doc_id", "text"),
        score_partition,
        "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>",
    )
