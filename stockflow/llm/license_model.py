"""Train and calibrate the paragraph classifier used by :mod:`stockflow.llm.licenses`.

The training set is bounded in size. It consists of the built-in notices augmented with word dropout
and a sample of corpus paragraphs, used both as negative examples and as context around the notices.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np

from stockflow.llm import license_notices as notices
from stockflow.llm.license_notices import NO_LICENSE, UNKNOWN

NGram = tuple[str, ...]
Example = tuple[frozenset[NGram], str]

FAMILIES = tuple(sorted({*notices.NAMES, *notices.PASSAGES}))
CLASSES = (*FAMILIES, UNKNOWN, NO_LICENSE)

# Minimum fraction of a template's bigrams that a paragraph must contain to match it.
MIN_OVERLAP = 0.7

_AUGMENTATIONS_PER_EXAMPLE = 8
_DROPOUT = 0.15
_PROSE_PARAGRAPHS = (0, 1, 4, 16)
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_L2_PENALTY = 1e-5
_TEMPERATURES = np.geomspace(0.25, 4, 41)


def _tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))


def _extract_ngrams(tokens: Sequence[str]) -> frozenset[NGram]:
    return frozenset([*zip(tokens), *pairwise(tokens)])


@dataclass(frozen=True)
class LicenseTemplate:
    family: str
    text: str

    @cached_property
    def pairs(self) -> frozenset[NGram]:
        return frozenset(pairwise(_tokenize(self.text)))

    def confirms(self, ngrams: frozenset[NGram]) -> bool:
        return len(self.pairs & ngrams) / len(self.pairs) >= MIN_OVERLAP


def _add_citation_context(phrase: str) -> list[str]:
    """Prefix a single-word name with each short citation's preceding word, since alone it may be an ordinary word."""
    if len(_tokenize(phrase)) > 1:
        return [phrase]
    return [
        f"{_tokenize(template.split('{}')[0])[-1]} {phrase}"
        for template in notices.SHORT_CITATION_TEMPLATES
    ]


TEMPLATES = tuple(
    LicenseTemplate(family, text)
    for phrases_by_family in (notices.NAMES, notices.SHORT_NAMES, notices.PASSAGES)
    for family, phrases in phrases_by_family.items()
    for phrase in phrases
    for text in _add_citation_context(phrase)
)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated multinomial logistic regression over binary unigram and bigram features.

    Weights are in :data:`CLASSES` order. A family with probability below ``threshold`` is treated as unknown.
    """

    weights: Mapping[NGram, Sequence[float]]
    intercepts: Sequence[float]
    threshold: float


def _generate_examples(other_names: Sequence[str], seed: int) -> Iterator[Example]:
    """Yield each built-in text both unchanged and with word dropout. Cited license names are left intact."""
    rng = random.Random(seed)

    def apply_dropout(text: str, variant: int) -> list[str]:
        return [
            token for token in _tokenize(text) if not variant or rng.random() > _DROPOUT
        ]

    def generate_citations(
        names: Mapping[str, Sequence[str]], templates: Sequence[str], variant: int
    ) -> Iterator[Example]:
        for (label, aliases), template in product(names.items(), templates):
            prefix, suffix = template.split("{}")
            yield from (
                (
                    _extract_ngrams(
                        apply_dropout(prefix, variant)
                        + _tokenize(name)
                        + apply_dropout(suffix, variant)
                    ),
                    label,
                )
                for name in aliases
            )

    names = {**notices.NAMES, UNKNOWN: other_names}
    for variant in range(_AUGMENTATIONS_PER_EXAMPLE):
        yield from generate_citations(names, notices.CITATION_TEMPLATES, variant)
        for label, texts in {
            **notices.PASSAGES,
            NO_LICENSE: notices.HARD_NEGATIVES,
        }.items():
            yield from (
                (_extract_ngrams(apply_dropout(text, variant * copy_idx)), label)
                for text in texts
                for copy_idx in range(2)
            )
        yield from generate_citations(
            notices.SHORT_NAMES if variant else names,
            notices.SHORT_CITATION_TEMPLATES,
            0,
        )
    yield from (
        (ngrams, NO_LICENSE)
        for ngrams, _ in generate_citations(names, notices.NEGATION_TEMPLATES * 2, 0)
    )


def _augment_with_prose(
    examples: Iterable[Example], prose_paragraphs: Sequence[frozenset[NGram]], seed: int
) -> Iterator[Example]:
    """Yield each example alone and mixed with prose of varying length, so context does not dominate the prediction."""
    rng = random.Random(seed)
    for i, (ngrams, label) in enumerate(examples):
        common_unigrams = zip(
            rng.sample(notices.COMMON_WORDS, rng.randrange(len(notices.COMMON_WORDS)))
        )
        prose = frozenset(common_unigrams).union(
            *rng.sample(
                prose_paragraphs,
                min(rng.choice(_PROSE_PARAGRAPHS), len(prose_paragraphs)),
            )
        )
        yield from [(ngrams, label), (ngrams | prose, label)]
        if i % _AUGMENTATIONS_PER_EXAMPLE == 0:
            yield prose, NO_LICENSE


def vocabulary() -> list[NGram]:
    """Return the sorted n-grams that the model uses as features."""
    return sorted(
        frozenset().union(
            *(
                ngrams
                for ngrams, _ in _generate_examples(notices.OTHER_LICENSE_NAMES, seed=0)
            )
        )
    )


def fit_model(
    paragraph_counts: Mapping[frozenset[NGram], int], false_family_rate: float = 0.05
) -> LicenseModel:
    """Fit the classifier, given the number of sampled paragraphs for each set of vocabulary n-grams.

    The sample is unlabelled, so a paragraph is used as a negative example only if it lacks the word
    "license", matches no template, and is not flagged by a baseline model trained only on the built-in
    texts. Frequent n-grams are not filtered out, because the most frequent may come from a notice.

    The temperature is fitted on held-out augmented examples. A third of the other licenses is also held
    out, and the threshold lets at most ``false_family_rate`` of their notices be assigned a known family.
    """
    feature_index = {ngram: i for i, ngram in enumerate(vocabulary())}
    unmatched = [
        ngrams
        for ngrams in sorted(paragraph_counts, key=sorted)
        if ("license",) not in ngrams
        and not any(template.confirms(ngrams) for template in TEMPLATES)
    ]
    baseline_model = _fit_classifier(feature_index, [], false_family_rate)
    return _fit_classifier(
        feature_index,
        [
            ngrams
            for ngrams in unmatched
            if not _is_likely_notice(ngrams, baseline_model)
        ],
        false_family_rate,
    )


def _is_likely_notice(ngrams: frozenset[NGram], model: LicenseModel) -> bool:
    logits = np.sum(
        [model.intercepts, *(model.weights[ngram] for ngram in sorted(ngrams))],
        axis=0,
        keepdims=True,
    )
    return _softmax(logits)[0, CLASSES.index(NO_LICENSE)] < 0.5


def _fit_classifier(
    feature_index: Mapping[NGram, int],
    prose_paragraphs: Sequence[frozenset[NGram]],
    false_family_rate: float,
) -> LicenseModel:
    held_out_names = notices.OTHER_LICENSE_NAMES[::3]
    train_names = [
        name for name in notices.OTHER_LICENSE_NAMES if name not in held_out_names
    ]
    # Add each unigram as a negative example so that no single word is classified as a notice.
    background = [frozenset([ngram]) for ngram in feature_index if len(ngram) == 1] + [
        frozenset()
    ] * _AUGMENTATIONS_PER_EXAMPLE**2
    negatives = [(ngrams, NO_LICENSE) for ngrams in [*background, *prose_paragraphs]]
    train_examples, held_out_examples = (
        [
            *_augment_with_prose(
                _generate_examples(names, seed), prose_paragraphs, seed
            ),
            *negatives,
        ]
        for seed, names in enumerate([train_names, held_out_names])
    )
    weights = _fit_softmax_regression(
        *_vectorize_examples(train_examples, feature_index)
    )

    features, labels = _vectorize_examples(held_out_examples, feature_index)
    logits = features @ weights
    temperature = max(
        _TEMPERATURES,
        key=lambda t: np.log(_softmax(logits / t)[labels == 1] + 1e-12).sum(),
    )
    false_family_probs = [
        max(
            (
                probs[CLASSES.index(template.family)]
                for template in TEMPLATES
                if template.confirms(ngrams)
            ),
            default=0,
        )
        for (ngrams, label), probs in zip(
            held_out_examples, _softmax(logits / temperature)
        )
        if label == UNKNOWN
    ]
    threshold = max(float(np.quantile(false_family_probs, 1 - false_family_rate)), 0.5)
    *ngram_weights, intercepts = (weights / temperature).astype(float).round(4).tolist()
    return LicenseModel(dict(zip(feature_index, ngram_weights)), intercepts, threshold)


def _vectorize_examples(
    examples: Sequence[Example], feature_index: Mapping[NGram, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary feature matrix with a trailing intercept column, and one-hot labels."""
    features = np.zeros((len(examples), len(feature_index) + 1), np.float32)
    for row, (ngrams, _) in zip(features, examples):
        row[
            [-1, *(feature_index[ngram] for ngram in ngrams if ngram in feature_index)]
        ] = 1
    return (
        features,
        np.eye(len(CLASSES), dtype=np.float32)[
            [CLASSES.index(label) for _, label in examples]
        ],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised mean log loss using mini-batch gradient descent with momentum."""
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for step, batch_indices in enumerate(
        np.random.default_rng(0).integers(
            len(labels), size=(_TRAINING_STEPS, _BATCH_SIZE)
        )
    ):
        batch = features[batch_indices]
        gradient = (
            batch.T
            @ (_softmax(batch @ weights) - labels[batch_indices])
            / len(batch_indices)
            + _L2_PENALTY * weights
        )
        velocity = 0.9 * velocity - gradient
        weights += (1 - step / _TRAINING_STEPS) * velocity
    return weights
