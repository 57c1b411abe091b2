"""Synthetic near-duplicate corpora and a brute-force pairwise clustering reference for tests."""

import random
from itertools import combinations

from tests.llm.support import generate_text


def shingles(text, similarity_config):
    words = (text or "").encode().lower().split()
    shingle_size = similarity_config.shingle_words
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def linked(left_shingles, right_shingles, similarity_config):
    return (
        100 * len(left_shingles & right_shingles)
        >= similarity_config.percent * len(left_shingles | right_shingles)
        > 0
    )


def brute_force_clusters(rows, similarity_config):
    shingle_sets = {doc_id: shingles(text, similarity_config) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if cluster_ids[a] != cluster_ids[b] and linked(
            shingle_sets[a], shingle_sets[b], similarity_config
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_mixed_similarity_corpus():
    """Generate variants on both sides of the threshold, a long edit chain, duplicates and dissimilar texts."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(0, 90), rng.choice([1, 1, 1, 2, 3, 4]), rng)
        for _ in range(150)
    ]
    chain = [generate_text(1, 90)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts += [
        *chain,
        *[generate_text(2)] * 20,
        generate_text(2).upper(),
        *(f"{generate_text(3)} {generate_text(n, 20)}" for n in range(10, 40)),
    ]
    texts += ["one two", "ONE\ttwo", "two one", "É", "é", "", " ", None]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-50))


def make_boilerplate_corpus():
    """Generate texts that share a long boilerplate prefix, few of which are near-duplicates."""
    rng = random.Random(2)
    boilerplate = generate_text(4, 120)
    texts = [f"{boilerplate} {generate_text(n, 25)}" for n in range(100, 300)]
    texts += [apply_random_edits(text, rng.randint(2, 6), rng) for text in texts[:60]]
    texts += [apply_random_edits(texts[0], 1, rng) for _ in range(40)]
    texts += [
        boilerplate,
        f"{boilerplate} {generate_text(5, 20)}",
        generate_text(6),
        generate_text(6, 59),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_near_duplicates(count):
    """Generate near-duplicates of one text. A fifth straddle the similarity threshold, and one is truncated."""
    rng = random.Random(count)
    original = generate_text(8, 200)
    texts = [generate_text(8, 175)]
    for index in range(1, count):
        words = original.split()
        for position in rng.sample(
            range(200), rng.randint(3, 9) if index % 5 == 0 else rng.randint(1, 2)
        ):
            words[position] = f"edit{rng.randrange(2000)}"
        texts.append(" ".join(words))
    return list(enumerate(texts))
