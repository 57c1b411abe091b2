"""Document labels alone teach which sentences offend. The insults are made up for the tests."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import expr

from stockflow.llm import jobs
from stockflow.llm.toxicity import (
    ToxicityModel,
    _deduplicate_examples,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    suffixes = ["ish", "oid", "ers", "y"]
    rows = [
        (
            n,
            generate_text(n)
            + (f" You zorg{suffixes[n % 4]} one! " if n % 5 == 0 else " You one! "),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (901, None),
        (-5, 0),
        (904, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_locates_unseen_insult_variant_near_end_of_document(spark, model):
    text = f"😀 {generate_text(500, 200)}\nWhat a ZORGLING, version 1.5! {generate_text(501, 5)}"
    scored = collect_by_id(
        score_toxicity(documents(spark, [(1, text), (2, generate_text(502))]), model)
    )
    assert scored[1].score > 0.7 and scored[2].score < 0.1
    assert [text[start:end] for start, end, _ in scored[1].sentences] == [
        "What a ZORGLING, version 1.5!"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    toxicity_model = ToxicityModel({"zorg": math.log(9)}, bias=-math.log(9), dilution=0)
    (row,) = score_toxicity(
        documents(spark, [(1, "Zorg. Fine. So zorg")]), toxicity_model, 0.4
    ).collect()
    assert row.score == pytest.approx(1 - 0.5 * 0.9 * 0.5)
    assert [sentence[:2] for sentence in row.sentences] == [(0, 5), (12, 19)]


def test_scores_match_brute_force_sum_over_sentence_label_assignments(spark):
    rng = random.Random(0)
    toxicity_model = ToxicityModel(
        {"zorg": 3.0, "zor-": 0.5, "blargle-": 4.0}, -2.0, -0.5
    )
    word_weights = {
        "Zorg": 3.5,
        "zorn": 0.5,
        "blarglers": 4.0,
        "blargle": 0.0,
        "fine": 0.0,
    }
    tokenized_docs = [
        [
            rng.choices(list(word_weights), k=rng.randint(1, 3))
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(50)
    ]
    texts = [
        "".join(
            " ".join(words) + rng.choice([". ", "!\n", "\n\n"]) for words in sentences
        )
        for sentences in tokenized_docs
    ]
    scored = collect_by_id(
        score_toxicity(documents(spark, enumerate(texts)), toxicity_model)
    )
    for doc_id, sentences in enumerate(tokenized_docs):
        probabilities = [
            1
            / (
                1
                + math.sqrt(len(sentences))
                * math.exp(2 - sum(map(word_weights.get, words)))
            )
            for words in sentences
        ]
        toxic_assignments = filter(any, product([False, True], repeat=len(sentences)))
        expected = sum(
            math.prod(
                p if is_toxic else 1 - p
                for p, is_toxic in zip(probabilities, assignment)
            )
            for assignment in toxic_assignments
        )
        assert scored[doc_id].score == pytest.approx(expected)


def test_deduplicates_only_confirmed_near_duplicates(spark):
    shared_prefix_texts = [
        f"{generate_text(1, 100)} {generate_text(10 + n, 30)}" for n in range(20)
    ]
    near_duplicates = [f"{generate_text(2, 200)} Copy {n % 5}." for n in range(10)]
    rows = [
        (n, text, True) for n, text in enumerate(shared_prefix_texts + near_duplicates)
    ] + [(99, near_duplicates[0], False)]
    deduplicated_rows = _deduplicate_examples(
        spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    ).collect()
    assert sorted(
        row.text for row in deduplicated_rows if row.text not in near_duplicates
    ) == sorted(shared_prefix_texts)
    assert sorted(
        row.toxic for row in deduplicated_rows if row.text in near_duplicates
    ) == [False, True]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    scores_df = jobs.toxicity_scores(spark, data_dir)
    positive_rate_by_label = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rate_by_label[1] > 0.65 and positive_rate_by_label[0] < 0.03

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scores_df)


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    for toxicity_model in (model, untrained_model):
        scored = score_toxicity(docs_df, toxicity_model).collect()
        assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
            0 <= row.score < 0.5 for row in scored
        )
    assert score_toxicity(empty_df, model).isEmpty()
