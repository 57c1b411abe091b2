"""Each stage's decisions reach the next. The documents and the password are made up for the tests."""

from collections import Counter

import corpus_pipeline
from stockflow.storage import stored
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import column


def test_each_stage_consumes_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n, 200), "ab"[n % 2]) for n in range(30)]
    low_quality_rows = [
        (100 + n, generate_text(100 + n).replace(" ", " | "), "a") for n in range(5)
    ]
    duplicate_and_secret_rows = [
        (200, generate_text(3, 200) + " More.", "a"),
        (201, f"{generate_text(201)} password=madeup123 here.", "c"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_and_secret_rows,
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert column(filtered_df, "doc_id") == [
        None,
        *range(30),
        200,
        201,
        903,
        904,
        904,
        905,
        2**62,
    ]
    assert (
        column(deduplicated_df, "doc_id")
        == column(redacted_df, "doc_id")
        == [None, *range(30), 201, 903, 904, 905]
    )
    assert (
        column(mixed_df.filter("doc_id = 201"), "text")
        == [f"{generate_text(201)} [REDACTED] here."] * 3
    )
    assert Counter(column(packed_df.filter("start = 0"), "doc_id")) == Counter(
        column(mixed_df, "doc_id")
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
