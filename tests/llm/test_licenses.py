"""Notices in wordings that the classifier was not trained on. The texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stockflow.llm import jobs
from stockflow.llm.license_model import CLASSES, FAMILIES, TEMPLATES, LicenseModel
from stockflow.llm.licenses import find_notices, fit_license_model, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.support import column, get_data_dir, to_sorted_tuples

HELD_OUT_PARAGRAPHS = {
    "Our code is offered under the MIT licence, see the repository.": "mit",
    "Permission is hereby granted, free of\ncharge, to any person obtaining a\ncopy of this software.": "mit",
    "Use of this library is governed by the Apache License, Version 2.0.": "apache",
    "This program is covered by the GNU General Public License, version 2 or later.": "gpl",
    "This library is covered by the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is published under the GNU Affero General Public License.": "agpl",
    "Photo by a reader, shared under CC BY-SA 3.0.": "cc-by-sa",
    "Text is available under the Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "Figures are reused under CC BY 4.0.": "cc-by",
    "(c) 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Frobnitz Community License.": "unknown",
    "Released under the Example Research License 1.1.": "unknown",
    "License: MIT": "mit",
    "Licensed under GPLv3.": "gpl",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "# SPDX-License-Identifier: AGPL-3.0": "agpl",
    "This work is not licensed under the MIT License.": "none",
    "The logo is not covered by the Apache License.": "none",
    "My neighbour lost a fishing license in the public park.": "none",
    "Wir fahren mit dem Zug, und er kommt mit.": "none",
    "The general released the prisoners under guard.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(documents(spark, EDGE_CASE_DOCUMENTS))


def test_classifies_known_licenses_unknown_licenses_and_plain_text(spark, model):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n)}\n{text}\n{generate_text(n + 50)}")
            for n, text in enumerate(HELD_OUT_PARAGRAPHS)
        ],
    )
    licenses_df = scan_licenses(docs_df, model)
    assert (
        dict(zip(HELD_OUT_PARAGRAPHS, column(licenses_df, "license")))
        == HELD_OUT_PARAGRAPHS
    )
    assert not uses_python_udf(licenses_df)


def test_locates_each_notice_in_long_text_and_requires_template_overlap(spark, model):
    text = f"All rights reserved.\n\n{generate_text(1, 30_000)}\nReleased under the MIT License."
    docs_df = documents(spark, [(None, text)] * 2)
    actual = sorted(
        (row.paragraph, row.family, row.template)
        for row in find_notices(docs_df, model).collect()
    )
    assert actual == [
        (0, "proprietary", "All rights reserved."),
        (2, "mit", "MIT License"),
    ]
    assert column(scan_licenses(docs_df, model), "families") == ["mit,proprietary"] * 2
    assert (
        column(find_notices(docs_df, model, min_overlap=1.1), "family")
        == ["unknown"] * 2
    )


@pytest.mark.parametrize(
    "notice, family, overlap",
    [
        (
            "No part of this book may be reproduced without prior written permission.",
            "proprietary",
            9 / 11,
        ),
        (
            "No part of this book may be copied without prior written permission.",
            "unknown",
            7 / 11,
        ),
    ],
)
def test_detects_reworded_notice_present_in_a_third_of_documents(
    spark, notice, family, overlap
):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n) if n % 3 else f"{generate_text(n)}\n\n{notice}")
            for n in range(150)
        ],
    )
    notices_df = find_notices(docs_df, fit_license_model(docs_df)).select(
        "doc_id", "family", "overlap"
    )
    assert sorted(map(tuple, notices_df.collect())) == [
        (n, family, overlap) for n in range(0, 150, 3)
    ]


def test_detects_notices_embedded_in_long_paragraphs(spark):
    docs_df = jobs.read_table(spark, get_data_dir("sf0.01"), "documents")
    texts = (
        " ".join(text.split())
        for text in column(docs_df, "text")
        if not re.search("icense|rights", text)
    )
    corpus, rng = " ".join(texts), random.Random(0)
    notices = {
        text: family
        for text, family in HELD_OUT_PARAGRAPHS.items()
        if family not in ("none", "unknown")
    }
    cases = [
        *notices.items(),
        ("Released under the MIT License.", "mit"),
        *[("", "none")] * 10,
    ] * 20
    rows = []
    for doc_id, (notice, _) in enumerate(cases):
        start = rng.randrange(len(corpus) - 5000)
        length = rng.randint(400, 5000)
        insert_at = start + rng.choice([0, length, rng.randrange(length)])
        rows.append(
            (
                doc_id,
                f"{corpus[start:insert_at]} {notice} {corpus[insert_at : start + length]}",
            )
        )
    predictions = column(
        scan_licenses(documents(spark, rows), fit_license_model(docs_df)), "license"
    )
    error_counts = Counter(
        notice
        for (notice, family), predicted in zip(cases, predictions)
        if predicted != family
    )
    assert (
        error_counts[""] == 0 and max(error_counts.values(), default=0) <= 2
    ), error_counts


def brute_force_classify(paragraph, model):
    terms = re.findall("[a-z0-9]+", paragraph.lower().replace("icence", "icense"))
    ngrams = {*zip(terms), *zip(terms, terms[1:])}
    exp_logits = np.exp(
        np.sum(
            [
                model.intercepts,
                *(model.weights[ngram] for ngram in ngrams & model.weights.keys()),
            ],
            axis=0,
        )
    )
    class_probabilities = dict(zip(CLASSES, exp_logits / exp_logits.sum()))
    probability, predicted = max(
        (class_probabilities[family], family) for family in FAMILIES
    )
    overlap = max(
        len(template.pairs & ngrams) / len(template.pairs)
        for template in TEMPLATES
        if template.family == predicted
    )
    family = (
        predicted if probability >= model.threshold and overlap >= 0.7 else "unknown"
    )
    return (
        (family, predicted, pytest.approx(probability), overlap)
        if class_probabilities["none"] < 0.5
        else None
    )


def test_notices_match_brute_force_including_ties(spark, model):
    paragraphs = [
        " ".join(parts).replace("\n", " ")
        for parts in combinations(["", *HELD_OUT_PARAGRAPHS], 2)
    ]
    tied_weights = dict.fromkeys(model.weights, [0.0] * len(CLASSES)) | {
        ("license",): [9.0] * len(FAMILIES) + [0.0, 0.0]
    }
    tied_model = LicenseModel(
        tied_weights, intercepts=[0.0] * (len(CLASSES) - 1) + [5.0], threshold=0
    )
    for classifier in (model, tied_model):
        notices_df = find_notices(
            documents(spark, [(1, "\n\n".join(paragraphs))]), classifier
        ).drop("doc_id", "template")
        expected = enumerate(
            brute_force_classify(paragraph, classifier) for paragraph in paragraphs
        )
        assert to_sorted_tuples(notices_df) == [
            (index, *prediction) for index, prediction in expected if prediction
        ]


def test_job_detects_all_notices_without_false_positives(spark):
    family_by_keyword = {
        "MIT": "mit",
        "Apache": "apache",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
        "All rights": "proprietary",
    }
    actual = collect_by_id(jobs.document_licenses(spark, get_data_dir("sf0.01")))
    for doc in jobs.read_table(spark, get_data_dir("sf0.01"), "documents").collect():
        assert actual[doc.doc_id].license == next(
            (
                family_by_keyword[keyword]
                for keyword in family_by_keyword
                if f"{keyword} " in doc.text
            ),
            "none",
        )


def test_handles_edge_cases_and_empty_input(spark, model):
    assert column(
        scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS), model), "license"
    ) == ["none"] * len(EDGE_CASE_DOCUMENTS)
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).isEmpty()
