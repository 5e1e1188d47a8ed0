"""Tests for license scanning. The paragraphs are synthetic and worded differently from the training examples."""

from __future__ import annotations

import pytest

from millrace.llm import license_notices, licenses
from millrace.sources.inline import create_dataframe
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus
from tests.support import to_multiset

NOTICES = {
    "This gem is open source under the terms of the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software and "
    'associated documentation files (the "Software"),\n# to deal in the Software without restriction.': "MIT",
    "Copyright 2019 Example Inc. All rights reserved. Provided under the Apache License, Version 2.0.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may share it under the GNU General Public License v2.": "GPL",
    "We ship the codec under the GNU Lesser General Public License.": "LGPL",
    "The server is covered by the GNU Affero General Public License, version 3.": "AGPL",
    "These files fall under the Mozilla Public License.": "MPL",
    "Photo by a friend, CC BY 4.0": "CC-BY",
    "Map data: CC-BY-SA 2.0": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "Reprinted under CC BY-ND 4.0.": "CC-BY-ND",
    "The author has released this tune into the public domain.": "public-domain",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
}
NEAR_MISSES = [
    "He left MIT without a fishing license.",
    "Apache scouts crossed the river in the second version of the film.",
    "The general public has rights, and all tables are reserved.",
    "Licensed under the Eclipse Public License 2.0.",
    "Licensed under the European Union Public Licence.",
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_default_model(spark)


def run_license_scan(spark, texts, model):
    return sorted(
        licenses.scan_licenses(make_corpus(spark, enumerate(texts)), model).collect()
    )


def test_detects_notices_and_ignores_near_misses(spark, model):
    actual = [
        row.licenses for row in run_license_scan(spark, [*NOTICES, *NEAR_MISSES], model)
    ]
    assert actual == [[family] for family in NOTICES.values()] + [[]] * len(NEAR_MISSES)


def test_accuracy_and_calibration_on_unseen_paragraphs(spark, model):
    unseen = sorted(
        set(license_notices.generate_training_paragraphs(60, seed=1))
        - set(license_notices.generate_training_paragraphs())
    )
    rows = run_license_scan(spark, [text for _, text in unseen], model)
    is_correct = [
        (row.licenses or ["unknown"]) == [family]
        for row, (family, _) in zip(rows, unseen)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    errors = [
        x.probability - (x.family == family)
        for row, (family, _) in zip(rows, unseen)
        for x in row.notices
    ]
    assert abs(sum(errors)) < 0.03 * len(errors)


def test_corpus_scan_matches_keyword_search(documents, model):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public",
        "MIT": "MIT License",
    }
    keywords["proprietary"] = "All rights reserved"
    rows = licenses.scan_licenses(documents, model).join(documents, "doc_id").collect()
    expected = [
        [family for family, keyword in keywords.items() if keyword in row.text]
        for row in rows
    ]
    assert [row.licenses for row in rows] == expected and sum(map(len, expected)) > 20


def test_scans_every_paragraph_of_long_text(spark, model):
    (row,) = run_license_scan(
        spark,
        [
            f"Released under the MIT License.\r\n{LONG_TEXT}\n\nLicensed under\nthe GNU GPL"
        ],
        model,
    )
    assert [(notice.paragraph, notice.family) for notice in row.notices] == [
        (0, "MIT"),
        (2, "GPL"),
    ]


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    (row,) = run_license_scan(
        spark,
        ["Redistribution and use in source and binary forms, with or without"],
        model,
    )
    assert row.licenses == [] and [(x.family, x.confirmed) for x in row.notices] == [
        ("BSD", False)
    ]


def test_handles_edge_case_rows_and_empty_table(odd, empty, model):
    assert to_multiset(licenses.scan_licenses(odd, model)) == to_multiset(
        (doc_id, [], []) for doc_id, _ in set(EDGE_CASE_ROWS)
    )
    assert licenses.scan_licenses(empty, model).isEmpty()


def test_training_requires_unknown_class(spark):
    examples_df = create_dataframe(
        spark,
        [*license_notices.templates(), (None, None)],
        "family string, text string",
    )
    with pytest.raises(ValueError, match="unknown"):
        licenses.train(examples_df, examples_df)
