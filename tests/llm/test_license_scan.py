"""Test license detection. The projects and copyright holders in these notices are fictional."""

import random

import pytest

from fetemart.llm.jobs import license_report, read_table
from fetemart.llm.license_scan import (
    document_licenses,
    license_paragraphs,
    train_license_model,
)
from fetemart.llm.license_templates import templates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    uses_python_workers,
    sample_folder,
)

# None of these notices matches a template verbatim.
LICENSE_NOTICES = {
    "Widgetry is open source, released under the MIT license; see the file COPYING.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this library and associated\n"
    "# documentation files (the 'Library'), to deal in the Library without restriction.": "mit",
    "Copyright 2020 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0": "apache",
    "Widgetry is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General\r\n"
    "Public License as published by the Free Software Foundation; either version 2.1, or any later one.": "lgpl",
    "Our server code is licensed under the GNU Affero General Public License v3.": "agpl",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "REDISTRIBUTION AND USE IN SOURCE AND BINARY FORMS, WITH OR WITHOUT MODIFICATION, ARE PERMITTED "
    "PROVIDED THAT": "bsd",
    "Photo by A. Nobody, licensed under CC BY-SA 4.0": "cc-by-sa",
    "These notes are licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "© 2024 Example Press. All Rights Reserved": "proprietary",
}
NON_LICENSE_TEXTS = [
    "She studied at MIT before she got her pilot's license.",
    "The Apache helicopter, version 2, was released to the general public under protest.",
    "Licensed under the Frobnicator License 1.1.",
    "All rights of way are marked on the map, and two tables are reserved.",
    "This software is free to try. You may copy the files to any other machine without a fee.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(documents(spark, []))


def detect_licenses(spark, model, texts):
    return [
        row.license
        for row in sorted(
            document_licenses(documents(spark, enumerate(texts)), model).collect()
        )
    ]


def test_detects_every_template(spark, model):
    assert detect_licenses(spark, model, [text for _, text in templates()]) == [
        family for family, _ in templates()
    ]


def test_detects_unseen_notices_without_false_positives(spark, model):
    assert detect_licenses(spark, model, [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]) == [
        *LICENSE_NOTICES.values(),
        *["unknown"] * len(NON_LICENSE_TEXTS),
    ]


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    (prediction,) = license_paragraphs(
        documents(spark, [(1, "Intro.\nIdentifier: AGPL; GNU Affero")]), model
    ).collect()
    assert (prediction.paragraph, prediction.family, prediction.confirmed) == (
        1,
        "agpl",
        False,
    )
    assert 0 < prediction.resemblance < 0.7 and 0 < prediction.probability < 1


def test_sample_corpus_report_matches_phrase_search(spark):
    phrases = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public License": "gpl",
        "under the MIT License": "mit",
        "All rights reserved": "proprietary",
    }
    report_df = license_report(spark, sample_folder())
    assert not uses_python_workers(report_df)
    rows = report_df.join(
        read_table(spark, sample_folder(), "documents"), "doc_id"
    ).collect()
    expected = [
        [family for phrase, family in phrases.items() if phrase in row.text]
        for row in rows
    ]
    assert (
        len(rows) == 1000
        and any(expected)
        and [row.families for row in rows] == expected
    )
    assert (
        min(
            notice.probability
            for row in rows
            for notice in row.notices
            if notice.confirmed
        )
        > 0.8
    )


def test_handles_edge_case_rows(large_table_spark, model):
    long_text = ".\n".join(generate_words(random.Random(0), 30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text}.\nReleased under the ISC License."),
        (None, "All rights reserved."),
    ]
    rows += [(21, "Released under the MIT License.")] * 2 + [
        (21, "Licensed under MPL-2.0.")
    ]
    results = {
        row.doc_id: row
        for row in document_licenses(
            documents(large_table_spark, rows), model
        ).collect()
    }
    assert all(
        results[doc_id][1:] == ("unknown", [], [])
        for doc_id in range(len(EDGE_CASE_TEXTS))
    )
    assert [(notice.paragraph, notice.family) for notice in results[20].notices] == [
        (30_000, "isc")
    ]
    assert (results[21].families, len(results[21].notices), results[None].license) == (
        ["mit", "mpl"],
        2,
        "proprietary",
    )
    assert document_licenses(documents(large_table_spark, []), model).collect() == []
