"""Tests for license detection on reworded notices and on texts without a license notice."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chartspark.llm import licenses
from chartspark.llm.license_notices import standard_notices
from chartspark.llm.license_templates import without_braces
from chartspark.llm.licenses import Notice, find_licenses, train_license_model
from chartspark.llm.logistic import fit_logistic
from chartspark.llm.queries import scan_licenses
from tests.llm.corpus import collect_by_id, documents, generate_words

# The works and copyright holders are fictional.
LICENSE_BY_NOTICE = {
    "The parser is distributed under the MIT license; see the file COPYING.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this "
    "software and associated documentation files, to deal\n# in the Software without "
    "restriction": "MIT",
    "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!!": "Apache",
    "Frobnitz is free software; you can redistribute it and/or modify it under the\nterms of the "
    "GNU General Public License version 2 as published by the Free Software Foundation.": "GPL",
    "Our library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that these conditions are met:": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "// SPDX-License-Identifier: ISC": "ISC",
    "Photo by A. Nobody, licensed under CC BY 2.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "The map has been dedicated to the public domain.": "Public-Domain",
    "Copyright 2031 Example Ltd. All Rights Reserved.": "Proprietary",
    "We compared the Mozilla Public License with the Eclipse Public License. Released under the "
    "MIT License.": "MIT",
    "License: MIT\n": "MIT",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY",
    "The server is offered under the terms of the AGPL.": "AGPL",
    "If not stated otherwise, it is licensed under the 3-clause BSD license.": "BSD",
}
NON_LICENSE_TEXTS = [
    "He lost his driving license under the new law.",
    "MIT and the Apache tribe were both in the news.",
    "The general public has no rights to the reserved seats.",
    "The tool is licensed under the Frobnitz Community License.",
    "This software is licensed under the terms of the Acme License, not MIT.",
    "The film was distributed under the terms of the Apache tribe's agreement.",
    "This project is not licensed under the GPL.",
    "It isn't available under the MIT License, and can no longer be released under the GPL.",
    "Support for all our paying customers is provided under the terms of the contract.",
]


def generate_filler_text(seed: int, length: int = 40) -> str:
    return " ".join(generate_words(Random(seed), length)) + "."


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(n, generate_filler_text(n)) for n in range(50)])
    )


def test_detects_standalone_and_embedded_notices(spark, model):
    cases = [
        *LICENSE_BY_NOTICE.items(),
        *((text, "unknown") for text in NON_LICENSE_TEXTS),
    ]
    cases += [
        (sep.join([generate_filler_text(1), t, generate_filler_text(2)]), f)
        for t, f in cases
        for sep in " \n"
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, enumerate(text for text, _ in cases)), model)
    )
    assert [(t, actual[n]["license"]) for n, (t, _) in enumerate(cases)] == cases
    assert all(row["licenses"] in ([], [row["license"]]) for row in actual.values())


def test_returns_span_of_every_notice_in_paragraph(spark, model):
    text = (
        "🙂 Code: released under the MIT License, pictures: all rights reserved. " * 2
    )
    (row,) = find_licenses(documents(spark, [(1, text)]), model).collect()
    spans = [text[notice.start : notice.end] for notice in row.notices]
    assert spans == ["released under the MIT License", "all rights reserved"] * 2
    assert row.licenses == ["MIT", "Proprietary"]


def test_confirms_notice_despite_partial_matches_of_other_templates(spark, model):
    # The paragraph is synthetic test data.
    text = (
        "The code is released under the MIT License. Support for paying customers is provided "
        "under the terms of the service agreement, the logo is available under a separate "
        "contract, and the manual is published under our own imprint."
    )
    (row,) = find_licenses(documents(spark, [(1, text)]), model).collect()
    assert row.licenses == ["MIT"]
    spans = [
        (text[notice.start : notice.end], notice.similarity) for notice in row.notices
    ]
    assert spans == [("released under the MIT License", 1)]


def test_grant_applies_to_listed_licenses_but_not_nearby_mentions(model):
    cases = {
        "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Available under the MPL 1.1, GPL 2.0 or LGPL 2.1.": ["MPL", "GPL", "LGPL"],
        "Although this is licensed under the GPL, the MIT License is more common.": [
            "GPL"
        ],
        '{"name": "frobnitz", "license": "ISC", "private": true}': ["ISC"],
    }
    actual = [
        [n.family for n in notices if n.confirmed]
        for notices in model.scan(list(cases), 0.85)
    ]
    assert dict(zip(cases, actual)) == cases


def test_hypothetical_or_negated_grants_are_not_confirmed(model):
    cases = {
        "No part of this project is licensed under the MIT License.": [],
        "None of the code has been\n# released under the Apache License.": [],
        "Neither the data nor the weights are available under CC BY 4.0.": [],
        "If a plugin is licensed under the ISC License, name its author.": [],
        "We do not know whether the fonts are distributed under the GPL.": [],
        "If not stated otherwise the text is licensed under CC BY 4.0.": ["CC-BY"],
        "Use it if you like as it is released under the MIT License.": ["MIT"],
        "It costs nothing and is licensed under the GPL.": ["GPL"],
    }
    actual = [
        [n.family for n in notices if n.confirmed]
        for notices in model.scan(list(cases), 0.85)
    ]
    assert dict(zip(cases, actual)) == cases


def test_all_rights_reserved_is_ignored_only_in_license_copyright_header(model):
    # The copyright holder is fictional.
    header = "Copyright (c) 2031 Example Ltd.\nAll rights reserved.\n"
    bsd = without_braces(standard_notices()["BSD"][0])
    cases = {
        f"{header}\n{bsd}": ["BSD"],
        f"{header}{header}\n{bsd}": ["BSD"],
        f"{header}// This file is licensed under the MIT License.": ["MIT"],
        f"{header}The icons are licensed under the MIT License.": [
            "Proprietary",
            "MIT",
        ],
        f"{header}\nIt includes a parser:\n\n{header}\n{bsd}": ["Proprietary", "BSD"],
        f"Pictures: all rights reserved.\n\n{bsd}": ["Proprietary", "BSD"],
        f"{bsd}.\n\n{header}": ["BSD", "Proprietary"],
    }
    actual = [
        [n.family for n in notices if n.confirmed]
        for notices in model.scan(list(cases), 0.85)
    ]
    assert dict(zip(cases, actual)) == cases


def test_scan_matches_substring_search_for_all_templates(model):
    rng = Random(1)
    family_templates = standard_notices().items()
    family_by_text = {
        f" {without_braces(t).rstrip('.')}. ": name
        for name, templates in family_templates
        for t in templates
    }
    distractors = [f" {text} " for text in NON_LICENSE_TEXTS if "GPL" not in text]
    distractors += [f" {generate_filler_text(n)} " for n in range(9)]
    paragraphs = list(family_by_text)
    for _ in range(500):
        sentences = rng.sample(list(family_by_text), rng.randrange(4)) + rng.sample(
            distractors, 4
        )
        paragraphs.append("".join(rng.sample(sentences, len(sentences))))
    actual = [
        {n.family for n in notices if n.confirmed}
        for notices in model.scan(paragraphs, 0.85)
    ]
    expected = [
        {name for text, name in family_by_text.items() if text in p} for p in paragraphs
    ]
    assert [
        p for p, got, want in zip(paragraphs, actual, expected) if got != want
    ] == []


def test_detects_notice_at_end_of_long_paragraph_of_license_vocabulary(model):
    rng = Random(2)
    words = " ".join(NON_LICENSE_TEXTS).replace(".", "").split()
    texts = [" ".join(rng.choices(words, k=3000 + n)) for n in range(32)]
    actual = model.scan(
        [f"{text}. Released under the ISC License." for text in texts], 0.85
    )
    assert all(
        (notices[-1].family, notices[-1].confirmed) == ("ISC", True)
        for notices in actual
    )


def test_training_samples_can_cover_entire_long_paragraph():
    long_text = generate_filler_text(4, 2000)
    assert sorted("".join(licenses._sample_paragraphs(long_text, 99))) == sorted(
        long_text
    )
    assert len(licenses._sample_paragraphs(long_text, 2)) == 2


def test_probability_ties_resolve_to_earliest_notice(spark, monkeypatch):
    notices = [Notice("Z", 0, 1, 1.0, 0.5, False)]
    notices += [
        Notice(family, start, start + 1, 0.9, 1.0, True)
        for start, family in enumerate("MAX", 1)
    ]
    monkeypatch.setattr(licenses, "text_function", lambda *_: col)
    scanned_df = spark.createDataFrame(
        [(1, notices)], f"doc_id long, text {licenses._NOTICES_SCHEMA}"
    )
    assert find_licenses(scanned_df, None).first().license == "M"


def test_handles_edge_case_rows(spark, model):
    long_text = generate_filler_text(3, 200_000) + " Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n?"),
        (None, long_text),
        *[(4, "All rights reserved")] * 2,
    ]
    actual = find_licenses(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [
        "MIT",
        *["unknown"] * 3,
        *["Proprietary"] * 2,
    ]
    assert actual[1] == (1, "unknown", [], [])


def test_trains_custom_license_families_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    custom_model = train_license_model(
        empty_df, {"House": ["for use within the house only"]}
    )
    assert find_licenses(empty_df, custom_model).isEmpty()
    notice_df = documents(spark, [(1, "Note: for use within the house only!")])
    assert find_licenses(notice_df, custom_model).first().license == "House"


def test_probabilities_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 1)) < 0.5
    labels = (rng.random(6000) < np.where(features[:, 0], 0.7, 0.1)).astype(int)
    probabilities = fit_logistic(features, labels, 2).probabilities(
        np.array([0]), np.array([0]), 2
    )
    assert probabilities[:, 1] == pytest.approx([0.7, 0.1], abs=0.05)


def test_detects_exactly_the_licenses_in_sample_data(spark, samples):
    markers = {"Apache": "Apache Lic", "CC-BY-NC": "CC BY-NC", "GPL": "GNU General"}
    markers |= {"MIT": "MIT License", "Proprietary": "All rights reserved"}
    actual = collect_by_id(scan_licenses(spark, str(samples / "sf0.01")))
    for row in pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist():
        assert actual[row["doc_id"]]["licenses"] == [
            f for f, m in markers.items() if m in row["text"]
        ]
