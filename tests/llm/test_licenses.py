"""Tests for license detection on synthetic sentences that the classifier was not trained on."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import licenses, queries
from tallylake.llm.learning import softmax
from tallylake.llm.license_notices import build_known_notices
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, build_edge_case_corpus, generate_prose

LICENSE_BY_NOTICE = {
    "The code of this project comes with the MIT licence, so do as you like.": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING ONE COPY": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise': "Apache-2.0",
    "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
    "Our plugin is covered by the GNU General Public License, version 3.": "GPL-3.0",
    "This library uses the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "Server code: GNU Affero General Public License": "AGPL",
    "Photo by a reader, CC BY 4.0": "CC-BY-4.0",
    "Photo by a reader, CC BY-SA 3.0": "CC-BY-SA-3.0",
    "You may share these slides (CC BY-NC 4.0).": "CC-BY-NC-4.0",
    "You may share these slides (CC BY-NC-ND 4.0).": "CC-BY-NC-ND-4.0",
    "Shipped with a BSD 3-Clause License.": "BSD-3-Clause",
    "© 2019 Example Press. All Rights Reserved": "proprietary",
    "© Éditions Exemple, tous droits réservés.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "The pub lost its license in 2003.",
    "Wir fahren mit dem Zug nach Hause.",
    "An Apache helicopter flew over the general public.",
    "Licensed under the Example Corporation Research License, version 3.",
    "The table is reserved for all guests with voting rights.",
    "MIT researchers released a new version.",
]


@pytest.fixture(scope="module")
def model() -> licenses.LicenseModel:
    rng = random.Random(1)
    return licenses.fit_notice_classifier(
        build_known_notices(),
        [generate_prose(rng, 40) for _ in range(300)] + ["All rights reserved."] * 50,
    )


def confirmed(model: licenses.LicenseModel, paragraph: str) -> list[str]:
    return sorted(
        finding[-1]
        for finding in model.findings(pa.array([paragraph]), 0.7)
        if finding[-1]
    )


def test_detects_unseen_notices_standalone_and_in_long_paragraphs(model):
    rng = random.Random(2)
    for padding in ("", generate_prose(rng, 300)):
        actual = {
            text: confirmed(model, f"{padding} {text} {padding}")
            for text in LICENSE_BY_NOTICE
        }
        assert actual == {text: [name] for text, name in LICENSE_BY_NOTICE.items()}


def test_detects_every_license_and_version_in_a_paragraph(spark, model):
    text = (
        "MIT License; Apache License, Version 2.0; GNU General Public License, version 3; CC BY-NC 4.0. "
        "All rights reserved."
    )
    docs_df = documents(spark, {1: text})
    summary_df = licenses.summarize_licenses(
        docs_df, licenses.scan_paragraphs(licenses.split_paragraphs(docs_df), model)
    )
    expected_licenses = ["Apache-2.0", "CC-BY-NC-4.0", "GPL-3.0", "MIT", "proprietary"]
    assert_rows_equal(
        summary_df.select("licenses", "suspected", "terms"),
        [(expected_licenses, [], "reserved")],
    )


def test_license_names_in_one_paragraph_are_not_masked_or_merged(model):
    expected = {
        "Released under the GNU GPL v2 or the GNU GPL v3": ["GPL-2.0", "GPL-3.0"],
        "Text: Creative Commons Attribution; maps: Creative Commons Attribution-NonCommercial": [
            "CC-BY",
            "CC-BY-NC",
        ],
        "Version 4.0 is under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
            "CC-BY-NC-SA-4.0"
        ],
    }
    assert {text: confirmed(model, text) for text in expected} == expected


def test_non_license_text_is_classified_as_unknown(model):
    assert [text for text in NON_LICENSE_TEXTS if confirmed(model, text)] == []
    prose = pa.array([generate_prose(random.Random(n), 10 * n) for n in range(100)])
    assert model.probabilities(prose)[:, -1].min() > 0.9


def test_calibration_corrects_overconfidence_and_bias_against_unknown():
    rng = np.random.default_rng(3)
    logits = 2 * rng.standard_normal((5000, 3))
    classes = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    scale, bias = licenses._calibrate(2 * (logits - [0, 0, 1]), classes)
    assert (scale, bias[-1]) == pytest.approx((0.5, 1), abs=0.06)


def test_summary_uses_most_restrictive_confirmed_license(spark, model):
    unlicensed_texts = build_edge_case_corpus()
    notice_texts = {
        2: "Released under the MIT License.\nSome prose.\nPictures: CC BY-NC 4.0.",
        3: max(filter(None, unlicensed_texts.values()), key=len)
        + "\nAll rights reserved.",
        4: "Redistribution and use in source form is permitted without modification",
    }
    docs_df = documents(
        spark, [*unlicensed_texts.items(), *notice_texts.items(), (2, notice_texts[2])]
    )
    findings_df = licenses.scan_paragraphs(
        licenses.split_paragraphs(docs_df), model
    ).checkpoint()
    assert_rows_equal(
        findings_df.select("doc_id", "paragraph").distinct(),
        [(2, 0), (2, 2), (3, 180), (4, 0)],
    )
    expected = [
        (2, ["CC-BY-NC", "MIT"], ["CC-BY-NC-4.0", "MIT"], [], "non-commercial"),
        (3, ["proprietary"], ["proprietary"], [], "reserved"),
        (4, [], [], ["BSD"], "unknown"),
        *((doc_id, [], [], [], "unknown") for doc_id in unlicensed_texts),
    ]
    assert_rows_equal(
        licenses.summarize_licenses(docs_df, findings_df).drop("probability"), expected
    )


def test_detects_wrapped_notice_when_splitting_on_blank_lines(spark, model):
    docs_df = documents(
        spark,
        {
            1: "Title\n\nSee the GNU Lesser\nGeneral Public License,\nversion 3.\n \nMore"
        },
    )
    findings_df = licenses.scan_paragraphs(
        licenses.split_paragraphs(docs_df, licenses.BLANK_LINE_SEPARATOR), model
    )
    assert_rows_equal(findings_df.select("paragraph", "license"), [(1, "LGPL-3.0")])


def test_document_licenses_do_not_depend_on_line_breaks(spark, tmp_path):
    licenses_by_text = {
        "Title\n\nSee the GNU Lesser\nGeneral Public License,\nversion 3.\n \nMore": [
            "LGPL-3.0"
        ],
        "# See the GNU Lesser\r\n# General Public License, version 3": ["LGPL-3.0"],
        "Creative Commons Attribution-\nNonCommercial 4.0": ["CC-BY-NC-4.0"],
        "Code: MIT License\nPictures: all rights\nreserved": ["MIT", "proprietary"],
        "Permission is hereby granted, free of\ncharge, to any person obtaining one copy": [
            "MIT"
        ],
        "Under a CC BY 4.0 International License.\nMit dem Zug nach Hause.": [
            "CC-BY-4.0"
        ],
        "Runs in Mozilla browsers\nGNU General Public License, version 2": ["GPL-2.0"],
    }
    documents(spark, enumerate(licenses_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_licenses(spark, str(tmp_path)).select(
        "doc_id", "licenses", "suspected"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, names, []) for doc_id, names in enumerate(licenses_by_text.values())],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, {})
    findings_df = licenses.scan_paragraphs(
        licenses.split_paragraphs(docs_df), licenses.train_license_model(docs_df)
    )
    assert_rows_equal(licenses.summarize_licenses(docs_df, findings_df), [])
