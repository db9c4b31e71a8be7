"""Tests for detecting verbatim and modified license notices in synthetic text."""

import textwrap

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.licenses import LicenseScanner, scan_licenses

MIT = " ".join(TEMPLATES[0].wording.split())


def scan(text, templates=TEMPLATES):
    result = LicenseScanner(templates).scan(pa.array([text]))
    return result["licenses"][0], result["notices"][0]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_license_despite_comment_markers(template):
    comment = "\n * ".join(
        textwrap.wrap(" ".join(template.wording.upper().split()), 50)
    )
    for text in (comment, f"{prose(1)}\n/* {comment}\n */ {prose(2)}"):
        licenses, (notice,) = scan(text)
        assert (
            licenses == [template.license]
            and notice["differences"] == []
            and notice["saved_bytes"] > 0
        )
        assert text[notice["start"] : notice["end"]] == comment.rstrip(".")


@pytest.mark.parametrize(
    "text, license, confirmed, differences",
    [
        (MIT.replace("any person", "any party"), "MIT", True, [("person", "party")]),
        (MIT.replace("is hereby", "is not hereby"), "MIT", False, [("", "not")]),
        (
            MIT.replace("without restriction", "with restriction"),
            "MIT",
            False,
            [("without", "with")],
        ),
        ("This is not released under the MIT Licence.", "MIT", False, [("", "not")]),
        (
            "It is under the GNU General Public License, version 1.",
            "GPL-2.0",
            False,
            [("2", "")],
        ),
    ],
)
def test_wording_differences_determine_confirmation(
    text, license, confirmed, differences
):
    licenses, (notice,) = scan(text)
    assert (notice["license"], notice["confirmed"], notice["differences"]) == (
        license,
        confirmed,
        differences,
    )
    assert licenses == [license] * confirmed


def test_detects_all_adjacent_notices():
    _, notices = scan(
        f"All rights reserved. Licensed under CC BY-NC 4.0. {MIT} Released under the MIT License. "
        * 40
    )
    expected_order = ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0", "MIT", "MIT"]
    assert [notice["license"] for notice in notices] == expected_order * 40


def test_ignores_incidental_license_mentions():
    text = "You may obtain a copy of the fishing license under the terms of the act. All rights matter."
    assert scan(text) == ([], [])


def test_first_custom_template_takes_precedence_on_tie():
    templates = [
        LicenseTemplate(name, "For use within the kennel club alone")
        for name in ("first", "second")
    ]
    assert scan(f"{prose(1)} For use within the Kennel Club alone!", templates)[0] == [
        "first"
    ]


def test_handles_edge_case_duplicate_and_long_documents(spark):
    long_text = f"{prose(1, 200_000)}\nLicensed under the Apache License, Version 2.0."
    texts = [long_text, long_text, *EDGE_CASE_TEXTS]
    results = collect_by_id(
        scan_licenses(add_conflicting_columns(documents(spark, texts), "licenses"))
    )
    assert [results[doc_id].licenses for doc_id in range(len(texts))] == [
        ["Apache-2.0"]
    ] * 2 + [[]] * len(EDGE_CASE_TEXTS)
    assert results[0].notices[0].end == len(long_text) - 1
    assert scan_licenses(documents(spark, [])).collect() == []
