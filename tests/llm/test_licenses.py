"""License scanner tests. The notices and their modifications are synthetic."""

import pytest

from quaybook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from quaybook.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)

SCANNER = LicenseScanner(STANDARD_TEMPLATES, CUE_PATTERN, 8)
MIT = STANDARD_TEMPLATES[0].text


def embed_in_text(notice: str) -> str:
    return f"{generate_text(1, 150)}\n{notice}\n{generate_text(2, 150)}"


def verdicts(text: str, scanner: LicenseScanner = SCANNER) -> list[tuple]:
    return [
        (finding.license, finding.verdict, finding.differences)
        for finding in scanner.scan(text)[1]
    ]


def test_each_template_matches_its_own_text_exactly():
    for template in STANDARD_TEMPLATES:
        for text in (template.text, embed_in_text(template.text)):
            assert verdicts(text) == [(template.license, "exact", [])], template.text


def test_top_k_ranking_matches_exhaustive_search():
    exhaustive_scanner = LicenseScanner(
        STANDARD_TEMPLATES, CUE_PATTERN, len(STANDARD_TEMPLATES)
    )
    for template in STANDARD_TEMPLATES:
        text = embed_in_text(
            template.text.replace("Licensed", "Offered").replace(" of ", " for ", 1)
        )
        assert verdicts(text) == verdicts(text, exhaustive_scanner), template.text


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        (
            "Released under the MIT Licence.",
            [("MIT", "reworded", [("licensed", "released")])],
        ),
        (
            "licensed under the terms of the ISC license",
            [("ISC", "reworded", [("", "terms of")])],
        ),
        ("Licensed under GPLv2", [("GPL-2.0", "exact", [])]),
        (
            "Licensed under the GNU Lesser General Public License v3",
            [("LGPL-3.0", "exact", [])],
        ),
        ("Licensed under CC BY-NC-SA 4.0.", [("CC-BY-NC-SA-4.0", "exact", [])]),
        (
            "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007",
            [("LGPL-3.0", "exact", [])],
        ),
        (
            "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991",
            [("LGPL-2.0", "exact", [])],
        ),
        (
            "Licensed under the GNU Library General Public License, version 2",
            [("LGPL-2.0", "exact", [])],
        ),
        ("The GNU General Public License version 3 is long.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This is not licensed under the MIT License.", []),
        ("This is not released under the MIT License.", []),
        ("The MIT License is short, and a driving licence is not.", []),
    ],
)
def test_classifies_notices_by_wording(notice, expected):
    assert verdicts(embed_in_text(notice)) == expected


def test_ignores_comment_markers_and_case():
    commented = "\n".join(f" * {line}" for line in MIT.lower().splitlines())
    assert verdicts(f"/*\n{commented}\n */") == [("MIT", "exact", [])]


def test_altered_notice_is_reported_but_excluded_from_licenses(spark):
    altered_notice = MIT.replace(
        "to deal in the Software", "to deal in the Software for non-commercial ends"
    )
    (row,) = scan_licenses(
        documents(spark, [(1, embed_in_text(altered_notice))])
    ).collect()
    (finding,) = row.findings
    assert (row.licenses, finding.verdict, finding.differences) == (
        [],
        "altered",
        [("", "for non commercial ends")],
    )


def test_consecutive_notices_are_each_found_once_with_correct_offsets():
    text = "é " + f"All rights reserved. {MIT}\nLicensed under CC BY 4.0\n" * 12
    findings = SCANNER.scan(text)[1]
    assert [finding.license for finding in findings] == [
        "All-Rights-Reserved",
        "MIT",
        "CC-BY-4.0",
    ] * 12
    assert {finding.verdict for finding in findings} == {"exact"}
    assert {text[finding.start : finding.end] for finding in findings[2::3]} == {
        "Licensed under CC BY 4.0"
    }


def test_edge_case_rows_have_no_licenses_and_trailing_notice_is_detected(spark):
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(9, 50_000) + " SPDX-License-Identifier: MPL-2.0"),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).select("doc_id", "licenses")
    assert sort_null_safe(scanned_df) == sort_null_safe(
        (doc_id, ["MPL-2.0"] if doc_id == 99 else []) for doc_id, _ in rows
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_custom_templates_require_a_matching_cue(spark):
    custom_template = LicenseTemplate(
        "House", "Share this leaflet with your neighbours only.", "neighbours"
    )
    docs_df = documents(spark, [(1, embed_in_text(custom_template.text))])
    assert scan_licenses(
        docs_df, templates=[custom_template], cues="leaflet"
    ).first().licenses == ["House"]
    with pytest.raises(ValueError, match="House"):
        scan_licenses(docs_df, templates=[custom_template])


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Licensed under the MIT License.", "MIT"),
        ("All rights reserved.", "All-Rights-Reserved"),
    ],
)
def test_detects_notice_when_another_license_family_fills_top_k(notice, name):
    unsupported_notice = (
        "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5."
    )
    assert verdicts(f"{unsupported_notice} {notice}") == [(name, "exact", [])]
