"""Tests for detecting license statements embedded in synthetic text."""

import pytest

from cratemart.llm.license_texts import LicenseTemplate, standard_templates
from cratemart.llm.licenses import CUES, LicenseScanner, find_licenses
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

LICENSE_TEXTS = {
    t.license: " ".join(t.text.split()) for t in reversed(standard_templates())
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(standard_templates(), CUES, 0.9)


def scan_licenses(scanner, text):
    return [(match["license"], match["confirmed"]) for match in scanner.matches(text)]


@pytest.mark.parametrize("padding", [0, 7, 40, 300])
def test_each_template_matches_only_its_own_license(scanner, padding):
    for n, template in enumerate(standard_templates()):
        text = f"{generate_text(n, padding)}\n{template.text.upper()}\n{generate_text(f'{n}b', padding)}"
        assert scan_licenses(scanner, text) == [(template.license, True)], template


def test_minor_difference_is_reported_and_material_difference_is_unconfirmed(scanner):
    (near_match,) = scanner.matches(
        LICENSE_TEXTS["MIT"].replace("any person", "any individual")
    )
    assert near_match["confirmed"]
    assert near_match["differences"] == [{"expected": "person", "found": "individual"}]
    negated_text = LICENSE_TEXTS["MIT"].replace("is hereby", "is not hereby")
    assert scan_licenses(scanner, negated_text) == [("MIT", False)]
    assert scan_licenses(
        scanner, LICENSE_TEXTS["Apache-2.0"].replace("2.0", "9.1")
    ) == [("Apache-2.0", False)]
    assert scan_licenses(scanner, "This is not released under the MIT License.") == [
        ("MIT", False)
    ]
    assert (
        scan_licenses(
            scanner, "A driving license gives no rights under the MIT campus."
        )
        == []
    )


def test_locates_all_statements_in_long_text(documents):
    lines = [
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "under GNU GPLv3",
    ]
    text = "\n".join(
        f"{generate_text(n, 37 * (n % 9))} {lines[n % 3]}" for n in range(300)
    )
    ((_, matches),) = collect_sorted_rows(find_licenses(documents([(1, text)])))
    assert [(match.license, text[match.start : match.end]) for match in matches] == [
        ("MIT", "under the MIT License"),
        ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
        ("GPL-3.0", "under GNU GPLv3"),
    ] * 100


def test_custom_templates_require_a_cue(documents):
    templates = [LicenseTemplate("House", "For staff eyes only")]
    docs = documents([(1, "for STAFF eyes only!")])
    with pytest.raises(ValueError, match="none of the cues"):
        find_licenses(docs, templates)
    assert collect_sorted_rows(
        find_licenses(docs, templates, ["staff"]).select("matches.license")
    ) == [(["House"],)]
