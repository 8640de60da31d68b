"""Tests for license detection against manually computed spans."""

from __future__ import annotations

import pytest

from recordflow.llm.license_texts import DEFAULT_TEMPLATES, NOTICES, LicenseTemplate
from recordflow.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_final_plan

WORDS = [f"term{index}" for index in range(40)]
CUSTOM_TEMPLATE = LicenseTemplate("house", "house", " ".join(WORDS))
TEXTS = {
    "verbatim": f"{generate_text(1, 100)} {CUSTOM_TEMPLATE.text.upper()}. {generate_text(2, 10)}",
    "inserted": " ".join(
        [*WORDS[:15], "also", "really", *WORDS[15:28], "too", *WORDS[28:]]
    ),
    "shortened": " ".join(WORDS[:12] + WORDS[15:]),
    "replaced": " ".join([*WORDS[:20], "other", *WORDS[21:]]),
    "twice": f"{CUSTOM_TEMPLATE.text}\n{CUSTOM_TEMPLATE.text}",
    "half": " ".join(WORDS[:20]),
    "torn": " ".join([*WORDS[:20], generate_text(3, 50), *WORDS[20:]]),
    "swapped": " ".join(word for n in range(10) for word in WORDS[4 * (n ^ 1) :][:4]),
    "notices": "\n".join(notice.text for notice in NOTICES),
    "long": f"{generate_text(4, 200_000)} MIT License",
    "clean": generate_text(5, 500),
    "null": None,
}
IDS = {name: doc_id for doc_id, name in enumerate(TEXTS)}
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "mit license"),
    (99, "mit license"),
    (99, "mit license"),
    (99, "license mit"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_documents_df(
        spark, [*enumerate(TEXTS.values()), *NULL_AND_DUPLICATE_ID_ROWS]
    )
    return scan_licenses(docs, [*DEFAULT_TEMPLATES, CUSTOM_TEMPLATE]).collect()


def spans(scan_results, case_name):
    [row] = [row for row in scan_results if row.doc_id == IDS[case_name]]
    return row.spans


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("verbatim", [(100, 140, 1)]),
        ("inserted", [(0, 43, 40 / 43)]),
        ("shortened", [(0, 37, 37 / 40)]),
        ("replaced", [(0, 40, 39 / 40)]),
        ("twice", [(0, 40, 1), (40, 80, 1)]),
        ("long", [(200_000, 200_002, 1)]),
        *((name, []) for name in ("half", "torn", "swapped", "clean", "null")),
    ],
)
def test_detects_expected_spans(scanned, name, expected):
    assert [
        (span.start, span.end, span.similarity) for span in spans(scanned, name)
    ] == expected


def test_every_standard_notice_matches_its_template(scanned):
    matched_templates = {
        span.template for span in spans(scanned, "notices") if span.similarity == 1
    }
    assert matched_templates >= {notice.name for notice in NOTICES}


def test_texts_with_duplicate_or_null_ids_are_scanned_separately(scanned):
    span_counts = [
        (row.doc_id, len(row.spans)) for row in scanned if row.doc_id in (None, 99)
    ]
    assert sorted(span_counts, key=str) == [(99, 0), (99, 1), (None, 1)]


def test_scan_uses_single_shuffle(spark):
    assert (
        get_final_plan(scan_licenses(make_documents_df(spark, [(1, "a b")]))).count(
            "Exchange hash"
        )
        == 1
    )


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("blank", "blank", "--")]])
def test_rejects_templates_without_words(spark, templates):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(make_documents_df(spark, []), templates)
