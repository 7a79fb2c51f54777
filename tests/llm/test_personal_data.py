"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labourpanel.llm import personal_data, queries
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, get_executed_plan
from tests.support import collect_tuples

AUTOMATON = personal_data._build_automaton()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}

TEXT_FRAGMENTS = [
    *"@.+- ()a0179é%",
    "255",
    "256",
    "1.2",
    ".3.4",
    "x.org",
    "4111 1111",
    "1111-1111",
    "555 0100",
    "٣",
    "+1 ",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_anchor_search_matches_full_regex_scan(text):
    expected = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    assert {
        span
        for span in personal_data._spans(text, AUTOMATON)
        if span[0] in REFERENCE_DETECTORS
    } == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b@c.org@d.org", [("email", "b@c.org")]),
        ("1.2.3.999.5.6.7.8", [("ip", "5.6.7.8")]),
        ("1.2.3." + "9" * 5000, []),
        (
            "write to jo [at] example [dot] org.",
            [("masked_email", "jo [at] example [dot] org")],
        ),
        ("ask @jo_doe.", [("handle", "@jo_doe")]),
        ("(see ftp://jo:pw@host/x)", [("private_url", "ftp://jo:pw@host/x")]),
        ("tel: (030) 555-0100, hotel 12345678", [("local_phone", "(030) 555-0100")]),
        (
            "iban de89 3704 0044 0532 0130 00 is mine",
            [("iban", "de89 3704 0044 0532 0130 00")],
        ),
        ("iban de88 3704 0044 0532 0130 01", []),
        (
            "account no. 00123456 and ssn 000-12-3456",
            [("account", "00123456"), ("account", "000-12-3456")],
        ),
        ('token = "0a1b2c3d4e5f"', [("secret", "0a1b2c3d4e5f")]),
        (
            "on account of https://example.org/news, version 4.0, the secret: patience",
            [],
        ),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in personal_data._spans(text, AUTOMATON)
    ] == expected


def test_redaction_uses_code_point_offsets_and_overwrites_conflicting_columns(spark):
    texts = [
        "𝒳é Jo@Example.ORG, +1 (555) 555-0100!",
        "10.0.0.1@x.org",
        "clean",
        "",
        None,
    ]
    result_df = personal_data.find_personal_data(
        documents(spark, list(enumerate(texts))).withColumn("spans", F.lit(1))
    )
    assert collect_tuples(result_df.select("redacted")) == [
        ("𝒳é [EMAIL], [PHONE]!",),
        ("[EMAIL]",),
        ("clean",),
        ("",),
        (None,),
    ]
    assert result_df.columns.count("spans") == 1


def test_report_handles_edge_cases_and_long_texts_in_one_pass_without_shuffle(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "x " * 200_000 + "4111-1111-1111-1111 PASSWORD=abc12345"),
    ]
    report_df = queries.personal_data_spans(
        spark, {"documents": documents(spark, rows)}
    )
    assert get_executed_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    *edge_case_rows, long_text_row = collect_tuples(report_df)
    assert edge_case_rows == [
        (row[0], 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
        for row in EDGE_CASE_DOCUMENTS
    ]
    card_span = "card:400000:400019"
    assert long_text_row == (
        1,
        0,
        0,
        1,
        0,
        hashlib.sha256(card_span.encode()).hexdigest(),
        f"{card_span},secret:400029:400037",
    )
