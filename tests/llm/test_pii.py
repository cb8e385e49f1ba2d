"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintill.llm.pii import PiiScanner, find_personal_data, redact_personal_data
from tests.builders import listed, table

SCANNER = PiiScanner()


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(digits(value)[::-1])]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(digits("".join(map(str, luhn_terms)))) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
FRAGMENTS = [*"@@..--+ ()1aİ٣\n😀", "0", "255", "256", "1.2"]
FRAGMENTS += ["a@b.c", "4111 1111", "11111111", "+1 555"]


@settings(max_examples=1500, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_scanner_matches_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span for span in SCANNER.spans(text) if span.kind in PATTERNS] == expected


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 ann.b@mail.example.com, 10.0.0.1.", "😀 <EMAIL>, <IP>."),
        ("4111-1111-1111-1111 or +1 (555) 555-0100.", "<CARD> or <PHONE>."),
        ("4111111111111111@example.com", "<EMAIL>"),
        ("from 2001:db8::8a2e:370:7334 on", "from <IPV6> on"),
        ("Tel: 555-0100", "Tel: <TEL>"),
        ("ftp://ann:hunter2@localhost/", "ftp://<LOGIN>@localhost/"),
        ("IBAN GB82 WEST 1234 5698 7654 32 BIC", "IBAN <IBAN> BIC"),
        ("Account no. 12-345678 is closed", "Account no. <ACCOUNT> is closed"),
        ("SSN 123-45-6789", "SSN <SSN>"),
        ('access_token = "0123456789abcdef"', 'access_token = "<SECRET>"'),
    ],
)
def test_redacts_each_pii_type_with_its_placeholder(text, redacted):
    assert SCANNER.redact(text) == redacted


def test_no_false_positives_on_pii_like_text():
    text = (
        "Meet @ann at 12:30:45 in hotel 5550100, see std::vector, 1.2.3.256 and 4111111111111112."
        " A token gesture; the secret: patience. IBAN GB00 WEST 1234 5698 7654 32. 2+2 is 4."
    )
    assert SCANNER.spans(text) == []


def test_handles_null_empty_duplicate_and_adversarial_texts(spark):
    adversarial = (
        "9" * 100_000 + ".1.1.1 " + "a" * 300_000 + "@ " + ":" * 50_000 + " a@b.c"
    )
    texts = [None, "", "a@b.c", "a@b.c", adversarial]
    docs_df = table(
        spark, "doc_id bigint, text string, spans int", [(None, text) for text in texts]
    )
    email_spans = [("email", 0, 5)]
    adversarial_spans = [("email", len(adversarial) - 5, len(adversarial))]
    assert listed(find_personal_data(docs_df), "spans") == [
        [],
        [],
        email_spans,
        email_spans,
        adversarial_spans,
    ]
    assert listed(redact_personal_data(docs_df), "text")[:3] == [None, "", "<EMAIL>"]
    assert find_personal_data(docs_df.limit(0)).collect() == []
