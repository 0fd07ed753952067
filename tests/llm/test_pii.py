"""Test PII detection and redaction against a Python regex reference. All addresses, numbers and tokens are synthetic."""

import random
import re

import pytest

from dealdesk.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii, redact_pii
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def reference_redaction(text, spans):
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def collect_pii_spans(spark, texts, **options):
    result = find_pii(documents(spark, enumerate(texts)).repartition(4), **options)
    assert_no_python_udfs(result)
    return [row.pii for row in sorted(result.collect())]


@pytest.fixture(scope="module")
def jumbles():
    parts = [
        CARD,
        "4111111111111112",
        "a@b.c",
        "x.y@",
        "10.0.0.1",
        "256",
        "0255",
        "+1 (555) 010-0199",
        "+4",
        "order",
    ]
    parts += [*"0123456789..--  @_+()😀é\n\ufeff", "1.2", "ex-1.org"]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]


def test_high_confidence_spans_are_leftmost_valid_matches(spark, jumbles):
    for text, spans in zip(jumbles, collect_pii_spans(spark, jumbles)):
        assert [
            tuple(span[:3]) for span in spans if span.kind in REFERENCE_DETECTORS
        ] == reference_spans(text)


def test_redaction_replaces_only_detected_spans(spark, jumbles):
    redacted = redact_pii(
        documents(spark, enumerate(jumbles)).repartition(4), HIGH_CONFIDENCE_RECOGNIZERS
    )
    assert_no_python_udfs(redacted)
    assert [row.text for row in sorted(redacted.collect())] == [
        reference_redaction(t, reference_spans(t)) for t in jumbles
    ]


def test_lower_confidence_types_use_validators_and_context_words(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "(DE89370400440532013000)": [("iban", "DE89370400440532013000")],
        "Pay to GB83 WEST 1234 5698 7654 32 today": [],
        "Amex: 378282246310005": [("short_card", "378282246310005")],
        "Amex: 378282246310006": [],
        "Lot 378282246310005": [],
        "Call (555) 010-0199 now": [("local_phone", "(555) 010-0199")],
        "Call +1 (555) 010-0199 now": [("phone", "+1 (555) 010-0199")],
        "Rooms 555 010-0199": [],
        "123-45-6789 is my SSN": [("ssn", "123-45-6789")],
        "666-45-6789 is my SSN": [],
        'api_key = "b44e15e09fd311c3cf3163b6"': [
            ("credential", "b44e15e09fd311c3cf3163b6")
        ],
        "See b44e15e09fd311c3cf3163b6": [],
    }
    for (text, expected), spans in zip(cases.items(), collect_pii_spans(spark, cases)):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_context_words_adjust_confidence_score(spark):
    texts = [
        CARD,
        f"Visa {CARD}",
        f"{CARD} is the invoice",
        f"Visa{' ' * 50}{CARD}",
        f"Visage {CARD}",
    ]
    assert [span.score for (span,) in collect_pii_spans(spark, texts)] == [
        0.8,
        1.0,
        0.6,
        0.8,
        0.8,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts, min_score=0.7)] == [
        1,
        1,
        0,
        1,
        1,
    ]


def test_long_runs_and_many_spans_take_linear_time(spark):
    repeated_emails = "é a@b.cd " * 50_000
    texts = [
        "1" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "+1" + "(" * 300_000,
    ]
    assert [
        len(spans) for spans in collect_pii_spans(spark, [*texts, repeated_emails])
    ] == [0, 0, 0, 1, 0, 50_000]
    assert (
        redact_pii(documents(spark, [(1, repeated_emails)])).first().text
        == "é <EMAIL> " * 50_000
    )


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "pii", "spans", "kind"
    )
    assert collect_sorted_rows(redact_pii(docs)) == collect_sorted_rows(docs)
    assert [row.pii for row in find_pii(docs).collect()] == [[]] * len(
        edge_case_documents()
    )
    assert redact_pii(documents(spark, [])).collect() == []
