"""Tests for PII handling against reference regexes. All addresses and numbers are fictitious."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from wardhouse.llm import queries
from wardhouse.llm.pii import detect_pii, redact_pii

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNISERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RECOGNISERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_sample_corpus_matches_reference(spark, larger_folder):
    expected = []
    for doc_id, text in read_table_rows(larger_folder, "documents", "doc_id", "text"):
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in expected_spans(text)
        )
        digest = hashlib.sha256(formatted_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(formatted_spans.count, REFERENCE_RECOGNISERS),
                digest,
                formatted_spans,
            )
        )
    assert collect_sorted_rows(
        queries.personal_data(spark, larger_folder)
    ) == sort_rows(expected)


def test_edge_case_and_fuzzed_rows_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        CARD,
        "4111",
        "0",
        "00",
        "255",
        "256",
        "1.2",
        "7.8.9.",
        "a@b.c",
        "+1 (22) 333",
    ]
    fragments += [*"@@...--  +_%)x\n", "𝒜", "é", "٣"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(20, 4000)
    ]
    rows += EDGE_CASE_DOCUMENTS
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind in REFERENCE_RECOGNISERS])
        for doc_id, spans in detect_pii(create_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_spans(text)) for doc_id, text in rows
    )
    assert {span[2] for _, spans in actual for span in spans} == set(
        REFERENCE_RECOGNISERS
    )


def test_checksums_validate_matches_and_context_words_adjust_confidence(spark):
    cases = {
        f"{CARD}": [("card", 0.85)],
        f"Visa {CARD}": [("card", 1.0)],
        f"{CARD} is a test": [("card", 0.6)],
        f"Visa {'far ' * 12}{CARD}": [("card", 0.85)],
        "Visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.55)],
        f"to {IBAN}.": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "Amex 3782 822463 10005": [("short_card", 0.7)],
        "3782 822463 10005": [],
        "Call (212) 555-0123 or tel 212.555.0124": [("local_phone", 0.65)] * 2,
        "212-555-0123": [],
        "My SSN: 219-09-9999": [("ssn", 0.65)],
        "My SSN: 666-09-9999": [],
    }
    actual = collect_sorted_rows(
        detect_pii(create_documents_df(spark, enumerate(cases)))
    )
    assert [[span[2:] for span in spans] for _, spans in actual] == list(cases.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "𝒜 ann@example.com,\n10.0.0.1": "𝒜 <EMAIL>,\n<IP>",
        "a.10.0.0.1.b.10.0.0.2@example.com!": "<EMAIL>!",
        "10.0.0.1+44 20 7946 0000 ends": "<IP><PHONE> ends",
    }
    input_df = create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(cases, 20)])
    expected_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *enumerate(cases.values(), 20)]
    )
    assert collect_sorted_rows(redact_pii(input_df)) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("é a@b.c" * 30_000, "é <EMAIL>" * 30_000),
        ("1 " * 300_000, None),
        ("9" * 500_000 + "@", None),
        ("a@" + "b." * 200_000, "<EMAIL>."),
    ],
    ids=["many spans", "spaced digits", "one number", "long domain"],
)
def test_very_long_texts_do_not_overflow_or_hang(spark, text, redacted):
    result = redact_pii(create_documents_df(spark, [(1, text)])).first().text
    assert hash(result) == hash(redacted or text)


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    redacted_df = redact_pii(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    redacted_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert detect_pii(create_documents_df(spark, [])).isEmpty()
