"""Tests for PII detection and redaction. All addresses and card, account and phone numbers are synthetic."""

import random
import re

from fitloom.llm.jobs import personal_data_spans
from fitloom.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    sha256_hex,
    make_dataframe,
    read_rows,
    write_corpus,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_matches_reference_patterns(spark, data_dir):
    result = personal_data_spans(spark, data_dir)
    spans_by_doc = dict(result.select("doc_id", "spans").collect())
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        ]
        spans = [span for kind_spans in spans_by_kind for span in kind_spans]
        expected.append((doc_id, *map(len, spans_by_kind), sha256_hex(",".join(spans))))
        assert set(spans) <= set(spans_by_doc[doc_id].split(","))
    assert_rows_equal(result.drop("spans"), expected)


def test_matches_reference_patterns_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"a@@..+- (_😀\n",
        "b.c",
        "1",
        "25",
        "256",
        "0000000000007",
        "1.2.3",
        "4111",
        "1111",
        "+49 30",
    ]
    parts += [" version ", "4111111111111111", "a@b.c"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]

    assert_matches_reference_patterns(
        spark,
        write_corpus(tmp_path, enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f"])),
    )


def test_matches_reference_patterns_on_sample_corpus(spark, sample_dir):
    assert_matches_reference_patterns(spark, sample_dir)


def test_redacts_spans_based_on_checksums_and_context(spark):
    redactions = {
        "Amex 378282246310005.": "Amex [CARD].",
        "invoice 4111 1111 1111 1111": "invoice [CARD]",
        "to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "to [IBAN] or [IBAN]",
        "Call (202) 555-0143": "Call [PHONE]",
        "078-05-1120 is my SSN": "[SSN] is my SSN",
        "😀 a@b.co\ufeff 1.2.3.4": "😀 [EMAIL]\ufeff [IP]",
        "x@10.0.0.1.net, +1 202.555.0.143!": "[EMAIL], [PHONE]!",
    }
    unchanged = [
        "378282246310005",
        "Amex 378282246310006",
        "4111 1111 1111 1112",
        "DE89370400440532013001",
    ]
    unchanged += [
        "serial DE89370400440532013000",
        "202-555-0143",
        "078-05-1120",
        "ssn 000-05-1120",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        *redactions.items(),
        *redactions.items(),
        *zip(unchanged, unchanged, strict=True),
    ]

    result = find_personal_data(
        make_dataframe(spark, [(None, text) for text, _ in expected])
    )

    assert_rows_equal(result.select("text", "redacted"), expected)
    assert result.select("score", "`a.b`").distinct().collect() == [("own", "own")]
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_adjacent_numbers_and_ipv6_addresses(spark):
    redactions = {
        "4111 1111 1111 1111 12/29": "[CARD] 12/29",
        "no. 7 5555-5555-5555-4444.": "no. 7 [CARD].",
        "+1 (202) 555-0143 4111 1111 1111 1111": "[PHONE] [CARD]",
        "+1 202-555-0143. 192.0.2.17": "[PHONE]. [IP]",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "from 2001:db8::8a2e:370:7334, [2001:DB8:0:0:0:0:2:1]:80": "from [IP], [[IP]]:80",
    }
    unchanged = [
        "4111 1111 1111 1112 12/29",
        "order 4111 1111 1111 1111 12",
        "1998 1999 2000 2001 2002 2003",
    ]
    unchanged += [
        "2024:10:30:15",
        "face::add::bad",
        "2001:db8::1::2",
        "2001:db8:::1",
        "00:1b:44:11:3a:b7",
    ]
    expected = [*redactions.items(), *zip(unchanged, unchanged, strict=True)]

    result = find_personal_data(
        make_dataframe(spark, [(None, text) for text, _ in expected])
    )

    assert_rows_equal(result.select("text", "redacted"), expected)


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "a" * 10**6 + " @",
        "1 " * 10**5,
        "7" * 10**6,
        "a@b" + ".c" * 10**5,
        "é a@b.c" * 30_000,
    ]

    result = find_personal_data(make_dataframe(spark, list(enumerate(texts))))

    expected = [
        (0, texts[0]),
        (0, texts[1]),
        (0, texts[2]),
        (1, "[EMAIL]"),
        (30_000, "é [EMAIL]" * 30_000),
    ]
    assert_rows_equal(result.selectExpr("size(spans)", "redacted"), expected)
