"""Spans of personal data against plain Python matching; all addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from marginwatch.llm.personal_data import personal_data_report


def luhn(value: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", value))]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def n_digits(value: str) -> int:
    return len(re.sub(r"\D", "", value))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda v: 12 <= n_digits(v) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= n_digits(v) <= 15),
}
PIECES = [
    "ann@site.example", "a.b+c@x-y.co.example", "@", "who@nowhere", "10.0.0.7", "10.0.0.300", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112",
    "5500-0000-0000-0004", "+49 (30) 123456-78", "+1", "+1 2", "+44 20 7946 0958", "é", "漢字", "😀", "card", "call", "\n", " ", " ", " ", ".", "-", "12", "x",
]


def expected(text: str) -> tuple:
    spans = [(m.start(), i, name, m.end()) for i, (name, (pattern, ok)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if ok(m.group())]
    digest = hashlib.sha256(",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(spans)).encode()).hexdigest()
    return (*(sum(s[2] == name for s in spans) for name in PLAIN), digest)


def test_base_spans_equal_plain_matching(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(1, 40))) for _ in range(600)]
    # Over a few hundred spans in one text, so that several lists are joined.
    texts += ["", None, " ".join(rng.choices(PIECES, k=1500)), " ".join(PIECES[:3] * 64), " ".join(PIECES[:3] * 65)]
    rows = [(i, text, "other", 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, score int")
    got = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]) for r in personal_data_report(docs).collect()}
    assert got == {i: expected(text or "") for i, text in enumerate(texts)}
    assert personal_data_report(docs.limit(0)).isEmpty()


def test_context_reaches_over_earlier_spans(spark):
    near, far = "ssn a@b.example 123-45-6789", "ssn " + "a@b.example " * 5 + "123-45-6789"
    after = "123-45-6789 is the ssn"
    rows = personal_data_report(spark.createDataFrame([(1, near), (2, far), (3, after)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: "ssn" in r["spans"] for r in rows} == {1: True, 2: False, 3: True}
