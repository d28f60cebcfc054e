"""Spans against Python's regular expressions; all numbers, names and keys are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tablelens.llm.personal_data import BASE_KINDS, personal_data, run_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text: str | None) -> list[tuple]:
    found = [
        (m.start(), rank, kind, m.end())
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if confirmed(kind, m.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_spans(spark):
    rng = random.Random(11)
    parts = ["a", "b.", "@", "x-y", ".", "1", "25", "255", "256", "007", "+1", " ", "-", "(", ")", "é", "🙂", "4111111111111111", "%", "\n"]
    texts = [None, "", "🙂 é mail me: jo@example.org, 4111 1111 1111 1111 or +1 (555) 555-0100 from 10.0.0.1"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["a@b.c%d@e.f@g.h", "1.2.3.4.5.6.7.8.9", "1" * 50_000, "a" * 50_000 + "@b", "+1" + "(" * 50_000, "1 " * 50_000, "1.2.3.4 " * 500]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data(docs, BASE_KINDS).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert personal_data(docs.limit(0)).count() == 0


def test_other_kinds_need_checks_or_context(spark):
    texts = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "his SSN is 123-45-6789": ["ssn"],
        "part no 123-45-6789": [],
        "SSN: 123-45-6789, 321-54-9876": ["ssn", "ssn"],
        "123-45-6789 is my social security number": ["ssn"],
        "part 123-45-6789, SSN: 321-54-9876": ["ssn"],
        "token: " + "aB3" * 400: ["secret"],
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': ["secret"],
        "commit zz1b2c3d4e5f60718293a4b5c6d7e8f90123456x": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans if s.kind in ("iban", "ssn", "secret")] for r in personal_data(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_counts_and_checksum(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = run_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        kinds = Counter(kind for kind, _, _ in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in PATTERNS)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}
