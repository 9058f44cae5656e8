"""Personal data against plain patterns over the whole text. All data here are made up for the test."""

import random
import re

from tarmac.llm import personal


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def slow_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 14 <= len(re.sub("[ -]", "", s)) <= 19 and luhn(re.sub("[ -]", "", s)),
        "phone": lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15,
    }
    found = [(m.start(), list(patterns).index(kind), m.end(), kind)
             for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if valid[kind](m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def base(text):
    return [span for span in personal.personal_spans(text) if span[2] in ("email", "ip", "card", "phone")]


def test_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(11)
    pieces = ["@", ".", "-", " ", "+", "a", "b.c", "1", "25", "256", "0", "(", ")", "é", "x@y.z", "1.2.3.4", "\n",
              "4111111111111111", "4111 1111 1111 1111", "+1 (555) 555-0100", "300.1.1.1", "%", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert base(text) == slow_spans(text), text
    for _ in range(20_000):
        text = "".join(rng.choice("0123. -+@a") for _ in range(rng.randrange(40)))
        assert base(text) == slow_spans(text), text


def test_announced_accounts_and_logins():
    found = lambda text: [(text[a:b], kind) for a, b, kind in personal.personal_spans(text)]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32, or") == [("GB82 WEST 1234 5698 7654 32", "iban")]
    assert found("IBAN: GB83 WEST 1234 5698 7654 32, or") == []
    assert found("my Account no. 1234-5678-90.") == [("1234-5678-90", "account")]
    assert found("see ftp://bob:pw1@files.example/a") == [("bob:pw1", "login"), ("pw1@files.example", "email")]
    assert found("an account of 12 people, https://site.example/a@b") == []


def test_personal_data_of_odd_documents(spark, odd_documents):
    from pyspark.sql import functions as F

    frame = odd_documents.withColumn("spans", F.lit(1)).unionByName(
        spark.createDataFrame([(20, "ü😀 me@site.example 10.0.0.1", 0.1, "", 1, 1)],
                              "doc_id long, text string, score double, found string, n_tokens int, spans int"))
    rows = personal.find_personal_data(frame).collect()
    assert len(rows) == frame.count() and [r for r in rows if r.doc_id in (1, 2)] == [(1, []), (2, [])]
    assert [tuple(s) for r in rows if r.doc_id == 20 for s in r.spans] == [("email", 3, 18), ("ip", 19, 27)]
    assert personal.find_personal_data(frame.limit(0)).count() == 0
