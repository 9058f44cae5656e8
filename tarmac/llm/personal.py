"""Personal data in whole texts, found from its anchors.

An Aho-Corasick automaton passes once over a text and reports the few places
where personal data can be: at-signs, plus signs, digits, the '://' of web
addresses and words that announce an account. A small parser for each kind
then expands the anchor to its boundaries and checks what it found, so no
pattern is tried at every character.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.words import row_slices

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "account", "login"]
# Words that announce an account number.
ACCOUNT_CUES = ["account", "acct", "konto", "compte", "cuenta"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#=]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
_LOGIN = re.compile(r"([^\s/@:?#]+(?::[^\s/@?#]*)?)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


@cache
def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "at", "+": "plus", "://": "scheme"} | dict.fromkeys("0123456789", "digit")
    for cue, kind in [("iban", "iban")] + [(cue, "account") for cue in ACCOUNT_CUES]:
        anchors |= dict.fromkeys((cue, cue.capitalize(), cue.upper()), kind)
    found = ahocorasick.Automaton()
    for word, kind in anchors.items():
        found.add_word(word, kind)
    found.make_automaton()
    return found


def _emails(text: str, at: int, free: int) -> tuple[list[Span], int]:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return ([(start, domain.end(), "email")], domain.end()) if domain else ([], free)


def _addresses(text: str, at: int, free: int) -> tuple[list[Span], int]:
    """Every four dotted numbers, from the first on."""
    end, spans = _DOTTED.match(text, at).end(), []
    parts = text[at:end].split(".")
    for i in range(0, len(parts) - 3, 4):
        size = sum(map(len, parts[i:i + 4])) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
            spans.append((at, at + size, "ip"))
        at += size + 1
    return spans, end


def _cards(text: str, at: int, free: int) -> tuple[list[Span], int]:
    end = _DIGITS.match(text, at).end()
    digits = text[at:end].replace(" ", "").replace("-", "")
    return [(at, end, "card")] * (14 <= len(digits) <= 19 and passes_luhn(digits)), end


def _phones(text: str, at: int, free: int) -> tuple[list[Span], int]:
    found = _PHONE.match(text, at)
    if not found:
        return [], free
    return [(at, found.end(), "phone")] * (10 <= sum(map(str.isdecimal, found[0])) <= 15), found.end()


def _ibans(text: str, at: int, free: int) -> tuple[list[Span], int]:
    found = _IBAN.match(text, at + 1)
    number = found[1].replace(" ", "") if found else ""
    return ([(*found.span(1), "iban")], found.end()) if 15 <= len(number) <= 34 and passes_iban(number) else ([], free)


def _accounts(text: str, at: int, free: int) -> tuple[list[Span], int]:
    found = _ACCOUNT.match(text, at + 1)
    return ([(*found.span(1), "account")], found.end()) if found else ([], free)


def _logins(text: str, at: int, free: int) -> tuple[list[Span], int]:
    """The user, and the password if there is one, of a web address."""
    found = _LOGIN.match(text, at + 1)
    return ([(*found.span(1), "login")], found.end(1)) if found else ([], free)


Parser = Callable[[str, int, int], tuple[list[Span], int]]
# What may begin or lie at an anchor. A parser takes the text, the anchor's last character and where its kind is free again.
_PARSERS: dict[str, list[Parser]] = {
    "at": [_emails], "digit": [_addresses, _cards], "plus": [_phones], "iban": [_ibans], "account": [_accounts],
    "scheme": [_logins],
}


def personal_spans(text: str) -> list[Span]:
    """All personal data in a text as (start, end, kind), in order; positions count characters."""
    spans: list[Span] = []
    free = dict.fromkeys((parser for parsers in _PARSERS.values() for parser in parsers), 0)
    for at, anchor in _automaton().iter(text):
        for parser in _PARSERS[anchor]:
            if at >= free[parser]:
                found, free[parser] = parser(text, at, free[parser])
                spans += found
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of every text, as (key, spans) with spans of (kind, start, end).

    Finds e-mail addresses, IPv4 addresses, card numbers with a right check
    digit, international phone numbers, account numbers that a word like
    'IBAN' or 'account' announces, and logins within web addresses. Spans of a
    kind never overlap; those of two kinds may. Positions count characters
    from 0, the end is exclusive.

    Every row gives one row, also null and empty texts, which have no spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for part in row_slices(batch, text):
                found = [[{"kind": kind, "start": a, "end": b} for a, b, kind in personal_spans(value.as_py() or "")]
                         for value in part[text]]
                yield pa.RecordBatch.from_arrays([part[key], pa.array(found, pa.list_(span))], [key, "spans"])

    return df.select(df[key], df[text]).mapInArrow(
        find, f"`{key}` {df.schema[key].dataType.simpleString()}, spans array<struct<kind string, start int, end int>>")
