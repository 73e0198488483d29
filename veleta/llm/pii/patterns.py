"""Regex patterns for finding PII spans in a line, and feature extraction for the span classifier."""

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")

# Prefixes of widely used access keys.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "xoxb-", "AIza")
_KEY_PREFIX_PATTERN = "|".join(KEY_PREFIXES)
# The patterns below only find spans in lines that match this prefilter, and never across lines.
PREFILTER_PATTERN = rf"[0-9@=:]|[\[(][aA][tT][\])]|{_KEY_PREFIX_PATTERN}"

# The email pattern also consumes runs without an address, and the ip pattern never starts inside a
# number. This keeps matching linear-time without changing the results.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r" ?(?:@|[\[(]at[\])]) ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
# Group 1 captures the span. Patterns that capture inside a lookahead can yield overlapping spans.
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in [
        ("email", rf"(?i)(?<![\w.%+À-ɏ-])([\w.%+À-ɏ-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+)"),
        ("ip", r"(?<!\d)(?=(\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3})(?!\d))"),
        ("ip", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        (
            "card",
            r"(?<!\d)(?=(\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))",
        ),
        ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("national_id", r"(?<!\d)(\d{3}[ -]?\d\d[ -]?\d{4})(?!\d)"),
        (
            "secret",
            rf"(?<![\w+/-])(?={_KEY_PREFIX_PATTERN}|[\w+/-]*\d)([\w+/-]{{8,}}=?=?)",
        ),
        ("secret", r"""(?<=\w)["']? ?[=:] ?["']?([^\s"',;]{8,})"""),
    ]
]
_DIGIT_GROUP = re.compile(r"[+(]?[0-9]+")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?")
_PHONE_DIGITS = range(9, 16)

_CONTEXT_CHARS = 32
# Keywords that indicate a PII kind or a non-PII number, in English, Spanish, French and German.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "servidor", "serveur"),
    "card": ("card", "visa", "mastercard", "amex", "tarjeta", "carte", "kreditkarte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "iban": ("iban", "account", "cuenta", "compte", "konto"),
    "national_id": ("ssn", "social security", "tax id"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "api_key",
        "key",
        "passwort",
        "clave",
    ),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "commit",
        "sha",
        "checksum",
    ),
}
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})(?![^\W_])")
    for kind, words in CONTEXT_KEYWORDS.items()
}


class Span(NamedTuple):
    """A half-open range of code points."""

    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_base_check(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return len(digits) in _PHONE_DIGITS


def find_base_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each strict pattern that pass validation."""
    for kind, pattern in _BASE_PATTERNS.items():
        if kind != "email" or "@" in line:
            matches = pattern.finditer(line)
            yield from (
                Span(*m.span(), kind) for m in matches if _passes_base_check(kind, m[0])
            )


def find_candidate_spans(line: str) -> list[Span]:
    """Return all candidate PII spans. They may overlap, and most are false positives."""
    candidates = set(_find_phone_candidates(line))
    for kind, pattern in _LOOSE_PATTERNS:
        candidates.update(
            Span(*match.span(1), kind) for match in pattern.finditer(line)
        )
    return sorted(candidates)


def _find_phone_candidates(line: str) -> Iterator[Span]:
    """Yield every run of adjacent digit groups whose digit count is valid for a phone number."""
    groups = list(_DIGIT_GROUP.finditer(line))
    for index, first in enumerate(groups):
        n_digits, end = 0, first.start()
        for group in groups[index : index + _PHONE_DIGITS.stop]:
            n_digits += len(group[0].lstrip("+("))
            if n_digits >= _PHONE_DIGITS.stop or not _GROUP_SEPARATOR.fullmatch(
                line, end, group.start()
            ):
                break
            end = group.end()
            if n_digits in _PHONE_DIGITS:
                yield Span(first.start(), end, "phone")


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the checksum or syntax check for ``kind``."""
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "secret":
        return value.startswith(KEY_PREFIXES)
    format_patterns = {
        "email": r".*[A-Za-z]{2}",
        "national_id": r"\d{3}-\d\d-\d{4}",
        "phone": r"(\+?1[ .-]?)?(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}",
    }
    return bool(re.fullmatch(format_patterns[kind], value))


def _keyword_distance(kind: str, left_context: str) -> int:
    ends = [match.end() for match in _KEYWORD_PATTERNS[kind].finditer(left_context)]
    return len(left_context) - ends[-1] if ends else _CONTEXT_CHARS


def _boundary_features(adjacent_chars: str) -> list[float]:
    """Extract features from the two characters on one side of a span, given nearest first."""
    near, far = adjacent_chars.ljust(2)
    token_continues = near != " " and far.isalnum()
    return [near.isalnum(), near in "\"'", near in "+(", far.isdigit(), token_continues]


def features(line: str, span: Span) -> list[float]:
    """Build the feature vector for a span from its kind, format and surrounding context."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    run_lengths = [len(run) for run in re.findall(r"[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, value),
        len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(value.count(char) for char in " .-/:@"),
        value.count("(") - value.count(")"),
        *(value[0] == char for char in "+(0"),
        len(value) - len(value.rstrip(string.punctuation)),
        *(
            len(run_lengths),
            sum(run_lengths),
            min(run_lengths),
            max(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        *_boundary_features(left_context[:-3:-1]),
        *_boundary_features(line[span.end : span.end + 2]),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        _keyword_distance(span.kind, left_context),
        _keyword_distance("harmless", left_context),
    ]
