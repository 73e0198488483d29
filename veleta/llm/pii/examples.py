"""Generate labelled training lines by inserting synthetic values among an unlabelled corpus's words.

Half of the values are PII, and half are hard negatives such as dates, order numbers and
checksums. All values are randomly generated; none come from real people.
"""

import random
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from veleta.llm.pii.patterns import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# In a template, each of these placeholders expands to a random character, and ``~`` to a corpus word.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "23456789",
    "&": string.digits + "abcdef",
    "^": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
_CARD_TEMPLATES = [
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
]
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~@~.com",
        "~.##@~#.~.org",
        "~é~@~.fr",
        "~ [at] ~ [dot] net",
        "~(at)~.de",
        "~ @ ~.es",
    ],
    "ip": [
        "1##.%#.#.1##",
        "%#.1##.20#.%#",
        "%#[.]1##[.]#[.]%#",
        "2&&&:&&&::&&&&",
        "2&&&" + ":&&&&" * 7,
    ],
    "card": _CARD_TEMPLATES,
    "phone": [
        "+1 (###) ###-####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+%# ### ### ###",
        "+%# ## ########",
        "+%##########",
        "0% ## ## ## ##",
        "0%# #### ####",
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "ES00" + "#" * 20,
        "GB00 ^^^^ #### #### #### ##",
    ],
    "national_id": ["%##-##-####"],
    "secret": [
        prefix + char * n
        for prefix in KEY_PREFIXES
        for char in "^*"
        for n in (17, 24, 36, 48)
    ],
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": _CARD_TEMPLATES,
    "phone": ["%#########", "%## ### ###", "0##########"],
    "national_id": ["%########", "%## ## ####"],
    "secret": [
        *(
            char * length
            for char in "&^*"
            for length in [*range(8, 33, 2), 36, 40, 48, 64]
        ),
        "*" * 22 + "==",
        "*" * 43 + "=",
        "~_~####",
        "~####!",
    ],
}
_NON_PII_TEMPLATES = [
    "20##-0%-1# 1#:3#:0#",
    "1#.0%.19## 1#:4#",
    "19## 19## 20##",
    "## ### ## #### ### ##",
    "%.###.###.###",
    "%##.%##.9##.%##",
    "#.##.#.###.#",
    "#.#########",
    "978-#-###-#####-#",
    "%############",
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "DE## #### #### #### #### ##",
    "~@#.##.#",
    "## @ #.##",
    "https://~.org/~/20##/~-~-~",
    "~_~_~_20##_~",
    "~: ~~~",
    "~ = ~.~(~)",
    "key: ~~~",
]
_PREFIX_TEMPLATES = [
    "{} {}",
    "{}: {}",
    "{}={}",
    "{} is {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}"',
]
_SUFFIXES = ["", "", "", ".", ",", ")", "!!", "***"]


class Example(NamedTuple):
    """A line of text labelled with all of its PII spans."""

    line: str
    spans: Sequence[Span]


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` lines of random ``words``, each containing one value or two adjacent values."""
    rng = random.Random(seed)
    words = list(words) or list(string.ascii_lowercase)
    for _ in range(count):
        line = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6)))
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            kind, keyword, value = _value(rng, words)
            fragment = value
            if keyword:
                keyword = rng.choice([str.lower, str.title, str.upper])(
                    rng.choice(CONTEXT_KEYWORDS[keyword])
                )
                fragment = rng.choice(_PREFIX_TEMPLATES).format(keyword, value)
            if kind:
                start = len(line) + fragment.rindex(value)
                spans.append(Span(start, start + len(value), kind))
            line += f"{fragment}{rng.choice(_SUFFIXES)} "
        yield Example(line + " ".join(rng.choices(words, k=rng.randrange(4))), spans)


def _value(rng: random.Random, words: list[str]) -> tuple[str | None, str | None, str]:
    """Generate a random (PII kind, context keyword category, value) tuple.

    The kind is None for non-PII values, and the category is None if no keyword precedes the value.
    """

    def fill_random_template(templates: list[str]) -> str:
        choices = _PLACEHOLDER_CHARS | {"~": words}
        return "".join(
            rng.choice(choices.get(char, char)) for char in rng.choice(templates)
        )

    roll = rng.random()
    if roll < 0.35:
        kind = rng.choice([*KINDS, "phone"])
        return (
            kind,
            rng.choice([kind, None]),
            _with_checksum(kind, fill_random_template(_UNAMBIGUOUS_TEMPLATES[kind])),
        )
    if roll < 0.75:
        kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret", "secret"])
        value = fill_random_template(_AMBIGUOUS_TEMPLATES[kind])
        if roll < 0.5 or (kind == "card" and value == _with_checksum(kind, value)):
            return kind, kind, value
        return None, rng.choice(["harmless", None]), value
    return (
        None,
        rng.choice(["harmless", None, None]),
        fill_random_template(_NON_PII_TEMPLATES),
    )


def _with_checksum(kind: str, value: str) -> str:
    compact = value.replace(" ", "").replace("-", "")
    if kind == "card":
        return value[:-1] + next(
            d for d in string.digits if passes_luhn(compact[:-1] + d)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(compact):02}{value[4:]}"
    return value
